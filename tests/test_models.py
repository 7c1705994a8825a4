"""Test the models against held-out data, synthetic data with known structure, and edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from numpy.random import default_rng
from pyspark.sql.functions import col

from starmart.models import projection, queries
from starmart.models.anomalies import score_accounts
from starmart.models.embeddings import build_cooccurrence_edges, train_song_embeddings
from starmart.models.lapse import predict_churn_risk, snapshots
from starmart.models.segments import DAY_PARTS, segment_listeners
from starmart.operators.plays import listener_plays
from starmart.reports.flow import transitions
from starmart.sources.datasets import read_dataset
from starmart.sql_files import load_sql
from tests.compare import assert_rows_equal, connect, get_physical_plan
from tests.samples import at, event, make_df, as_log_lines, epoch_ms

EDGE_CASE_CUTOFF = date(2020, 1, 20)


@pytest.fixture
def large_dir(data_root, compiled_stages):
    return str(data_root / "sf0.1")


def area_under_curve(positive_scores, negative_scores):
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def load_listener_plays(data_dir, columns):
    with connect(data_dir) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({load_sql('starmart.operators', 'listener_plays')})"
        ).fetchall()


def split_artists_at_cutoff(data_dir, cutoff):
    """Return the artists each listener played before the cutoff, and those played on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for user, artist, day in load_listener_plays(
        data_dir, "user_id, artist, play_date"
    ):
        if artist is not None:
            (before if day < cutoff else after)[user].add(artist)
    return before, after


def assert_top_ten_unheard_per_user(recommendations, artists_by_user):
    all_artists = set().union(*artists_by_user.values())
    rows_by_user = defaultdict(list)
    for row in sorted(recommendations):
        rows_by_user[row.user_id].append(row)
    assert set(rows_by_user) <= set(artists_by_user)
    for user, artists in artists_by_user.items():
        rows = rows_by_user[user]
        assert [row.position for row in rows] == list(
            range(1, min(len(all_artists - artists), 10) + 1)
        )
        assert len({row.artist for row in rows} & (all_artists - artists)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


class TestRecommendations:
    def test_outperforms_popularity_baseline_on_held_out_plays(self, spark, large_dir):
        before, after = split_artists_at_cutoff(large_dir, date(2020, 2, 17))
        recommendations = queries.artist_recommendations(spark, large_dir).collect()
        assert_top_ten_unheard_per_user(recommendations, before)
        listener_counts = Counter(
            artist for artists in before.values() for artist in artists
        )
        popular_artists = sorted(
            listener_counts, key=lambda artist: (-listener_counts[artist], artist)
        )
        baseline_hits = sum(
            len(
                after[user].intersection(
                    [
                        artist
                        for artist in popular_artists
                        if artist not in played_artists
                    ][:10]
                )
            )
            for user, played_artists in before.items()
        )
        assert (
            sum(row.artist in after[row.user_id] for row in recommendations)
            >= 1.2 * baseline_hits
        )

    def test_returns_fewer_than_ten_only_when_candidates_are_exhausted(
        self, spark, odd_dir
    ):
        cutoff = date(2019, 12, 30)
        recommendations = queries.artist_recommendations(
            spark, odd_dir, cutoff
        ).collect()
        assert_top_ten_unheard_per_user(
            recommendations, split_artists_at_cutoff(odd_dir, cutoff)[0]
        )


class TestLapse:
    def outcomes(self, data_dir, cutoff):
        offsets = [
            (user, (day - cutoff).days)
            for user, day in load_listener_plays(
                data_dir, "DISTINCT user_id, play_date"
            )
        ]
        retained_users = {user for user, days in offsets if 0 <= days < 21}
        return {
            user: user not in retained_users
            for user, days in offsets
            if -28 <= days < 0
        }

    def test_risk_predicts_churn_without_label_leakage(self, spark, large_dir):
        cutoff = date(2020, 2, 10)
        predictions = queries.lapse_prediction(spark, large_dir).collect()
        assert {row.user_id: row.lapsed for row in predictions} == self.outcomes(
            large_dir, cutoff
        )
        churned_risks, retained_risks = (
            np.array([row.risk for row in predictions if row.lapsed is label])
            for label in (True, False)
        )
        assert area_under_curve(churned_risks, retained_risks) >= 0.65

        history_df = listener_plays(
            read_dataset(spark, large_dir, "log_events")
        ).filter(col("play_date") < cutoff)
        assert_rows_equal(
            predict_churn_risk(history_df, cutoff).select("user_id", "risk"),
            [(row.user_id, row.risk) for row in predictions],
        )

    def test_builds_training_examples_from_plays_of_any_age(self, spark):
        events = [event(ts=epoch_ms(days=-400)), event(ts=epoch_ms(days=-390))]
        snapshots_df = snapshots(
            listener_plays(make_df(spark, "log_events", as_log_lines(events))),
            at().date(),
            7,
            21,
        )
        assert_rows_equal(
            snapshots_df.select("shift", "label"), [(399, 0.0), (385, 1.0)]
        )

    def test_predicts_risk_with_single_class_training_data(self, spark, odd_dir):
        predictions = queries.lapse_prediction(
            spark, odd_dir, EDGE_CASE_CUTOFF
        ).collect()
        assert {row.user_id: row.lapsed for row in predictions} == self.outcomes(
            odd_dir, EDGE_CASE_CUTOFF
        )
        assert all(0 < row.risk < 1 for row in predictions)


class TestSegments:
    def test_produces_four_compact_clusters(self, spark, large_dir):
        rows = queries.listener_segments(spark, large_dir).collect()
        shares = np.array([row[1:5] for row in rows])
        segments = np.array([row.segment for row in rows])
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [shares[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((shares - centroids[segments]) ** 2).sum() <= 0.35 * (
            (shares - shares.mean(axis=0)) ** 2
        ).sum()

    def test_fewer_listeners_than_segments(self, spark):
        events = [event(), event(userId="2", ts=epoch_ms(hours=9))]
        segments_df = segment_listeners(
            listener_plays(make_df(spark, "log_events", as_log_lines(events)))
        )
        assert_rows_equal(segments_df.select("user_id", "segment"), [(1, 0), (2, 1)])

    def test_day_part_shares_on_edge_cases(self, spark, odd_dir):
        counts_by_user = defaultdict(Counter)
        for user, day_part in load_listener_plays(
            odd_dir, "user_id, hour(start_time) // 6"
        ):
            counts_by_user[user][day_part] += 1
        expected = [
            (user, *(counts[day_part] / counts.total() for day_part in range(4)))
            for user, counts in counts_by_user.items()
        ]
        assert_rows_equal(
            queries.listener_segments(spark, odd_dir).select("user_id", *DAY_PARTS),
            expected,
        )


class TestEmbeddings:
    def test_nearest_neighbour_has_same_synthetic_genre(self, spark):
        rng = random.Random(2)
        plays = [
            (session, f"{session % 4}-{rng.randrange(15)}")
            for session in range(120)
            for _ in range(8)
        ]
        rows = [
            {
                "songplay_id": n,
                "start_time": at(minutes=n),
                "user_id": 1,
                "session_id": session,
                "song_id": song,
            }
            for n, (session, song) in enumerate(plays)
        ]
        embeddings = train_song_embeddings(
            make_df(spark, "stored_plays", rows), size=8
        ).collect()
        vectors = np.array([row.embedding for row in embeddings])
        nearest = (vectors @ vectors.T - 2 * np.eye(len(embeddings))).argmax(axis=1)
        assert [embeddings[index].song_id[0] for index in nearest] == [
            row.song_id[0] for row in embeddings
        ]

    def test_play_order_determines_neighbours_when_sessions_contain_same_songs(
        self, spark
    ):
        rng = random.Random(3)
        albums = [[f"{album}-{track}" for track in range(4)] for album in range(4)]
        plays = [
            song
            for _ in range(40)
            for album in rng.sample(albums, 4)
            for song in rng.sample(album, 4)
        ]
        rows = [
            {
                "songplay_id": n,
                "start_time": at(minutes=n),
                "user_id": 1,
                "session_id": n // 16,
                "song_id": song,
            }
            for n, song in enumerate(plays)
        ]
        embeddings = train_song_embeddings(
            make_df(spark, "stored_plays", rows), size=16, iterations=3
        ).collect()
        vectors = np.array([row.embedding for row in embeddings])
        nearest = (vectors @ vectors.T - 2 * np.eye(len(embeddings))).argmax(axis=1)
        assert [embeddings[index].song_id[0] for index in nearest] == [
            row.song_id[0] for row in embeddings
        ]

    def test_held_out_transitions_are_more_similar_than_random_pairs(
        self, spark, large_dir
    ):
        plays_df = read_dataset(spark, large_dir, "stored_plays")
        is_held_out = col("session_id") % 5 == 0
        vectors = {
            row.song_id: row.embedding
            for row in train_song_embeddings(plays_df.filter(~is_held_out)).collect()
        }
        edges = sorted(
            row
            for row in transitions(plays_df.filter(is_held_out)).collect()
            if set(row[:2]) <= vectors.keys()
        )
        sources, targets = (
            np.array([vectors[edge[column]] for edge in edges])
            for column in ("source", "target")
        )
        actual_scores, random_scores = (
            (sources * paired).sum(axis=1)
            for paired in (targets, default_rng(0).permutation(targets))
        )
        assert area_under_curve(actual_scores, random_scores) >= 0.63

    def test_cooccurrence_edges_cover_entire_long_session(self, spark):
        rows = [
            {
                "songplay_id": n,
                "start_time": at(minutes=n),
                "user_id": 1,
                "session_id": 1,
                "song_id": str(n),
            }
            for n in range(600)
        ]
        window_pairs = [
            (i, j) for i in range(600) for j in range(max(i - 3, 0), min(i + 4, 600))
        ]
        expected = [
            (str(i), str(j), 1 / abs(i - j) if i != j else 0.5) for i, j in window_pairs
        ]
        assert_rows_equal(
            build_cooccurrence_edges(make_df(spark, "stored_plays", rows), 3), expected
        )

    @pytest.mark.usefixtures("nothing_is_small")
    def test_iteration_shuffles_vectors_but_not_edges(self, spark, monkeypatch):
        plans = []
        original_materialize = projection.materialize

        def materialize_spy(df, label):
            plans.append(get_physical_plan(df))
            return original_materialize(df, label)

        monkeypatch.setattr(projection, "materialize", materialize_spy)
        rows = [
            {
                "songplay_id": n,
                "start_time": at(minutes=n),
                "user_id": 1,
                "session_id": n // 5,
                "song_id": str(n % 7),
            }
            for n in range(100)
        ]
        assert (
            train_song_embeddings(
                make_df(spark, "stored_plays", rows), size=4, iterations=1
            ).count()
            == 7
        )
        plan_above_scan, edge_scan, _ = plans[-1].partition("InMemoryTableScan")
        assert edge_scan
        assert plan_above_scan.count("Exchange") == 1

    def test_every_played_song_gets_a_unit_vector(self, spark, odd_dir):
        embeddings = queries.song_embeddings(spark, odd_dir).collect()
        play_counts_df = (
            read_dataset(spark, odd_dir, "stored_plays")
            .filter("song_id IS NOT NULL")
            .groupBy("song_id")
            .count()
        )
        assert_rows_equal(
            play_counts_df, [(row.song_id, row.plays) for row in embeddings]
        )
        assert all(
            math.hypot(*row.embedding) == pytest.approx(1, abs=1e-5)
            for row in embeddings
        )


class TestAbnormalAccounts:
    def test_flags_only_accounts_with_injected_abuse(self, spark):
        rng = random.Random(4)

        def make_play(user, minutes, **fields):
            return event(
                userId=str(user),
                ts=epoch_ms(minutes=minutes),
                **{"song": str(rng.randrange(5000)), **fields},
            )

        events = [
            make_play(user, rng.randrange(20_000))
            for user in range(10, 110)
            for _ in range(rng.randint(5, 40))
        ]
        events += [
            make_play(1, 3000 * n, location=f"Town {n}", userAgent=f"Player/{n}")
            for n in range(30)
        ]
        events += [make_play(2, 4 * n) for n in range(720)]
        events += [make_play(3, 700 * n, song="Tide") for n in range(60)]
        scores_df = score_accounts(
            listener_plays(make_df(spark, "log_events", as_log_lines(events)))
        )
        flagged_df = scores_df.filter("suspicion IS NOT NULL").select(
            "user_id", "suspicion"
        )
        assert_rows_equal(
            flagged_df, [(1, "shared"), (2, "automated"), (3, "inflating")]
        )

    def test_every_listener_gets_a_finite_score(self, spark, odd_dir):
        scores = queries.abnormal_account_scores(spark, odd_dir).collect()
        assert sorted((row.user_id,) for row in scores) == sorted(
            load_listener_plays(odd_dir, "DISTINCT user_id")
        )
        assert all(0 <= row.score < math.inf for row in scores)
