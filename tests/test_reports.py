"""Test optimized and approximate reports and matching against brute-force results."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from starmart.matching.fuzzy import candidates, fuzzy_match
from starmart.matching.queries import fuzzy_song_match
from starmart.operators import skew
from starmart.quality.constraints import QualityError, enforce
from starmart.quality.queries import quality_gate, table_preview
from starmart.reports import queries, sketches
from starmart.reports.charts import rank_most_played
from starmart.reports.related import find_related_artists, generate_long_session_pairs
from starmart.reports.sessions import (
    compute_hourly_peak_concurrency,
    compute_skip_rates,
)
from starmart.sources.datasets import read_dataset, read_datasets, read_stored_star
from starmart.sql_files import load_sql
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    get_physical_plan,
)
from tests.samples import (
    at,
    event,
    make_df,
    as_log_lines,
    epoch_ms,
    make_song_record,
    write_parquet,
)

PLAYS = load_sql("starmart.operators", "plays")


def exact(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def brute_force_partners(sessions, top_n, min_shared):
    sessions_by_artist = defaultdict(set)
    for session_id, artists in enumerate(sessions):
        for artist in artists:
            sessions_by_artist[artist].add(session_id)
    for artist, ids in sessions_by_artist.items():
        scores = [
            (-len(ids & other_ids) / len(ids | other_ids), other, len(ids & other_ids))
            for other, other_ids in sessions_by_artist.items()
        ]
        top_scores = sorted(
            score for score in scores if score[1] != artist and score[2] >= min_shared
        )[:top_n]
        yield from (
            (artist, rank, other, shared, -score)
            for rank, (score, other, shared) in enumerate(top_scores, 1)
        )


@pytest.mark.parametrize(("short_session", "min_shared"), [(4, 2), (0, 1)])
def test_related_artists_does_not_truncate_long_sessions(
    spark, short_session, min_shared
):
    rng = random.Random(short_session)
    artists = [f"A{number}" for number in range(120)]
    sessions = [
        rng.sample(artists, size) for size in (120, 100, 60, 50, 20, 9, *[3] * 40, 1)
    ]
    rows = [
        {"user_id": 1, "session_id": n, "artist_id": name}
        for n, names in enumerate(sessions)
        for name in names
    ]
    plays_df = make_df(
        spark, "stored_plays", [*rows, *rows[:30], {"session_id": 0, "artist_id": "A0"}]
    )
    assert_rows_equal(
        find_related_artists(plays_df, 2, min_shared, short_session),
        brute_force_partners(sessions, 2, min_shared),
    )


def test_related_artists_matches_brute_force_on_overlapping_long_sessions(spark):
    rng = random.Random(9)
    artists = [f"A{number}" for number in range(60)]
    sessions = [rng.sample(artists, rng.choice([12, 20, 40])) for _ in range(8)]
    sessions += [rng.sample(artists[:12], 4) for _ in range(150)]
    rows = [
        {"user_id": 1, "session_id": n, "artist_id": name}
        for n, names in enumerate(sessions)
        for name in names
    ]
    assert_rows_equal(
        find_related_artists(make_df(spark, "stored_plays", rows), 2, 2, 4),
        brute_force_partners(sessions, 2, 2),
    )


def test_long_session_pairs_have_no_duplicates(spark):
    flags_by_artist = {
        "a": (True, True),
        "b": (True, True),
        "c": (True, False),
        "d": (False, True),
        "e": (False, False),
    }
    rows = [(1, 1, artist, *flags) for artist, flags in flags_by_artist.items()]
    session_artists_df = spark.createDataFrame(
        rows,
        "user_id long, session_id long, artist_id string, seeks boolean, leads boolean",
    )
    pairs = sorted(
        "".join(sorted(row.artist_id + row.related_id))
        for row in generate_long_session_pairs(session_artists_df).collect()
    )
    assert pairs == ["ab", "ac", "ad", "bc", "bd", "cd"]


@pytest.mark.parametrize("count", [2, 10])
def test_title_pruning_does_not_change_most_played_songs(
    spark, data_root, odd_dir, monkeypatch, count
):
    monkeypatch.setattr(skew, "USUAL_FAN_OUT", 0)
    for data_dir in (odd_dir, str(data_root / "sf0.01")):
        tables = read_datasets(
            spark, data_dir, "stored_plays", "stored_songs", "stored_artists"
        )
        assert_rows_equal(
            rank_most_played(*tables, count),
            exact(data_dir, load_sql("starmart.reports", "top_songs"))[:count],
        )


def test_fuzzy_matching_finds_all_titles_within_two_edits(spark, tmp_path):
    words = [
        "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
    ]
    titles = random.Random(5).sample(words, 20) + ["", "a", "ba"]
    records = [
        make_song_record(
            track_id=title, artist_name=f"by {title}", title=title, duration=9.0
        )
        for title in titles
    ]
    events = [
        event(artist=f"BY {title}", song=word, length=7.0)
        for title in titles
        for word in words
    ]
    events += [
        event(artist="by a", song="a", length=length)
        for length in (6.999, 11.0, 11.001)
    ]
    write_parquet(tmp_path / "song_records.parquet", "song_records", records)
    write_parquet(tmp_path / "log_events.parquet", "log_events", as_log_lines(events))
    brute_force_sql = load_sql("starmart.matching", "fuzzy_song_match")
    assert_matches_sql(
        fuzzy_song_match(spark, str(tmp_path)), brute_force_sql, str(tmp_path)
    )


def test_fuzzy_matching_finds_all_matches_among_numbered_episodes(spark, tmp_path):
    rng = random.Random(7)

    def add_typos(title, num_typos):
        for _ in range(num_typos):
            position = rng.randrange(len(title) + 1)
            title = (
                title[:position]
                + rng.choice(["", "7", "\U0001f3b5"])
                + title[position + rng.randrange(2) :]
            )
        return title

    titles = [f"episode {number}" for number in rng.sample(range(1000, 10_000), 300)]
    records = [
        make_song_record(
            track_id=title, song_id=title, artist_name="Host", title=title, duration=9.0
        )
        for title in titles
    ]
    events = [
        event(artist="Host", song=add_typos(title, n), length=7.0 + n)
        for title in titles
        for n in range(5)
    ]
    write_parquet(tmp_path / "song_records.parquet", "song_records", records)
    write_parquet(tmp_path / "log_events.parquet", "log_events", as_log_lines(events))
    brute_force_sql = load_sql("starmart.matching", "fuzzy_song_match")
    assert_matches_sql(
        fuzzy_song_match(spark, str(tmp_path)), brute_force_sql, str(tmp_path)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_fuzzy_matching_does_not_pair_all_titles_with_common_prefix(spark):
    episodes_df = spark.range(2000).selectExpr(
        "'host'", "'the daily show ' || left(md5(string(id)), 8)", "9D"
    )
    plays_df = episodes_df.toDF("name", "text", "length")
    catalog_df = episodes_df.toDF("name", "title", "duration")
    assert 2000 <= candidates(plays_df, catalog_df, 2, 2.0).distinct().count() < 4000


@pytest.mark.usefixtures("nothing_is_small")
def test_fuzzy_matching_generates_candidates_only_for_plays_without_exact_match(
    spark, monkeypatch
):
    searched_plays = []

    def candidates_spy(plays_df, *args):
        searched_plays.extend(plays_df.select("song", "length").collect())
        return candidates(plays_df, *args)

    monkeypatch.setattr("starmart.matching.fuzzy.candidates", candidates_spy)
    records = [
        make_song_record(duration=9.0),
        make_song_record(song_id="S2", title="Tides", duration=11.0),
    ]
    events = [
        event(song="TIDE", length=11.0),
        event(song="Tide", length=12.0),
        event(song="Tidy", length=9.0),
    ]
    matched_df = fuzzy_match(
        make_df(spark, "log_events", as_log_lines(events)),
        make_df(spark, "song_records", records),
    )
    assert_rows_equal(
        matched_df.drop("artist"),
        [("TIDE", 11.0, "S1", 0), ("Tide", 12.0, "S2", 1), ("Tidy", 9.0, "S1", 1)],
    )
    assert sorted(searched_plays) == [("Tide", 12.0), ("Tidy", 9.0)]


@pytest.mark.usefixtures("nothing_is_small")
def test_flow_rank_matches_ten_iterations_of_weighted_pagerank(spark, odd_dir):
    columns = ["user_id", "session_id", "start_time", "songplay_id", "song_id"]
    plays = sorted(
        read_dataset(spark, odd_dir, "stored_plays").select(*columns).dropna().collect()
    )
    adjacency = {play.song_id: [] for play in plays}
    for previous, current in pairwise(plays):
        if previous[:2] == current[:2] and previous.song_id != current.song_id:
            adjacency[previous.song_id].append(current.song_id)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(10):
        contributions = Counter()
        for song, successors in adjacency.items():
            for successor in successors or adjacency:
                contributions[successor] += scores[song] / len(successors or adjacency)
        scores = {
            song: 0.15 / len(adjacency) + 0.85 * contributions[song]
            for song in adjacency
        }
    assert_rows_equal(queries.song_flow_rank(spark, odd_dir), scores.items())


def test_flow_rank_is_uniform_without_transitions(spark, tmp_path):
    start = datetime(2020, 1, 1)
    rows = [
        {
            "songplay_id": n,
            "user_id": n,
            "session_id": 1,
            "start_time": start,
            "song_id": f"S{n}",
        }
        for n in (1, 2)
    ]
    write_parquet(tmp_path / "stored_plays.parquet", "stored_plays", rows)
    assert_rows_equal(
        queries.song_flow_rank(spark, str(tmp_path)), [("S1", 0.5), ("S2", 0.5)]
    )


def test_session_reports_handle_extreme_timestamps_and_lengths(spark):
    events_df = make_df(
        spark,
        "log_events",
        as_log_lines([event(ts=-(2**63)), event(length=1e308), event(ts=2**63 - 1)]),
    )
    assert_rows_equal(compute_hourly_peak_concurrency(events_df), [(at(), 1, 1, at())])
    assert_rows_equal(
        compute_skip_rates(events_df).select("plays", "skipped"), [(3, 1)]
    )


class TestSketches:
    def test_low_cardinality_listener_counts_are_exact(self, spark, odd_dir):
        user_plays_sql = f"(SELECT * FROM ({PLAYS}) WHERE user_id IS NOT NULL)"
        counts_sql = "count(*), count(DISTINCT user_id)"
        per_artist_sql = f"SELECT artist, {counts_sql} FROM {user_plays_sql} WHERE artist IS NOT NULL GROUP BY ALL"
        assert_rows_equal(
            queries.approx_artist_listeners(spark, odd_dir),
            exact(odd_dir, per_artist_sql),
        )
        period_starts = {
            grain: f"date_trunc('{grain}', play_date)"
            for grain in ("day", "week", "month")
        } | {"all": "NULL"}
        per_period_sql = " UNION ALL ".join(
            f"SELECT '{grain}', {start}::DATE, {counts_sql} FROM {user_plays_sql} WHERE ts IS NOT NULL GROUP BY ALL"
            for grain, start in period_starts.items()
        )
        assert_rows_equal(
            queries.approx_listener_rollup(spark, odd_dir),
            exact(odd_dir, per_period_sql),
        )

    def test_high_cardinality_estimates_are_accurate_and_sketches_stay_small(
        self, spark
    ):
        events_df = spark.range(300_000).selectExpr(
            "'NextSong' AS page",
            "'Lumen' AS artist",
            "string(id % 100000) AS userid",
            f"{epoch_ms()} + id * 1000 AS ts",
        )
        estimate = sketches.estimate_artist_listeners(events_df).first().listeners
        assert estimate == pytest.approx(100_000, rel=0.05)
        assert (
            sketches.estimate_artist_listeners(
                events_df.union(events_df).repartition(5)
            )
            .first()
            .listeners
            == estimate
        )
        summaries_df = sketches.build_daily_summaries(events_df)
        assert summaries_df.agg(F.max(F.length("listeners"))).first()[0] < 20_000
        assert sketches.roll_up_summaries(summaries_df).filter(
            "grain = 'all'"
        ).first().listeners == pytest.approx(100_000, rel=0.05)

    @pytest.mark.parametrize("size", ["odd", "sf0.1"])
    def test_quantile_rank_error_is_within_half_a_percent(
        self, spark, data_root, odd_dir, size
    ):
        data_dir = odd_dir if size == "odd" else str(data_root / size)
        statement = f"""SELECT date_trunc('month', play_date)::DATE, level, list(length) FROM ({PLAYS})
                        WHERE ts IS NOT NULL AND length IS NOT NULL GROUP BY ALL"""
        groups = {
            (month, level): lengths
            for month, level, lengths in exact(data_dir, statement)
        }
        estimates = queries.approx_length_quantiles(spark, data_dir).collect()
        assert {row[:2]: row.plays for row in estimates} == {
            group: len(values) for group, values in groups.items()
        }
        for row, percentile in product(estimates, (50, 90, 99)):
            lengths, estimate = groups[row[:2]], row[f"p{percentile}"]
            assert estimate in lengths
            assert (
                sum(length < estimate for length in lengths) / row.plays
                <= percentile / 100 + 0.005
            )
            assert (
                sum(length <= estimate for length in lengths) / row.plays
                >= percentile / 100 - 0.005
            )

    @pytest.mark.parametrize("size", ["odd", "sf0.1"])
    def test_every_hot_key_is_found(self, spark, data_root, odd_dir, size):
        data_dir = odd_dir if size == "odd" else str(data_root / size)
        statement = " UNION ALL ".join(
            f"""SELECT '{column}', {column}::VARCHAR, count(*) FROM log_events WHERE {column} IS NOT NULL
                GROUP BY ALL HAVING count(*) / (SELECT count(*) FROM log_events) >= 0.01"""
            for column in ("userid", "song", "artist", "sessionid")
        )
        assert_rows_equal(
            queries.approx_hot_keys(spark, data_dir), exact(data_dir, statement)
        )


def test_quality_gate_reports_exactly_the_empty_tables(spark, odd_dir):
    with pytest.raises(QualityError, match=r"failed: table_name=time, row_count=0$"):
        enforce(quality_gate(spark, odd_dir))


def test_table_preview_returns_subset_of_stored_rows(spark, odd_dir):
    previews = table_preview(spark, odd_dir).collect()
    for name, table_df in read_stored_star(spark, odd_dir).items():
        stored_counts, preview_rows = Counter(map(tuple, table_df.collect())), [
            row for row in previews if row.table_name == name
        ]
        assert sorted(row.position for row in preview_rows) == list(
            range(1, min(stored_counts.total(), 5) + 1)
        )
        records = [json.loads(row.row_json) for row in preview_rows]
        for record in records:
            if "start_time" in record:
                record["start_time"] = datetime.fromisoformat(record["start_time"])
        assert (
            Counter(tuple(map(record.get, table_df.columns)) for record in records)
            <= stored_counts
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(queries.active_listeners(spark, odd_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<page:string,ts:bigint,userid:string>" in plan
