"""Test report and audit queries against hand-computed results on small inputs with ties, nulls and duplicates."""

from datetime import date
from hashlib import md5

import pytest

from starmart.queries import all_queries
from starmart.sources.datasets import DATASETS
from tests.compare import assert_rows_equal
from tests.samples import (
    at,
    event,
    as_log_lines,
    epoch_ms,
    make_song_record,
    write_parquet,
)

MONDAY = date(2020, 1, 6)
NEXT_MONDAY = date(2020, 1, 13)


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given rows. Row IDs default to list order; omitted tables are empty."""

    def run_query(
        name, events=(), records=(), plays=(), users=(), songs=(), artists=()
    ):
        rows_by_dataset = {
            "log_events": as_log_lines(events),
            "song_records": [
                {"track_id": f"T{i}", **row} for i, row in enumerate(records)
            ],
            "stored_plays": [
                {"songplay_id": i, **row} for i, row in enumerate(plays, 1)
            ],
            "stored_users": users,
            "stored_songs": songs,
            "stored_artists": artists,
        }
        for dataset in DATASETS:
            write_parquet(
                tmp_path / f"{dataset}.parquet",
                dataset,
                rows_by_dataset.get(dataset, ()),
            )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


class TestListeners:
    def test_user_level_history(self, run):
        levels = [
            (0, "free"),
            (2, "free"),
            (2, "paid"),
            (1, None),
            (2, "free"),
            (-1, "free"),
        ]
        result_df = run(
            "user_level_history",
            [event(ts=epoch_ms(hours=hour), level=level) for hour, level in levels],
        )
        changed_at = at(hours=2)
        expected = [
            (1, "free", at(hours=-1), changed_at, 3),
            (2, "paid", changed_at, changed_at, 1),
            (3, "free", changed_at, None, 1),
        ]
        assert_rows_equal(result_df.drop("user_id"), expected)

    def test_user_listening_profile(self, run):
        events = [
            event(artist="b"),
            event(
                artist="B",
                userId="01",
                level="paid",
                ts=epoch_ms(hours=14),
                length=None,
            ),
        ]
        events += [event(userId="2", artist=None, length=None)] * 2 + [
            event(userId=" 1")
        ]
        expected = [
            (1, 2, 1, 2, 2, 200.5, "B", at(), at(hours=14)),
            (2, 2, 0, 1, 0, 0.0, None, at(), at()),
        ]
        assert_rows_equal(run("user_listening_profile", events), expected)

    def test_active_listeners(self, run):
        events = [
            event(ts=epoch_ms(days=day), userId=user_id)
            for day, user_id in zip((0, 0, 6, 7, 28), "11233", strict=True)
        ]
        expected = [(0, 1, 1, 1), (6, 1, 2, 2), (7, 1, 2, 3), (28, 1, 1, 2)]
        assert_rows_equal(
            run("active_listeners", events),
            [(at(days=day).date(), *counts) for day, *counts in expected],
        )

    def test_retention_cohorts(self, run):
        events = [
            event(ts=epoch_ms(days=day), userId=user_id)
            for day, user_id in zip((0, 6, 14, 15, 7), "12113", strict=True)
        ]
        expected = [
            (MONDAY, 0, 2, 2, 1.0),
            (MONDAY, 2, 1, 2, 0.5),
            (NEXT_MONDAY, 0, 1, 1, 1.0),
        ]
        assert_rows_equal(
            run("retention_cohorts", [*events, event(ts=None, userId="4")]), expected
        )

    def test_upgrade_funnel(self, run):
        steps = [
            ("NextSong", "free"),
            ("Upgrade", None),
            ("Submit Upgrade", None),
            ("NextSong", "paid"),
        ]
        step_hours_by_user = {
            "1": (0, 1, 2, 300),
            "2": (0, 0, 2, 3),
            "3": (0, 2, 1, 3),
            "4": (0, 1, 2, 2),
        }
        events = [
            event(userId=user_id, ts=epoch_ms(hours=hour), page=page, level=level)
            for user_id, step_hours in step_hours_by_user.items()
            for hour, (page, level) in zip(step_hours, steps, strict=True)
        ]
        assert_rows_equal(run("upgrade_funnel", events * 2), [(MONDAY, 4, 3, 2, 1)])

    def test_session_summary(self, run):
        events = [
            event(itemInSession=None, page=None),
            event(itemInSession=2),
            event(itemInSession=2, length=None),
        ]
        events += [
            event(itemInSession=1, page="Home", userId="2"),
            event(ts=None),
            event(sessionId=None),
        ]
        assert_rows_equal(
            run("session_summary", events),
            [(5, at(), at(), 4, 2, 200.5, 2, "Home", None)],
        )


class TestCharts:
    def test_weekly_artist_chart(self, run):
        events = [event(artist=f"a{i:02}") for i in range(21)] + [
            event(artist=None)
        ] * 3
        events += [
            event(artist=artist, ts=epoch_ms(days=7))
            for artist in ("a20", "a20", "a00", "Z")
        ]
        chart_df = run("weekly_artist_chart", events)
        first_week = [(MONDAY, i + 1, f"a{i:02}", 1, None) for i in range(20)]
        second_week = [(1, "a20", 2, 21), (2, "Z", 1, None), (3, "a00", 1, 1)]
        assert_rows_equal(
            chart_df, first_week + [(NEXT_MONDAY, *row) for row in second_week]
        )

    def test_location_top_songs(self, run):
        plays = [{"location": "", "song_id": song_id} for song_id in "ddcbax"] + [
            {"song_id": "a"}
        ]
        result_df = run(
            "location_top_songs",
            plays=plays,
            songs=[make_song_record(song_id=song_id, title=None) for song_id in "abcd"],
        )
        assert_rows_equal(
            result_df,
            [
                ("", 1, "d", None, 2, 0.4),
                ("", 2, "a", None, 1, 0.2),
                ("", 3, "b", None, 1, 0.2),
            ],
        )

    def test_plays_by_weekday_hour(self, run):
        events = [
            event(),
            event(userId="01"),
            event(userId=""),
            event(ts=-1, level=None, length=None, userId="x"),
        ]
        assert_rows_equal(
            run("plays_by_weekday_hour", events),
            [(0, 10, "free", 3, 1, 601.5), (2, 23, None, 1, 0, 0.0)],
        )

    def test_plays_cube(self, run):
        plays = [{"user_id": 1, "song_id": "S1"}] * 2 + [{"song_id": "S2"}]
        songs = [make_song_record(year=1999), make_song_record(song_id="S2", year=0)]
        cube_df = run(
            "plays_cube",
            plays=plays,
            users=[{"user_id": 1, "gender": "F"}],
            songs=songs,
        )
        groups = [
            (0, "F", 1990, 2, 1),
            (1, "F", None, 2, 1),
            (2, None, 1990, 2, 1),
            (3, None, None, 3, 1),
        ]
        groups += [(grouping_id, None, None, 1, 0) for grouping_id in range(3)]
        assert_rows_equal(
            cube_df,
            [
                (grouping_id + level_bit, None, *rest)
                for level_bit in (0, 4)
                for grouping_id, *rest in groups
            ],
        )


class TestMatching:
    def test_match_rule_comparison(self, run):
        records = [
            make_song_record(),
            make_song_record(),
            make_song_record(song_id=None, duration=200.9),
            make_song_record(song_id="S2", artist_name="Orla"),
        ]
        result_df = run(
            "match_rule_comparison",
            [event(), event(length=200.0), event(length=None)],
            records,
        )
        assert_rows_equal(
            result_df,
            [
                ("exact", 3, 1, 0, 2),
                ("whole_seconds", 3, 2, 0, 6),
                ("title", 3, 3, 3, 12),
            ],
        )

    def test_unmatched_song_backlog(self, run):
        events = [event(), *[event(length=None)] * 2, event(artist="lumen", userId="")]
        events += [event(song="X"), event(song=None)]
        expected = [
            ("Lumen", "Tide", 2, 1, "length_differs"),
            ("lumen", "Tide", 1, 0, "artist_differs"),
        ]
        result_df = run(
            "unmatched_song_backlog",
            events,
            [make_song_record(), make_song_record(duration=None)],
        )
        assert_rows_equal(result_df, [*expected, ("Lumen", "X", 1, 1, "title_unknown")])

    def test_catalog_changes(self, run):
        records = [
            make_song_record(year=None),
            make_song_record(title="Later"),
            make_song_record(song_id="S2", title=None, duration=1.0),
        ]
        songs = [
            make_song_record(year=None),
            make_song_record(song_id="S2"),
            make_song_record(song_id="S3"),
        ]
        result_df = run(
            "catalog_changes",
            records=[
                *records,
                make_song_record(song_id="S4"),
                make_song_record(song_id=None),
            ],
            songs=songs,
        )
        assert_rows_equal(
            result_df,
            [
                ("S2", "changed", "title,duration"),
                ("S3", "missing", None),
                ("S4", "added", None),
            ],
        )

    def test_artist_identity_groups(self, run):
        artist_names = [
            ("c", "É"),
            ("b", " é "),
            ("b", "Orla"),
            ("a", "ORLA"),
            ("d", " "),
            ("e", ""),
            (None, "Orla"),
        ]
        result_df = run(
            "artist_identity_groups",
            records=[
                make_song_record(artist_id=artist_id, artist_name=name)
                for artist_id, name in artist_names
            ],
        )
        assert_rows_equal(
            result_df,
            [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)],
        )

    def test_daily_match_rate(self, run):
        plays = [
            {"start_time": at(), "song_id": ""},
            *[{"start_time": at(hours=13.9)}] * 3,
            {"song_id": "S1"},
        ]
        assert_rows_equal(
            run("daily_match_rate", plays=plays),
            [(MONDAY, 4, 1, 0.25), (None, 1, 1, 1.0)],
        )


class TestAudits:
    def test_load_reconciliation(self, run):
        events = [event(), event(status=404), event(song=None), event(page=None)]
        result_df = run(
            "load_reconciliation",
            events,
            [make_song_record(), make_song_record(), make_song_record(song_id=None)],
        )
        assert_rows_equal(result_df, [(MONDAY, 4, 1, 3, 1, 6, 2)])

    def test_key_conflicts(self, run):
        events = [
            event(userId=user_id, level=level)
            for user_id in ("", None)
            for level in ("free", None, None)
        ]
        events += [event(), event(page="Home", level="paid")]
        result_df = run(
            "key_conflicts", events, [make_song_record(), make_song_record(year=None)]
        )
        assert_rows_equal(result_df, [("users", "", 2, 3), ("songs", "S1", 2, 2)])

    def test_duplicate_keys(self, run):
        artists = [
            make_song_record(),
            make_song_record(),
            make_song_record(artist_name=None),
            *[make_song_record(artist_id="A2")] * 2,
            make_song_record(artist_id="A3"),
        ]
        expected = [("stored_artists", "A1", 2, 3), ("stored_artists", "A2", 1, 2)]
        assert_rows_equal(run("duplicate_keys", artists=artists), expected)

    def test_doubled_plays(self, run):
        assert_rows_equal(
            run("doubled_plays", plays=[{}, {"level": ""}, {}, {"songplay_id": -4}]),
            [(1, -4, 3), (3, -4, 3)],
        )

    def test_text_length_audit(self, run):
        result_df = run(
            "text_length_audit",
            [event(song="é" * 256, gender=None)] * 2,
            [make_song_record(title="x" + " " * 256)],
        )
        assert result_df.count() == 17
        filtered_df = result_df.filter(
            "column_name IN ('song', 'gender', 'title')"
        ).drop("table_name")
        assert_rows_equal(
            filtered_df,
            [
                ("song", 256, 512, 0, 2),
                ("gender", None, None, 0, 0),
                ("title", 257, 257, 1, 1),
            ],
        )

    def test_play_key_collisions(self, run):
        events = [
            event(ts=-999),
            *[event(ts=999, song=None)] * 2,
            event(ts=1000),
            *[event(sessionId=None)] * 2,
        ]
        result_df = run("play_key_collisions", events).drop("start_time")
        assert_rows_equal(
            result_df, [(md5(b"51970-01-01 00:00:00").hexdigest(), 5, 3, 2)]
        )


class TestLayout:
    """The MD5 digests of `a`, `b` and `1` begin with 0, 9 and c, so these keys hash to slices 0, 1 and 4."""

    PLAYS = [{"song_id": "b", "user_id": 1}, {"song_id": "b"}, {"song_id": "a"}, {}]

    def test_slice_skew_by_table(self, run):
        result_df = run(
            "slice_skew_by_table",
            plays=self.PLAYS,
            songs=[make_song_record(song_id="b")],
            users=[{"user_id": 1}],
        )
        expected = [
            ("plays", 0, 2, 2, 0.5),
            ("plays", 1, 2, 3, 0.5),
            ("songs", 1, 1, 3, 1.0),
            ("users", 4, 1, 1, 1.0),
        ]
        assert_rows_equal(
            result_df.filter("row_count > 0"),
            [(f"stored_{table}", *rest) for table, *rest in expected],
        )
        assert_rows_equal(
            result_df.selectExpr("count(*)", "count(table_share)"), [(32, 24)]
        )

    def test_distribution_key_choice(self, run):
        expected = [("song_id", 2, 1, 2, 2, 4.0), ("user_id", 1, 3, 1, 3, 6.0)]
        expected += [
            (column_name, 0, 4, 0, 4, 8.0)
            for column_name in ("artist_id", "session_id")
        ]
        assert_rows_equal(run("distribution_key_choice", plays=self.PLAYS), expected)

    def test_plays_wide_export(self, run):
        plays = [
            {
                "start_time": at(),
                "user_id": 1,
                "song_id": "S1",
                "artist_id": "A2",
                "level": "free",
            }
        ]
        plays += [{"user_id": 9}]
        artists = [
            make_song_record(),
            *(
                make_song_record(artist_id="A2", artist_name=name)
                for name in (None, "b", "B", "B")
            ),
        ]
        users = [{"user_id": 1, "gender": "F", "level": "paid"}]
        result_df = run(
            "plays_wide_export",
            plays=plays,
            users=users,
            songs=[make_song_record()],
            artists=artists,
        )
        matched_row = (
            1,
            at(),
            1,
            "free",
            None,
            "F",
            "paid",
            "Tide",
            0,
            200.5,
            "B",
            2020,
            1,
        )
        assert_rows_equal(result_df, [matched_row, (2, None, 9, *[None] * 10)])
