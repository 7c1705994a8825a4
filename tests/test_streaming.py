"""Test checkpoint recovery, late-arriving data and exactly-once loading in the streaming jobs."""

import os
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.schemas import SHARD, USERS
from starmart.sources import task_files
from starmart.sources.database import Database, with_shard
from starmart.streaming import dedup, ingest, matches, spells, totals, users
from starmart.streaming.runner import read_dataset_stream
from tests.compare import assert_rows_equal, list_data_files
from tests.samples import (
    at,
    event,
    make_df,
    as_log_lines,
    write_landing_files,
    epoch_ms,
    make_song_record,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes any given events twice to a new daily file and returns a stream of the folder."""
    days = count(6)

    def write_and_stream(*events):
        if events:
            day = next(days)
            write_parquet(
                tmp_path / "events" / f"{day}.parquet",
                "log_events",
                as_log_lines(events, day) * 2,
            )
        return read_dataset_stream(spark, f"{tmp_path}/events", "log_events")

    return write_and_stream


@pytest.fixture
def interrupted(monkeypatch):
    """Return a function that runs a job and injects a failure into its first micro-batch.

    The failure occurs before or after the batch's commit, but always before its checkpoint.
    """
    original_commit = Database.commit

    def run_with_failure(job, after_commit):
        def failing_commit(*args, **kwargs):
            if after_commit:
                original_commit(*args, **kwargs)
            raise OSError("made-up stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up stop"
        ):
            patch.setattr(Database, "commit", failing_commit)
            job()

    return run_with_failure


def test_log_files_are_loaded_into_star_schema_exactly_once(
    spark, database, landing_dir, interrupted
):
    catalog_df = make_df(spark, "song_records", [make_song_record()])

    def run_ingestion():
        ingest.ingest_plays(database, f"{landing_dir}/log_data", catalog_df, catalog_df)

    interrupted(run_ingestion, after_commit=True)
    write_landing_files(
        Path(landing_dir),
        {
            "log_data/late.json": [
                "",
                event(ts=epoch_ms(hours=-3), firstName="Ivy", level=None),
            ]
        },
    )
    run_ingestion()
    run_ingestion()

    facts_df = database.read(ingest.SONGPLAYS).select("line_no", "song_id")
    assert_rows_equal(facts_df, [(1, "S1"), (2, "S1"), (4, None), (1, None), (2, "S1")])
    assert_rows_equal(database.read(USERS), [(1, "Ava", "Tarn", "F", None)])
    time_df = database.read(ingest.TIME).select("start_time")
    assert_rows_equal(
        time_df, [(at(milliseconds=250),), (at(hours=-3),), (at(days=6),)]
    )


def test_late_song_file_that_sorts_earlier_takes_precedence(database, tmp_path):
    batches = [
        {
            "m.json": [
                make_song_record(title="m1"),
                make_song_record(title="m2"),
                make_song_record(song_id="S2", title="m3"),
            ]
        },
        {
            "z.json": [
                make_song_record(title="z1"),
                make_song_record(song_id="S3", title="z2"),
                make_song_record(song_id="S4", duration=None),
            ]
        },
        {"a.json": [make_song_record(song_id="S2", title="a1", artist_name="First")]},
    ]
    for files in batches:
        ingest.ingest_catalog(database, write_landing_files(tmp_path, files))
    assert_rows_equal(
        database.read(ingest.SONGS).select("song_id", "title"),
        [("S1", "m1"), ("S2", "a1"), ("S3", "z2")],
    )
    assert_rows_equal(
        database.read(ingest.ARTISTS).select("artist_id", "artist_name"),
        [("A1", "First")],
    )


def test_late_event_updates_name_of_new_user_but_not_level(spark, deliver):
    stored_users_df = make_df(
        spark,
        "stored_users",
        [{"user_id": 1, "level": "free"}, {"user_id": 3, "level": "paid"}],
    )
    database = Database.scratch(
        spark, {users.CURRENT_USERS: users.as_current_users(stored_users_df)}
    )
    users.track_users(
        database, deliver(event(level="paid"), event(userId="2", level=None))
    )
    users.track_users(
        database,
        deliver(
            event(ts=epoch_ms(days=-9)),
            event(ts=epoch_ms(days=-9), userId="2", firstName="Old"),
        ),
    )
    assert_rows_equal(
        database.read(users.CURRENT_USERS).select(
            "user_id", "first_name", "level", "level_time"
        ),
        [(1, None, "paid", at()), (2, "Old", None, at()), (3, None, "paid", None)],
    )


def test_deduplicates_events_regardless_of_lateness(database, deliver):
    original_events = [
        event(),
        event(ts=None),
        event(ts=-1, location=None),
        event(ts=1000 * epoch_ms()),
    ]
    dedup.stage_unique_events(
        database, deliver(*original_events, event(ts=epoch_ms(days=400)))
    )
    dedup.stage_unique_events(database, deliver(*original_events, event(ts=-1)))
    staged_df = database.read(dedup.UNIQUE_EVENTS).select("ts")
    assert_rows_equal(
        staged_df,
        [
            (epoch_ms(),),
            (None,),
            (-1,),
            (-1,),
            (1000 * epoch_ms(),),
            (epoch_ms(days=400),),
        ],
    )


def test_plays_and_tracks_match_regardless_of_arrival_order(
    spark, database, deliver, tmp_path
):
    def write_and_stream_tracks(name, *records):
        write_parquet(tmp_path / "tracks" / f"{name}.parquet", "song_records", records)
        return read_dataset_stream(spark, f"{tmp_path}/tracks", "song_records")

    early_track = make_song_record(track_id="T1")
    late_track = make_song_record(track_id="T2", title="Later", song_id=None)
    matches.match_streams(
        database,
        deliver(event(song="Later"), event(song="Never")),
        write_and_stream_tracks("first", early_track),
    )
    matches.match_streams(
        database,
        deliver(event(), event(song="Later")),
        write_and_stream_tracks("second", early_track, late_track),
    )
    assert_rows_equal(
        database.read(matches.PLAY_MATCHES).selectExpr(
            "day(file_date)", "line_no", "track_id", "song_id"
        ),
        [(6, 1, "T2", None), (7, 1, "T1", "S1"), (7, 2, "T2", None)],
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_hourly_totals_recover_from_failure(
    database, deliver, interrupted, after_commit
):
    deliver(event(), event(ts=epoch_ms(days=90), page="Error", status=404, level=None))
    interrupted(lambda: totals.track_hourly_activity(database, deliver()), after_commit)
    totals.track_hourly_activity(
        database, deliver(event(ts=epoch_ms(minutes=59), length=None))
    )
    expected = [(at(), "free", 4, 4, 0, 401.0), (at(days=90), None, 2, 0, 2, 0.0)]
    assert_rows_equal(database.read(totals.HOURLY_ACTIVITY), expected)


def test_late_plays_move_unranked_song_into_daily_chart(database, deliver):
    totals.track_daily_chart(
        database, deliver(*(event(song=song) for song in "aaabbc")), count=2
    )
    totals.track_daily_chart(
        database, deliver(*(event(song=song) for song in "cc")), count=2
    )
    monday = date(2020, 1, 6)
    assert_rows_equal(
        database.read(totals.DAILY_CHART),
        [(monday, 1, "Lumen", "a", 6), (monday, 2, "Lumen", "c", 6)],
    )


def test_late_play_merges_session_windows_across_week_boundary(database, deliver):
    sunday, midnight, monday = (
        {"hours": -10, "minutes": minutes} for minutes in (-30, 0, 30)
    )
    after_gap = {"hours": -9, "milliseconds": 1}
    spells.track_spells(
        database,
        deliver(
            *(event(ts=epoch_ms(**offset)) for offset in (sunday, monday, after_gap))
        ),
    )
    assert database.read(spells.SPELLS).count() == 3
    spells.track_spells(database, deliver(event(ts=epoch_ms(**midnight), length=None)))
    assert_rows_equal(
        database.read(spells.SPELLS).drop("end_week"),
        [
            (1, at(**sunday), at(**monday), 6, 802.0),
            (1, at(**after_gap), at(**after_gap), 2, 401.0),
        ],
    )


def test_hidden_files_are_ingested_exactly_once(spark, database, tmp_path):
    names = ["a.json", "_b.json", ".d.json", "_late/c.json"]
    folder = write_landing_files(tmp_path / "log", {name: [event()] for name in names})
    catalog_df = make_df(spark, "song_records", [make_song_record()])
    for _ in range(2):
        ingest.ingest_plays(database, folder, catalog_df, catalog_df)
    assert_rows_equal(
        database.read(ingest.SONGPLAYS).select("path", "line_no"),
        [(f"log/{name}", 1) for name in names],
    )
    assert database.read(ingest.TIME).count() == 1


def test_checkpoint_does_not_list_individual_song_files(database, tmp_path):
    files = {
        f"{n % 70}/track-{n}.json": [make_song_record(song_id=f"S{n}")]
        for n in range(140)
    }
    ingest.ingest_catalog(database, write_landing_files(tmp_path, files))
    assert database.read(ingest.SONGS).count() == len(files)
    source_logs = list(
        Path(database.folder.removeprefix("file:")).glob(
            "_checkpoints/*/sources/0/[0-9]*"
        )
    )
    assert source_logs
    assert not any("track-" in log.read_text() for log in source_logs)


def test_resumes_with_different_batch_size_after_failure_between_commits(
    spark, database, tmp_path, interrupted
):
    folder = write_landing_files(
        tmp_path / "log", {f"{n}.json": [event()] for n in range(3)}
    )
    os.utime(f"{folder}/2.json", (1, 1))
    catalog_df = make_df(spark, "song_records", [make_song_record()])
    interrupted(
        lambda: ingest.ingest_plays(database, folder, catalog_df, catalog_df, 1),
        after_commit=True,
    )
    assert_rows_equal(database.read(ingest.SONGPLAYS).select("path"), [("log/2.json",)])
    ingest.ingest_plays(database, folder, catalog_df, catalog_df, 2)
    assert_rows_equal(
        database.read(ingest.SONGPLAYS).select("path"),
        [(f"log/{n}.json",) for n in range(3)],
    )


def test_stream_started_without_journal_loads_no_duplicates(
    spark, database, tmp_path, monkeypatch
):
    catalog_df = make_df(spark, "song_records", [make_song_record()])
    with monkeypatch.context() as patch:
        patch.setattr(task_files, "can_reach", lambda location: False)
        ingest.ingest_plays(
            database,
            write_landing_files(tmp_path / "log", {"1.json": [event()]}),
            catalog_df,
            catalog_df,
        )
    ingest.ingest_plays(
        database,
        write_landing_files(tmp_path / "log", {"2.json": [event()]}),
        catalog_df,
        catalog_df,
    )
    assert_rows_equal(
        database.read(ingest.SONGPLAYS).select("path"),
        [("log/1.json",), ("log/2.json",)],
    )


class TestSmallBatchAfterLongHistory:
    """Test that a small batch neither reads nor rewrites unrelated partitions.

    Files in those partitions are made unreadable during the batch and must still belong to the table afterwards.
    """

    HISTORY = [event(ts=epoch_ms(days=9 * n), userId=str(n)) for n in range(8)]

    @staticmethod
    @contextmanager
    def only_open(database, table, partition):
        files = list_data_files(database, table.name)
        unrelated_files = {
            path: path.read_bytes()
            for path in files
            if f"/{partition}/" not in str(path)
        }
        assert len(unrelated_files) >= 3
        for path, content in unrelated_files.items():
            path.write_bytes(bytes(len(content)))
        yield
        for path, content in unrelated_files.items():
            path.write_bytes(content)
        active_files = (
            database.read_stored(table).select("_metadata.file_path").collect()
        )
        assert {
            Path(row.file_path.removeprefix("file:")) for row in active_files
        } >= set(unrelated_files)

    @staticmethod
    def shard_of(spark, table, key_sql):
        row = with_shard(spark.sql(f"SELECT {key_sql}"), table).first()
        return f"{SHARD}={row[SHARD]}"

    def test_deduplication_reads_only_day_partitions_in_batch(self, database, deliver):
        dedup.stage_unique_events(
            database, deliver(*self.HISTORY, *(event(status=code) for code in range(9)))
        )
        with self.only_open(database, dedup.UNIQUE_EVENTS, "event_day=2020-01-06"):
            dedup.stage_unique_events(database, deliver(self.HISTORY[0], event()))
        assert database.read(dedup.UNIQUE_EVENTS).count() == 18
        for path in list_data_files(database):
            fingerprints = pq.ParquetFile(path).read()["fingerprint"].to_pylist()
            assert fingerprints == sorted(fingerprints)

    def test_sessionization_rewrites_only_affected_week_and_shard(
        self, spark, database, deliver
    ):
        spells.track_spells(
            database,
            deliver(*self.HISTORY, *(event(userId=str(n)) for n in range(1, 9))),
        )
        partition = (
            f"end_week=2020-01-06/{self.shard_of(spark, spells.SPELLS, '0 AS user_id')}"
        )
        with self.only_open(database, spells.SPELLS, partition):
            spells.track_spells(
                database, deliver(event(userId="0", ts=epoch_ms(minutes=5)))
            )
        assert_rows_equal(
            database.read(spells.SPELLS).groupBy("plays").count(), [(2, 15), (4, 1)]
        )

    def test_new_track_joins_only_plays_in_its_shard(
        self, spark, database, deliver, tmp_path
    ):
        def run_matching(*events, **track):
            write_parquet(
                tmp_path / "tracks" / f"{track['track_id']}.parquet",
                "song_records",
                [make_song_record(**track)],
            )
            track_stream = read_dataset_stream(
                spark, f"{tmp_path}/tracks", "song_records"
            )
            matches.match_streams(database, deliver(*events), track_stream)

        run_matching(*(event(song=f"Song {n}") for n in range(30)), track_id="T1")
        shard = self.shard_of(
            spark,
            matches.SEEN_PLAYS,
            "'Song 3' AS song, 'Lumen' AS artist, 200.5 AS length",
        )
        with self.only_open(database, matches.SEEN_PLAYS, shard):
            run_matching(track_id="T2", title="Song 3")
        assert_rows_equal(
            database.read(matches.PLAY_MATCHES).select("line_no", "track_id"),
            [(4, "T2")],
        )

    def test_ingestion_touches_only_affected_time_partitions_and_user_shards(
        self, spark, database, tmp_path
    ):
        catalog_df = make_df(spark, "song_records", [make_song_record()])
        ingest.ingest_plays(
            database,
            write_landing_files(tmp_path, {"1.json": self.HISTORY}),
            catalog_df,
            catalog_df,
        )
        batch = {
            "2.json": [
                event(userId="0", level="paid"),
                event(userId="0", level="paid", ts=epoch_ms(hours=1)),
            ]
        }
        with (
            self.only_open(database, ingest.TIME, "month=1/day=6"),
            self.only_open(
                database,
                ingest.USERS,
                self.shard_of(spark, ingest.USERS, "0 AS user_id"),
            ),
        ):
            ingest.ingest_plays(
                database, write_landing_files(tmp_path, batch), catalog_df, catalog_df
            )
        assert_rows_equal(
            database.read(USERS).groupBy("level").count(), [("free", 7), ("paid", 1)]
        )
        assert database.read(ingest.TIME).count() == 9
