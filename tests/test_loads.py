"""Tests for single-table loads: idempotency, failure handling and preservation of existing files."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import raise_error

from starmart.matching import rematch
from starmart.plans import loads
from starmart.schemas import ARTISTS, SONGPLAYS, USERS
from starmart.sources.database import Database
from starmart.sources.datasets import LOG_ORDER, TRACK_ORDER
from tests.compare import assert_rows_equal
from tests.samples import event, make_df, as_log_lines, epoch_ms, make_song_record


def log(spark, *events, day=6):
    return make_df(spark, "log_events", as_log_lines(events, day))


def tracks(spark, *records):
    return make_df(
        spark,
        "song_records",
        [{"track_id": f"T{n}", **row} for n, row in enumerate(records)],
    )


@pytest.mark.parametrize(
    ("load", "expected"),
    [
        (loads.replace_users, [(1, "free"), (1, "paid")]),
        (
            lambda database, events_df: loads.upsert_users(
                database, events_df, LOG_ORDER
            ),
            [(1, "paid"), (9, "free")],
        ),
    ],
    ids=["replace", "upsert"],
)
def test_user_load_is_atomic_and_idempotent(spark, load, expected):
    database = Database.scratch(
        spark,
        {USERS: make_df(spark, "stored_users", [{"user_id": 9, "level": "free"}])},
    )
    events_df = log(spark, event(), event(level="paid", ts=epoch_ms(days=-1)))
    with pytest.raises(Exception, match="made-up failure"):
        load(
            database,
            events_df.withColumn(
                "level", raise_error("made-up failure").cast("string")
            ),
        )
    assert_rows_equal(database.read(USERS).select("user_id", "level"), [(9, "free")])
    for _ in range(2):
        load(database, events_df)
    assert_rows_equal(database.read(USERS).select("user_id", "level"), expected)


def test_insert_ignore_is_idempotent_but_append_adds_duplicates(spark, database):
    database.open_tables(ARTISTS)
    batch_df = tracks(
        spark,
        make_song_record(artist_name=None),
        make_song_record(),
        make_song_record(artist_name="Lumen & Co"),
    )
    for _ in range(2):
        loads.insert_missing_keys(database, ARTISTS, batch_df, TRACK_ORDER)
    assert_rows_equal(database.read(ARTISTS).select("artist_name"), [("Lumen",)])
    loads.append_artists(database, batch_df)
    assert database.read(ARTISTS).count() == 4


def test_serial_ids_start_at_one_and_continue_across_loads(spark, database):
    database.open_tables(SONGPLAYS)
    catalog_df = tracks(spark, make_song_record(song_id="S2"), make_song_record())
    for events_df in (log(spark, event(), event(song=None)), log(spark, event())):
        loads.append_plays(database, events_df, LOG_ORDER, catalog_df, catalog_df)
    assert_rows_equal(
        database.read(SONGPLAYS).select("songplay_id", "song_id"),
        [(1, "S1"), (2, None), (3, "S1")],
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, database):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    events_df = log(
        spark, *(event(sessionId=session_id) for session_id in range(1, 41))
    ).coalesce(2)
    catalog_df = tracks(spark, make_song_record())
    database.open_tables(SONGPLAYS)
    loads.append_plays(
        database,
        events_df.mapInArrow(fail_first_attempt, events_df.schema),
        LOG_ORDER,
        catalog_df,
        catalog_df,
    )
    assert_rows_equal(
        database.read(SONGPLAYS).select("songplay_id", "session_id"),
        [(n, n) for n in range(1, 41)],
    )


def test_late_arriving_plays_write_only_to_partitions_with_new_events(spark, database):
    def get_file_paths():
        return {
            row[0]
            for row in database.read_stored(loads.PLAY_EVENTS)
            .select("_metadata.file_path")
            .collect()
        }

    monday = event(location=None)
    tuesday = event(ts=epoch_ms(days=1))
    loads.merge_plays(database, loads.select_dated_plays(log(spark, monday, tuesday)))
    files_before = get_file_paths()
    for _ in range(2):
        loads.merge_plays(
            database,
            loads.select_dated_plays(
                log(spark, monday, event(ts=epoch_ms(days=1, hours=1)), day=20)
            ),
        )
    (new_file,) = get_file_paths() - files_before
    assert "play_date=2020-01-07" in new_file
    assert database.read(loads.PLAY_EVENTS).count() == 3


def test_rematch_backfills_unmatched_plays_and_preserves_existing_matches(
    spark, database
):
    catalog_df = tracks(spark, make_song_record(song_id="S5"))
    rematch.load_plays(
        database, log(spark, event(), event(song="New")), catalog_df, catalog_df
    )
    rematch.load_plays(
        database,
        log(spark, event(), event(song="New"), event(song="Newer")),
        catalog_df,
        catalog_df,
    )
    rematch.rematch(
        database,
        tracks(spark, make_song_record(), make_song_record(song_id="S6", title="New")),
    )
    rematch.rematch(
        database,
        tracks(
            spark,
            make_song_record(song_id="S0", title="New"),
            make_song_record(song_id="S7", title="Newer"),
        ),
    )
    assert_rows_equal(
        database.read(rematch.PLAY_SONGS).select("line_no", "song_id", "matched_by"),
        [(1, "S5", "stored"), (2, "S6", "delivery"), (3, "S7", "delivery")],
    )
