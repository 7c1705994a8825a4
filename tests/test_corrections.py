"""Failure and rerun behaviour of SELECT loads, constraint validation, user erasure and star schema repair."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from starmart.plans import queries, upkeep
from starmart.plans.sql_loads import load_select
from starmart.quality.gate import ConstraintViolationError, validate_and_load
from starmart.schemas import ARTISTS, SONGPLAYS, SONGS, USERS
from starmart.sources import versions
from starmart.sources.database import Database
from starmart.sources.datasets import read_dataset
from starmart.sql_files import load_sql
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
)
from tests.fixtures import session_settings
from tests.samples import make_df, make_song_record, write_parquet


def listeners(spark, *user_ids):
    return make_df(
        spark,
        "stored_users",
        [{"user_id": n, "first_name": "Cy", "last_name": "Roe"} for n in user_ids],
    )


class TestSelect:
    def test_star_load_appends_plays_with_unique_ids(self, spark, odd_dir):
        loaded_df = queries.sql_star_load(spark, odd_dir)
        assert_matches_sql(
            loaded_df.drop("songplay_id"),
            load_sql("starmart.plans", "selected_plays"),
            odd_dir,
        )
        existing_ids = sorted(
            row.songplay_id
            for row in read_dataset(spark, odd_dir, "stored_plays").collect()
        )
        ids = sorted(row.songplay_id for row in loaded_df.collect())
        assert ids[: len(existing_ids)] == existing_ids
        assert len(set(ids)) == len(ids) > len(existing_ids)

    def test_adds_time_columns_without_shuffling_fact_table(self, spark, tmp_path):
        start = datetime(2020, 1, 4, 23)
        plays = [
            {"songplay_id": n, "start_time": start + timedelta(milliseconds=173 * n)}
            for n in range(40_000)
        ]
        tables = {
            "stored_plays": plays,
            "stored_songs": [],
            "song_records": [],
            "log_events": [],
        }
        for name, rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", name, rows)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
            loaded_df = queries.sql_star_load(spark, str(tmp_path))
            assert "hashpartitioning" not in get_physical_plan(loaded_df)
        expected = [
            (n, row["start_time"].hour, row["start_time"].isoweekday() % 7)
            for n, row in enumerate(plays)
        ]
        assert_rows_equal(loaded_df.select("songplay_id", "hour", "weekday"), expected)

    def test_maps_columns_by_position_and_generates_missing_key(self, spark):
        database = Database.scratch(spark, {USERS: listeners(spark, 7)})
        views = spark.sql("SHOW VIEWS").collect()
        load_select(
            database,
            USERS,
            "SELECT last_name, first_name, '{x}' AS a, 'paid' AS a FROM users;",
            append=True,
        )
        assert_rows_equal(
            database.read(USERS),
            [(7, "Cy", "Roe", None, None), (8, "Roe", "Cy", "{x}", "paid")],
        )
        assert spark.sql("SHOW VIEWS").collect() == views

    @pytest.mark.parametrize("append", [False, True])
    def test_failed_statement_leaves_table_unchanged(self, spark, append):
        database = Database.scratch(spark, {USERS: listeners(spark, 7)})
        expected_errors = {
            "SELECT id, '', '', '', string(assert_true(id < 3, 'made-up failure')) FROM range(4)": "made-up failure",
            "SELECT 1": "gives 1 columns",
            f"DROP TABLE {database.name}.users": "SYNTAX",
        }
        for statement, message in expected_errors.items():
            with pytest.raises(Exception, match=message):
                load_select(database, USERS, statement, append)
        with pytest.raises(ConstraintViolationError, match="first_name"):
            load_select(
                database,
                USERS,
                "SELECT 8, NULL, 'Roe', '', ''",
                append,
                enforce_constraints=True,
            )
        assert_rows_equal(database.read(USERS).select("user_id"), [(7,)])


def test_rejected_load_reports_violations_and_leaves_table_unchanged(spark):
    existing_df = make_df(spark, "song_records", [make_song_record()])
    database = Database.scratch(spark, {SONGS: existing_df, ARTISTS: existing_df})
    incoming = [
        make_song_record(),
        make_song_record(song_id="S2"),
        *[make_song_record(song_id="S3")] * 2,
        make_song_record(song_id=None, artist_id="gone"),
    ]
    with pytest.raises(ConstraintViolationError) as exc_info:
        validate_and_load(database, SONGS, make_df(spark, "song_records", incoming))
    validation = exc_info.value.inspection
    assert validation.broken == {
        "not_null(song_id)": 1,
        "unique(song_id)": 3,
        "has_parent(artist_id)": 1,
    }
    assert database.read(SONGS).count() == 1
    validate_and_load(database, SONGS, validation.sound_rows)
    assert_rows_equal(database.read(SONGS).select("song_id"), [("S1",), ("S2",)])


class TestErasure:
    def test_removes_user_from_data_files_of_all_versions(self, spark, database):
        fact_table = SONGPLAYS.growing()
        database.open_tables(USERS, fact_table)
        for user_ids in ((1, 2), (1, None)):
            database.append(USERS, listeners(spark, *user_ids))
            database.append(
                fact_table,
                make_df(
                    spark,
                    "stored_plays",
                    [{"user_id": user_id} for user_id in user_ids],
                ),
            )
        for _ in range(2):
            assert (
                upkeep.erase_listeners(database, listeners(spark, 1, 1, 5, None)) == []
            )
        ids_on_disk = [
            value
            for path in list_data_files(database)
            for value in pq.read_table(path)["user_id"].to_pylist()
        ]
        assert sorted(ids_on_disk, key=str) == [2, 2, None, None]
        assert_rows_equal(database.read(fact_table).select("user_id"), [(2,), (None,)])

    def test_returns_paths_from_previous_runs_for_deletion(self, spark):
        database = Database.scratch(spark, {USERS: listeners(spark, 1, 2)})
        old_folder = database.location(USERS)
        versions._started_in_this_run.clear()
        assert upkeep.erase_listeners(database, listeners(spark, 1)) == [old_folder]


def test_repair_is_atomic_and_idempotent(spark, monkeypatch):
    plays = [
        {"songplay_id": play_id, "user_id": 9, "song_id": "S1"} for play_id in (4, 3)
    ]
    catalog_df = make_df(
        spark,
        "song_records",
        [make_song_record(artist_name=None), make_song_record(song_id="S2")],
    )
    tables = {
        SONGPLAYS: make_df(spark, "stored_plays", plays),
        USERS: listeners(spark),
        SONGS: catalog_df,
        ARTISTS: catalog_df,
    }
    database = Database.scratch(spark, tables)

    def fail_commit(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(versions.VersionStore, "complete", fail_commit)
        upkeep.repair_star(database)
    assert database.read(SONGPLAYS).count() == 2
    for expected_placeholders in ([(9,)], []):
        assert_rows_equal(
            upkeep.repair_star(database)["user_id"], expected_placeholders
        )
        assert_rows_equal(database.read(SONGPLAYS).select("songplay_id"), [(3,)])
        assert_rows_equal(database.read(ARTISTS).select("artist_name"), [("Lumen",)])
        assert_rows_equal(database.read(USERS), [(9, None, None, None, None)])
