"""Tests that loads are atomic and tables persist across processes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from starmart.operators.frames import create_literal_df
from starmart.operators.skew import is_broadcastable
from starmart.schemas import Table
from starmart.session import run_concurrently
from starmart.sources import scratch, storage, versions
from starmart.sources.database import Database
from tests.compare import list_data_files, get_physical_plan

PLAIN_TABLE = Table("plain", {"id": "bigint"})
APPEND_TABLE = Table("growing", {"id": "bigint"}).growing()
PARTITIONED_TABLE = Table("by_day", {"id": "bigint"}).partitioned(day="string")


def ids(database, table):
    return sorted(row.id for row in database.read(table).collect())


def make_failing_df(spark):
    return spark.range(3).filter(assert_true(col("id") < 2, "made-up failure").isNull())


def make_daily_df(spark, **ids_by_day):
    rows = [
        (row_id, None if day == "unknown" else day)
        for day, row_id in ids_by_day.items()
    ]
    return create_literal_df(spark, rows, PARTITIONED_TABLE.columns)


def reopen_database(database):
    """Simulate a new process by dropping the tables from the catalog and reopening the database from disk."""
    for name in database.table_names():
        database.spark.sql(f"DROP TABLE {database.name}.{name}")
    versions._started_in_this_run.clear()
    return Database.existing(database.spark, database.name)


def test_replace_can_read_from_target_table(spark):
    database = Database.scratch(spark, {PLAIN_TABLE: spark.range(2)})
    database.replace(
        PLAIN_TABLE, database.read(PLAIN_TABLE).select((col("id") + 10).alias("id"))
    )
    assert ids(database, PLAIN_TABLE) == [10, 11]


def test_failed_commit_leaves_tables_unchanged_and_can_be_retried(spark):
    database = Database.scratch(
        spark, {PLAIN_TABLE: spark.range(1), APPEND_TABLE: spark.range(1)}
    )
    with pytest.raises(Exception, match="made-up failure"):
        database.commit(
            {APPEND_TABLE: spark.range(5, 6), PLAIN_TABLE: make_failing_df(spark)},
            "second",
        )
    database = reopen_database(database)
    assert (
        ids(database, PLAIN_TABLE),
        ids(database, APPEND_TABLE),
        database.has_load("second"),
    ) == ([0], [0], False)

    for _ in range(2):
        database.commit(
            {APPEND_TABLE: spark.range(5, 6), PLAIN_TABLE: spark.range(7, 8)}, "second"
        )
    assert (ids(database, PLAIN_TABLE), ids(database, APPEND_TABLE)) == ([7], [0, 5])


def test_open_tables_recovers_commit_interrupted_after_marker(spark, monkeypatch):
    database = Database.scratch(
        spark, {PLAIN_TABLE: spark.range(1), APPEND_TABLE: spark.range(1)}
    )
    with monkeypatch.context() as patch:
        patch.setattr(Database, "_publish", lambda *_: None)
        database.commit(
            {APPEND_TABLE: spark.range(5, 6), PLAIN_TABLE: spark.range(7, 8)}
        )
    database.open_tables(PLAIN_TABLE, APPEND_TABLE)
    assert (ids(database, PLAIN_TABLE), ids(database, APPEND_TABLE)) == ([7], [0, 5])


def test_open_tables_skips_published_commits_and_recovers_other_writers_commit(
    spark, monkeypatch
):
    database = Database.scratch(
        spark, {PARTITIONED_TABLE: make_daily_df(spark, mon=1, tue=2)}
    )
    publish_calls = []
    with monkeypatch.context() as patch:
        patch.setattr(Database, "_publish", lambda *args: publish_calls.append(args))
        database.open_tables(PARTITIONED_TABLE)
        assert not publish_calls
        Database(spark, database.name).commit(
            {PARTITIONED_TABLE: make_daily_df(spark, tue=20)}
        )
    database.open_tables(PARTITIONED_TABLE)
    assert ids(database, PARTITIONED_TABLE) == [1, 20]


def test_overwrites_truncates_and_appends_to_individual_partitions(spark):
    database = Database.scratch(
        spark, {PARTITIONED_TABLE: make_daily_df(spark, mon=1, tue=2, wed=3, unknown=4)}
    )
    database.commit(
        {PARTITIONED_TABLE: make_daily_df(spark, tue=20, unknown=40)},
        emptied={PARTITIONED_TABLE: ["day=wed"]},
    )
    database.append(PARTITIONED_TABLE, make_daily_df(spark, tue=21, thu=5))
    assert (
        ids(database, PARTITIONED_TABLE)
        == ids(reopen_database(database), PARTITIONED_TABLE)
        == [1, 5, 20, 21, 40]
    )
    matching_df = database.read_matching(
        PARTITIONED_TABLE, make_daily_df(spark, mon=0, unknown=0)
    )
    assert sorted(row.id for row in matching_df.collect()) == [1, 40]


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark):
    table = Table("pairs", {"id": "bigint", "other": "bigint"})
    database = Database.scratch(spark, {table: spark.sql("SELECT 1 AS id, 2 AS other")})
    files_before = set(database.read(table).inputFiles())
    database.append(table, spark.sql("SELECT 4 AS other, 3 AS id"))
    assert ids(database, table) == [1, 3]
    assert files_before < set(database.read(table).inputFiles())


def test_small_append_table_is_broadcastable(spark):
    assert is_broadcastable(
        Database.scratch(spark, {APPEND_TABLE: spark.range(3)}).read(APPEND_TABLE)
    )


def test_reset_deletes_all_data_from_current_run(spark):
    database = Database.scratch(
        spark, {PLAIN_TABLE: spark.range(2), APPEND_TABLE: spark.range(2)}
    )
    old_folder = database.location(PLAIN_TABLE)
    Database(spark, database.name).reset(PLAIN_TABLE)
    assert (database.table_names(), ids(database, PLAIN_TABLE)) == (["plain"], [])
    assert not storage.exists(spark, old_folder)
    assert not list_data_files(database)


def test_reset_drops_unowned_tables_and_views_but_keeps_their_files(spark):
    database = reopen_database(Database.scratch(spark, {PLAIN_TABLE: spark.range(2)}))
    spark.sql(f"CREATE TABLE {database.name}.managed USING parquet AS SELECT 1 AS id")
    spark.sql(
        f"CREATE TABLE {database.name}.split USING parquet PARTITIONED BY (day) AS SELECT 1 AS id, 2 AS day"
    )
    spark.sql(f"CREATE VIEW {database.name}.seen AS SELECT 1 AS id")
    files_before = list_data_files(database)
    database.reset(APPEND_TABLE)
    assert (database.table_names(), list_data_files(database)) == (
        ["growing"],
        files_before,
    )


def test_replaces_bucketed_table_and_preserves_bucketing(spark):
    table = PLAIN_TABLE.bucketed("id", 3)
    database = Database.scratch(spark, {table: spark.range(9)})
    database.replace(table, database.read(table).filter("id < 4"))
    assert (database.table_names(), ids(database, table)) == (["plain"], [0, 1, 2, 3])
    assert "Exchange" not in get_physical_plan(database.read(table).distinct())


def test_reset_retires_files_from_previous_runs_without_deleting_them(spark):
    database = reopen_database(
        Database.scratch(
            spark, {PLAIN_TABLE: spark.range(2), APPEND_TABLE: spark.range(2)}
        )
    )
    old_folder = database.location(PLAIN_TABLE)
    old_checkpoint = database.checkpoint_folder("job")
    database.reset(PLAIN_TABLE)
    database = reopen_database(database)
    assert (database.table_names(), ids(database, PLAIN_TABLE)) == (["plain"], [])
    assert not database.has_load(Database.INITIAL_LOAD)
    assert database.checkpoint_folder("job") != old_checkpoint
    assert storage.exists(spark, old_folder)
    assert old_folder in database.versions.retired_paths()


def test_retires_only_unreferenced_folders(spark):
    database = Database.scratch(
        spark,
        {
            PLAIN_TABLE: spark.range(1),
            PARTITIONED_TABLE: make_daily_df(spark, mon=1, tue=2),
        },
    )
    old_folder = database.location(PLAIN_TABLE)
    database.commit(
        {PLAIN_TABLE: spark.range(2), PARTITIONED_TABLE: make_daily_df(spark, mon=3)}
    )
    assert database.versions.retired_paths() == [old_folder]


def test_open_tables_rejects_schema_mismatches_and_unowned_tables(spark):
    database = Database.scratch(spark, {PLAIN_TABLE: spark.range(1)})
    with pytest.raises(ValueError, match="other columns"):
        database.open_tables(PLAIN_TABLE.with_columns(id="string"))
    with pytest.raises(ValueError, match="other partitions"):
        database.open_tables(PLAIN_TABLE.partitioned(id="bigint"))
    spark.sql(f"CREATE TABLE {database.name}.growing (id bigint) USING parquet")
    with pytest.raises(ValueError, match="did not create: growing"):
        database.open_tables(APPEND_TABLE)
    assert (database.table_names(), ids(database, PLAIN_TABLE)) == (
        ["growing", "plain"],
        [0],
    )


def test_rejects_invalid_or_unknown_database_names(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Database(spark, "../elsewhere", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Database.existing(spark, "never_loaded", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_scratch_uses_checkpoint_dir_and_cleans_up_transient_data(spark):
    def find_scratch_paths(label):
        return list(
            Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).glob(f"*/{label}-*")
        )

    scratch.materialize(spark.range(1), "lasting")
    with scratch.transient_scratch():
        run_concurrently(spark, lambda: scratch.materialize(spark.range(1), "passing"))
        assert find_scratch_paths("passing")
    assert find_scratch_paths("lasting")
    assert not find_scratch_paths("passing")


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
