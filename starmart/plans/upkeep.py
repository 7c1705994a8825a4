"""Star schema maintenance: erase listener data and repair constraint violations left by unvalidated loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from starmart.operators.frames import all_not_null, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_per_group
from starmart.quality.constraints import build_constraint_report, enforce
from starmart.schemas import ARTISTS, SONGPLAYS, SONGS, USERS, Table
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.scratch import materialize, transient_scratch

DIMENSIONS = (USERS, SONGS, ARTISTS)


@transient_scratch()
def erase_listeners(database: Database, listeners: DataFrame) -> list[str]:
    """Delete the given listeners' rows from every table with a `user_id` column, in a single operation.

    The operation is idempotent and keeps rows with a null `user_id`. Older table versions written by this run are
    deleted too. Paths written by earlier runs are returned instead, since the library never deletes those: the
    erasure is complete only once the caller has removed them.
    """
    tables = [table for table in database.stored_tables() if "user_id" in table.columns]
    database.open_tables(*tables)
    user_ids = materialize(listeners.select("user_id").distinct(), "erased")
    retained = {
        table: lookup_join(
            database.read_stored(table), user_ids, ["user_id"], "left_anti"
        )
        for table in tables
    }
    database.replace_all(retained)
    return database.versions.free_retired([table.name for table in tables])


def count_rows_per_listener(**tables: DataFrame) -> DataFrame:
    """Count rows per `user_id`, including null, with one count column named after each table."""
    tagged = union_by_name(
        df.select("user_id", lit(True).alias(name)) for name, df in tables.items()
    )
    return tagged.groupBy("user_id").agg(*(count(name).alias(name) for name in tables))


def _deduplicate_plays(songplays: DataFrame) -> DataFrame:
    non_key_columns = [
        column for column in songplays.columns if column != SONGPLAYS.key
    ]
    return songplays.groupBy(*non_key_columns).agg(
        F.min(SONGPLAYS.key).alias(SONGPLAYS.key)
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    order = [asc_nulls_last(column) for column in df.columns if column != key]
    return top_per_group(df, [key], order, 1).drop("position")


def _find_missing_keys(database: Database, dimension: Table) -> DataFrame:
    children = (
        table
        for table in (SONGPLAYS, *DIMENSIONS)
        if table.parents.get(dimension.key) == dimension.name
    )
    foreign_keys = union_by_name(
        database.read(table).select(dimension.key) for table in children
    ).filter(all_not_null(dimension.key))
    return materialize(
        foreign_keys.distinct().join(
            database.read(dimension), dimension.key, "left_anti"
        ),
        "missing-keys",
    )


def repair_star(database: Database) -> dict[str, DataFrame]:
    """Deduplicate plays and dimensions and restore referential integrity in one operation, then validate the result.

    Duplicate plays keep the smallest ID. Dimensions keep the first row per key, sorted by the remaining columns with
    nulls last. Each referenced but missing key gets a placeholder row whose other columns are null. Return those
    keys by column name. The repair is idempotent.
    """
    stored_tables = {table.name: table for table in database.stored_tables()}
    tables = [
        stored_tables.get(table.name, table) for table in (SONGPLAYS, *DIMENSIONS)
    ]
    database.open_tables(*tables)
    missing_keys = run_concurrently(
        database.spark,
        *(partial(_find_missing_keys, database, table) for table in DIMENSIONS)
    )
    repaired = {tables[0]: _deduplicate_plays(database.read(SONGPLAYS))}
    for table, placeholders in zip(tables[1:], missing_keys, strict=True):
        repaired[table] = union_by_name(
            [_deduplicate_by_key(database.read(table), table.key), placeholders]
        )
    database.replace_all(repaired)
    report = build_constraint_report({table: database.read(table) for table in tables})
    enforce(report.filter(col("check").isin("unique", "has_parent")))
    return {
        table.key: keys for table, keys in zip(DIMENSIONS, missing_keys, strict=True)
    }
