"""Streaming upserts into the current users table, ordered by event time."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starmart.functions.times import instant
from starmart.operators.frames import union_by_name
from starmart.operators.merge import merge_changes
from starmart.operators.plays import listener_plays
from starmart.schemas import USERS
from starmart.sources.database import Database
from starmart.streaming.runner import run_available_now

_NAME_COLUMNS = ("first_name", "last_name", "gender")
_POSITION_TYPE = "struct<ts: bigint, file_date: date, line_no: bigint>"

# `names_from` and `level_from` identify the source plays of a row's values. They are null for values stored before
# the stream started, and null sorts before every play.
_TRACKING_COLUMNS = {
    "level_time": "timestamp_ntz",
    "names_from": _POSITION_TYPE,
    "level_from": _POSITION_TYPE,
}
CURRENT_USERS = replace(USERS, name="current_users").with_columns(**_TRACKING_COLUMNS)


def as_current_users(users: DataFrame) -> DataFrame:
    """Add null tracking columns to existing users so they can seed the current users table."""
    return users.withColumns(
        {name: lit(None).cast(sql_type) for name, sql_type in _TRACKING_COLUMNS.items()}
    )


def _deduplicate_users(*rivals: DataFrame) -> DataFrame:
    earliest_names = F.min(struct("names_from", *_NAME_COLUMNS))
    latest_level = F.max(struct("level_from", "level"))
    deduplicated = (
        union_by_name(rivals)
        .groupBy("user_id")
        .agg(earliest_names.alias("first"), latest_level.alias("last"))
    )
    return deduplicated.select(
        "user_id",
        "first.*",
        "last.*",
        instant(col("last.level_from.ts")).alias("level_time"),
    )


def track_users(database: Database, events: DataFrame) -> None:
    """Upsert each user with the names from their earliest play, unless seeded, and the level from their latest play.

    Conflicts are resolved by event time, so a late-arriving event never overwrites a newer level.
    """

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        users = merge_changes(
            database.read(CURRENT_USERS),
            _deduplicate_users(batch_df),
            "user_id",
            _deduplicate_users,
        )
        database.commit({CURRENT_USERS: users}, load_id)

    position = struct("ts", "file_date", "line_no")
    stream = listener_plays(events).select(
        *USERS.columns, position.alias("names_from"), position.alias("level_from")
    )
    run_available_now(stream, database, "track_users", [CURRENT_USERS], load_batch)
