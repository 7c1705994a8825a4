"""Single-table star schema loads: overwrite, append, insert-ignore, upsert, late-arriving merge and wide export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.functions.times import WeekdayNumbering, utc_date, year_and_month
from starmart.operators.dimensions import build_distinct_dimension, build_time_dimension
from starmart.operators.facts import (
    MATCH_KEY,
    PLAY_COLUMNS,
    assign_songplay_ids,
    with_best_match,
)
from starmart.operators.frames import all_not_null
from starmart.operators.joins import join_dimensions
from starmart.operators.merge import select_rows_to_insert, select_new_rows, upsert
from starmart.operators.plays import is_play, listener_plays, plays
from starmart.schemas import ARTISTS, EVENT_COLUMNS, SONGPLAYS, TIME, USERS, Table
from starmart.sources.database import Database
from starmart.sources.folders import write_folder
from starmart.sources.scratch import transient_scratch

PLAY_EVENTS = Table("play_events", EVENT_COLUMNS).partitioned(play_date="date")

WIDE_PLAYS = Table(
    "wide_plays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "location": "string",
        "gender": "string",
        "current_level": "string",
        "title": "string",
        "song_year": "int",
        "duration": "double",
        "artist_name": "string",
    },
).partitioned(year="int", month="int")


def replace_users(database: Database, events: DataFrame) -> None:
    """Overwrite the users table with every distinct version of each user in the play events."""
    database.replace(USERS, build_distinct_dimension(plays(events, "user_id"), USERS))


@transient_scratch()
def upsert_users(database: Database, events: DataFrame, order: Sequence[str]) -> None:
    """Upsert users from play events, keeping the first-seen names and taking the latest level by `order`."""
    database.replace(
        USERS,
        upsert(
            database.read(USERS), plays(events, "user_id"), "user_id", order, ["level"]
        ),
    )


def append_artists(database: Database, records: DataFrame) -> None:
    """Append the distinct artists in a batch without deduplicating against existing rows."""
    database.append(ARTISTS, build_distinct_dimension(records, ARTISTS, ["artist_id"]))


def insert_missing_keys(
    database: Database, table: Table, records: DataFrame, order: Sequence[str]
) -> None:
    """For each new dimension key, insert the first record by `order` whose required columns are non-null."""
    valid_records = records.filter(all_not_null(*table.required))
    database.append(
        table,
        select_rows_to_insert(database.read(table), valid_records, table.key, order),
    )


def rebuild_time(database: Database, songplays: DataFrame) -> None:
    """Create or overwrite the time dimension with one row per distinct start time in the fact table."""
    database.open_tables(TIME)
    database.replace(TIME, build_time_dimension(songplays, WeekdayNumbering.SUNDAY_0))


@transient_scratch()
def append_plays(
    database: Database,
    events: DataFrame,
    order: Sequence[str],
    songs: DataFrame,
    artists: DataFrame,
) -> None:
    """Append one fact row per play, matching at most one song each and continuing the existing ID sequence."""
    enriched_plays = with_best_match(
        listener_plays(events).select(*order, *PLAY_COLUMNS, *MATCH_KEY), songs, artists
    )
    database.append(
        SONGPLAYS, assign_songplay_ids(enriched_plays, database.read(SONGPLAYS), order)
    )


def select_dated_plays(events: DataFrame) -> DataFrame:
    """Return play events with a non-null timestamp, keeping the raw columns and adding `play_date`."""
    return events.filter(is_play() & all_not_null("ts")).withColumn(
        "play_date", utc_date(col("ts"))
    )


@transient_scratch()
def merge_plays(database: Database, arrivals: DataFrame) -> None:
    """Deduplicate play events and merge them into their `play_date` partitions, however late they arrive.

    Only the partitions present in `arrivals` are read, and only those with new events get a new file.
    """
    database.open_tables(PLAY_EVENTS)
    arrivals = arrivals.select(*PLAY_EVENTS.columns)
    existing = database.read_matching(PLAY_EVENTS, arrivals)
    database.append(PLAY_EVENTS, select_new_rows(arrivals, existing))


def export_wide_plays(
    songplays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    output_dir: str,
) -> None:
    """Write one denormalized row per play for reporting tools, using the minimum name if an artist has several."""
    dimensions = {
        "user_id": users.select(
            "user_id", "gender", col("level").alias("current_level")
        ),
        "song_id": songs.select(
            "song_id", "title", col("year").alias("song_year"), "duration"
        ),
        "artist_id": artists.groupBy("artist_id").agg(
            F.min("artist_name").alias("artist_name")
        ),
    }
    wide_plays = join_dimensions(songplays.drop("session_id", "user_agent"), dimensions)
    write_folder(
        wide_plays.withColumns(year_and_month(col("start_time"))),
        output_dir,
        WIDE_PLAYS,
    )
