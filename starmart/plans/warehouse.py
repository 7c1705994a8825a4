"""Warehouse build: bulk-load both sources into staging tables and fully refresh the star schema on every run.

Plays are joined to songs on title only and numbered from 0. The fact and songs tables are bucketed and sorted by
`song_id`, so they join without a shuffle. Dimensions hold distinct rows; the time dimension covers fact start times.
"""

from pyspark.sql.functions import col

from starmart import schemas
from starmart.functions.times import WeekdayNumbering
from starmart.operators.dimensions import build_distinct_dimension, build_time_dimension
from starmart.operators.facts import build_facts_by_title
from starmart.operators.plays import is_play
from starmart.operators.serial import with_serial
from starmart.schemas import (
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
)
from starmart.session import run_concurrently, shuffle_partitions
from starmart.sources.database import Database
from starmart.sources.landing import tune_for_small_files
from starmart.sources.scratch import transient_scratch
from starmart.sources.staging import SourceConfig, stage_events, stage_songs


def reset_schema(database: Database) -> None:
    """Drop the database with all its tables and data, and create the seven empty staging and star schema tables."""
    database.reset(*STAGING_TABLES, *STAR_TABLES)


@transient_scratch()
def build_warehouse(
    database: Database, sources: SourceConfig, slices: int | None = None
) -> None:
    """Recreate the seven tables, stage both sources and load the star schema.

    `slices` is the number of buckets per bucketed table and defaults to the session's shuffle partition count.
    """
    slices = slices or shuffle_partitions(database.spark)
    songplays = schemas.SONGPLAYS.bucketed("song_id", slices)
    songs = schemas.SONGS.with_columns(duration="float").bucketed("song_id", slices)
    artists = schemas.ARTISTS.bucketed("artist_id", slices)
    database.recreate_tables(*STAGING_TABLES, songplays, USERS, songs, artists, TIME)
    with tune_for_small_files(database.spark):
        run_concurrently(
            database.spark,
            lambda: stage_events(database, sources.log_dir, sources.event_mapping),
            lambda: stage_songs(database, sources.song_dir),
        )
    song_records = database.read(STAGING_SONGS)
    play_events = (
        database.read(STAGING_EVENTS)
        .filter(is_play())
        .withColumn("start_time", col("ts"))
    )

    def load_fact_and_time() -> None:
        facts = with_serial(
            build_facts_by_title(play_events, song_records), "songplay_id", start=0
        )
        database.append_all(
            {
                songplays: facts,
                TIME: build_time_dimension(facts, WeekdayNumbering.SUNDAY_0),
            }
        )

    def load_dimensions() -> None:
        inputs = {USERS: play_events, songs: song_records, artists: song_records}
        database.append_all(
            {
                table: build_distinct_dimension(df, table, table.required)
                for table, df in inputs.items()
            }
        )

    run_concurrently(database.spark, load_fact_and_time, load_dimensions)
