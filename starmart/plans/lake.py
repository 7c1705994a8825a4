"""Data lake load: read song and log files and write five Parquet tables whose files are immutable.

Dimensions are deduplicated on all columns, plays are joined to songs on title only, and unmatched plays are dropped.
`user_id` is kept as the raw string from the logs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starmart import schemas
from starmart.functions.times import WeekdayNumbering, year_and_month
from starmart.operators.dimensions import build_distinct_dimension, with_calendar
from starmart.operators.facts import build_facts_by_title
from starmart.operators.frames import labelled, union_by_name
from starmart.operators.merge import select_new_rows
from starmart.operators.plays import is_play, plays
from starmart.schemas import LOG_FIELDS, SONG_FIELDS, Table
from starmart.session import run_concurrently
from starmart.sources.folders import (
    append_to_folder,
    in_partitions,
    collect_partitions,
    read_folder,
    require_folders_absent,
    require_folder_exists,
    write_folder,
)
from starmart.sources.landing import (
    LOG_FOLDER,
    SONG_FOLDER,
    Delivery,
    tune_for_small_files,
    materialize_scan,
    read_records,
)
from starmart.sources.scratch import materialize, transient_scratch

SONGS = schemas.SONGS.partitioned(year="int")
ARTISTS = schemas.ARTISTS
USERS = schemas.USERS.with_columns(user_id="string")
TIME = schemas.TIME.partitioned(year="int", month="int")
SONGPLAYS = (
    schemas.SONGPLAYS.without_key()
    .with_columns(user_id="string")
    .partitioned(year="int", month="int")
)

SONG_ORDER = ("artist_id", "song_id")
SONG_TABLES = (SONGS, ARTISTS)
LOG_TABLES = (USERS, TIME, SONGPLAYS)


def _write_catalog(
    records: DataFrame, output_dir: str, folder_per_artist: bool = False
) -> None:
    records = materialize_scan(records.drop("path"))
    songs_table = SONGS.partitioned(artist_id="string") if folder_per_artist else SONGS
    run_concurrently(
        records.sparkSession,
        lambda: write_folder(
            build_distinct_dimension(records, songs_table),
            output_dir,
            songs_table,
            SONG_ORDER,
        ),
        lambda: write_folder(
            build_distinct_dimension(records, ARTISTS), output_dir, ARTISTS
        ),
    )


@transient_scratch()
def load_song_folder(
    spark: SparkSession, song_dir: str, output_dir: str, folder_per_artist: bool = False
) -> None:
    """Write the songs and artists tables from song files.

    Songs are partitioned by year and sorted by artist within each partition, which enables data skipping on artist.
    With `folder_per_artist`, `artist_id` becomes a second partition column instead. This creates a small file for
    nearly every song, and an empty artist ID is then read back as null.
    """
    require_folders_absent(spark, output_dir, SONG_TABLES)
    _write_catalog(
        read_records(spark, song_dir, SONG_FIELDS), output_dir, folder_per_artist
    )


def _build_log_tables(events: DataFrame, output_dir: str) -> dict[Table, DataFrame]:
    """Build the songplays, time and users DataFrames from log events and the existing songs table."""
    songs = read_folder(events.sparkSession, output_dir, SONGS)
    play_events = plays(events).withColumn("user_id", col("userid"))
    return {
        SONGPLAYS: build_facts_by_title(play_events, songs).withColumns(
            year_and_month(col("start_time"))
        ),
        TIME: with_calendar(
            play_events.select("start_time").distinct(), WeekdayNumbering.SUNDAY_1
        ),
        USERS: build_distinct_dimension(play_events, USERS),
    }


def load_log(events: DataFrame, output_dir: str) -> None:
    """Write the users, time and songplays tables from log events. The songs table must already exist."""
    spark = events.sparkSession
    require_folder_exists(spark, output_dir, SONGS)
    require_folders_absent(spark, output_dir, LOG_TABLES)
    write_tasks = (
        partial(write_folder, df, output_dir, table)
        for table, df in _build_log_tables(events, output_dir).items()
    )
    run_concurrently(spark, *write_tasks)


def _read_log_plays(
    spark: SparkSession, location: str, by_pattern: bool = False
) -> DataFrame:
    return (
        Delivery(spark, location, by_pattern=by_pattern)
        .records(LOG_FIELDS)
        .filter(is_play())
        .drop("path")
    )


@transient_scratch()
def load_log_folder(spark: SparkSession, log_dir: str, output_dir: str) -> None:
    """Load log files into users, time and songplays, validating the output directories before parsing."""
    require_folder_exists(spark, output_dir, SONGS)
    require_folders_absent(spark, output_dir, LOG_TABLES)
    load_log(materialize_scan(_read_log_plays(spark, log_dir)), output_dir)


@transient_scratch()
def build_lake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    folder_per_artist: bool = False,
) -> None:
    """Build all lake tables from a landing directory. Fail before writing if any table directory already exists."""
    require_folders_absent(spark, output_dir, SONG_TABLES + LOG_TABLES)
    with tune_for_small_files(spark):
        events, _ = run_concurrently(
            spark,
            lambda: materialize_scan(
                _read_log_plays(spark, f"{input_dir}/{LOG_FOLDER}")
            ),
            lambda: load_song_folder(
                spark, f"{input_dir}/{SONG_FOLDER}", output_dir, folder_per_artist
            ),
        )
    load_log(events, output_dir)


@transient_scratch()
def build_lake_from(
    spark: SparkSession, song_pattern: str, log_pattern: str, output_dir: str
) -> None:
    """Build all lake tables from only the files whose full paths match the song and log glob patterns."""
    require_folders_absent(spark, output_dir, SONG_TABLES + LOG_TABLES)
    _write_catalog(
        Delivery(spark, song_pattern, by_pattern=True).records(SONG_FIELDS), output_dir
    )
    load_log(
        materialize_scan(_read_log_plays(spark, log_pattern, by_pattern=True)),
        output_dir,
    )


@transient_scratch()
def extend_lake(spark: SparkSession, log_pattern: str, lake_dir: str) -> None:
    """Incrementally append new rows to users, time and songplays from the log files that match a glob pattern.

    Partitioned tables are pruned to the months of the incoming plays, and only partitions with new rows get a new
    file. The load is idempotent: previously loaded files add no rows, so an interrupted run can be retried.
    """

    def append_new_rows(table: Table, df: DataFrame) -> None:
        incoming = materialize(df, "offered")
        existing = read_folder(spark, lake_dir, table)
        if table.partition_by:
            existing = existing.filter(
                in_partitions(collect_partitions(incoming, *table.partition_by))
            )
        new_rows = materialize(select_new_rows(incoming, existing), "missing")
        if not new_rows.isEmpty():
            append_to_folder(new_rows, lake_dir, table)

    events = materialize_scan(_read_log_plays(spark, log_pattern, by_pattern=True))
    run_concurrently(
        spark,
        *(
            partial(append_new_rows, table, df)
            for table, df in _build_log_tables(events, lake_dir).items()
        ),
    )


def monthly_rows(spark: SparkSession, lake_dir: str, count_column: str) -> DataFrame:
    """Snapshot the row counts of users, time and songplays as `count_column`, by `table_name`, `year` and `month`."""
    combined = union_by_name(
        labelled(read_folder(spark, lake_dir, table), table_name=table.name)
        for table in LOG_TABLES
    )
    return materialize(
        combined.groupBy("table_name", "year", "month").agg(
            count("*").alias(count_column)
        ),
        "monthly-rows",
    )


def read_lake(spark: SparkSession, lake_dir: str) -> dict[Table, DataFrame]:
    """Read all five lake tables."""
    return {
        table: read_folder(spark, lake_dir, table) for table in SONG_TABLES + LOG_TABLES
    }
