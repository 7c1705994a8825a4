"""Snapshot a landing directory and a built star schema into the data directory that the predefined queries read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    regexp_extract,
)

from starmart.functions.identifiers import digits_as_id
from starmart.operators.frames import all_not_null
from starmart.operators.merge import first_per_key
from starmart.operators.serial import with_serial
from starmart.schemas import ARTISTS, LOG_FIELDS, SONG_FIELDS, SONGPLAYS, Table
from starmart.sources.datasets import STORED_STAR, read_datasets, write_dataset
from starmart.sources.json_lines import accepted, parse_lines
from starmart.sources.landing import read_numbered_lines
from starmart.sources.scratch import transient_scratch
from starmart.sources.staging import SourceConfig


def _build_log_events(lines: DataFrame) -> DataFrame:
    """Parse log events, dated by file name. Lines are numbered across files, since a day may have several files."""
    file_date = regexp_extract("path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date")
    date_error = raise_error(
        concat(lit("no date in the name of the log file "), "path")
    )
    numbered = with_serial(lines, "number", order=["path", "line_no"])
    dated = numbered.select(
        coalesce(file_date, date_error).alias("file_date"),
        col("number").alias("line_no"),
        "line",
    )
    return accepted(parse_lines(dated, LOG_FIELDS))


def _build_song_records(lines: DataFrame) -> DataFrame:
    """Parse song records, deriving `track_id` from the file path and line number."""
    tracks = lines.select(
        format_string("%s#%012d", "path", "line_no").alias("track_id"), "line"
    )
    return accepted(parse_lines(tracks, SONG_FIELDS))


def _normalize_keys(df: DataFrame, table: Table) -> DataFrame:
    """Normalize a table from any build to numeric user and play IDs, deduplicating users and songs by key."""
    dtypes = dict(df.dtypes)
    if dtypes.get("user_id") == "string":
        df = df.withColumn("user_id", digits_as_id(col("user_id")))
    if table is SONGPLAYS:
        return (
            df
            if dtypes.get(table.key) == "bigint"
            else with_serial(df.drop(table.key), table.key)
        )
    df = df.select(*table.columns).filter(all_not_null(table.key))
    return df if table is ARTISTS else first_per_key(df, [table.key], [])


@transient_scratch()
def snapshot_sources(spark: SparkSession, sources: SourceConfig, data_dir: str) -> None:
    """Write the raw lines of both sources, along with the parsed log events and song records."""
    write_dataset(read_numbered_lines(spark, sources.log_dir), data_dir, "log_lines")
    write_dataset(read_numbered_lines(spark, sources.song_dir), data_dir, "song_lines")
    log_lines, song_lines = read_datasets(spark, data_dir, "log_lines", "song_lines")
    write_dataset(_build_log_events(log_lines), data_dir, "log_events")
    write_dataset(_build_song_records(song_lines), data_dir, "song_records")


@transient_scratch()
def snapshot_star(star: Mapping[str, DataFrame], data_dir: str) -> None:
    """Write the fact, users, songs and artists tables, keyed by name. Keep the smallest row per user and per song."""
    for name, table in STORED_STAR.items():
        write_dataset(_normalize_keys(star[table.name], table), data_dir, name)
