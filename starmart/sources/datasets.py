"""Schemas and I/O for the Parquet datasets that the built-in queries read from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import (
    ARTISTS,
    EVENT_COLUMNS,
    SONG_FIELDS,
    SONGPLAYS,
    SONGS,
    USERS,
    cast_expressions,
    to_ddl,
)

LINE_COLUMNS = {"path": "string", "line_no": "bigint", "line": "string"}

DATASETS = {
    "log_events": {"file_date": "date", "line_no": "bigint", **EVENT_COLUMNS},
    "song_records": {"track_id": "string", **SONG_FIELDS},
    "log_lines": LINE_COLUMNS,
    "song_lines": LINE_COLUMNS,
    "stored_plays": SONGPLAYS.columns,
    "stored_users": USERS.columns,
    "stored_songs": SONGS.columns,
    "stored_artists": ARTISTS.columns,
}

# Maps each stored dataset to its star schema table.
STORED_STAR = {
    "stored_plays": SONGPLAYS,
    "stored_users": USERS,
    "stored_songs": SONGS,
    "stored_artists": ARTISTS,
}

# Sort keys that give the arrival order of `log_events` and `song_records`.
LOG_ORDER = ("file_date", "line_no")
TRACK_ORDER = ("track_id",)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def write_dataset(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a dataset, cast to its declared schema; raise if it already exists."""
    df.selectExpr(*cast_expressions(DATASETS[name])).write.parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several datasets, in the order given."""
    return [read_dataset(spark, data_dir, name) for name in names]


def read_stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored star schema tables, keyed by dataset name."""
    return {name: read_dataset(spark, data_dir, name) for name in STORED_STAR}
