"""Layout jobs and reports over a data directory. All writes go to the run's scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starmart.layout.colocation import compute_song_totals, write_colocated
from starmart.layout.partitions import (
    MONTHLY_PLAYS,
    read_latest_month,
    with_year_and_month,
)
from starmart.layout.slices import (
    DEFAULT_SLICES,
    compare_distribution_keys,
    compute_disk_usage,
    compute_slice_skew,
)
from starmart.operators.frames import labelled, union_by_name
from starmart.schemas import SONGPLAYS, SONGS
from starmart.session import shuffle_partitions
from starmart.sources.database import Database
from starmart.sources.datasets import read_dataset, read_datasets, read_stored_star
from starmart.sources.folders import read_folder, write_folder
from starmart.sources.scratch import scratch_path

DISTRIBUTION_KEYS = {
    "stored_plays": "song_id",
    "stored_songs": "song_id",
    "stored_artists": "artist_id",
    "stored_users": "user_id",
}


def lake_month_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by month and compute monthly totals from root, glob and latest-partition reads."""
    root = scratch_path(spark, "lake")
    write_folder(
        with_year_and_month(read_dataset(spark, data_dir, "stored_plays")),
        root,
        MONTHLY_PLAYS,
    )
    dfs_by_read_method = {
        "root": read_folder(spark, root, MONTHLY_PLAYS),
        "glob": read_folder(spark, root, MONTHLY_PLAYS, "year=*/month=*/*.parquet"),
        "latest": read_latest_month(spark, root, MONTHLY_PLAYS),
    }
    combined_df = union_by_name(
        labelled(df, route=read_method)
        for read_method, df in dfs_by_read_method.items()
    )
    return combined_df.groupBy("route", "year", "month").agg(
        count("*").alias("plays"),
        count_distinct("user_id").alias("users"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def colocated_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and sort the fact and songs tables by song ID, then aggregate plays per song."""
    database = Database.scratch(spark)
    num_slices = shuffle_partitions(spark)
    write_colocated(
        database,
        *read_datasets(spark, data_dir, "stored_plays", "stored_songs"),
        num_slices
    )
    return compute_song_totals(database, num_slices)


def slice_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the fact and songs tables by song ID, then report file, byte and row counts per slice."""
    database = Database.scratch(spark)
    write_colocated(
        database,
        *read_datasets(spark, data_dir, "stored_plays", "stored_songs"),
        DEFAULT_SLICES
    )
    return compute_disk_usage(database, [SONGPLAYS, SONGS])


def slice_skew_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored star schema's row distribution across eight slices, per table and in total."""
    return compute_slice_skew(read_stored_star(spark, data_dir), DISTRIBUTION_KEYS)


def distribution_key_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skew of song, artist, user and session IDs as distribution keys for the fact table."""
    songplays_df = read_dataset(spark, data_dir, "stored_plays")
    return compare_distribution_keys(
        songplays_df, ["song_id", "artist_id", "user_id", "session_id"]
    )
