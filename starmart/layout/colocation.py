"""Co-locate the fact table and songs dimension on their join key to enable bucketed joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from starmart.operators.frames import all_not_null
from starmart.operators.skew import find_hot_values
from starmart.schemas import SONGPLAYS, SONGS, to_ddl
from starmart.sources.database import Database


def write_colocated(
    database: Database, songplays_df: DataFrame, songs_df: DataFrame, slices: int
) -> None:
    """Write both tables bucketed and sorted by `song_id`. Large buckets are written by multiple tasks."""
    dfs_by_table = {
        SONGPLAYS.bucketed("song_id", slices): songplays_df,
        SONGS.bucketed("song_id", slices): songs_df,
    }
    database.recreate_tables(*dfs_by_table)
    database.append_all(dfs_by_table)


def _aggregate_song_plays(songplays_df: DataFrame, songs_df: DataFrame) -> DataFrame:
    counts_df = songplays_df.groupBy("song_id").agg(
        count("*").alias("plays"), count_distinct("user_id").alias("listeners")
    )
    seconds = (col("plays") * col("duration")).alias("seconds")
    return counts_df.join(songs_df, "song_id").select(
        "song_id", "title", "plays", "listeners", seconds
    )


def compute_song_totals(database: Database, slices: int) -> DataFrame:
    """Compute plays, distinct listeners and seconds played per song from the co-located tables.

    Each bucket is aggregated and joined in one task without a shuffle. A hot key (a song with more plays than an
    average bucket) would make that task a straggler, so hot keys are read as plain splittable Parquet and aggregated
    across tasks. The files are sorted by `song_id`, which lets that scan skip the rows of other songs.
    """
    songplays_df = database.read(SONGPLAYS).filter(all_not_null("song_id"))
    songs_df = database.read(SONGS)
    hot_keys = find_hot_values(songplays_df, col("song_id"), slices)
    if not hot_keys:
        return _aggregate_song_plays(songplays_df, songs_df)
    is_hot_key = col("song_id").isin(list(hot_keys))
    unbucketed_df = database.spark.read.schema(to_ddl(SONGPLAYS.columns)).parquet(
        database.location(SONGPLAYS)
    )
    return _aggregate_song_plays(
        songplays_df.filter(~is_hot_key), songs_df
    ).unionByName(_aggregate_song_plays(unbucketed_df.filter(is_hot_key), songs_df))
