"""Song-to-song transitions within sessions, and PageRank over the transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starmart.operators.frames import all_not_null
from starmart.operators.graphs import page_rank
from starmart.operators.sequences import (
    WindowMeasure,
    lead_measure,
    with_window_measures,
)
from starmart.sources.scratch import materialize


def _select_session_plays(songplays: DataFrame) -> DataFrame:
    columns = ["user_id", "session_id", "start_time", "song_id"]
    return songplays.filter(all_not_null(*columns)).select("songplay_id", *columns)


def with_session_measures(songplays: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Add time-ordered window measures per user session, dropping plays with a null song, user, session or time."""
    return with_window_measures(
        _select_session_plays(songplays),
        ["user_id", "session_id"],
        ["start_time", "songplay_id"],
        **measures
    )


def transitions(songplays: DataFrame) -> DataFrame:
    """Return edges whose `weight` counts how often `target` directly follows a different song `source` in a session."""
    return (
        with_session_measures(songplays, target=lead_measure("song_id"))
        .filter(col("song_id") != col("target"))
        .groupBy(col("song_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )


def compute_song_page_rank(songplays: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank over the transition graph for each song played in a session."""
    nodes = materialize(
        _select_session_plays(songplays)
        .select(col("song_id").alias("node"))
        .distinct(),
        "songs",
    )
    edges = materialize(transitions(songplays), "transitions")
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "song_id")
