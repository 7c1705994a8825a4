"""Subscription level history (SCD Type 2). The users dimension keeps only the latest level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from starmart.functions.times import instant
from starmart.operators.plays import listener_plays
from starmart.operators.sequences import (
    lead_measure,
    grand_total,
    with_window_measures,
    lag_measure,
    running_total,
)
from starmart.sources.scratch import materialize


def build_level_history(events: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Return one row per run of a listener's consecutive plays at one level, by event time then `arrival_order`.

    The first pass finds the play that starts each run and counts the plays remaining from there. The second derives
    each run's end time and play count from the next run. A shared account can have as many runs as plays, so both
    passes use skew-aware windows.
    """
    order_by = ["ts", *arrival_order]
    plays = listener_plays(events, "level").select("user_id", *order_by, "level")
    # Break ties between duplicate log lines by input partition id, so many duplicates can span several blocks.
    windowed = with_window_measures(
        plays.withColumn("origin", spark_partition_id()),
        ["user_id"],
        [*order_by, "origin"],
        profile=plays,
        level_before=lag_measure("level"),
        plays_so_far=running_total(lit(1)),
        all_plays=grand_total(lit(1)),
    )
    run_starts = windowed.filter(~col("level").eqNullSafe(col("level_before"))).select(
        *plays.columns,
        (col("all_plays") - col("plays_so_far") + 1).alias("plays_ahead")
    )
    runs = with_window_measures(
        materialize(run_starts, "level-changes"),
        ["user_id"],
        order_by,
        version=running_total(lit(1)),
        next_ts=lead_measure("ts"),
        plays_after=lead_measure("plays_ahead"),
    )
    return runs.select(
        "user_id",
        col("version").cast("int"),
        "level",
        instant(col("ts")).alias("valid_from"),
        instant(col("next_ts")).alias("valid_to"),
        (col("plays_ahead") - coalesce("plays_after", lit(0))).alias("plays"),
    )
