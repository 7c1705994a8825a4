"""Approximate distinct counts, quantiles and heavy hitters from mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from starmart.functions.times import month_start, week_start
from starmart.operators.plays import listener_plays, plays
from starmart.schemas import Table

# Base-2 logarithms of sketch sizes; the standard errors are about 1.1% per artist and 0.8% per period.
ARTIST_SKETCH_BITS = 13
DAY_SKETCH_BITS = 14

# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DAILY_AUDIENCE = Table(
    "daily_audience", {"play_date": "date", "plays": "bigint", "listeners": "binary"}
)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Return each artist's play count and a Theta sketch estimate of distinct listeners, independent of row order."""
    listener_estimate = theta_sketch_estimate(
        theta_sketch_agg("user_id", ARTIST_SKETCH_BITS)
    )
    artist_plays = plays(events, "artist", "user_id")
    return artist_plays.groupBy("artist").agg(
        count("*").alias("plays"), listener_estimate.alias("listeners")
    )


def build_daily_summaries(events: DataFrame) -> DataFrame:
    """Build one row per day, at most a few kilobytes, with the play count and a HyperLogLog sketch of listeners."""
    sketch = hll_sketch_agg("user_id", DAY_SKETCH_BITS)
    return (
        listener_plays(events)
        .groupBy("play_date")
        .agg(count("*").alias("plays"), sketch.alias("listeners"))
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into play counts and listener estimates per day, week, month and overall.

    A day may have several summaries, so late-arriving plays can be appended as a separate summary.
    """
    day = col("play_date")
    starts = {
        "day": day,
        "week": week_start(day),
        "month": month_start(day),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        summaries.select("plays", "listeners", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners"),
        )
    )


def estimate_length_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of played song length per month and level; each is a value observed in its group."""
    quantiles = percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        plays(events, "ts", "length")
        .groupBy(month_start(col("play_date")).alias("month_start"), "level")
        .agg(
            count("*").alias("plays"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's non-null values that occur in at least a `min_support` fraction of rows, with row counts.

    A frequent-items sketch yields at most 2 / `min_support` candidates per column, with no false negatives. A second
    pass counts only those candidates, so the long tail of rare values is never shuffled.
    """
    candidates = df.stat.freqItems(list(columns), min_support / 2).first()
    candidate_values = df.select(
        *(
            when(col(column).isin(values), col(column).cast("string")).alias(column)
            for column, values in zip(columns, candidates, strict=True)
        )
    )
    return (
        candidate_values.unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") / max(df.count(), 1) >= min_support)
    )
