"""Session reports: summaries, skip rates and peak concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
)

from starmart.functions.numbers import total
from starmart.functions.times import (
    HOUR_MS,
    MAX_EPOCH_MS,
    SECOND_MS,
    instant,
    periods_since_epoch,
)
from starmart.operators.frames import all_not_null
from starmart.operators.plays import is_play, plays, with_star_columns
from starmart.operators.sequences import next_larger, with_window_measures

# A song counts as skipped if the next one starts before this fraction of its length has elapsed.
SKIP_THRESHOLD = 0.5


def summarise_sessions(events: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Summarise time range, activity, listeners and entry/exit pages per session id; `arrival_order` breaks ties."""
    item = col("item_in_session")
    sort_key = struct(
        "ts", item.isNull().alias("unplaced"), item, *arrival_order, "page"
    )
    return (
        with_star_columns(events)
        .filter(all_not_null("session_id", "ts"))
        .groupBy("session_id")
        .agg(
            instant(F.min("ts")).alias("started_at"),
            instant(F.max("ts")).alias("ended_at"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            total(when(is_play(), col("length"))).alias("seconds"),
            count_distinct("user_id").alias("listeners"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def compute_skip_rates(events: DataFrame) -> DataFrame:
    """Compute how often the session's next play starts before each song is halfway through.

    Plays are deduplicated. The denominator (`judged`) counts plays with a length and a strictly later play in the
    same session.
    """
    session_plays = plays(events, "session_id", "ts").select(
        "session_id", "ts", "artist", "song", "length"
    )
    is_skipped = try_subtract("next_ts", "ts") < col("length") * (
        SKIP_THRESHOLD * SECOND_MS
    )
    return (
        with_window_measures(
            session_plays.distinct(),
            ["session_id"],
            ["ts"],
            profile=session_plays,
            next_ts=next_larger("ts"),
        )
        .filter(all_not_null("artist", "song"))
        .groupBy("artist", "song")
        .agg(
            count("*").alias("plays"),
            count(is_skipped).alias("judged"),
            count_if(is_skipped).alias("skipped"),
        )
        .withColumn("skip_rate", try_divide("skipped", "judged"))
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """For each hour in which a play starts, return the peak concurrency at any play start and when it first occurs.

    A sweep line sums start (+1) and end (-1) deltas per millisecond, then accumulates them within each hour. The
    carryover between hours is a running sum over one row per hour, so it scales with the time range, not the plays.
    """
    valid_plays = plays(events).filter(
        col("ts").between(-MAX_EPOCH_MS, MAX_EPOCH_MS) & (col("length") >= 1)
    )
    distinct_plays = valid_plays.select(
        "userid", "session_id", "ts", "length"
    ).distinct()
    seconds = floor(least("length", lit(2 * MAX_EPOCH_MS / SECOND_MS)))
    endpoints = array(
        struct(col("ts").alias("at"), lit(1).alias("change")),
        struct((col("ts") + seconds * SECOND_MS).alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        distinct_plays.select(inline(endpoints))
        .filter(col("at") <= MAX_EPOCH_MS)
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
        .withColumn("hour", periods_since_epoch(col("at"), HOUR_MS))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
        )
    )
    relative_peak = F.max(
        when(col("started") > 0, struct("rise", (-col("at")).alias("earliness")))
    )
    hourly_stats = deltas.groupBy("hour").agg(
        F.sum("change").alias("change"),
        F.sum("started").alias("started"),
        relative_peak.alias("highest"),
    )
    carryover = F.sum("change").over(Window.orderBy("hour")) - col("change")
    return hourly_stats.select(
        instant(col("hour") * HOUR_MS).alias("hour_start"),
        "started",
        (carryover + col("highest.rise")).alias("peak"),
        instant(-col("highest.earliness")).alias("peak_at"),
    ).filter(col("started") > 0)
