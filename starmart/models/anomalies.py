"""Anomaly detection for account sharing, automation and play count inflation.

The baseline for each signal is its median and upper spread across all accounts, both of which are robust to
outliers. Scores are one-sided robust z-scores: the number of spreads by which an account exceeds the median.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from starmart.functions.numbers import total
from starmart.functions.times import hour_of_day
from starmart.sources.scratch import materialize

# The signals that indicate each type of abuse.
SIGNALS_BY_ANOMALY_TYPE = {
    "shared": ("locations", "devices", "peak_hour_load"),
    "automated": ("busiest_day_hours", "peak_hour_plays"),
    "inflating": ("top_song_plays", "plays_per_song"),
}

ANOMALY_THRESHOLD = 3.5

# Lower bound on the log-scale spread, for signals that are nearly constant across accounts.
MIN_SPREAD = 0.2

# The z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


def compute_account_signals(plays_df: DataFrame) -> DataFrame:
    """Compute the play count and anomaly signals for each account.

    `peak_hour_load` is the maximum total duration, in hours, of plays started within one clock hour.
    """
    hourly_stats = plays_df.groupBy("user_id", "play_date", hour_of_day(col("ts"))).agg(
        count("*").alias("plays"), total("length").alias("seconds")
    )
    daily_stats = hourly_stats.groupBy("user_id", "play_date").agg(
        count("*").alias("hours"),
        F.max("plays").alias("plays"),
        F.max("seconds").alias("seconds"),
    )
    peak_activity = daily_stats.groupBy("user_id").agg(
        F.max("hours").alias("busiest_day_hours"),
        F.max("plays").alias("peak_hour_plays"),
        greatest(F.max("seconds") / 3600, lit(0.0)).alias("peak_hour_load"),
    )
    repeat_stats = (
        plays_df.groupBy("user_id", "artist", "song")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            F.max("count").alias("top_song_plays"),
            avg("count").alias("plays_per_song"),
        )
    )
    access_stats = (
        plays_df.select("user_id", "location", "user_agent")
        .distinct()
        .groupBy("user_id")
        .agg(
            count_distinct("location").alias("locations"),
            count_distinct("user_agent").alias("devices"),
        )
    )
    return repeat_stats.join(peak_activity, "user_id").join(access_stats, "user_id")


def score_accounts(
    plays_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each account's highest anomaly `score`, its score per anomaly type, and its signals.

    `suspicion` is the highest-scoring anomaly type if `score` is at least `threshold`, and null otherwise.
    """
    signals = materialize(compute_account_signals(plays_df), "signals")
    signal_cols = [name for group in SIGNALS_BY_ANOMALY_TYPE.values() for name in group]
    baseline = signals.agg(
        *(
            percentile_approx(log1p(name), [0.5, 0.9]).alias(name)
            for name in signal_cols
        )
    ).first()

    def compute_z_score(name: str) -> Column:
        median, p90 = baseline[name] or (0.0, 0.0)
        return greatest(
            (log1p(name) - median) / max((p90 - median) / _P90_Z_SCORE, MIN_SPREAD),
            lit(0.0),
        )

    scores = {
        anomaly_type: sum(map(compute_z_score, group)) / len(group)
        for anomaly_type, group in SIGNALS_BY_ANOMALY_TYPE.items()
    }
    top_anomaly = greatest(
        *(
            struct(score.alias("score"), lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return signals.select(
        "user_id",
        top_anomaly["score"].alias("score"),
        when(top_anomaly["score"] >= threshold, top_anomaly["name"]).alias("suspicion"),
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        "plays",
        *signal_cols,
    )
