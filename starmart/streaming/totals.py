"""Streaming aggregations over events: hourly activity and daily charts.

Spark keeps the running totals in its state store and emits only those updated by a batch. There is no watermark because
late events must count toward their own hour and day. State grows with hours and distinct songs per day, not with events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct, when

from starmart.functions.numbers import total
from starmart.functions.times import hour_start
from starmart.operators.frames import all_not_null
from starmart.operators.plays import is_play, plays
from starmart.operators.ranking import top_per_group
from starmart.schemas import Table
from starmart.sources.database import Database
from starmart.streaming.runner import run_available_now

MIN_ERROR_STATUS = 400

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "events": "bigint",
        "plays": "bigint",
        "errors": "bigint",
        "seconds": "double",
    },
)

DAILY_CHART = Table(
    "daily_chart",
    {
        "play_date": "date",
        "position": "int",
        "artist": "string",
        "song": "string",
        "plays": "bigint",
    },
)


def track_hourly_activity(database: Database, events: DataFrame) -> None:
    """Maintain event, play and error counts and total seconds played per hour and level."""
    totals = (
        events.filter(all_not_null("ts"))
        .groupBy(hour_start(col("ts")).alias("hour_start"), "level")
        .agg(
            F.count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(col("status") >= MIN_ERROR_STATUS).alias("errors"),
            total(when(is_play(), col("length"))).alias("seconds"),
        )
    )

    def load_batch(updates_df: DataFrame, load_id: str) -> None:
        # The row with the highest event count holds the latest totals.
        latest_totals = F.max(struct("events", "plays", "errors", "seconds")).alias(
            "newest"
        )
        merged = (
            database.read(HOURLY_ACTIVITY)
            .unionByName(updates_df)
            .groupBy("hour_start", "level")
            .agg(latest_totals)
        )
        database.commit(
            {HOURLY_ACTIVITY: merged.select("hour_start", "level", "newest.*")}, load_id
        )

    run_available_now(
        totals, database, "track_hourly_activity", [HOURLY_ACTIVITY], load_batch
    )


def track_daily_chart(database: Database, events: DataFrame, count: int = 10) -> None:
    """Maintain the top `count` songs by play count for each day.

    Counts only increase, so it is enough to rank the stored chart together with the songs whose count changed.
    """
    group_keys = ["play_date", "artist", "song"]
    play_counts = (
        plays(events, "ts", "artist", "song")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("plays"))
    )

    def load_batch(updates_df: DataFrame, load_id: str) -> None:
        candidates = database.read(DAILY_CHART).drop("position").unionByName(updates_df)
        latest_counts = candidates.groupBy(*group_keys).agg(
            F.max("plays").alias("plays")
        )
        chart = top_per_group(
            latest_counts, ["play_date"], [desc("plays"), "artist", "song"], count
        )
        database.commit({DAILY_CHART: chart}, load_id)

    run_available_now(
        play_counts, database, "track_daily_chart", [DAILY_CHART], load_batch
    )
