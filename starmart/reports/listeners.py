"""Listener reports: profiles, active listeners, cohort retention and the upgrade funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starmart.functions.numbers import total
from starmart.functions.times import instant, utc_date, week_start
from starmart.operators.frames import all_not_null, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.plays import FREE, PAID, listener_plays, with_star_columns
from starmart.sources.scratch import materialize

# Maps each intermediate step of the free-to-paid funnel to its page, in funnel order.
UPGRADE_STEPS = {"saw_offer": "Upgrade", "submitted": "Submit Upgrade"}


def count_users_by_level(users: DataFrame) -> DataFrame:
    """Count the rows of the users dimension by subscription level."""
    return users.groupBy("level").agg(count("*").alias("users"))


def build_listening_profiles(events: DataFrame) -> DataFrame:
    """Build a profile per listener, using grouping sets to aggregate by artist and by day in one pass."""
    subtotals = (
        listener_plays(events)
        .groupingSets(
            [["user_id", "artist"], ["user_id", "play_date"]],
            "user_id",
            "artist",
            "play_date",
        )
        .agg(
            count("*").alias("plays"),
            count_if(col("level") == PAID).alias("paid_plays"),
            F.sum("length").alias("seconds"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )

    def sum_daily_subtotals(column: str) -> Column:
        return total(when(all_not_null("play_date"), col(column))).alias(column)

    top_artist = F.min(when(all_not_null("artist"), struct(-col("plays"), "artist")))
    return subtotals.groupBy("user_id").agg(
        sum_daily_subtotals("plays"),
        sum_daily_subtotals("paid_plays"),
        count("play_date").alias("active_days"),
        count("artist").alias("artists"),
        sum_daily_subtotals("seconds"),
        top_artist["artist"].alias("top_artist"),
        instant(F.min("first_ts")).alias("first_play"),
        instant(F.max("last_ts")).alias("last_play"),
    )


def count_active_listeners(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each date with a play, count the exact distinct listeners in each trailing window ending on that date.

    Each active day counts a listener only until their next active day, which avoids both double counting and a
    distinct count per window. Rows are aggregated by date and gap before being exploded over the days they cover.
    """
    max_days = max(window_days)
    next_active_date = lead("play_date").over(
        Window.partitionBy("user_id").orderBy("play_date")
    )
    gap_counts = (
        listener_plays(events)
        .select("user_id", "play_date")
        .distinct()
        .withColumn(
            "covered", least(datediff(next_active_date, "play_date"), lit(max_days))
        )
        .groupBy("play_date", "covered")
        .count()
    )
    age = col("age")
    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("covered") - 1)))
        .groupBy(date_add("play_date", age).alias("play_date"))
        .agg(
            F.min(age).alias("youngest"),
            *(
                total(when(age < days, col("count"))).alias(f"listeners_{days}d")
                for days in window_days
            ),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    active_weeks = (
        listener_plays(events)
        .select("user_id", week_start(col("play_date")).alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("listeners"))
        .withColumn(
            "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("listeners") / col("cohort_size"))
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count listeners who saw the offer, submitted it and played as paid users, by week of their first free play.

    Each step is the earliest matching event strictly after the previous step, found with a join and a min aggregate.
    """
    level, ts = col("level"), col("ts")
    entered = (
        listener_plays(events)
        .groupBy("user_id")
        .agg(
            F.min(when(level == FREE, ts)).alias("reached_at"),
            F.max(when(level == PAID, ts)).alias("last_paid"),
        )
        .filter(all_not_null("reached_at"))
        .withColumn("entry_week", week_start(utc_date(col("reached_at"))))
    )
    upgrade_events = with_star_columns(
        events.filter(col("page").isin(*UPGRADE_STEPS.values()))
    )
    page_views = materialize(
        upgrade_events.select("user_id", "ts", "page"), "upgrade-visits"
    )
    step_users = materialize(entered, "funnel")
    steps = {"entered": step_users}
    for step, page in UPGRADE_STEPS.items():
        later_views = lookup_join(
            page_views.filter(col("page") == page), step_users, ["user_id"], "inner"
        ).filter("ts > reached_at")
        step_users = steps[step] = later_views.groupBy(
            "user_id", "entry_week", "last_paid"
        ).agg(F.min(ts).alias("reached_at"))
    steps["played_paid"] = step_users.filter(col("last_paid") > col("reached_at"))
    step_flags = union_by_name(
        users.select("entry_week", lit(True).alias(step))
        for step, users in steps.items()
    )
    return step_flags.groupBy("entry_week").agg(
        *(count(step).alias(step) for step in steps)
    )
