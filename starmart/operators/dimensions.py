"""Builders for the users, songs, artists and time dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.times import WeekdayNumbering, calendar_parts
from starmart.operators.frames import all_not_null
from starmart.operators.merge import first_per_key
from starmart.schemas import Table


def build_distinct_dimension(
    df: DataFrame, table: Table, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Select distinct rows of the table's columns where `required_cols` are non-null. Keys may not be unique."""
    return (
        (df.filter(all_not_null(*required_cols)) if required_cols else df)
        .select(*table.columns)
        .distinct()
    )


def with_calendar(df: DataFrame, weekday_numbering: WeekdayNumbering) -> DataFrame:
    """Return `start_time` and its calendar parts for each input row."""
    start_time = col("start_time")
    return df.select(start_time).withColumns(
        {**calendar_parts(start_time), "weekday": weekday_numbering.of(start_time)}
    )


def build_time_dimension(
    df: DataFrame, weekday_numbering: WeekdayNumbering
) -> DataFrame:
    """Build a time dimension with one row per distinct non-null `start_time`."""
    return with_calendar(
        df.select("start_time").filter(all_not_null("start_time")).distinct(),
        weekday_numbering,
    )


def build_daily_time_dimension(plays: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build a time dimension keyed by play date, taking the hour from each date's first play by `order_by`."""
    first_plays = first_per_key(
        plays.select("play_date", "start_time", *order_by), ["play_date"], order_by
    )
    return with_calendar(first_plays, WeekdayNumbering.MONDAY_0).withColumn(
        "start_time", col("start_time").cast("date")
    )
