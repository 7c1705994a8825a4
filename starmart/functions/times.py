"""Convert epoch milliseconds to UTC timestamps, dates and date parts.

All expressions use `timestamp_ntz` values or plain integers, so results do not depend on the session or system
time zone.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Timestamps are 64-bit microsecond counts; epoch values beyond this limit become null instead of failing the job.
MAX_EPOCH_MS = 9 * 10**15


class WeekdayNumbering(Enum):
    """Day-of-week numbering conventions for the time dimension."""

    MONDAY_0 = "mon0"
    SUNDAY_0 = "sun0"
    SUNDAY_1 = "sun1"

    def of(self, timestamp: Column) -> Column:
        """Return the weekday number of a date or timestamp under this convention."""
        if self is WeekdayNumbering.MONDAY_0:
            return weekday(timestamp)
        return (
            dayofweek(timestamp) - 1
            if self is WeekdayNumbering.SUNDAY_0
            else dayofweek(timestamp)
        )


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _null_if_out_of_range(ms: Column) -> Column:
    return when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), ms)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def periods_since_epoch(ms: Column, period_ms: int) -> Column:
    """Return the number of periods since the epoch, rounded down; negative before 1970."""
    return _integer_divide(
        _null_if_out_of_range(ms) - pmod(ms, lit(period_ms)), period_ms
    )


def instant(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp with millisecond precision."""
    return timestamp_add("MILLISECOND", _null_if_out_of_range(ms), _epoch())


def whole_second(ms: Column) -> Column:
    """Return the UTC timestamp truncated to seconds toward the epoch, so -1 ms maps to the epoch itself."""
    return instant(_integer_divide(ms, SECOND_MS) * SECOND_MS)


def hour_start(ms: Column) -> Column:
    """Return the UTC timestamp rounded down to the hour."""
    return instant(periods_since_epoch(ms, HOUR_MS) * HOUR_MS)


def hour_of_day(ms: Column) -> Column:
    """Return the UTC hour, 0 to 23."""
    return _integer_divide(pmod(ms, lit(DAY_MS)), HOUR_MS).cast("int")


def utc_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(periods_since_epoch(ms, DAY_MS).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def month_start(date: Column) -> Column:
    """Return the first day of a date's month."""
    return trunc(date, "month")


def year_and_month(timestamp: Column) -> dict[str, Column]:
    """Return the `year` and `month` partition columns for songplay tables."""
    return {"year": year(timestamp), "month": month(timestamp)}


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month and calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
    }
