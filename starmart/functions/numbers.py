"""Rounding and truncation of doubles, and aggregates that return 0 instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

# Narrow decimal type with scale 0 (no fractional digits).
INTEGRAL_DECIMAL_TYPE = "decimal(18,0)"


def drop_fraction(number: Column) -> Column:
    """Truncate a double toward zero. The result stays a double, so it cannot overflow."""
    return number - number % 1


def truncate_whole(number: Column) -> Column:
    """Truncate a double toward zero and cast it to an 18-digit decimal; return null on overflow."""
    return number.try_cast("bigint").try_cast(INTEGRAL_DECIMAL_TYPE)


def nearest_whole(number: Column) -> Column:
    """Round to the nearest integer (half away from zero) as an 18-digit decimal; return null on overflow."""
    return truncate_whole(F.round(number))


def total(col: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(col), lit(0))
