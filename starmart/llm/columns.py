"""Text column expressions evaluated in the JVM, and a helper for adding columns without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from starmart.operators.frames import unique_column_name

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on whitespace. Null text produces an empty array."""
    return array_remove(split(text_or_empty(text), f"[{WHITESPACE_CHARS}]"), "")


def shingle_hashes(items: Column, width: int) -> Column:
    """Hash each `width`-item shingle to 64 bits, in order. A shorter array is one shingle; an empty one has none."""
    starts = sequence(lit(1), greatest(size(items) - width + 1, lit(1)))
    hashes = transform(starts, lambda start: xxhash64(F.slice(items, start, width)))
    return when(size(items) > 0, hashes).otherwise(array().cast("array<bigint>"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing existing columns of the same name."""
    struct_col = unique_column_name("fields", df)
    nested_df = df.select("*", struct.alias(struct_col))
    return (
        nested_df.drop(*nested_df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )
