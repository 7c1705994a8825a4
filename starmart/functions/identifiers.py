"""Column expressions for user IDs, hashed songplay keys and slice assignment."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, conv, lit, md5, substring, when


def digits_as_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; return null for anything else, e.g. empty, padded or signed strings."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def hash_key(*cols: Column) -> Column:
    """Return the hex MD5 of the columns concatenated as strings with no separator, or null if any is null.

    Timestamps without fractional seconds are formatted as `YYYY-MM-DD hh:mm:ss`.
    """
    return md5(concat(*(col.cast("string") for col in cols)))


def distribution_slice(key: Column, num_slices: int) -> Column:
    """Map a distribution key to a slice: the leading hex digits of its MD5 modulo `num_slices`, or 0 for null.

    One digit is enough when `num_slices` divides 16; otherwise eight are used to keep the distribution uniform.
    """
    prefix_length = 1 if 16 % num_slices == 0 else 8
    hash_prefix = conv(substring(hash_key(key), 1, prefix_length), 16, 10).cast(
        "bigint"
    )
    return coalesce(hash_prefix % num_slices, lit(0)).cast("int")
