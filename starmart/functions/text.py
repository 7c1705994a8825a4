"""Text normalization for comparing names and titles."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)


def lower_trim(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def normalised(text: Column) -> Column:
    """Normalize to Unicode NFC, lowercase, collapse repeated spaces and trim."""

    # Spark has no built-in for Unicode NFC normalization.
    @pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    non_ascii_text = when(octet_length(text) > char_length(text), text)
    return lower_trim(
        regexp_replace(coalesce(normalize_nfc(non_ascii_text), text), " +", " ")
    )
