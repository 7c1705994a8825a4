"""Report on constraints that Parquet does not enforce: non-empty tables, NOT NULL, primary/foreign keys, text length."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
)

from starmart.functions.numbers import total
from starmart.operators.frames import all_not_null, labelled, union_by_name
from starmart.operators.joins import lookup_join
from starmart.schemas import Table
from starmart.sources.scratch import materialize

# Maximum length of the warehouse's text columns.
MAX_TEXT_LENGTH = 256


class QualityError(ValueError):
    """Raised when a blocking data quality check fails."""


def enforce(report: DataFrame) -> None:
    """Raise `QualityError` listing any checks whose `passed` is false. The report has one row per check."""
    failures = report.filter(~col("passed")).drop("passed").collect()
    if failures:
        messages = (
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in failures
        )
        raise QualityError("quality checks failed: " + "; ".join(sorted(messages)))


def check_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count`; `passed` is true if the table is not empty."""
    row_count = F.count("*").alias("row_count")
    counts = union_by_name(
        labelled(df.agg(row_count), table_name=name) for name, df in tables.items()
    )
    return counts.withColumn("passed", col("row_count") > 0)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass."""
    summaries = (
        struct(lit(column).alias("column_name"), *build_metrics(col(column)))
        for column in columns
    )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column; `passed` is true if there are none."""

    def build_metrics(value: Column) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_rows"),
        ]

    return _aggregate_per_column(df, columns, build_metrics).withColumn(
        "passed", col("null_rows") == 0
    )


def profile_text_lengths(
    df: DataFrame, columns: Sequence[str], max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Return each column's maximum length and count of values over `max_length`, in characters and UTF-8 bytes."""

    def build_metrics(value: Column) -> list[Column]:
        char_length = F.char_length(value)
        byte_length = octet_length(value)
        return [
            F.max(char_length).alias("max_chars"),
            F.max(byte_length).alias("max_bytes"),
            count_if(char_length > max_length).alias("over_chars"),
            count_if(byte_length > max_length).alias("over_bytes"),
        ]

    return _aggregate_per_column(df, columns, build_metrics)


def find_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return non-null foreign keys missing from the parent's column of the same name, with `orphan_rows` counts."""
    key_counts = (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("orphan_rows"))
    )
    orphans = key_counts.join(parent_df.select(column).distinct(), column, "left_anti")
    return orphans.select(col(column).cast("string").alias("key_value"), "orphan_rows")


def count_key_versions(df: DataFrame, key: str) -> DataFrame:
    """Count the distinct rows (`versions`) and total rows (`source_rows`) for each non-null key."""
    versions = df.filter(all_not_null(key)).groupBy(*df.columns).count()
    return versions.groupBy(col(key).cast("string").alias("key_value")).agg(
        F.count("*").alias("versions"), F.sum("count").alias("source_rows")
    )


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """The keys of the rows that equal one with a smaller key in all other columns, and that `original_id`."""
    content = df.select(
        key,
        struct(*(column for column in df.columns if column != key)).alias("content"),
    )
    originals = (
        content.groupBy("content")
        .agg(F.min(key).alias("original_id"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = lookup_join(
        content, materialize(originals, "originals"), ["content"], "inner"
    )
    return duplicates.filter(col(key) > col("original_id")).select(
        key, "original_id", "copies"
    )


def _count_violations(
    table: Table, df: DataFrame, dfs_by_name: Mapping[str, DataFrame]
) -> Iterable[DataFrame]:
    yield labelled(
        df.agg((F.count("*") == 0).cast("bigint").alias("violations")),
        check="not_empty",
    )
    if table.required:
        null_counts = check_not_null(df, table.required).select(
            "column_name", col("null_rows").alias("violations")
        )
        yield labelled(null_counts, check="not_null")
    if table.key:
        key_counts = df.filter(all_not_null(table.key)).groupBy(table.key).count()
        duplicate_count = key_counts.agg(total(col("count") - 1).alias("violations"))
        yield labelled(duplicate_count, check="unique", column_name=table.key)
    for column, parent in table.parents.items():
        if parent in dfs_by_name:
            orphan_count = find_orphan_keys(df, column, dfs_by_name[parent]).agg(
                total("orphan_rows").alias("violations")
            )
            yield labelled(orphan_count, check="has_parent", column_name=column)


def build_constraint_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per declared constraint with its violation count, in the format that `enforce` expects.

    A foreign key is checked only if its parent table is in `tables`.
    """
    dfs_by_name = {table.name: df for table, df in tables.items()}
    checks = union_by_name(
        labelled(violations, table_name=table.name)
        for table, df in tables.items()
        for violations in _count_violations(table, df, dfs_by_name)
    )
    return checks.select(
        "table_name",
        "check",
        "column_name",
        "violations",
        (col("violations") == 0).alias("passed"),
    )


def preview(tables: Mapping[str, DataFrame], count: int = 5) -> DataFrame:
    """Return up to `count` arbitrary rows from each table as JSON objects, numbered from 1."""
    row_json = to_json(
        struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    ).alias("row_json")
    samples = union_by_name(
        labelled(df.limit(count).select(row_json), table_name=name)
        for name, df in tables.items()
    )
    position = row_number().over(Window.partitionBy("table_name").orderBy("row_json"))
    return samples.select("table_name", position.alias("position"), "row_json")
