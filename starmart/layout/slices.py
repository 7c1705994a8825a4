"""Measure data distribution and skew across storage slices for a distribution key."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, try_divide, when

from starmart.functions.identifiers import distribution_slice
from starmart.functions.numbers import total
from starmart.operators.frames import (
    create_literal_df,
    all_not_null,
    labelled,
    union_by_name,
)
from starmart.schemas import Table
from starmart.sources.database import Database

DEFAULT_SLICES = 8


def compute_slice_skew(
    tables: Mapping[str, DataFrame],
    dist_keys: Mapping[str, str],
    num_slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Count rows per table and slice, including empty slices, with each slice's total and share of its table."""
    assigned_df = union_by_name(
        labelled(
            df.select(
                distribution_slice(col(dist_keys[name]), num_slices).alias("slice")
            ),
            table_name=name,
            rows=1,
        )
        for name, df in tables.items()
    )
    all_slices_df = create_literal_df(
        assigned_df.sparkSession,
        [(name, slice_id) for name in tables for slice_id in range(num_slices)],
        {"table_name": "string", "slice": "int"},
    )
    counts_df = (
        union_by_name([assigned_df, all_slices_df])
        .groupBy("table_name", "slice")
        .agg(total("rows").alias("row_count"))
    )
    return counts_df.withColumns(
        {
            "slice_rows": F.sum("row_count").over(Window.partitionBy("slice")),
            "table_share": try_divide(
                "row_count", F.sum("row_count").over(Window.partitionBy("table_name"))
            ),
        }
    )


def compare_distribution_keys(
    df: DataFrame, candidate_cols: Sequence[str], num_slices: int = DEFAULT_SLICES
) -> DataFrame:
    """Profile each candidate distribution key.

    Report its cardinality, null count, the row counts of its most frequent value and largest slice, and `skew`,
    which is 1 for a uniform distribution.
    """
    string_keys_df = df.select(
        *(col(column).cast("string") for column in candidate_cols)
    )
    value_counts_df = (
        string_keys_df.unpivot([], list(candidate_cols), "key_column", "value")
        .groupBy("key_column", "value")
        .count()
    )
    all_keys_df = create_literal_df(
        df.sparkSession,
        [(column,) for column in candidate_cols],
        {"key_column": "string"},
    )
    slice_stats_df = (
        union_by_name([value_counts_df, all_keys_df])
        .groupBy("key_column", distribution_slice(col("value"), num_slices))
        .agg(
            count("value").alias("distinct_values"),
            total(when(~all_not_null("value"), col("count"))).alias("null_rows"),
            F.max(when(all_not_null("value"), col("count")).otherwise(0)).alias(
                "top_value_rows"
            ),
            total("count").alias("rows"),
        )
    )
    return slice_stats_df.groupBy("key_column").agg(
        F.sum("distinct_values").alias("distinct_values"),
        F.sum("null_rows").alias("null_rows"),
        F.max("top_value_rows").alias("top_value_rows"),
        F.max("rows").alias("largest_slice_rows"),
        try_divide(F.max("rows") * num_slices, F.sum("rows")).alias("skew"),
    )


def compute_disk_usage(database: Database, tables: Iterable[Table]) -> DataFrame:
    """Return the on-disk file, byte and row counts per table and slice; `slice` is null for unbucketed tables."""
    files_df = union_by_name(
        labelled(
            database.read_stored(table)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count(),
            table_name=table.name,
        )
        for table in tables
    )
    # Spark appends the bucket ID to the name of each bucketed file.
    bucket_id = regexp_extract("file_path", r"_(\d+)\.[^_/]*$", 1).try_cast("int")
    usage_df = files_df.groupBy("table_name", bucket_id.alias("slice")).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("row_count"),
    )
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return usage_df.withColumn("table_share", col("row_count") / table_row_count)
