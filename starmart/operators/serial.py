"""Consecutive row numbering without shuffling to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.sources.scratch import materialize


def with_serial(
    rows: DataFrame, column: str, start: int = 1, order: Sequence[str] = ()
) -> DataFrame:
    """Add `column` with consecutive row numbers from `start`, following `order` if given, else in arbitrary order.

    Rows are range-sorted and materialized with their position in the partition, so executor loss cannot change
    the numbering. Only per-partition statistics are collected to the driver, to compute each partition's offset.
    """
    if order:
        # Break ties on `order` by input partition id, so a large group of ties can span several range partitions.
        rows = (
            rows.withColumn("_origin", spark_partition_id())
            .orderBy(*order, "_origin")
            .drop("_origin")
        )
    indexed = materialize(
        rows.withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "serial",
    )
    partition_stats = (
        indexed.groupBy("_part").agg(count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = start - min_row_id
        start += row_count
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]")
    return indexed.select((col("_place") + offset).alias(column), *rows.columns)
