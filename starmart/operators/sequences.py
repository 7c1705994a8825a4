"""Skew-aware window functions for window partitions of any size.

A regular window sends all rows of a key to one task, which works for all but the few hot keys that exceed a task's
share. Rows with hot keys are range-partitioned into evenly sized, sorted blocks and evaluated per block. One summary
row per block propagates values across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.operators.skew import find_hot_keys, is_hot_key, is_broadcastable
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the expressions needed to combine its per-block results."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column] = coalesce


def lag_measure(column: str) -> WindowMeasure:
    """Build a measure for the column's value in the previous row (null for the first row)."""
    return WindowMeasure(
        lag(column).over,
        max_by(column, "_place"),
        lambda last, window: lag(last).over(window),
    )


def lead_measure(column: str) -> WindowMeasure:
    """Build a measure for the column's value in the next row (null for the last row)."""
    return WindowMeasure(
        lead(column).over,
        min_by(column, "_place"),
        lambda first, window: lead(first).over(window),
    )


def next_larger(column: str) -> WindowMeasure:
    """Build a measure for the next strictly larger value of the integer column that the window is ordered by."""
    # The range frame boundary is the value plus one, so cap the value to avoid overflow.
    descending = least(column, lit(2**63 - 2)).desc()
    return WindowMeasure(
        lambda rows: F.min(column).over(
            rows.orderBy(descending).rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.min(column),
        lambda first, window: lead(first).over(window),
    )


def running_total(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum up to and including the current row."""
    return WindowMeasure(
        lambda rows: F.sum(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        F.sum(value),
        lambda block_sum, window: F.sum(block_sum).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        - block_sum,
        lambda local_sum, offset: local_sum + offset,
    )


def grand_total(value: Column) -> WindowMeasure:
    """Build a measure for the sum over all rows with the same key."""
    return WindowMeasure(
        lambda rows: F.sum(value).over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        F.sum(value),
        lambda block_sum, window: F.sum(block_sum).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda local_sum, key_total: key_total,
    )


def _whole(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _compute_measures_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    position_cols = {
        "_block": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = materialize(
        rows.orderBy(*keys, *order).withColumns(position_cols), "blocks"
    )
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    block_summaries = (
        partitioned.groupBy(*keys, "_block")
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .withColumns(
            {
                name: measure.carried(col(name), summary_window)
                for name, measure in measures.items()
            }
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_place")
    # Safe to broadcast: there is one summary per range partition, plus at most one per hot key.
    return partitioned.join(broadcast(block_summaries), [*keys, "_block"]).select(
        *rows.columns,
        *(
            measure.combined(measure.within(block_window), col(name)).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    profile: DataFrame | None = None,
    **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by `keys` and sorted ascending by `order`.

    Keys and measured columns must be non-null. Rows that tie on `order` stay in the same block. Pass `profile` to
    detect hot keys from a cheaper source.
    """
    profile = rows if profile is None else profile
    hot_keys = (
        {}
        if is_broadcastable(profile)
        else find_hot_keys(profile, keys, shuffle_partitions(rows.sparkSession))
    )
    if not hot_keys:
        return _whole(rows, keys, order, measures)
    hot_rows = rows.filter(is_hot_key(keys, hot_keys))
    regular_rows = rows.filter(~is_hot_key(keys, hot_keys))
    return _whole(regular_rows, keys, order, measures).unionByName(
        _compute_measures_by_block(hot_rows, keys, order, measures)
    )
