"""Broadcast size checks and hot key detection for handling data skew."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    desc,
    inline,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from starmart.session import shuffle_partitions

# Upper bound on the number of hot keys reported. Any other key holds under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Join fan-out (matches per row) above which an extra pass to reduce it is worth the cost.
USUAL_FAN_OUT = 100

# Frequent-items sketch sizing: counters per requested key, and shuffle tasks per sketch-merging task.
_COUNTERS_PER_KEY = 16
_TASKS_PER_MERGER = 8


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_values(rows: DataFrame, value: Column, num_splits: int) -> dict:
    """Map each value found in over 1 / `num_splits` of the rows to the number of splits of that size it needs.

    `value` must be non-null. Each task emits a frequent-items sketch, so high-cardinality keys are never shuffled.
    Counts are approximate: a value near the threshold may be missed, which affects balance but never correctness.
    """
    top_k = min(num_splits, MAX_HOT_KEYS)
    sketch = call_function(
        "approx_top_k", value, lit(2 * top_k), lit(_COUNTERS_PER_KEY * top_k)
    )
    num_merge_tasks = math.ceil(
        shuffle_partitions(rows.sparkSession) / _TASKS_PER_MERGER
    )
    total_entry = struct(lit(None).alias("item"), F.count("*").alias("count"))
    merged = rows.groupBy(spark_partition_id() % num_merge_tasks).agg(
        concat(sketch, array(total_entry)).alias("counts")
    )
    counts = merged.select(inline("counts"))
    if num_merge_tasks > 1:
        counts = counts.groupBy("item").agg(F.sum("count").alias("count"))
    top_counts = dict(counts.orderBy(desc("count"), "item").limit(top_k + 1).collect())
    total = top_counts.pop(None, 0)
    return {
        key: math.ceil(count * num_splits / total)
        for key, count in top_counts.items()
        if count * num_splits > total
    }


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_splits: int
) -> dict[int, int]:
    """Run `find_hot_values` on the `xxhash64` of a key, which may be composite and contain nulls."""
    return find_hot_values(rows, xxhash64(*keys), num_splits)


def is_hot_key(keys: Sequence[str], hot_key_hashes: Collection[int]) -> Column:
    """Return a predicate that matches rows whose key hash was reported by `find_hot_keys`."""
    return xxhash64(*keys).isin(list(hot_key_hashes))


def has_high_fanout_key(lookup: DataFrame, key: str) -> bool:
    """Return whether any join key value has more than `USUAL_FAN_OUT` rows in the lookup."""
    return (
        not lookup.groupBy(key).count().filter(col("count") > USUAL_FAN_OUT).isEmpty()
    )
