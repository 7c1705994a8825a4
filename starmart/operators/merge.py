"""Strategies for merging a batch into a keyed table: keep-first, insert-ignore, upsert and appending only new rows.

"First" and "last" are defined by explicit ordering columns, never by Spark's read order. Rows are partially
aggregated per key before the shuffle, so hot keys cost no more than other keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when, xxhash64

from starmart.operators.skew import is_broadcastable
from starmart.sources.scratch import materialize

# Maximum number of values worth pushing down to a scan as an IN filter.
MAX_PUSHDOWN_VALUES = 200


def _ordering_struct(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    return struct(*order_by, *(column for column in columns if column not in order_by))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire first row by `order_by`, including any nulls."""
    value_cols = [column for column in df.columns if column not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min(_ordering_struct(order_by, value_cols)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def select_rows_to_insert(
    target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first batch row for each key missing from the target (insert-ignore), with the target's columns."""
    first_rows = first_per_key(
        batch.select(*dict.fromkeys([*target.columns, *order_by])), [key], order_by
    )
    return first_rows.join(target.select(key).distinct(), key, "left_anti").select(
        *target.columns
    )


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `merge_fn(target, changes)`, which must process each key independently.

    If the target is large and the changed keys are broadcastable, only affected rows are merged and the rest skip
    the shuffle.
    """
    if not is_broadcastable(target):
        changes = materialize(changes, "changes")
        if is_broadcastable(changed_keys := changes.select(key)):
            affected, unaffected = (
                target.join(changed_keys, key, how)
                for how in ("left_semi", "left_anti")
            )
            return merge_fn(affected, changes).unionByName(unaffected)
    return merge_fn(target, changes)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    order_by: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert the batch into a target that is unique on `key`, as if applied row by row.

    `update_cols` take their values from the key's last batch row, even if null. Other columns keep their existing
    values, or take them from the first batch row if the key is new.
    """
    insert_only_cols = [
        column
        for column in target.columns
        if column != key and column not in update_cols
    ]
    changes = batch.groupBy(key).agg(
        F.min(_ordering_struct(order_by, insert_only_cols)).alias("_first"),
        F.max(_ordering_struct(order_by, update_cols)).alias("_last"),
    )
    in_target = col("_stored")
    first = col("_first")
    last = col("_last")
    merge_exprs = {
        column: when(in_target, col(column)).otherwise(first[column])
        for column in insert_only_cols
    }
    merge_exprs |= {
        column: when(last.isNotNull(), last[column]).otherwise(col(column))
        for column in update_cols
    }

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return (
            old.withColumn("_stored", lit(True))
            .join(new, key, "full")
            .withColumns(merge_exprs)
            .select(*target.columns)
        )

    return merge_changes(target, changes, key, merge)


def prefilter_by_batch(existing: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return a superset of the existing rows whose `column` matches a non-null value in the batch.

    If the batch has few distinct values, they are pushed down as a filter so the scan can skip most of a file sorted
    by that column.
    """
    values = [
        row[0]
        for row in batch.select(column)
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .collect()
    ]
    return (
        existing.filter(col(column).isin(values))
        if len(values) <= MAX_PUSHDOWN_VALUES
        else existing
    )


def except_distinct(batch: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct batch rows not in `other`, using null-safe equality and a single shuffle."""
    combined = batch.withColumn("_new", lit(True)).union(
        other.select(*batch.columns, lit(False))
    )
    return (
        combined.groupBy(*batch.columns)
        .agg(bool_and("_new").alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def select_new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct batch rows not in `existing`, using null-safe equality on the batch's columns.

    A large multi-column table is first filtered to rows whose hash also occurs in the batch, to avoid shuffling
    the other rows in full. The final comparison uses the actual values.
    """
    existing = existing.select(*batch.columns)
    if len(batch.columns) > 1 and not is_broadcastable(existing):
        row_hash = xxhash64(*batch.columns)
        batch_hashes, existing_hashes = (
            df.select(row_hash.alias("_fingerprint")).distinct()
            for df in (batch, existing)
        )
        common_hashes = materialize(
            batch_hashes.join(existing_hashes, "_fingerprint"), "fingerprints"
        )
        existing = existing.join(
            common_hashes, row_hash == col("_fingerprint"), "left_semi"
        )
    return except_distinct(batch, existing)
