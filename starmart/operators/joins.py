"""Skew-aware joins that salt hot keys to keep partitions balanced."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starmart.operators.frames import create_literal_df, quoted, unique_column_name
from starmart.operators.skew import find_hot_keys, is_broadcastable
from starmart.session import shuffle_partitions

# Each split of a hot key holds at most 1 / SPLITS_PER_TASK of an average task's rows.
SPLITS_PER_TASK = 4


class SkewAwareJoiner:
    """Joins a DataFrame with potentially skewed join keys, including null, to any number of lookup tables.

    Uses a plain join if either side is broadcastable. Otherwise hot keys are detected once, from `profile` if given
    as a cheaper source. Each hot key is salted across several tasks, and only its lookup rows are replicated.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], profile: DataFrame | None = None
    ):
        self.rows = rows
        self.on = list(on)
        self.profile = rows if profile is None else profile

    def join(self, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to `lookup` with an inner, left, left semi or left anti join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined {how!r}")
        if is_broadcastable(lookup) or not self._hot:
            return self.rows.join(lookup, self.on, how)
        salt_col = unique_column_name("_salt", self.rows, lookup)
        return (
            self._salted(salt_col)
            .join(self._copies(lookup, salt_col), [*self.on, salt_col], how)
            .drop(salt_col)
        )

    @contextmanager
    def in_place(
        self, num_partitions: int
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that inner-joins a lookup to the rows, which are shuffled only once per context.

        The rows are split into `num_partitions` and persisted to executor disk. Each lookup is the build side of a
        shuffle hash join.
        """
        salt_col = unique_column_name("_salt", self.rows)
        join_keys = [*self.on, salt_col]
        persisted = (
            self._salted(salt_col)
            .repartition(num_partitions, *join_keys)
            .persist(StorageLevel.DISK_ONLY)
        )

        def join(lookup: DataFrame) -> DataFrame:
            replicated = self._copies(lookup, salt_col).repartition(
                num_partitions, *join_keys
            )
            return persisted.join(replicated.hint("shuffle_hash"), join_keys).drop(
                salt_col
            )

        try:
            persisted.count()
            yield join
        finally:
            persisted.unpersist()

    def _salted(self, salt_col: str) -> DataFrame:
        hashable_cols = [
            quoted(name)
            for name, dtype in self.rows.dtypes
            if not re.search(r"\bmap<|\bvariant\b", dtype)
        ]
        # Include the input partition id so duplicate rows are spread too. The salt is stable across task retries.
        row_hash = F.hash(*hashable_cols, spark_partition_id())
        return self._with_salt(
            self.rows, salt_col, lambda num_splits: pmod(row_hash, num_splits)
        )

    def _copies(self, lookup: DataFrame, salt_col: str) -> DataFrame:
        cast_lookup = lookup.withColumns(
            {key: col(key).cast(self.rows.schema[key].dataType) for key in self.on}
        )
        return self._with_salt(
            cast_lookup,
            salt_col,
            lambda num_splits: explode(sequence(lit(0), num_splits - 1)),
        )

    @cached_property
    def _hot(self) -> dict[int, int]:
        if is_broadcastable(self.profile):
            return {}
        return find_hot_keys(
            self.profile,
            self.on,
            SPLITS_PER_TASK * shuffle_partitions(self.rows.sparkSession),
        )

    def _with_salt(
        self, df: DataFrame, salt_col: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        hash_col = unique_column_name("_key", df)
        splits_col = unique_column_name("_ways", df)
        hot_keys = create_literal_df(
            df.sparkSession,
            list(self._hot.items()),
            {hash_col: "bigint", splits_col: "int"},
        )
        with_splits = df.join(
            broadcast(hot_keys), xxhash64(*self.on) == col(hash_col), "left"
        )
        return with_splits.withColumn(
            salt_col, salt_fn(coalesce(splits_col, lit(1)))
        ).drop(hash_col, splits_col)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a single lookup table; see `SkewAwareJoiner`."""
    return SkewAwareJoiner(rows, on, profile).join(lookup, how)


def join_dimensions(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each dimension to the facts. `dimensions` maps each join key to its dimension table."""
    joined = facts
    for key, dimension in dimensions.items():
        joined = lookup_join(joined, dimension, [key], profile=facts)
    return joined
