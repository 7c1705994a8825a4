"""Shared utilities for the small numpy models: an optimiser, training data sampling and corpus-wide counting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starmart.llm.batches import Columns, map_batches, text_slices
from starmart.llm.ragged import from_binary, to_binary

# Count tables are serialized and shuffled in blocks of this many cells.
BLOCK_CELLS = 1024

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with the default decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, scale: float = 1.0) -> None:
        """Apply one optimisation step, with the learning rate multiplied by `scale`."""
        self._steps += 1
        step_size = (
            scale
            * self._rate
            * np.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct rows by hash. A map-side filter limits the shuffle to about twice that many."""
    bucket = pmod(xxhash64(*df.columns), lit(max(df.count(), 1)))
    return (
        df.filter(bucket < 2 * size).distinct().orderBy(bucket, *df.columns).limit(size)
    )


def _serialize_nonzero_blocks(table: np.ndarray) -> Columns:
    block_ids = np.flatnonzero(table.any(axis=1))
    return {
        "block": block_ids,
        "cells": to_binary(
            table[block_ids].ravel(), np.arange(len(block_ids) + 1) * BLOCK_CELLS
        ),
    }


def _accumulate_blocks(
    table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    for batch in batches:
        blocks = from_binary(batch["cells"], np.int64)[0].reshape(-1, BLOCK_CELLS)
        for block_id, cells in zip(batch["block"].to_numpy(), blocks):
            table[block_id] += cells
    return table


def aggregate_corpus_counts(
    texts: DataFrame,
    size: int,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Build a table of `size` counts by calling `update_counts` on every slice of `texts`, which needs a `text` column.

    Each task computes partial counts, which are summed by block on the executors before one table is collected.
    Integer sums make the result independent of how the rows are partitioned.
    """
    shape = (-(-size // BLOCK_CELLS), BLOCK_CELLS)
    schema = "block long, cells binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = np.zeros(shape, np.int64)
        for batch in text_slices(batches):
            update_counts(table.reshape(-1), batch)
        yield _serialize_nonzero_blocks(table)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield _serialize_nonzero_blocks(
            _accumulate_blocks(np.zeros(shape, np.int64), batches)
        )

    totals = map_batches(
        map_batches(texts, schema, count_partition).repartition("block"),
        schema,
        merge_counts,
    ).toArrow()
    return _accumulate_blocks(np.zeros(shape, np.int64), totals.to_batches()).ravel()[
        :size
    ]
