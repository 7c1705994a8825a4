"""Lossless candidate pair generation for the Jaccard join, using prefix filtering.

Sets that share a prefix token form a bucket, and every matching pair shares at least one bucket. Buckets are heavily
skewed (one may hold a third of the corpus), so they are never self-joined. Each set is first paired only with the
bucket's representative. Sets that remain unconnected are then compared with the others in tiles, and only pairs that
pass exact overlap bounds are emitted as rows.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.functions.numbers import total
from starmart.llm.batches import Columns, map_parts
from starmart.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
)
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize

# Approximate sizes: sets on each side of a tile, sets across all tiles of a task, and pairs filtered per batch.
TILE_SETS = 1024
SETS_PER_TASK = 200_000
PAIRS_PER_BATCH = 400_000


def generate_representative_pairs(sets: DataFrame) -> DataFrame:
    """Pair each set (`right`) with the most representative set (`left`) of each of its buckets."""
    prefix_tokens = sets.select(
        col("node").alias("right"), explode("prefix").alias("token")
    )
    buckets = prefix_tokens.groupBy("token").agg(
        F.min("right").alias("left"), count("*").alias("n_sets")
    )
    # Materialize so that adaptive query execution can split skewed token partitions in the join.
    representatives = materialize(buckets.filter("n_sets > 1").drop("n_sets"), "hubs")
    return (
        prefix_tokens.join(representatives, "token")
        .filter(col("left") != col("right"))
        .select("left", "right")
        .distinct()
    )


def _filter_pairs_by_overlap_bound(tiles: pa.Table, threshold: Fraction) -> Columns:
    """Return the left-right pairs of each tile that have different labels and could reach the threshold.

    Positional filter: in the bucket of their rarest shared token, the overlap of two sets is at most the length of
    the shorter remaining suffix. Bitmap filter: each differing parity bit implies a token that is in only one of the
    sets (Sandes et al., 2020).
    """
    column_names = (
        "tile",
        "is_left",
        "node",
        "label",
        "is_core",
        "size",
        "n_shared",
        "n_left",
    )
    tile, is_left, node, label, is_core, size, n_shared, n_remaining = (
        tiles[name].to_numpy() for name in column_names
    )
    parity = from_binary(tiles["parity"].combine_chunks(), np.uint64)[0].reshape(
        len(node), -1
    )
    left_rows, right_rows = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    right_rows = right_rows[np.argsort(tile[right_rows])]
    starts, ends = (
        np.searchsorted(tile[right_rows], tile[left_rows], side)
        for side in ("left", "right")
    )

    def meets_threshold(
        overlap: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        overlap = overlap.astype(np.int64)
        return (
            overlap * threshold.denominator
            >= (size[a] - overlap + size[b]) * threshold.numerator
        )

    pair_batches = [np.empty((0, 2), np.int64)]
    for row_slice in iter_row_slices(
        lengths_to_offsets(ends - starts), PAIRS_PER_BATCH
    ):
        counts = ends[row_slice] - starts[row_slice]
        a, b = (
            np.repeat(left_rows[row_slice], counts),
            right_rows[concat_ranges(starts[row_slice], counts)],
        )
        is_candidate = (is_core[b] | (label[b] < label[a])) & meets_threshold(
            np.minimum(n_remaining[a], n_remaining[b]), a, b
        )
        a, b = a[is_candidate], b[is_candidate]
        hamming_distance = np.bitwise_count(parity[a] ^ parity[b]).sum(
            axis=1, dtype=np.int64
        )
        passes_bitmap = meets_threshold(
            (n_shared[a] - hamming_distance + n_shared[b]) // 2, a, b
        )
        pair_batches.append(
            np.column_stack([node[a[passes_bitmap]], node[b[passes_bitmap]]])
        )
    pairs = np.unique(np.sort(np.concatenate(pair_batches), axis=1), axis=0)
    return {"left": pairs[:, 0], "right": pairs[:, 1]}


def _assign_tiles(is_left: bool) -> Column:
    """Return a row's tiles for one side, pairing its block on that side with every block on the other."""
    own_column, other_column = (
        ("left_blocks", "right_blocks") if is_left else ("right_blocks", "left_blocks")
    )
    block = pmod(xxhash64("node"), col(own_column))

    def build_assignment(other_block: Column) -> Column:
        coordinates = (block, other_block) if is_left else (other_block, block)
        return struct(
            xxhash64("token", *coordinates).alias("tile"), lit(is_left).alias("is_left")
        )

    return transform(sequence(lit(0), col(other_column) - 1), build_assignment)


def generate_remaining_pairs(
    labelled_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs (`left`, `right`), excluding those with the same `label`.

    A bucket's core is its most frequent label. The cost is the bucket size times the number of sets outside the
    core, which is zero or small for a cluster of near-duplicates.
    """
    set_columns = ("node", "label", "size", "n_shared", "parity")
    prefix_tokens = labelled_sets.select(
        *set_columns, posexplode("prefix").alias("position", "token")
    )
    buckets = prefix_tokens.groupBy("token", "label").count().groupBy("token")
    buckets = buckets.agg(
        max_by("label", "count").alias("core"),
        ceil((F.sum("count") - F.max("count")) / TILE_SETS).alias("left_blocks"),
        ceil(F.sum("count") / TILE_SETS).alias("right_blocks"),
        F.sum("count").alias("n_sets"),
    )
    workload = Observation()
    mixed_buckets = buckets.filter("left_blocks > 0").observe(
        workload, total(2 * col("n_sets") * col("left_blocks")).alias("n")
    )
    mixed_buckets = materialize(mixed_buckets, "mixed-buckets")
    n_tasks = max(
        shuffle_partitions(labelled_sets.sparkSession),
        workload.get["n"] // SETS_PER_TASK,
    )

    is_core = col("label") == col("core")
    assignments = when(is_core, _assign_tiles(is_left=False)).otherwise(
        concat(_assign_tiles(is_left=False), _assign_tiles(is_left=True))
    )
    tiled = prefix_tokens.join(mixed_buckets, "token").select(
        *set_columns,
        is_core.alias("is_core"),
        (col("n_shared") - col("position")).alias("n_left"),
        inline(assignments),
    )
    partitioned = tiled.withColumn("part", pmod("tile", lit(n_tasks)))
    return map_parts(
        partitioned,
        n_tasks,
        "left long, right long",
        lambda tiles: _filter_pairs_by_overlap_bound(tiles, threshold),
    ).distinct()
