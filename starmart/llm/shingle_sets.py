"""Build the shingle sets of a corpus and prune them to the candidates for a similarity join.

Shingles are 64-bit hashes, range-partitioned into fragments. Each task counts how many sets contain each shingle in
one fragment. Most shingles occur in only one set, cannot contribute to an overlap, and are dropped at this stage.
Most sets then have too few shingles left to reach the threshold. Sets are identified by their size and a 64-bit
content hash (`key`), so exact duplicates count as one set. Postings are shuffled as packed arrays, not individual rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline
from xxhash import xxh3_64_intdigest

from starmart.llm.batches import Columns, map_batches, map_parts, text_slices
from starmart.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    runs,
    to_binary,
    to_lists,
)
from starmart.llm.words import mix64, split_words

# A shingle is common if several texts in one slice contain it. The most frequent, up to this limit, are broadcast.
MAX_COMMON_SHINGLES = 100_000
_MIN_COMMON_COUNT_PER_SLICE = 4

PARITY_BITS = 512

# A token packs a shared shingle's frequency class (high bits) and serial number (low bits), so rare shingles sort
# first. A node id packs a set's atypicality the same way, so the most central set of a near-duplicate cluster
# sorts first.
_SERIAL_BITS = 48
_TOP_CLASS = 2**15 - 1

_SHUFFLE_BLOCK_SCHEMA = (
    "part long, keys binary, sizes binary, counts binary, items binary"
)
_CANDIDATE_SET_SCHEMA = "node long, key long, size int, n_shared int, parity binary, prefix array<long>, segments array<array<long>>"


class Sets(NamedTuple):
    """A batch of sets with their keys and full sizes. `items` may hold only part of each set."""

    keys: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Sets":
        """Return the sets at the given row indices."""
        counts = np.diff(self.offsets)[rows]
        items = self.items.take(concat_ranges(self.offsets[rows], counts))
        return Sets(
            self.keys[rows], self.sizes[rows], items, lengths_to_offsets(counts)
        )

    def by_identity(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort entries by (key, size), and the offsets of each group in that order."""
        order = np.lexsort((self.sizes, self.keys))
        return order, runs(self.keys[order], self.sizes[order])

    def without_copies(self) -> "Sets":
        """Deduplicate entries by (key, size)."""
        order, group_offsets = self.by_identity()
        return self.take(np.sort(order[group_offsets[:-1]]))

    def to_parcels(self, partition_ids: np.ndarray) -> Columns:
        """Pack items and their set metadata into shuffle blocks, one row per non-empty target partition."""
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
            kind="stable",
        )
        partition_ids = partition_ids.take(order)
        rows = offsets_to_row_indices(self.offsets).take(order)
        set_offsets = runs(partition_ids, rows)
        partition_offsets = runs(partition_ids)
        rows = rows[set_offsets[:-1]]
        partition_set_offsets = np.searchsorted(set_offsets, partition_offsets)
        return {
            "part": partition_ids[partition_offsets[:-1]],
            "keys": to_binary(self.keys[rows], partition_set_offsets),
            "sizes": to_binary(self.sizes[rows], partition_set_offsets),
            "counts": to_binary(
                np.diff(set_offsets).astype(np.int32), partition_set_offsets
            ),
            "items": to_binary(self.items.take(order), partition_offsets),
        }

    @staticmethod
    def from_parcels(blocks: pa.Table) -> "Sets":
        """Unpack the shuffle blocks received by one partition."""
        dtypes = {
            "keys": np.int64,
            "sizes": np.int32,
            "items": np.int64,
            "counts": np.int32,
        }
        keys, sizes, items, counts = (
            from_binary(blocks[name].combine_chunks(), dtypes[name])[0]
            for name in dtypes
        )
        return Sets(keys, sizes, items, lengths_to_offsets(counts))


def build_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Build each text's set of `width`-word shingles after ASCII lowercasing. A shorter text forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(
        words.offsets[:-1] + np.arange(len(texts)) * (width - 1), counts
    )
    hashes = mix64(rolling_hashes.take(starts)).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    run_offsets = runs(hashes, offsets_to_row_indices(offsets))
    hashes = hashes.take(run_offsets[:-1])
    offsets = np.searchsorted(run_offsets, offsets)
    keys = np.fromiter(
        map(xxh3_64_intdigest, np.split(hashes, offsets[1:-1])), np.uint64
    )
    return Sets(keys.view(np.int64), np.diff(offsets).astype(np.int32), hashes, offsets)


def profile(texts_df: DataFrame, width: int) -> DataFrame:
    """Return each `document` with its set's `key` and `size`. Each slice's last row lists its `common` shingles."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches):
            sets = build_shingle_sets(batch["text"], width)
            shingles, counts = np.unique(sets.items, return_counts=True)
            is_common = counts >= _MIN_COMMON_COUNT_PER_SLICE
            common = pa.StructArray.from_arrays(
                [shingles[is_common], counts[is_common]], ["shingle", "uses"]
            )
            common_lists = to_lists(
                common, np.append(np.zeros(len(batch), int), len(common))
            )
            yield {
                "document": batch["document"],
                "key": sets.keys,
                "size": sets.sizes,
                "common": common_lists,
            }

    id_type = texts_df.schema["document"].dataType.simpleString()
    schema = f"document {id_type}, key long, size int, common array<struct<shingle: long, uses: long>>"
    return map_batches(texts_df, schema, profile_batches)


def find_common_shingles(profile_df: DataFrame) -> np.ndarray:
    """Return a profile's most frequent shingles, rarest first. They affect partitioning only, not results."""
    counts_df = (
        profile_df.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    return (
        counts_df.orderBy(desc("uses"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()["shingle"]
        .to_numpy()[::-1]
    )


def _lookup_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each value in `table`, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(table, pa.int64()))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _range_partition_ids(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each hash to one of `n_ranges` equal-width, ascending ranges."""
    return ((hashes >> 32) + 2**31) * n_ranges >> 32


def _partition_into_fragments(
    sets: Sets, common: np.ndarray, n_partitions: int
) -> Columns:
    """Range-partition shingles by hash. Common ones need no counting and are partitioned by set key to avoid skew."""
    set_partition_ids = np.repeat(
        _range_partition_ids(sets.keys, n_partitions), np.diff(sets.offsets)
    )
    return sets.to_parcels(
        np.where(
            _lookup_indices(sets.items, common) < 0,
            _range_partition_ids(sets.items, n_partitions),
            set_partition_ids,
        )
    )


def _emit_shared_tokens(
    blocks: pa.Table, common: np.ndarray, n_partitions: int
) -> Columns:
    """Encode a fragment's shingles that occur in multiple sets as tokens, and repartition them by set key."""
    sets = Sets.from_parcels(blocks).without_copies()
    shingles, counts = np.unique(sets.items, return_counts=True)
    shingles = shingles[counts > 1]
    counts = counts[counts > 1]
    serials = np.arange(len(shingles)) * n_partitions + blocks["part"][0].as_py()
    counted_tokens = np.minimum(counts, _TOP_CLASS - 1) << _SERIAL_BITS | serials
    tokens = np.concatenate(
        [_TOP_CLASS << _SERIAL_BITS | np.arange(len(common)), counted_tokens]
    )
    token_indices = _lookup_indices(sets.items, np.concatenate([common, shingles]))
    shared_positions = np.flatnonzero(token_indices >= 0)
    token_sets = Sets(
        sets.keys,
        sets.sizes,
        tokens[token_indices[shared_positions]],
        np.searchsorted(shared_positions, sets.offsets),
    )
    return token_sets.to_parcels(
        np.repeat(
            _range_partition_ids(sets.keys, n_partitions), np.diff(token_sets.offsets)
        )
    )


def _assemble_candidate_sets(
    blocks: pa.Table, threshold: Fraction, n_partitions: int, n_segments: int
) -> Columns:
    """Merge the shared tokens of each set in a partition, dropping sets with too few to reach `threshold`."""
    partial_sets = Sets.from_parcels(blocks)
    order, group_offsets = partial_sets.by_identity()
    partial_sets = partial_sets.take(order)
    sets = Sets(
        partial_sets.keys[group_offsets[:-1]],
        partial_sets.sizes[group_offsets[:-1]],
        partial_sets.items,
        partial_sets.offsets[group_offsets],
    )
    slack = (
        np.diff(sets.offsets)
        + sets.sizes.astype(np.int64) * -threshold.numerator // threshold.denominator
    )
    sets = sets.take(np.flatnonzero(slack >= 0))
    slack = slack[slack >= 0]
    for set_tokens in np.split(sets.items, sets.offsets[1:-1]):
        set_tokens.sort()

    n_sets = len(slack)
    rows = offsets_to_row_indices(sets.offsets)
    frequency_classes, serials = np.divmod(sets.items, 1 << _SERIAL_BITS)
    typicality = (
        np.bincount(rows, np.log(frequency_classes), n_sets)
        / sets.sizes
        / np.log(_TOP_CLASS + 1)
    )
    rank = ((1 - typicality) * _TOP_CLASS).astype(np.int64)
    bit_indices = (mix64(sets.items.view(np.uint64)) % PARITY_BITS).astype(np.int64)
    parity = np.zeros(n_sets * PARITY_BITS // 64, np.int64)
    np.bitwise_xor.at(
        parity, (rows * PARITY_BITS + bit_indices) // 64, 1 << bit_indices % 64
    )
    segment_ids = (
        rows * n_segments + serials % n_partitions * n_segments // n_partitions
    )
    tokens_by_segment = sets.items.take(np.argsort(segment_ids, kind="stable"))
    segments = to_lists(
        tokens_by_segment,
        lengths_to_offsets(np.bincount(segment_ids, minlength=n_sets * n_segments)),
    )
    return {
        "node": rank << _SERIAL_BITS
        | np.arange(n_sets) * n_partitions + blocks["part"][0].as_py(),
        "key": sets.keys,
        "size": sets.sizes,
        "n_shared": np.diff(sets.offsets),
        "parity": to_binary(parity, np.arange(n_sets + 1) * PARITY_BITS // 64),
        "prefix": to_lists(
            sets.items.take(concat_ranges(sets.offsets[:-1], slack + 1)),
            lengths_to_offsets(slack + 1),
        ),
        "segments": to_lists(segments, np.arange(n_sets + 1) * n_segments),
    }


def find_candidate_sets(
    texts_df: DataFrame,
    common: np.ndarray,
    width: int,
    threshold: Fraction,
    n_partitions: int,
    n_segments: int,
) -> DataFrame:
    """Return one row per distinct set that shares at least `threshold` of its shingles with the rest of the corpus.

    `node` is a unique id. `segments` holds the `n_shared` tokens, grouped by fragment range. `prefix` holds just enough
    of the rarest tokens to guarantee that the prefixes of any two matching sets overlap (prefix filtering). `parity`
    has one bit for each of `PARITY_BITS` hash buckets, set when the bucket holds an odd number of the set's tokens.
    The output is deterministic for a given corpus, regardless of row order.
    """
    broadcast_common = texts_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(common)
    )

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches):
            yield _partition_into_fragments(
                build_shingle_sets(batch["text"], width).without_copies(),
                broadcast_common.value,
                n_partitions,
            )

    fragments_df = map_batches(
        texts_df.select("text"), _SHUFFLE_BLOCK_SCHEMA, partition_shingles
    )
    shared_tokens_df = map_parts(
        fragments_df,
        n_partitions,
        _SHUFFLE_BLOCK_SCHEMA,
        lambda blocks: _emit_shared_tokens(
            blocks, broadcast_common.value, n_partitions
        ),
    )
    return map_parts(
        shared_tokens_df,
        n_partitions,
        _CANDIDATE_SET_SCHEMA,
        lambda blocks: _assemble_candidate_sets(
            blocks, threshold, n_partitions, n_segments
        ),
    )
