"""Pack documents into fixed-length training sequences, splitting only those longer than a sequence.

Texts are tokenized map-side and never shuffled. A single packing plan for the whole corpus is built from the
histogram of piece lengths. The pieces and the plan's slots are both numbered in length order, and each piece is
assigned to the slot with the same number.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from starmart.llm.batches import (
    Columns,
    map_batches,
    sanitize_utf8,
    limit_arrow_batch_size,
    text_slices,
)
from starmart.llm.packing_plan import Layout, plan_layouts
from starmart.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
)
from starmart.llm.tokenizing import Encode, make_document_encoder
from starmart.operators.serial import with_serial
from starmart.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _split_into_pieces(batch: pa.RecordBatch, encode: Encode, capacity: int) -> Columns:
    token_ids, offsets = encode(batch["text"])
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_index = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_index = concat_ranges(0, piece_counts)
    boundaries = np.append(
        0,
        offsets[doc_index + 1] - (piece_counts[doc_index] - 1 - piece_index) * capacity,
    )
    return {
        "doc_id": batch["doc_id"].take(doc_index),
        "piece": piece_index,
        "start": boundaries[:-1] - offsets[doc_index],
        "length": np.diff(boundaries),
        "ids_crc32": [
            zlib.crc32(token_ids[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ],
        "ids": to_binary(token_ids, boundaries),
    }


class _SlotIndex:
    """An index of a packing plan's slots, sorted by length, with one entry per run of each layout."""

    def __init__(self, layouts: list[Layout]):
        entries, sequence_id = [], 0
        for layout in layouts:
            offset = 0
            for length, n_pieces in layout.runs:
                entries.append(
                    (length, sequence_id, offset, n_pieces, n_pieces * layout.count)
                )
                offset += length * n_pieces
            sequence_id += layout.count
        self._entries = np.array(sorted(entries), np.int64).reshape(-1, 5)
        self._firsts = lengths_to_offsets(self._entries[:, 4])

    def find(self, slot_numbers: np.ndarray) -> Columns:
        """Look up the sequence id and offset for each slot number."""
        entry_index = np.searchsorted(self._firsts, slot_numbers, "right") - 1
        length, first_sequence, first_offset, n_pieces, _ = self._entries[entry_index].T
        sequence_index, index_in_run = np.divmod(
            slot_numbers - self._firsts[entry_index], n_pieces
        )
        return {
            "sequence_id": first_sequence + sequence_index,
            "offset": first_offset + index_in_run * length,
        }


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    n_groups: int = 256,
    small_share: float = 0.25,
    keep_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`, plus `ids` if
    `keep_ids` is set.

    A document is encoded as its token ids followed by `end_id`, so a null or empty text yields one token. Only
    documents longer than `capacity` are split: the first piece holds the remainder and the others are full.
    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces longer than `small_share` of the
    capacity are rounded up to at most `n_groups` distinct lengths for planning; more groups give a tighter packing.

    Every row is packed, including duplicates and rows with null ids. Pieces of equal length are assigned to slots in
    document id order. Empty input produces no rows. Other columns are ignored.
    """
    if capacity < 1 or n_groups < 1:
        raise ValueError("capacity and n_groups must be positive")
    encode = make_document_encoder(documents.sparkSession, tokenizer_file, end_id)
    ids_field = ", ids binary" if keep_ids else ""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _split_into_pieces(batch, encode, capacity)
            for batch in text_slices(batches)
        )

    texts = documents.select(
        col(doc_id).alias("doc_id"), sanitize_utf8(text).alias("text")
    )
    with limit_arrow_batch_size(documents.sparkSession):
        pieces = materialize(
            map_batches(texts, _PIECE_SCHEMA + ids_field, split_documents), "pieces"
        )
    histogram = dict(pieces.groupBy("length").count().collect())
    slot_index = _SlotIndex(plan_layouts(histogram, capacity, n_groups, small_share))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield dict(zip(batch.column_names, batch.columns)) | slot_index.find(
                batch["number"].to_numpy()
            )

    numbered = with_serial(
        pieces, "number", 0, ["length", "doc_id", "piece", "start", "ids_crc32"]
    )
    return map_batches(
        numbered,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long{ids_field}",
        assign_slots,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed with `keep_ids=True` into `ids`, `doc_ids` and `lengths` per `sequence_id`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )
