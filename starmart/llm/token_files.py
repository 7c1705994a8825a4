"""Read and write compact binary files of token ids, sorted by document id.

Each token id is replaced by its frequency rank in the corpus (most frequent first), so most tokens take one byte in
Stream VByte. All numbers are little-endian. The output directory contains:

- `ranks.u32`: the mapping from rank to token id.
- `shards/<partition>-<number>.svb`: the magic bytes `SVB1`, 4 bytes of padding, the document and token counts
  (64 bits each), a 17-byte index entry per document (id, token count, null-id flag), the control bytes,
  and the data bytes.
- `manifest/`: Parquet rows of `shard`, `n_documents`, `n_tokens` and `start` (the number of tokens in earlier shards).
  The manifest is written last, so a directory without one is incomplete.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    substring_index,
    xxhash64,
    zeroifnull,
)

from starmart.llm import stream_vbyte
from starmart.llm.batches import Columns, map_batches, sanitize_utf8, text_slices
from starmart.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    iter_row_slices,
    to_binary,
)
from starmart.llm.tokenizing import ID_TYPE, make_document_encoder, get_vocabulary_size
from starmart.session import shuffle_partitions
from starmart.sources import storage, task_files
from starmart.sources.scratch import materialize, transient_scratch

SHARD_TOKENS = 2_000_000

_MAGIC_BYTES = b"SVB1"
_HEADER = struct.Struct("<4s4xQQ")
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")]
)
_MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long"


def serialize_shard(doc_ids: pa.Array, ranks: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialize document ids and their token ranks to the shard file format."""
    entries = np.empty(len(doc_ids), _INDEX_ENTRY_DTYPE)
    entries["doc_id"], entries["n_tokens"] = doc_ids.fill_null(0), np.diff(offsets)
    entries["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return b"".join(
        [
            _HEADER.pack(_MAGIC_BYTES, len(entries), len(ranks)),
            entries.tobytes(),
            *stream_vbyte.encode(ranks),
        ]
    )


def deserialize_shard(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a shard file into document ids, token ranks and per-document offsets."""
    magic, n_documents, n_tokens = _HEADER.unpack_from(content)
    if magic != _MAGIC_BYTES:
        raise ValueError("not a shard of token ids")
    entries = np.frombuffer(content, _INDEX_ENTRY_DTYPE, n_documents, _HEADER.size)
    encoded = np.frombuffer(content, np.uint8, offset=_HEADER.size + entries.nbytes)
    ranks = stream_vbyte.decode(
        *np.split(encoded, [stream_vbyte.count_control_bytes(n_tokens)]), n_tokens
    )
    return (
        pa.array(entries["doc_id"].copy(), mask=entries["is_null"].copy()),
        ranks,
        lengths_to_offsets(entries["n_tokens"]),
    )


def _collect_ids_by_frequency(
    staged_df: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the token ids in use by descending frequency, then by id. The collect is bounded by vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, from_binary(batch["ids"], id_type)[0], 1)
        yield {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    totals = (
        map_batches(staged_df.select("ids"), "id long, uses long", count_tokens)
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    ids, frequencies = (column.to_numpy() for column in totals.columns)
    return ids[np.lexsort((ids, -frequencies))].astype(ID_TYPE)


def _write_shards(
    sorted_df: DataFrame,
    folder: str,
    id_type: np.dtype,
    id_to_rank: np.ndarray,
    shard_tokens: int,
) -> DataFrame:
    """Write the shards and return one manifest row for each. Task retries write identical bytes to the same paths."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_index = 0
        for batch in batches:
            for row_slice in iter_row_slices(
                from_binary(batch["ids"], id_type)[1], shard_tokens
            ):
                ids, offsets = from_binary(batch["ids"][row_slice], id_type)
                filename = (
                    f"{TaskContext.get().partitionId():07d}-{shard_index:07d}.svb"
                )
                task_files.write(
                    f"{folder}/shards/{filename}",
                    serialize_shard(
                        batch["doc_id"][row_slice], id_to_rank[ids], offsets
                    ),
                )
                shard_index += 1
                yield {
                    "shard": [filename],
                    "n_documents": [len(offsets) - 1],
                    "n_tokens": [len(ids)],
                }

    return materialize(
        map_batches(sorted_df, _MANIFEST_SCHEMA, write_partition), "shards"
    )


def _with_start_offsets(shards_df: DataFrame) -> DataFrame:
    """Add each shard's global `start` offset using prefix sums within each partition and over partition totals."""
    preceding_rows = (Window.unboundedPreceding, -1)
    shards_df = shards_df.withColumn("part", substring_index("shard", "-", 1))
    partitions_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions_df = partitions_df.select(
        "part",
        F.sum("size")
        .over(Window.orderBy("part").rowsBetween(*preceding_rows))
        .alias("earlier"),
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("shard").rowsBetween(*preceding_rows)
    )
    start = zeroifnull("earlier") + zeroifnull(local_offset)
    return shards_df.join(partitions_df, "part").select(
        "shard", "n_documents", "n_tokens", start.alias("start")
    )


@transient_scratch()
def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text once, append `end_id`, and write the token ids to `folder`, which must not already exist.

    Null or empty text is stored as just `end_id`. Documents are never split: a shard holds up to `shard_tokens` tokens
    or a single oversized document. Null document ids sort first. Rows with duplicate ids are all stored, ordered by
    a hash of their tokens. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    encode = make_document_encoder(spark, tokenizer_file, end_id)
    vocab_size = max(get_vocabulary_size(tokenizer_file), end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches):
            ids, offsets = encode(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "ids": to_binary(ids.astype(id_type), offsets),
            }

    texts_df = documents.select(
        col(doc_id).alias("doc_id"), sanitize_utf8(text).alias("text")
    )
    staged_df = materialize(
        map_batches(texts_df, "doc_id long, ids binary", tokenize),
        "tokens",
        compression="zstd",
    )
    ranked_ids = _collect_ids_by_frequency(staged_df, id_type, vocab_size)
    storage.write_bytes(spark, f"{folder}/ranks.u32", ranked_ids.tobytes())
    id_to_rank = np.zeros(vocab_size, ID_TYPE)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

    # Break ties on the source partition id so a large group of identical rows can span several ranges, avoiding skew.
    sort_keys = ["doc_id", "digest", "origin"]
    keyed_df = staged_df.withColumns(
        {"digest": xxhash64("ids"), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    _with_start_offsets(
        _write_shards(sorted_df, folder, id_type, id_to_rank, shard_tokens)
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` (global token offset), `n_tokens` and original token `ids`."""
    folder = storage.qualify_path(spark, folder)
    rank_to_id = np.frombuffer(
        storage.read_bytes(spark, f"{folder}/ranks.u32"), ID_TYPE
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, ranks, offsets = deserialize_shard(
                task_files.read(f"{folder}/shards/{entry['shard']}")
            )
            ids = to_binary(rank_to_id.take(ranks), offsets)
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }

    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    repartitioned_df = manifest_df.repartitionByRange(
        shuffle_partitions(spark), "shard"
    )
    return map_batches(
        repartitioned_df,
        "doc_id long, start long, n_tokens long, ids binary",
        read_shards,
    )
