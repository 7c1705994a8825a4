"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Decoding returns raw bytes, because
a token sequence may start or end inside a character. Output columns replace existing columns of the same name; all
other columns pass through.
"""

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starmart.llm.batches import Columns, sanitize_utf8, with_computed
from starmart.llm.tokenizing import ID_TYPE

# The pre-tokenization pattern the rank files were built for. Each pre-token is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 16_384

_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)

# No pre-token continues from non-whitespace to whitespace, or from a letter or digit to punctuation. SPLIT_PATTERN has
# no lookbehind, and a lookahead only after whitespace, so splitting at these boundaries does not change the tokens.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=[!-/:-@、。，])"
)


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while start < len(text):
        boundary = (
            _SAFE_BOUNDARY.search(text, start + chunk_chars)
            if len(text) - start > chunk_chars
            else None
        )
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


class BytePairCodec:
    """A BPE encoder and decoder built from the contents of a rank file, without special tokens."""

    def __init__(self, rank_lines: bytes):
        entries = filter(None, map(bytes.split, rank_lines.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = self._split_by(SPLIT_PATTERN)

    def _split_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._split_by(r"[\s\S]+")

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 4 * CHUNK_CHARS:
            return self._encoding.encode_to_numpy(chunk, disallowed_special=()).astype(
                ID_TYPE, copy=False
            )
        # tiktoken's regex engine overflows its stack on very long runs, so pre-tokenize those here.
        return np.array(
            [
                i
                for pretoken in _PRETOKEN_PATTERN.findall(chunk)
                for i in self._unsplit.encode_ordinary(pretoken)
            ],
            ID_TYPE,
        )

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> bytes:
        """Encode text as packed token ids. The result does not depend on the chunk size."""
        return b"".join(
            self._encode_chunk(chunk).tobytes()
            for chunk in split_at_safe_boundaries(text, chunk_chars)
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token ids to raw bytes."""
        return self._encoding.decode_bytes(np.frombuffer(ids, ID_TYPE).tolist())


@lru_cache(maxsize=2)
def _get_worker_codec(rank_lines: bytes) -> BytePairCodec:
    return BytePairCodec(rank_lines)


def encode_texts(
    df: DataFrame,
    rank_file: str,
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize `text_col` and append the `ids` and `n_tokens` columns.

    Null or empty text produces no ids. Long text is encoded in chunks of about `chunk_chars`, without truncation.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_worker_codec(broadcast_ranks.value)
        encoded = [codec.encode(text, chunk_chars) for text in texts.to_pylist()]
        return {
            "ids": encoded,
            "n_tokens": [len(ids) // ID_TYPE.itemsize for ids in encoded],
        }

    return with_computed(
        df, sanitize_utf8(text_col), "ids binary, n_tokens long", encode_batch
    )


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode `ids_col` into a binary `decoded` column. Null decodes to empty bytes; an unknown id fails the job."""
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def decode_batch(values: pa.Array) -> Columns:
        return {
            "decoded": list(
                map(_get_worker_codec(broadcast_ranks.value).decode, values.to_pylist())
            )
        }

    return with_computed(
        df, coalesce(ids_col, lit(b"")), "decoded binary", decode_batch
    )
