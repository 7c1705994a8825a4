"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmart.llm.ragged import from_binary, to_binary

_SPACE_BYTES = b" \t\n\v\f\r"

# Lookup tables from byte to character class. A word is a run of bytes of the same class; class 0 is whitespace.
SPLIT_ON_WHITESPACE = bytes(byte not in _SPACE_BYTES for byte in range(256))
SPLIT_ON_WHITESPACE_AND_PUNCTUATION = bytes(
    0 if byte in _SPACE_BYTES else 1 if byte > 0x7F or chr(byte).isalnum() else 2
    for byte in range(256)
)


class Words(NamedTuple):
    """Dictionary-encoded words: the `distinct` values, an index into them per occurrence, and per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word occurrence."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        ).take(self.codes)


def split_words(texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE) -> Words:
    """Split texts into dictionary-encoded words. `texts` must not contain nulls."""
    data, offsets = from_binary(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes.take(boundaries[:-1]) > 0)
    encoded = to_binary(data, boundaries).take(word_indices).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries.take(word_indices), offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
