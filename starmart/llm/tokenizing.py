"""Tokenization with a `tokenizers` library file, for sequence packing and token files.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.batches import slices
from starmart.llm.ragged import from_binary, lengths_to_offsets, to_binary
from starmart.llm.worker_memory import cached_while_used

ID_TYPE = np.dtype("<u4")

# Per-worker word cache limits: the entry count that triggers eviction, and the maximum word size in bytes.
REMEMBERED_WORDS = 750_000
MAX_CACHED_WORD_BYTES = 48

# The library's encodings use on the order of a hundred bytes per token, and each string has a fixed overhead.
BYTES_PER_ENCODE_CALL = 256 << 10
WORDS_PER_STRING = 64

# UTF-8 lead bytes that cannot start a whitespace character. Unicode spaces start with C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def get_vocabulary_size(tokenizer_file: str) -> int:
    """Return the tokenizer's largest token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether every token encodes one byte per character and no token crosses a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            model.get(option)
            for option in ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed directly before a visible character. A token always starts at these positions."""
    is_word_start = np.zeros(len(data) + 1, bool)
    separator_indices = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_word_start[separator_indices] = _IS_VISIBLE_LEAD_BYTE[
        data[separator_indices + 1]
    ]
    return is_word_start


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, word starts, and commas or periods after a lowercase letter."""
    is_boundary = _mark_word_starts(data)
    # The last byte of a text cannot start a word, because the following byte belongs to the next text.
    is_boundary[offsets - 1] = False
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Encoder that passes whole texts to the `tokenizers` library. Works with any tokenizer."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        encoded = []
        for batch_slice in slices(texts, BYTES_PER_ENCODE_CALL):
            strings = texts[batch_slice].cast(pa.large_string()).to_pylist()
            results = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded += [np.array(result.ids, ID_TYPE) for result in results]
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )


class CachingWordEncoder(TextEncoder):
    """Encoder that tokenizes only uncached words. Equivalent to `TextEncoder` for plain byte-level tokenizers."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Use packed arrays, since a Python object for each word and its ids would take several times the memory.
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cached_words = self._known_words
        cached_ids = self._known_ids
        if len(cached_words) > REMEMBERED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries and keep the oldest.
            cached_words = cached_words[: REMEMBERED_WORDS // 2]
            cached_ids = cached_ids[: REMEMBERED_WORDS // 2]
        indices = pc.index_in(cached_words, words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words)
        is_cacheable = pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
        self._known_words = pa.concat_arrays(
            [cached_words, new_words.filter(is_cacheable)]
        )
        self._known_ids = pa.concat_arrays([cached_ids, new_ids.filter(is_cacheable)])
        return pa.concat_arrays([cached_ids.filter(indices.is_valid()), new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Words are concatenated for encoding, then split by byte offset."""
        data, offsets = from_binary(words)
        joins_previous = _mark_word_starts(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        joins_previous[::WORDS_PER_STRING] = False
        ids, _ = super().encode(to_binary(data, offsets[~joins_previous]))
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@cached_while_used
def _get_worker_encoder(definition: str) -> TextEncoder:
    return (
        CachingWordEncoder
        if _is_plain_byte_level(json.loads(definition))
        else TextEncoder
    )(definition)


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Encode:
    """Build an executor-side function that returns token ids and offsets, appending `end_id` after each text.

    The tokenizer adds no special tokens, and special token strings in the input are encoded as ordinary text.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _get_worker_encoder(definition.value).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode
