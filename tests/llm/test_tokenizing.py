"""Tests that per-word encoding matches full-text encoding by the `tokenizers` library."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import tokenizing

TEXT_FRAGMENTS = [
    *" \n\t\r,.'aZ1é日 　 \x85\x1c",
    " ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "x" * 60,
]


def split(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenizing.CachingWordEncoder(Path(tokenizer_file).read_text())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=8
    )
)
def test_matches_reference_on_mixed_whitespace_and_punctuation(
    encoder, library_ids, texts
):
    assert split(*encoder.encode(pa.array(texts, pa.string()))) == list(
        map(library_ids, texts)
    )


def test_trailing_newlines_are_encoded_independently_of_next_text(encoder, library_ids):
    texts = ["", "\n\n", ",", "The end.\n\n", "", "Next"]
    assert split(*encoder.encode(pa.array(texts))) == list(map(library_ids, texts))


def test_cache_eviction_preserves_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 10)
    text = " ".join(f"w{i}" for i in range(500))
    assert [split(*encoder.encode(pa.array([text]))) for _ in range(2)] == [
        [library_ids(text)]
    ] * 2


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = tokenizing.resolve_vocabulary_path("word_bpe_49k.json")
    text = "Some  Words, here."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert split(
        *tokenizing.make_document_encoder(spark, path, end_id=9)(pa.array([text, ""]))
    ) == [[*expected, 9], [9]]
