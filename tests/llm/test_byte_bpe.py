"""Test that byte-level BPE matches a reference tokenizer and round-trips exactly."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts
from starmart.llm.tokenizing import ID_TYPE, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_extra_columns

TEXT_FRAGMENTS = [*" \n\t\r,.'!aZ1é日、 　\x85\x1c", " ", "the", "'s", "'ll"]


@pytest.fixture(scope="module")
def rank_file():
    return resolve_vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(rank_file):
    return BytePairCodec(Path(rank_file).read_bytes())


def test_edge_case_rows_match_reference_and_round_trip(spark, rank_file, library_ids):
    input_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "N_TOKENS", "decoded"
    )
    rows = decode_ids(encode_texts(input_df, rank_file), rank_file).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == library_ids(row.text)
        assert (row.n_tokens, row.decoded, row["a.b"]) == (
            len(row.ids) // 4,
            (row.text or "").encode(),
            "mine",
        )


def test_handles_empty_input_and_null_ids(spark, rank_file):
    assert encode_texts(documents(spark, []), rank_file).isEmpty()
    assert (
        decode_ids(spark.sql("SELECT binary(NULL) AS ids"), rank_file).first().decoded
        == b""
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_chunking_at_safe_boundaries_preserves_token_ids(codec, text):
    assert codec.encode(text, chunk_chars=1) == codec.encode(text)


@pytest.mark.parametrize("run", [" ", "\n", "ab", "7"])
def test_long_text_without_chunk_boundary_matches_reference(codec, library_ids, run):
    text = f"x{run * 70_000}y's"
    assert np.frombuffer(codec.encode(text), ID_TYPE).tolist() == library_ids(text)


def test_ids_split_mid_character_decode_to_partial_bytes(codec):
    ids = codec.encode("\U0001f3b5")
    assert (
        b""
        != codec.decode(ids[:4])
        != "\U0001f3b5".encode()
        == codec.decode(ids[:4]) + codec.decode(ids[4:])
    )
