"""Tests that token files store the reference tokenizer's exact IDs, in order, in the documented binary format."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import stream_vbyte
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import ID_TYPE
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_extra_columns


def test_stream_vbyte_encodes_expected_bytes_and_rejects_truncated_data():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255])
    )
    assert (control.tolist(), data.tolist()) == ([0b11100100, 0], [*range(1, 11), 255])
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data[:-1], 5)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, ID_TYPE)), len(values)
        ).tolist()
        == values
    )


def test_edge_cases_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_file, library_ids
):
    output_dir = tmp_path / "token files"
    input_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "ids", "digest", "start"
    )
    write_token_files(
        input_df, str(output_dir), tokenizer_file, end_id=70_000, shard_tokens=12
    )
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    stored = [
        (row.doc_id, tuple(np.frombuffer(row.ids, ID_TYPE).tolist())) for row in rows
    ]
    assert Counter(stored) == Counter(
        (doc_id, (*library_ids(text), 70_000)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [len(ids) for _, ids in stored]
    ).tolist()
    counts = Counter(token for _, ids in stored for token in ids)
    assert np.fromfile(output_dir / "ranks.u32", ID_TYPE).tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        sum(shard.stat().st_size for shard in (output_dir / "shards").iterdir())
        < 2 * counts.total()
    )
    with pytest.raises(FileExistsError):
        write_token_files(input_df, str(output_dir), tokenizer_file, end_id=0)


def test_empty_input_round_trip(spark, tmp_path, tokenizer_file):
    write_token_files(
        documents(spark, []), f"{tmp_path}/tokens", tokenizer_file, end_id=0
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
