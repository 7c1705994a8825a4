"""Test that packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.packing import assemble_sequences, pack_documents
from starmart.llm.packing_plan import (
    pack_best_fit_decreasing,
    build_linear_groups,
    plan_layouts,
)
from starmart.llm.tokenizing import ID_TYPE
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_extra_columns


def count_sequences(layouts):
    return sum(layout.count for layout in layouts)


def test_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups([(5, 1), (9, 1), (7, 3), (6, 1)], 3)
    expected = {9: [(9, 1), (7, 1)], 7: [(7, 2)], 6: [(6, 1), (5, 1)]}
    assert {size: list(runs) for size, runs in groups.items()} == expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)),
    st.integers(1, 12),
)
def test_planned_piece_counts_match_input_histogram(histogram, n_groups):
    planned_counts = Counter()
    for layout in plan_layouts(histogram, 40, n_groups, small_share=0.2):
        assert (
            0
            <= layout.free
            == 40 - sum(length * count for length, count in layout.runs)
            < 40
        )
        for length, count in layout.runs:
            planned_counts[length] += count * layout.count
    assert planned_counts == histogram


def test_planner_packs_best_fit_worst_case_optimally():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(pack_best_fit_decreasing([], list(histogram.items()), 100))
        == 1100
    )
    assert (
        count_sequences(plan_layouts(histogram, 100, n_groups=10, small_share=0.2))
        == 900
    )


def test_typical_corpus_wastes_less_than_one_percent():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 100_000).astype(int) % 1024 + 1
    layouts = plan_layouts(
        Counter(lengths.tolist()), 1024, n_groups=256, small_share=0.25
    )
    assert count_sequences(layouts) < 1.01 * lengths.sum() / 1024


def test_packs_edge_case_rows_densely_and_splits_only_oversized_documents(
    spark, tokenizer_file, library_ids
):
    input_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "length", "offset", "number"
    )
    packed = pack_documents(
        input_df, tokenizer_file, end_id=2, capacity=20, keep_ids=True
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }

    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array([*library_ids(text), 2], ID_TYPE)
        starts = [0, *range((len(ids) - 1) % 20 + 1, len(ids), 20)]
        chunks = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected.update(
            (doc_id, index, start, len(chunk), zlib.crc32(chunk))
            for index, (start, chunk) in chunks
        )
    assert Counter(row[:5] for row in pieces) == expected
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert max(map(len, sequences.values())) == 4 * 20
    assert sorted(sequences) == list(
        range(math.ceil(sum(row.length for row in pieces) / 20))
    )


def test_handles_empty_input_and_rejects_zero_capacity(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, end_id=2).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), tokenizer_file, end_id=2, capacity=0)
