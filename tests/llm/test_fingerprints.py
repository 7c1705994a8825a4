"""Test scaled sketches against exact shingle sets."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat_ws

from starmart.llm import fingerprints
from starmart.llm.fingerprints import (
    containment,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_shingles,
    with_extra_columns,
)


def test_scale_one_keeps_all_shingles_of_edge_case_rows(spark):
    sketches = with_fingerprints(
        with_extra_columns(documents(spark, EDGE_CASE_ROWS), "sketch", "Fingerprint"),
        scale=1,
    )
    assert not any(
        node in get_physical_plan(sketches) for node in ("Python", "Arrow", "Exchange")
    )
    rows = sketches.collect()
    assert [len(row.sketch) for row in rows] == [
        len(get_shingles(text, 5)) for _, text in EDGE_CASE_ROWS
    ]
    assert [row.fingerprint for row in rows[:3]] == ["", "", ""]
    assert (
        rows[3].fingerprint
        == rows[4].fingerprint
        == rows[10].fingerprint
        != rows[11].fingerprint
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_sketches_support_containment_merging_and_downsampling(spark):
    rng = Random(1)
    passage = generate_text(rng, 800)
    rest = generate_text(rng, 30_000)
    other = generate_text(rng, 800)
    texts = documents(
        spark,
        [(1, passage, f"{rest} {passage}", f"{passage} {other}")],
        book="string",
        half="string",
    )
    sketches = texts.withColumns(
        {name: sketch(name) for name in texts.columns[1:]} | {"few": sketch("book", 32)}
    )
    result = sketches.select(
        "*",
        containment("text", "book").alias("inside"),
        containment("half", "book").alias("half_inside"),
        estimate_jaccard("text", "book").alias("alike"),
        fingerprints.merge("half", "book").alias("merged"),
        fingerprints.downsample_hashes("book", 32).alias("shrunk"),
    ).first()
    assert (result.inside, result.half_inside) == (1, pytest.approx(0.5, abs=0.1))
    assert result.alike == pytest.approx(800 / 30_800, rel=0.3)
    assert len(result.book) == pytest.approx(30_800 / fingerprints.SCALE, rel=0.1)
    assert (result.merged, result.shrunk) == (
        sorted({*result.half, *result.book}),
        result.few,
    )


def test_empty_sketch_only_matches_empty_sketch(spark):
    pairs = documents(
        spark, [(1, None, ""), (2, "", "word"), (3, "word", None)], other="string"
    )
    sketch_columns = sketch("text", 1), sketch("other", 1)
    similarities = pairs.select(
        "doc_id", containment(*sketch_columns), estimate_jaccard(*sketch_columns)
    )
    assert_rows_equal(similarities, [(1, 1.0, 1.0), (2, 0.0, 0.0), (3, 0.0, 0.0)])


def test_short_texts_have_distinct_fingerprints_and_merge_exactly(spark):
    pairs = documents(
        spark, [(n, f"one{n} two{n}", f"three{n}") for n in range(200)], other="string"
    )
    left = sketch("text", width=1)
    right = sketch("other", width=1)
    rows = pairs.select(
        fingerprints.sketch_to_hex(left).alias("fingerprint"),
        estimate_jaccard(left, right).alias("alike"),
        fingerprints.merge(left, right).alias("merged"),
        sketch(concat_ws(" ", "text", "other"), width=1).alias("together"),
    ).collect()
    assert len({row.fingerprint for row in rows}) == 200
    assert all(row.alike == 0 and row.merged == row.together for row in rows)


def test_containment_in_merged_corpus(spark):
    sketches = with_fingerprints(
        documents(spark, enumerate(["a b", "c d", "a c x y", None])), scale=1, width=1
    )
    corpus = fingerprints.merge_sketches(sketches.filter(col("doc_id") < 2))
    expected = [(0, 2, 1.0), (1, 2, 1.0), (2, 4, 0.5), (3, 0, 0.0)]
    assert_rows_equal(fingerprints.containment_in_corpus(sketches, corpus), expected)
