"""Tests for the quality classifier on held-out texts and edge cases. Low-quality samples are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import quality_classifier
from starmart.llm.learning import sigmoid
from starmart.llm.quality_classifier import (
    fit_temperature,
    pool_word_vectors,
    train_quality_model,
    with_quality_scores,
)
from starmart.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_extra_columns,
)

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


def generate_labelled_text(rng, doc_id):
    text = generate_text(rng, rng.randrange(30, 200), rng.choice(list(SYLLABLES)))
    low_quality_texts = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 80,
    )
    return (low_quality_texts[doc_id % 3], 0) if doc_id % 4 == 0 else (text, 1)


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    rng = Random(2)
    examples = {
        doc_id: generate_labelled_text(rng, doc_id) for doc_id in range(100, 700)
    }
    corpus_df = documents(
        spark,
        [*EDGE_CASE_ROWS, *((doc_id, text) for doc_id, (text, _) in examples.items())],
    )
    labels = [
        (doc_id, label) for doc_id, (_, label) in examples.items() if doc_id < 500
    ]
    labels_df = create_literal_df(
        spark,
        [*labels, *labels[:9], (100, 1), (3, None), (None, 1), (4, 7), (999, 0)],
        LABEL_COLUMNS,
    )

    model = train_quality_model(
        with_extra_columns(corpus_df, "label", "id", "features"),
        labels_df,
        max_labelled=300,
    )
    rows = with_quality_scores(
        with_extra_columns(corpus_df, "Score", "predicted"), model
    ).collect()

    edge_cases = rows[: len(EDGE_CASE_ROWS)]
    held_out = rows[-200:]
    assert (
        np.mean([row.predicted == examples[row.doc_id][1] for row in held_out]) >= 0.98
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (edge_cases[0].score, edge_cases[3].score) == (
        edge_cases[1].score,
        edge_cases[10].score,
    )


def test_scores_default_to_half_without_training_data(spark):
    model = train_quality_model(
        documents(spark, []), create_literal_df(spark, [], LABEL_COLUMNS)
    )
    assert model.score(pa.array(["", "some text"])).tolist() == [0.5, 0.5]
    assert with_quality_scores(documents(spark, []), model).isEmpty()


def test_pooling_is_independent_of_block_size(monkeypatch):
    vectors = np.random.default_rng(0).normal(
        size=(quality_classifier.WORD_BUCKETS, quality_classifier.DIMENSIONS)
    )
    texts = pa.array([generate_text(Random(1), size) for size in (0, 1, 7, 8, 500)])
    expected = pool_word_vectors(vectors, texts)
    monkeypatch.setattr(quality_classifier, "_POOLING_BLOCK", 7)
    assert pool_word_vectors(vectors, texts) == pytest.approx(expected)


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)
