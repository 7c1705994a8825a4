"""Test language identification and language shares on held-out, mixed and edge-case texts."""

from random import Random

import pyarrow as pa
import pytest

from starmart.llm.language_id import LanguageModel, train_language_model, with_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    rows = [
        (1, generate_text(rng, 300, language), language)
        for language in SYLLABLES
        for _ in range(5)
    ]
    return train_language_model(
        documents(
            spark, [*rows, (2, "ignored", None), (3, None, "east")], lang="string"
        )
    )


def test_identifies_language_of_unseen_monolingual_texts(model):
    rng, languages = Random(4), list(SYLLABLES) * 50
    predictions = model.identify(
        pa.array(
            [
                generate_text(rng, rng.randrange(4, 400), language)
                for language in languages
            ]
        )
    )
    assert predictions["languages"].to_pylist() == [
        [{"lang": language, "share": 1.0}] for language in languages
    ]
    assert predictions["score"].min() > 0.95


def test_estimates_mixed_language_shares_and_ignores_single_foreign_word(model):
    rng = Random(5)
    mixed_text = " ".join(
        generate_text(rng, n_words, language)
        for language, n_words in (("north", 100), ("east", 300), ("south", 600))
    )
    mixed_shares, noisy_shares = model.identify(
        pa.array([mixed_text, f"{generate_text(rng, 200)} ciónñ"])
    )["languages"].to_pylist()
    assert [entry["lang"] for entry in mixed_shares] == ["south", "east", "north"]
    assert [entry["share"] for entry in mixed_shares] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.03
    )
    assert noisy_shares == [{"lang": "north", "share": 1.0}]


def test_only_texts_without_letters_are_undetermined(spark, model):
    input_df = with_extra_columns(
        documents(spark, [*EDGE_CASE_ROWS, (50, "12 + 3 = \U0001f3b5")]),
        "lang_pred",
        "SCORE",
    )
    rows = with_languages(input_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert [
        (row.doc_id, row.score, row.languages) for row in rows if row.lang_pred == "und"
    ] == [(doc_id, 0.0, []) for doc_id in (0, 1, 2, 50)]
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1
        for row in rows
        if row.languages
    )
    assert with_languages(documents(spark, []), model).isEmpty()


def test_tie_resolves_to_first_language_with_half_score(model):
    predictions = LanguageModel(("a", "b"), model.log_probabilities[[0, 0]]).identify(
        pa.array(["some words"])
    )
    assert (predictions["lang_pred"].to_pylist(), predictions["score"].tolist()) == (
        ["a"],
        [0.5],
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(documents(spark, [], lang="string"))
    assert model.identify(pa.array(["some words"]))["lang_pred"].to_pylist() == ["und"]
