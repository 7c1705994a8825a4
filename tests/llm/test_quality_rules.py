"""Tests for quality metrics against a pure-Python reference, and for host-level filtering on synthetic hosts."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from starmart.llm.quality_rules import (
    SYMBOLS,
    fit_prior,
    with_base_rules,
    with_host_verdicts,
)
from starmart.operators.frames import create_literal_df
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_extra_columns, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CHECKED_COLUMNS = {"source": "string", "base_failed": "boolean"}


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_symbols = sum(map(text.count, SYMBOLS))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases_and_random_texts(spark):
    rng = Random(7)
    texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "#"], (9, 9, 1, 2, 1), k=size))
        for size in range(80)
    ]
    texts += [
        " ".join(["v w x y z", *map(str, range(size)), "v w x y z"])
        for size in (39, 40)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    checked_df = with_base_rules(
        with_extra_columns(documents(spark, rows), "N_WORDS", "base_failed")
    )
    assert not any(
        node in get_physical_plan(checked_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    assert_rows_equal(
        checked_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_rejects_large_low_quality_host_but_not_small_one(spark):
    hosts = {"spam": (80, 20), "tiny": (2, 1), "huge": (40, 400), None: (9, 1)}
    hosts |= {f"site{n}": (1, 19) for n in range(20)}
    rows = [
        (host, failed)
        for host, (n_failed, n_passed) in hosts.items()
        for failed in [True] * n_failed + [False] * n_passed
    ]
    checked_df = with_extra_columns(
        create_literal_df(spark, [*rows, ("site0", None)], CHECKED_COLUMNS),
        "host",
        "kept",
    )
    results = with_host_verdicts(checked_df, "source").collect()
    expected_counts = {
        host: n_passed for host, (_, n_passed) in hosts.items() if host != "spam"
    } | {"site0": 20}
    assert Counter(row.source for row in results if row.kept) == expected_counts
    assert len(results) == len(rows) + 1
    assert all(
        row.host == "mine" and (row.host_failure_rate is None) == (row.source is None)
        for row in results
    )


def test_failure_rate_at_threshold_passes_and_empty_input_returns_no_rows(spark):
    result_df = with_host_verdicts(
        create_literal_df(spark, [("only", True), ("only", False)], CHECKED_COLUMNS),
        "source",
    )
    assert_rows_equal(
        result_df, [("only", True, 0.5, False), ("only", False, 0.5, True)]
    )
    assert with_host_verdicts(
        with_base_rules(documents(spark, [], source="string")), "source"
    ).isEmpty()


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 200, 4000)
    rows = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    )
    prior = fit_prior(
        create_literal_df(spark, rows, {"n_documents": "bigint", "n_failed": "bigint"})
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)
