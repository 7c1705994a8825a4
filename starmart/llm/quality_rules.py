"""Rules on single documents, and verdicts on the hosts they come from, in built-in functions only.

A host whose documents mostly break the rules is likely to be a spam or template site, so its other documents go too.
Failure rates are shrunk towards a beta prior that is fitted to all hosts: one bad document does not condemn a small
host, while a large host is judged by its own record.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    zeroifnull,
)

from starmart.llm.columns import (
    WHITESPACE_CHARS,
    let,
    text_or_empty,
    shingle_hashes,
    with_struct_fields,
    words,
)
from starmart.operators.frames import unique_column_name
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5

# The prior counts as at least and at most this many documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """The failure rate expected of an unseen host, and how many documents that expectation is worth."""

    mean: float
    strength: float


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(lines, lambda kept: size(kept) - size(array_distinct(kept)))


def _find_duplicate_positions(hashes: Column) -> Column:
    """The ascending positions of the hashes that occur more than once; sorting brings those side by side."""

    def twins(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(ordered, at - 1)["hash"], get(ordered, at + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    return let(sort_array(windows), twins)


def _count_covered_words(starts: Column) -> Column:
    """The number of words under windows with these ascending starts."""
    gains = transform(
        starts, lambda start, at: least(start - get(starts, at - 1), lit(WINDOW_WORDS))
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)


def _count_repeated_words(hashes: Column) -> Column:
    has_repeats = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_repeats, let(_find_duplicate_positions(hashes), _count_covered_words)
    ).otherwise(0)


def _compute_text_metrics(text: Column, all_words: Column) -> Column:
    measures = {
        "n_words": size(all_words),
        "word_chars": length(array_join(all_words, "")),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": let(
            shingle_hashes(all_words, WINDOW_WORDS), _count_repeated_words
        ),
    }
    return struct(*(value.cast("long").alias(name) for name, value in measures.items()))


def with_base_rules(
    documents: DataFrame,
    text: str = "text",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Append measures of each whole text, and `base_failed` if it has too few words or too many repeated ones.

    The measures are `n_words`, `word_chars` (code points in words), `n_symbols` (characters of `SYMBOLS`),
    `n_dup_lines` (lines with a word that equal an earlier line) and `n_repeat_words` (words in five-word windows
    that occur twice or more, compared by 64-bit hash). A null or empty text measures 0 and fails. Results replace
    columns of the same names. Nothing is shuffled; repeated rows stay repeated, and an empty table stays empty.
    """
    whole = text_or_empty(text)
    measured = with_struct_fields(
        documents,
        let(words(whole), lambda all_words: _compute_text_metrics(whole, all_words)),
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return measured.withColumn(
        "base_failed", (col("n_words") < min_words) | too_repetitive
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' `n_documents` and `n_failed` by the method of moments (Kleinman, 1973).

    Each host has the same weight, so one that holds a third of the corpus does not set the standard for the others.
    The strength follows from how much more the rates vary than the hosts' sizes explain.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, chance = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_documents"))
    ).first()
    weakest, strongest = PRIOR_STRENGTHS
    if not variance or chance == 1:
        return BetaPrior(mean or 0.0, strongest)
    correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    return BetaPrior(mean, max(weakest, 1 / max(correlation, 1 / (strongest + 1)) - 1))


def compute_host_failure_rates(
    checked: DataFrame, host: str, failed: str = "base_failed"
) -> DataFrame:
    """`host`, `n_documents`, `n_failed` and the shrunk `host_failure_rate` of each host that is not null."""
    counts = checked.filter(col(host).isNotNull()).groupBy(col(host).alias("host"))
    hosts = materialize(
        counts.agg(count("*").alias("n_documents"), count_if(failed).alias("n_failed")),
        "hosts",
    )
    prior = fit_prior(hosts)
    shrunk = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_documents") + prior.strength
    )
    return hosts.withColumn("host_failure_rate", F.round(shrunk, 12))


def with_host_verdicts(
    checked: DataFrame,
    host: str,
    failed: str = "base_failed",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Append `host_failure_rate`, and `kept` unless the row failed or that rate is above `max_failure_rate`.

    A row without a host has no rate and is judged alone, and a null in `failed` is no failure. A rate exactly at
    the limit passes. Repeated rows each count, an empty table stays empty, and results replace their namesakes.
    The rows are written to scratch space so that the rules run once; drop the text first if it is not needed.
    """
    rows = materialize(checked.drop("host_failure_rate", "kept"), "checked")
    key = unique_column_name("host", rows)
    rates = compute_host_failure_rates(rows, host, failed).select(
        col("host").alias(key), "host_failure_rate"
    )
    rated = lookup_join(rows.withColumn(key, col(host)), rates, [key]).drop(key)
    bad_host = zeroifnull("host_failure_rate") > max_failure_rate
    return rated.withColumn("kept", ~coalesce(failed, lit(False)) & ~bad_host)
