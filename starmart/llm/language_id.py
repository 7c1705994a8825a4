"""Language identification with support for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each word is assumed to come from one language, with a likelihood given by its byte n-grams. Expectation-maximisation
(EM) estimates a document's language proportions. Selection starts with the best single language and adds another
only if it improves the log-likelihood by more than a penalty that is logarithmic in the document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm.batches import SLICE_BYTES, Columns, sanitize_utf8, with_computed
from starmart.llm.learning import aggregate_corpus_counts
from starmart.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_lists,
)
from starmart.llm.words import Words, split_words

UNDETERMINED = "und"

NGRAM_ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
MAX_LANGUAGES = 256
PENALTY = 3.0

# Cap each word's log-likelihood ratio against a language, since names and loan words occur in every language.
_MAX_EVIDENCE = 8.0
_SMOOTHING = 0.05
_EM_STEPS = 50
_EM_TOLERANCE = 2e-3

# Words are runs of ASCII letters and non-ASCII bytes; digits and punctuation carry no language signal.
_LETTER_BYTE_CLASSES = bytes(byte > 0x7F or chr(byte).isalpha() for byte in range(256))
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _LETTER_BYTE_CLASSES)


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and word offsets for each n-gram order.

    One n-gram ends at each byte of a word and at its trailing space. N-grams are zero-padded at the start of a word.
    """
    data, offsets = from_binary(words)
    data = np.insert(data, offsets[1:], ord(" ")).astype(np.uint32)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros_like(data)
    for order in NGRAM_ORDERS:
        ngrams = np.roll(ngrams, 1)
        ngrams[offsets[:-1]] = 0
        ngrams = ngrams << 8 | data
        yield (ngrams * np.uint32(2 * order + 1) * np.uint32(0x9E3779B1)) >> (
            32 - BUCKET_BITS
        ), offsets


class _Evidence:
    """Word likelihoods for a batch of non-empty documents, with a row per language and a column per word."""

    def __init__(self, likelihoods: np.ndarray, lengths: np.ndarray):
        self.likelihoods = likelihoods
        self.lengths = lengths
        self.starts = lengths_to_offsets(lengths)[:-1]

    def of(self, documents: np.ndarray) -> "_Evidence":
        """Return the evidence for the selected documents."""
        lengths = self.lengths[documents]
        return _Evidence(
            self.likelihoods.take(
                concat_ranges(self.starts[documents], lengths), axis=1
            ),
            lengths,
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by document."""
        return np.add.reduceat(word_values, self.starts, axis=-1)

    def weighted(self, shares: np.ndarray) -> np.ndarray:
        """Return the joint probability of each language and word, given each document's language shares."""
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.lengths, axis=1
        )

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood under the given language shares."""
        return self.totals(np.log(self.weighted(shares).sum(axis=0)))

    def fit_shares(self, allowed: np.ndarray) -> np.ndarray:
        """Fit the shares of each document's allowed languages with EM, skipping documents once they converge."""
        shares = allowed / allowed.sum(axis=0)
        active = np.arange(len(self.lengths))
        evidence = self
        for _ in range(_EM_STEPS):
            joint = evidence.weighted(shares[:, active])
            updated = evidence.totals(joint / joint.sum(axis=0)) / evidence.lengths
            unconverged = (
                np.abs(updated - shares[:, active]).max(axis=0) > _EM_TOLERANCE
            )
            shares[:, active] = updated
            if not unconverged.any():
                break
            if not unconverged.all():
                active = active[unconverged]
                evidence = evidence.of(unconverged)
        return shares


def _select_languages(
    evidence: _Evidence, monolingual_loglik: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages greedily and return their shares, given the log-likelihood of each language on its own.

    Languages are tried in descending order of their share in the full mixture. That mixture's likelihood is also an
    upper bound for any subset, so the search stops immediately for monolingual documents.
    """
    selected = np.arange(len(monolingual_loglik))[:, None] == monolingual_loglik.argmax(
        axis=0
    )
    shares = selected.astype(float)
    best_loglik = monolingual_loglik.max(axis=0)
    min_gain = penalty * np.log(evidence.lengths + 1)
    full_mixture = evidence.fit_shares(np.ones_like(selected))
    upper_bound = evidence.log_likelihood(full_mixture)
    for candidates in np.argsort(
        np.where(selected, 1, -full_mixture), axis=0, kind="stable"
    )[:-1]:
        active = np.flatnonzero(upper_bound - best_loglik > min_gain)
        if not active.size:
            break
        active_evidence = evidence.of(active)
        allowed = selected[:, active]
        allowed[candidates[active], np.arange(len(active))] = True
        trial_shares = active_evidence.fit_shares(allowed)
        trial_loglik = active_evidence.log_likelihood(trial_shares)
        accepted = trial_loglik - best_loglik[active] > min_gain[active]
        improved = active[accepted]
        selected[:, improved], shares[:, improved], best_loglik[improved] = (
            allowed[:, accepted],
            trial_shares[:, accepted],
            trial_loglik[accepted],
        )
    return shares


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with sorted `languages` and one 256 KB row of log-probabilities per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its most likely language."""
        scores = sum(
            np.add.reduceat(
                self.log_probabilities.take(buckets, axis=1), offsets[:-1], axis=1
            )
            for buckets, offsets in _hash_ngrams(words)
        )
        return np.maximum(
            (scores - scores.max(axis=0)) / len(NGRAM_ORDERS), -_MAX_EVIDENCE
        )

    def identify(self, texts: pa.Array, penalty: float = PENALTY) -> Columns:
        """Compute the output columns of `with_languages` for a batch of texts."""
        shares = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if rows_with_letters.size and self.languages:
            words = _split_lowercase_words(texts.take(rows_with_letters))
            word_scores = self._word_scores(words.distinct)
            evidence = _Evidence(
                np.exp(word_scores).take(words.codes, axis=1), np.diff(words.offsets)
            )
            monolingual_loglik = evidence.totals(word_scores.take(words.codes, axis=1))
            selected_shares = _select_languages(evidence, monolingual_loglik, penalty)
            unselected_odds = np.where(
                selected_shares > 0,
                0,
                np.exp(monolingual_loglik - monolingual_loglik.max(axis=0)),
            ).sum(axis=0)
            shares[rows_with_letters, 1:], scores[rows_with_letters] = (
                selected_shares.T,
                selected_shares.max(axis=0) / (1 + unselected_odds),
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        rows, lang_indices = np.nonzero(shares)
        lang_indices = lang_indices[np.lexsort((-shares[rows, lang_indices], rows))]
        entries = pa.StructArray.from_arrays(
            [labels.take(lang_indices), shares[rows, lang_indices].round(6)],
            ["lang", "share"],
        )
        return {
            "lang_pred": labels.take(shares.argmax(axis=1)),
            "score": scores.clip(0, 1).round(6),
            "languages": to_lists(
                entries, lengths_to_offsets(np.count_nonzero(shares, axis=1))
            ),
        }


def train_language_model(
    documents: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Train on n-gram counts from the full text of every row with a non-null language, including duplicate rows."""
    labelled = documents.select(
        sanitize_utf8(text).alias("text"), col(lang).alias("lang")
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")

    def count_ngrams(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in batch["lang"].unique().to_pylist():
            words = _split_lowercase_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            for buckets, offsets in _hash_ngrams(words.distinct):
                np.add.at(
                    table[languages.index(language) << BUCKET_BITS :],
                    buckets,
                    word_counts[offsets_to_row_indices(offsets)],
                )

    counts = aggregate_corpus_counts(
        labelled, len(languages) << BUCKET_BITS, count_ngrams
    ).reshape(-1, 1 << BUCKET_BITS)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << BUCKET_BITS)
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32))


def with_languages(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    penalty: float = PENALTY,
) -> DataFrame:
    """Add `languages` (with their word shares), `lang_pred` and `score`, based only on each row's full text.

    `lang_pred` is the language with the largest share, with ties broken alphabetically. `score` is that share, reduced
    when an unselected language is nearly as likely. Null texts, texts without letters, and all texts under a model
    with no languages get `und`, 0 and an empty list. Existing columns with the same names are overwritten.
    No shuffle is needed; duplicate rows are preserved, and empty input produces no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    # Intermediate arrays have a row per language, so use smaller slices when there are many languages.
    max_slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)
    return with_computed(
        documents,
        sanitize_utf8(text),
        _RESULT_SCHEMA,
        lambda texts: broadcast_model.value.identify(texts, penalty),
        max_slice_bytes,
    )
