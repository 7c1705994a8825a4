"""Text quality classifier: a calibrated two-layer network over pooled random-indexing word vectors.

In random indexing (Kanerva et al., 2000), each word has a fixed sparse random index vector, and its context vector
is the sum of its neighbours' index vectors. This takes a single unsupervised pass over the corpus. Words are hashed
into a fixed number of buckets, and runs of punctuation count as words. Labels are only needed to train the network.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starmart.llm.batches import Columns, sanitize_utf8, with_computed
from starmart.llm.learning import (
    Adam,
    Weights,
    aggregate_corpus_counts,
    hash_sample,
    sigmoid,
)
from starmart.llm.ragged import from_lists, offsets_to_row_indices, to_lists
from starmart.llm.words import SPLIT_ON_WHITESPACE_AND_PUNCTUATION, split_words

WORD_BUCKETS = 1 << 15
DIMENSIONS = 32
HIDDEN_UNITS = 32

MAX_LABELLED = 20_000
THRESHOLD = 0.3

# Short texts give noisy features, so pooled values are smoothed as if each text had this many extra average words.
_NEUTRAL_WORDS = 10
_POOLING_BLOCK = 8192
_N_FEATURES = DIMENSIONS + 3


@cache
def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the +1 and -1 entries in each word bucket's index vector."""
    rng = np.random.default_rng(0)
    pos_dims = rng.integers(DIMENSIONS, size=WORD_BUCKETS)
    return pos_dims, (pos_dims + rng.integers(1, DIMENSIONS, WORD_BUCKETS)) % DIMENSIONS


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, SPLIT_ON_WHITESPACE_AND_PUNCTUATION)
    return (words.hashes() & (WORD_BUCKETS - 1)).view(np.int64), words.offsets


def _count_contexts(table: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add both neighbours' index vectors to each word's row of `table`. The last column holds the word count."""
    buckets, offsets = _hash_words(batch["text"])
    pos_dims, neg_dims = _build_index_vectors()
    within_text = np.diff(offsets_to_row_indices(offsets)) == 0
    left = buckets[:-1][within_text]
    right = buckets[1:][within_text]
    np.add.at(table, buckets * (DIMENSIONS + 1) + DIMENSIONS, 1)
    for word, neighbour in ((left, right), (right, left)):
        np.add.at(table, word * (DIMENSIONS + 1) + pos_dims.take(neighbour), 1)
        np.add.at(table, word * (DIMENSIONS + 1) + neg_dims.take(neighbour), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def learn_word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Learn one vector per word bucket: its context vector plus its index vector, centred on the corpus mean."""
    texts_df = documents.select(sanitize_utf8(text).alias("text"))
    table = aggregate_corpus_counts(
        texts_df, WORD_BUCKETS * (DIMENSIONS + 1), _count_contexts
    ).reshape(WORD_BUCKETS, -1)
    contexts = table[:, :-1].astype(float)
    counts = table[:, -1]
    pos_dims, neg_dims = _build_index_vectors()
    vectors = _l2_normalize(
        _l2_normalize(contexts)
        + _l2_normalize(np.eye(DIMENSIONS)[pos_dims] - np.eye(DIMENSIONS)[neg_dims])
    )
    return (vectors - counts @ vectors / max(counts.sum(), 1)).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's features: the mean word vector, its L2 norm, and the mean dot products at lags 1 and 2."""
    buckets, offsets = _hash_words(texts)
    sums = np.zeros((len(texts), DIMENSIONS))
    dot_products = np.zeros((len(texts), 2))
    for row, (start, end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        for block_start in range(start, end, _POOLING_BLOCK):
            block = vectors.take(
                buckets[block_start : min(block_start + _POOLING_BLOCK + 2, end)],
                axis=0,
            )
            sums[row] += block[:_POOLING_BLOCK].sum(axis=0)
            for lag in (1, 2):
                dot_products[row, lag - 1] += np.vdot(
                    block[:-lag][:_POOLING_BLOCK], block[lag:][:_POOLING_BLOCK]
                )
    pooled = np.column_stack([sums, np.linalg.norm(sums, axis=1), dot_products])
    return pooled / (np.diff(offsets) + _NEUTRAL_WORDS)[:, None]


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int = 1500,
    weight_decay: float = 1e-3,
) -> Weights:
    """Minimise cross-entropy with weight decay over mini-batches. With no training rows, all logits remain 0."""
    rng = np.random.default_rng(0)
    weights = {
        "hidden": rng.normal(0, _N_FEATURES**-0.5, (_N_FEATURES, HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    optimiser = Adam(weights, rate=0.005)
    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=128)
        hidden, logits = _forward(weights, inputs[batch_indices])
        logit_grad = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        hidden_grad = np.outer(logit_grad, weights["output"]) * (hidden > 0)
        gradients = {
            "hidden": inputs[batch_indices].T @ hidden_grad
            + weight_decay * weights["hidden"],
            "hidden_bias": hidden_grad.sum(axis=0),
            "output": hidden.T @ logit_grad + weight_decay * weights["output"],
            "output_bias": logit_grad.sum(keepdims=True),
        }
        optimiser.step(gradients)
    return weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit temperature scaling by maximum likelihood (Guo et al., 2017). Return 1 unless both classes are present.

    Light label smoothing keeps the temperature from collapsing to 0 on perfectly separable data.
    """
    if labels.all() or not labels.any():
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    candidates = np.geomspace(0.1, 10, 201)
    losses = [
        np.mean(np.logaddexp(0, logits / candidate) - targets * logits / candidate)
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


@dataclass(frozen=True)
class QualityModel:
    """Trained parameters needed for scoring, about 4 MB regardless of corpus size."""

    vectors: np.ndarray
    feature_scale: np.ndarray
    weights: Weights
    temperature: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        _, logits = _forward(
            self.weights, pool_word_vectors(self.vectors, texts) / self.feature_scale
        )
        return sigmoid(logits / self.temperature).round(9)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> QualityModel:
    """Train word vectors on all texts and the network on a hash-based sample of up to `max_labelled` labelled texts.

    A fifth of each class in the sample is held out for temperature calibration. Labels other than 0 and 1, and labels
    with no matching document, are ignored. Conflicting labels resolve to the lower. With no labels, all scores are 0.5.
    """
    vectors = learn_word_vectors(documents, text)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: pa.Array) -> Columns:
        return {
            "features": to_lists(
                pool_word_vectors(broadcast_vectors.value, texts).ravel(),
                np.arange(len(texts) + 1) * _N_FEATURES,
            )
        }

    valid_labels_df = (
        labels.filter(col(label).isin(0, 1))
        .groupBy(col(doc_id).alias("id"))
        .agg(F.min(label).alias("label"))
    )
    sampled_labels_df = hash_sample(valid_labels_df, max_labelled)
    examples_df = documents.select(
        col(doc_id).alias("id"), col(text).alias("text")
    ).join(broadcast(sampled_labels_df), "id")
    features_df = with_computed(
        examples_df, sanitize_utf8("text"), "features array<double>", extract_features
    ).drop("text")
    # Duplicate document ids can fan out the join, so apply the limit again.
    sample = (
        features_df.orderBy(xxhash64("id"), "features").limit(max_labelled).toArrow()
    )

    features = from_lists(sample["features"].combine_chunks())[0].reshape(
        -1, _N_FEATURES
    )
    targets = sample["label"].to_numpy().astype(float)
    scale = np.sqrt((np.square(features).sum(axis=0) + 1e-3) / (len(features) + 1))
    # Weight the whole mean vector like a single feature to avoid overfitting its dimensions when labels are scarce.
    scale[:DIMENSIONS] *= np.sqrt(DIMENSIONS)
    is_held_out = (
        np.where(targets == 1, np.cumsum(targets), np.cumsum(1 - targets)) % 5 == 0
    )
    weights = _fit_network(features[~is_held_out] / scale, targets[~is_held_out])
    _, logits = _forward(weights, features[is_held_out] / scale)
    return QualityModel(
        vectors, scale, weights, fit_temperature(logits, targets[is_held_out])
    )


def with_quality_scores(
    documents: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `score`, computed from the full text alone, and `predicted` (1 if `score >= threshold`, otherwise 0).

    Null or empty text has all-zero features, so it scores the same as a text of average words. Existing columns with
    the same names are overwritten. No shuffle is needed, duplicates are preserved, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        scores = broadcast_model.value.score(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_computed(
        documents, sanitize_utf8(text), "score double, predicted int", score_batch
    )
