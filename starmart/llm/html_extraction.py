"""Extract the main text of web pages with a recurrent block labeller based on Leonhardt, Anand and Khosla (2020).

Each leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM processes a page's
vectors in order, so every block is labelled with the whole page as context: the same plain `div` can be main content
on one page and a footer on another.
"""

from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from starmart.llm.batches import Columns, sanitize_utf8, with_computed
from starmart.llm.bilstm import ForwardPass, init_weights
from starmart.llm.html_blocks import FEATURE_BITS, BOILERPLATE_MASK, Block, leaf_blocks
from starmart.llm.html_lessons import LabelledPage, generate_labelled_pages
from starmart.llm.learning import Adam, Weights, hash_sample, sigmoid
from starmart.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
)
from starmart.llm.words import SPLIT_ON_WHITESPACE_AND_PUNCTUATION, split_words

WORD_BUCKETS = 32
EMBEDDED_UNITS = 24
HIDDEN_UNITS = 16

MAX_TRAINING_PAGES = 300
MAX_TRAINING_CHARS = 200_000

# The network's activations use about 2 KB per block.
_BLOCKS_PER_BATCH = 20_000

# The last mask is a shared boilerplate feature, so that what is learned from common types generalizes to rare ones.
_PATH_MASKS = np.array(
    [*FEATURE_BITS.values(), BOILERPLATE_MASK & ~FEATURE_BITS["header"]]
)


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build a feature vector per block: tag path, hashed term frequencies, length, link density and group weight."""
    texts = pa.array([block.text for block in blocks], pa.string())
    words = split_words(pc.utf8_lower(texts), SPLIT_ON_WHITESPACE_AND_PUNCTUATION)
    flat_indices = offsets_to_row_indices(words.offsets) * WORD_BUCKETS + (
        words.hashes() % WORD_BUCKETS
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    lengths = np.diff(words.offsets)[:, None]
    path_features = (
        np.array([block.path for block in blocks], np.int64)[:, None] & _PATH_MASKS > 0
    )
    link_densities = [block.link_share for block in blocks]
    group_weights = [block.group_weight for block in blocks]
    return np.column_stack(
        [
            path_features,
            counts / (lengths + 1),
            lengths / (lengths + 20),
            link_densities,
            group_weights,
        ]
    )


def fit_block_labeller(
    labelled_pages: Iterable[LabelledPage], steps: int = 1000, max_blocks: int = 40
) -> Weights:
    """Train on blocks labelled as main text or boilerplate. Pages over `max_blocks` keep only their start and end."""
    blocks, labels, lengths = [], [], []
    for page_blocks, page_labels in labelled_pages:
        keep_mask = [
            min(i, len(page_blocks) - 1 - i) < max_blocks // 2
            for i in range(len(page_blocks))
        ]
        blocks += compress(page_blocks, keep_mask)
        labels += compress(page_labels, keep_mask)
        lengths.append(sum(keep_mask))
    features, labels, lengths, offsets = (
        featurize_blocks(blocks),
        np.array(labels),
        np.array(lengths),
        lengths_to_offsets(lengths),
    )
    rng = np.random.default_rng(0)
    weights = init_weights(features.shape[1], EMBEDDED_UNITS, HIDDEN_UNITS, rng)
    optimizer = Adam(weights, rate=0.02)
    for step in range(steps):
        page_indices = rng.integers(len(lengths), size=24)
        block_indices = concat_ranges(offsets[page_indices], lengths[page_indices])
        forward = ForwardPass(
            weights, features[block_indices], lengths_to_offsets(lengths[page_indices])
        )
        optimizer.step(
            forward.gradients(
                (sigmoid(forward.logits) - labels[block_indices]) / len(block_indices)
            ),
            scale=1 - step / steps,
        )
    return weights


def train_block_labeller(
    pages_df: DataFrame,
    html_col: str = "html",
    max_pages: int = MAX_TRAINING_PAGES,
    max_chars: int = MAX_TRAINING_CHARS,
    n_composed: int = 3000,
) -> Weights:
    """Train without manual labels on a hash sample of up to `max_pages` pages, each at most `max_chars` long.

    See `html_lessons` for how labels are generated. If no pages are usable, only synthetic pages are used.
    """
    sample_df = hash_sample(
        pages_df.select(sanitize_utf8(html_col).alias("html")), max_pages
    ).filter(length("html") <= max_chars)
    return fit_block_labeller(
        generate_labelled_pages(
            sorted(row.html for row in sample_df.collect()), n_composed
        )
    )


def extract_main_texts(weights: Weights, pages: Iterable[str]) -> list[str]:
    """Return each page's blocks classified as main text, in document order and joined by newlines."""
    parsed_pages = list(map(leaf_blocks, pages))
    texts = []
    for page_slice in iter_row_slices(
        lengths_to_offsets(list(map(len, parsed_pages))), _BLOCKS_PER_BATCH
    ):
        offsets = lengths_to_offsets(list(map(len, parsed_pages[page_slice])))
        is_main = (
            ForwardPass(
                weights,
                featurize_blocks(
                    [block for page in parsed_pages[page_slice] for block in page]
                ),
                offsets,
            ).logits
            > 0
        )
        for page, keep_mask in zip(
            parsed_pages[page_slice], np.split(is_main, offsets[1:-1])
        ):
            texts.append("\n".join(block.text for block in compress(page, keep_mask)))
    return texts


def with_main_text(
    pages_df: DataFrame, weights: Weights, html_col: str = "html"
) -> DataFrame:
    """Append each full page's main `text` and its `n_chars`, replacing existing columns of the same name.

    Whitespace in a block collapses to one space, and `<br>` ends a block. A null or empty page, or one without main
    text, produces an empty string. Malformed HTML is parsed best-effort, with no limit on length or nesting depth.
    No shuffle is needed. Duplicate rows are preserved, and empty input produces empty output.
    """

    def extract_batch(pages: pa.Array) -> Columns:
        texts = extract_main_texts(weights, pages.to_pylist())
        return {"text": texts, "n_chars": list(map(len, texts))}

    return with_computed(
        pages_df, sanitize_utf8(html_col), "text string, n_chars long", extract_batch
    )
