"""Tests for the built-in ML queries, evaluated on held-out rows of the sample corpus."""

import re
import zlib
from html import unescape

import pandas as pd
import pytest

from starmart.llm import queries

pytestmark = pytest.mark.usefixtures("compiled_stages")


@pytest.fixture
def sample(data_root):
    return lambda name: pd.read_parquet(data_root / "sf0.01" / f"{name}.parquet")


def in_fold(df, fold, n_folds):
    return df.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )


def test_predicts_quality_despite_flipped_held_out_labels(spark, sample, tmp_path):
    labels = sample("labels")
    sample("documents").to_parquet(tmp_path / "documents.parquet")
    flipped_labels = labels.quality.mask(in_fold(labels, 0, 5), 1 - labels.quality)
    labels.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    predictions = queries.quality_scores(spark, str(tmp_path)).toPandas().merge(labels)
    assert predictions.held_out.equals(in_fold(predictions, 0, 5))
    assert (predictions.predicted == predictions.quality)[
        predictions.held_out
    ].mean() >= 0.97


def test_predicts_language_despite_masked_held_out_labels(spark, sample, tmp_path):
    documents = sample("documents")
    masked = documents.assign(lang=documents.lang.mask(in_fold(documents, 1, 3), "xx"))
    masked.to_parquet(tmp_path / "documents.parquet")
    predictions = (
        queries.document_languages(spark, str(tmp_path)).toPandas().merge(documents)
    )
    assert predictions.held_out.equals(in_fold(predictions, 1, 3))
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99


def test_extracts_article_text_from_each_page(spark, data_root, sample):
    def extract_article(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = (
        queries.page_main_texts(spark, str(data_root / "sf0.01"))
        .toPandas()
        .merge(sample("pages"), how="right")
    )
    assert pages.text.equals(pages.html.map(extract_article))
