"""Prepare training sequences from raw documents: classifier filtering, rule filtering, deduplication and packing.

A corpus directory contains `documents.parquet` and `labels.parquet`. Each stage takes a session, the output of the
previous stage, and that directory. The first three stages preserve the input schema, including extra columns of
any name. All four accept an empty DataFrame.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_classifier import train_quality_model, with_quality_scores
from starmart.llm.quality_rules import with_base_rules, with_host_verdicts
from starmart.llm.tables import read_table
from starmart.llm.tokenizing import resolve_vocabulary_path
from starmart.session import build_session
from starmart.sources.scratch import materialize

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each document in a struct to avoid name collisions with columns that operators add."""
    return docs.select(struct("*").alias("doc"))


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop low-quality documents. Keep all rows if there are no labels.

    Null and empty texts are scored as a text of average words, and duplicate rows get the same prediction.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        with_quality_scores(_wrap_in_struct(docs), model, "doc.text")
        .filter("predicted = 1")
        .select("doc.*")
    )


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and all documents from sources where most texts fail these rules.

    Documents with a null source are exempt from the source-level filter.
    """
    return (
        with_host_verdicts(
            with_base_rules(_wrap_in_struct(docs), "doc.text"), "doc.source"
        )
        .filter("kept")
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the smallest ID in each cluster.

    Exact duplicate rows are kept once. Texts without words match no other document and are retained.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences; null or empty text yields only the EOS token."""
    return pack_documents(
        docs, resolve_vocabulary_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_by_classifier),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the corpus directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="the new Parquet folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.corpus_dir).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
