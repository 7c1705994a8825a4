"""Predefined queries over the `documents`, `labels` and `pages` tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from starmart.llm.byte_bpe import decode_ids, encode_texts
from starmart.llm.html_extraction import train_block_labeller, with_main_text
from starmart.llm.jaccard_join import JoinSettings, find_similar_components
from starmart.llm.language_id import train_language_model, with_languages
from starmart.llm.packing import pack_documents
from starmart.llm.quality_classifier import train_quality_model, with_quality_scores
from starmart.llm.quality_rules import with_base_rules, with_host_verdicts
from starmart.llm.tables import read_table
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import resolve_vocabulary_path
from starmart.sources.scratch import scratch_path

TOKENIZER = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given holdout fold, or false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TOKENIZER),
        end_id=2,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 0.85 on four-word shingles)."""
    return find_similar_components(
        read_table(spark, data_dir, "documents"),
        JoinSettings(shingle_words=4, threshold=0.85),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return with_quality_scores(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_vocabulary_path(TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language count, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    predictions_df = with_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    n_languages = size("languages").alias("n_languages")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and source-level checks."""
    checked_df = with_base_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    verdicts_df = with_host_verdicts(checked_df.drop("text"), host="source")
    return verdicts_df.select(
        *checked_df.drop("source", "text").columns,
        "kept",
        "source",
        "host_failure_rate"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return with_main_text(pages, train_block_labeller(pages)).drop("html")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks_path = resolve_vocabulary_path(RANK_FILE)
    decoded_df = decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), ranks_path), ranks_path
    )
    return decoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
