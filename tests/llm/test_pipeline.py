"""Test that each corpus pipeline stage removes exactly the documents it targets. The low-quality text is synthetic."""

from random import Random

import corpus_pipeline
from starmart.llm.tables import TABLE_SCHEMAS
from starmart.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

COLUMNS = {"lang": "string", "source": "string", "n_chars": "bigint"}


def write_labels(spark, data_dir, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["labels"]).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(10)
    clean = {
        doc_id: generate_text(rng, rng.randrange(100, 900)) for doc_id in range(80)
    } | {80: generate_text(rng, 30_000)}
    low_quality = {
        doc_id: generate_text(rng, 99).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    invalid = {
        200: generate_text(rng, 6),
        201: f"{generate_text(rng, 60)}\n" * 3,
        **dict(enumerate(EDGE_CASE_TEXTS[:3], 202)),
    }
    duplicates = {300: clean[1], 301: f"{clean[2]} one more", None: clean[3]}
    texts = [*(clean | low_quality | invalid | duplicates).items(), (4, clean[4])]
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts
    ]
    write_labels(
        spark,
        tmp_path,
        [
            (doc_id, int(doc_id in clean), 0)
            for doc_id in (*clean, *low_quality)
            if doc_id % 3
        ],
    )

    docs = with_extra_columns(
        documents(spark, rows, **COLUMNS), "doc", "score", "kept", "document", "length"
    )
    expected_dtypes = docs.dtypes
    expected_ids = {*clean, *low_quality, *invalid, *duplicates}
    for (name, stage), target_docs in zip(
        corpus_pipeline.STAGES, (low_quality, invalid, duplicates)
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        expected_ids -= target_docs.keys()
        output_rows = docs.drop("text").collect()
        assert (docs.dtypes, {row.doc_id for row in output_rows}) == (
            expected_dtypes,
            expected_ids,
        )
    assert [(row.doc, row.score, row.kept) for row in output_rows] == [
        ("mine",) * 3
    ] * len(clean)
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    } == set(clean)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, [], **COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
