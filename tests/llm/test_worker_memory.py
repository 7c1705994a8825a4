"""Tests that Python workers receive bounded batches and release memory from completed tasks. Texts are synthetic."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from starmart.llm import batches, packing, shingle_sets, tokenizing
from starmart.llm.jaccard_join import drop_near_duplicates

REPORT_SCHEMA = "pid long, peak string"
WORKING_SET_MB = 200

RUNNERS = {
    "with_computed": lambda df, func: batches.with_computed(
        df, col("text"), REPORT_SCHEMA, func
    ),
    "map_batches": lambda df, func: batches.map_batches(
        df, REPORT_SCHEMA, lambda batch_iter: map(func, batch_iter)
    ),
    "map_parts": lambda df, func: batches.map_parts(df, 1, REPORT_SCHEMA, func),
}


def parse_rss_mb(status):
    return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) >> 10


@pytest.mark.parametrize("runner", RUNNERS)
def test_worker_releases_memory_after_task(spark, runner):
    retained_arrays = []

    def allocate_memory(_):
        # Creating a worker's first Arrow array imports pandas, which both RSS measurements must include.
        pid = pa.array([os.getpid()])
        arrays = [np.ones(1 << 16, np.uint8) for _ in range(WORKING_SET_MB * 16)]
        # Fragment the heap: the allocator does not automatically release free memory between live arrays.
        retained_arrays.extend(arrays[::100])
        return {"pid": pid, "peak": [Path("/proc/self/status").read_text()]}

    df = spark.range(1, numPartitions=1).selectExpr("id AS part", "string(id) AS text")
    (report,) = RUNNERS[runner](df, allocate_memory).collect()
    idle_status = Path(f"/proc/{report.pid}/status").read_text()
    assert parse_rss_mb(report.peak) - parse_rss_mb(idle_status) > WORKING_SET_MB * 0.75


def test_workers_evict_cached_tokenizer_after_unrelated_task(spark, tokenizer_file):
    def count_encoders(batch_iter):
        return (
            {"held": [tokenizing._get_worker_encoder.cache_info().currsize]}
            for _ in batch_iter
        )

    documents_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    packing.pack_documents(documents_df, tokenizer_file, end_id=2)
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    cache_sizes = [
        max(
            batches.map_batches(
                spark.range(n_tasks, numPartitions=n_tasks), "held long", count_encoders
            ).collect()
        ).held
        for _ in range(2)
    ]
    assert cache_sizes == [1, 0]


def test_large_partition_is_processed_in_bounded_batches(
    spark, tokenizer_file, monkeypatch
):
    def slice_with_size_check(batch_iter):
        for batch in batch_iter:
            assert batch.nbytes < 4 * batches.SLICE_BYTES
            yield from batches.text_slices([batch])

    monkeypatch.setattr(shingle_sets, "text_slices", slice_with_size_check)
    monkeypatch.setattr(packing, "text_slices", slice_with_size_check)
    text_col = expr("repeat('word' || doc_id % 3 || ' ', 3000)")
    documents_df = (
        spark.range(600, numPartitions=1).toDF("doc_id").withColumn("text", text_col)
    )
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents_df).collect()
    ) == [0, 1, 2]
    assert (
        packing.pack_documents(documents_df, tokenizer_file, end_id=2)
        .where("piece = 0")
        .count()
        == 600
    )
