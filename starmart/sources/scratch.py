"""Shared scratch space for intermediate results: a folder of this run's own under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4().hex
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def unique_token() -> str:
    """Return a short random token that keeps names unique across runs."""
    return uuid.uuid4().hex[:12]


def _shared_scratch_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _run_folder(spark: SparkSession) -> str:
    run_dir = f"{_shared_scratch_folder(spark).rstrip('/')}/starmart-{_RUN_ID}"
    filesystem, hadoop_path = storage.resolve(spark, run_dir)
    if not filesystem.exists(hadoop_path):
        storage.make_folder(spark, run_dir)
        filesystem.deleteOnExit(hadoop_path)
    return run_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on exit."""
    return f"{_run_folder(spark)}/{label}-{unique_token()}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back. `compression` defaults to the session's codec.

    This evaluates the DataFrame once, truncates its lineage in a way that survives executor loss, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    if cleanup := _cleanup.get():
        filesystem, hadoop_path = storage.resolve(spark, path)
        cleanup.callback(filesystem.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def transient_scratch() -> Iterator[None]:
    """Delete data materialized in a block or decorated function on exit. Use for loads that return no DataFrame."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
