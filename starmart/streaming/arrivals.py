"""Scalable file discovery for landing directories.

Spark's file stream source lists, tracks and checks every file on the driver. Here executors list the directory and
append new files to a Parquet journal. The stream reads that journal, so its checkpoint tracks only a few files per run.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.serial import with_serial
from starmart.schemas import to_ddl
from starmart.sources import storage
from starmart.sources.landing import FILE_COLUMNS, file_stream_options
from starmart.sources.scratch import materialize, unique_token


def watch_files(files_df: DataFrame, journal_dir: str) -> DataFrame:
    """Record new, non-empty files in the journal and return a stream of its entries.

    Each run writes to its own subdirectory. If a run is interrupted, the next one records only the missing files.
    """
    spark = files_df.sparkSession
    schema = to_ddl(FILE_COLUMNS)
    storage.make_folder(spark, journal_dir)
    journal_df = spark.read.schema(schema).parquet(
        journal_dir, recursiveFileLookup=True
    )
    new_files_df = materialize(
        files_df.filter(col("size") > 0).join(journal_df, "location", "left_anti"),
        "arrived",
    )
    if not new_files_df.isEmpty():
        new_files_df.write.parquet(f"{journal_dir}/{unique_token()}")
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(None))
        .parquet(journal_dir)
    )


def iter_file_batches(
    files_df: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield batches of at most `batch_size` files, oldest first, or a single batch if no size is set."""
    if not batch_size:
        yield files_df
        return
    numbered_df = materialize(
        with_serial(files_df, "number", 0, ["modified", "location"]), "numbered"
    )
    for start in range(0, numbered_df.count(), batch_size):
        yield numbered_df.filter(
            col("number").between(start, start + batch_size - 1)
        ).drop("number")
