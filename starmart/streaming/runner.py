"""Run a streaming query into a database with one commit per micro-batch."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import Table, to_ddl
from starmart.sources.database import Database
from starmart.sources.datasets import DATASETS
from starmart.sources.landing import file_stream_options
from starmart.sources.scratch import transient_scratch


def read_dataset_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a folder using the named dataset's schema."""
    return (
        spark.readStream.schema(to_ddl(DATASETS[name]))
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )


def run_available_now(
    stream: DataFrame,
    database: Database,
    job_name: str,
    tables: Iterable[Table],
    load_batch: Callable[[DataFrame, str], None],
) -> None:
    """Process all data that has arrived since the job's last run, then stop.

    `load_batch` receives each micro-batch and the load id it must commit under. Spark replays a batch if the job stops
    between that commit and its checkpoint; committed load ids are skipped, so replays are idempotent. The checkpoint is
    stored in the database folder, so resetting the tables also restarts the stream from the beginning.
    """
    database.open_tables(*tables)

    @transient_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{job_name}_{batch_id}"
        if database.has_load(load_id):
            # Evaluate the replayed batch anyway so that Spark updates the aggregates in its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            load_batch(batch_df, load_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", database.checkpoint_folder(job_name)
    ).start().awaitTermination()
