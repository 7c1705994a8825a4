"""Monthly partitions of the fact table: reading the latest partition and compacting small files."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    pmod,
    spark_partition_id,
    struct,
)

from starmart.functions.times import year_and_month
from starmart.operators.frames import create_literal_df
from starmart.schemas import SONGPLAYS, Table
from starmart.sources.database import Database
from starmart.sources.folders import (
    NULL_PARTITION,
    in_partitions,
    list_partitions,
    partition_struct,
    read_folder,
)
from starmart.sources.scratch import materialize

MONTHLY_PLAYS = SONGPLAYS.partitioned(year="int", month="int")

# About 100 to 200 MB of fact rows in Parquet.
ROWS_PER_FILE = 5_000_000


def with_year_and_month(songplays_df: DataFrame) -> DataFrame:
    """Add `year` and `month` columns derived from `start_time`."""
    return songplays_df.withColumns(year_and_month(col("start_time")))


def read_latest_month(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read a table's latest year/month partition without listing the files of other partitions."""
    partitions = list_partitions(spark, f"{root}/{table.name}", table.partition_by)
    non_null_partitions = [path for path in partitions if NULL_PARTITION not in path]
    if not non_null_partitions:
        return read_folder(spark, root, table).limit(0)
    latest = max(
        non_null_partitions,
        key=lambda path: [
            int(segment.partition("=")[2]) for segment in path.split("/")
        ],
    )
    return read_folder(spark, root, table, latest)


def get_partition_sizes(database: Database, table: Table) -> DataFrame:
    """Return the row count (`rows`) and data file count (`files`) of each partition."""
    files_df = (
        database.read_stored(table)
        .groupBy(*table.partition_by, "_metadata.file_path")
        .count()
    )
    return files_df.groupBy(*table.partition_by).agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )


def compact(
    database: Database, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Compact partitions with more files than their row count requires, and return the number of partitions rewritten.

    Each output file is written by a separate task, so large partitions are rewritten in parallel. A partition's
    files are swapped atomically once all new files are complete. Rows are assigned to files by hash, so
    `rows_per_file` is an average target rather than a hard limit.
    """
    database.open_tables(table)
    partition_key = partition_struct(*table.partition_by)
    target_files = ceil(col("rows") / rows_per_file)
    compaction_targets = dict(
        get_partition_sizes(database, table)
        .filter(col("files") > target_files)
        .select(partition_key, target_files)
        .collect()
    )
    if not compaction_targets:
        return 0
    task_offsets = accumulate(compaction_targets.values(), initial=0)
    task_ranges_df = create_literal_df(
        database.spark,
        [
            (*values, num_files, offset)
            for (values, num_files), offset in zip(
                compaction_targets.items(), task_offsets, strict=False
            )
        ],
        {
            **dict.fromkeys(table.partition_by, "string"),
            "_files": "int",
            "_first_task": "int",
        },
    ).select(partition_key.alias("_partition"), "_files", "_first_task")
    df = database.read_stored(table).filter(in_partitions(list(compaction_targets)))
    task_id = col("_first_task") + pmod(
        F.hash(*df.columns, spark_partition_id()), col("_files")
    )
    assigned_df = df.join(
        broadcast(task_ranges_df), partition_key == col("_partition")
    ).withColumn("_task", task_id)
    database.commit(
        {table: assigned_df.repartitionById(sum(compaction_targets.values()), "_task")}
    )
    return len(compaction_targets)


def compact_monthly_partitions(database: Database) -> DataFrame:
    """Compact the monthly fact table and return each month's before/after file counts and reconciliation totals."""
    month_key = struct("year", "month").alias("key")
    before_df = get_partition_sizes(database, MONTHLY_PLAYS).select(
        month_key, col("files").alias("files_before")
    )
    before_df = materialize(before_df, "files-before")
    compact(database, MONTHLY_PLAYS)
    after_df = (
        database.read_stored(MONTHLY_PLAYS)
        .groupBy(month_key)
        .agg(
            count("*").alias("plays"),
            count("song_id").alias("matched"),
            F.sum(col("songplay_id").cast("decimal(28,0)")).alias("id_sum"),
            count_distinct("_metadata.file_path").alias("files_after"),
        )
    )
    return after_df.join(before_df, "key").select(
        "key.*", "plays", "matched", "id_sum", "files_before", "files_after"
    )
