"""Read and write the data lake's Parquet folders, whose files are immutable."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct

from starmart.operators.skew import is_broadcastable
from starmart.schemas import Table, to_ddl
from starmart.sources import storage

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of write tasks for a small partitioned load.
MAX_SMALL_WRITERS = 32


def require_folders_absent(
    spark: SparkSession, root: str, tables: Iterable[Table]
) -> None:
    """Raise if any table's folder already exists, so a load can fail before writing anything."""
    existing = [
        table.name for table in tables if storage.exists(spark, f"{root}/{table.name}")
    ]
    if existing:
        raise FileExistsError(f"{root} already holds: {', '.join(existing)}")


def require_folder_exists(spark: SparkSession, root: str, table: Table) -> None:
    """Raise if the table's folder is missing."""
    if not storage.exists(spark, f"{root}/{table.name}"):
        raise FileNotFoundError(f"{root}/{table.name} has not been written")


def repartition_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by the partition columns to avoid small files. Large partitions are split across tasks.

    Small loads are repartitioned explicitly, as AQE would coalesce them into one task that writes files sequentially.
    """
    if columns and is_broadcastable(rows):
        return rows.repartition(
            min(rows.sparkSession.sparkContext.defaultParallelism, MAX_SMALL_WRITERS),
            *columns,
        )
    return rows.hint("rebalance", *columns)


def _build_writer(
    rows: DataFrame, table: Table, cluster_by: Iterable[str] = ()
) -> DataFrameWriter:
    rows = rows.select(*table.columns)
    if cluster_by:
        rows = rows.orderBy(*table.partition_by, *cluster_by)
    elif table.partition_by:
        rows = repartition_for_write(rows, table.partition_by)
    return rows.write.partitionBy(*table.partition_by)


def write_folder(
    rows: DataFrame, root: str, table: Table, cluster_by: Iterable[str] = ()
) -> None:
    """Write `<root>/<table name>`; raise if it already exists.

    Rows are first repartitioned by the partition columns to avoid small files, while large partitions are still
    split across tasks. With `cluster_by`, each file holds one sorted range of those columns.
    """
    _build_writer(rows, table, cluster_by).parquet(
        f"{root}/{table.name}", mode="errorifexists"
    )


def append_to_folder(rows: DataFrame, root: str, table: Table) -> None:
    """Append rows to an existing table folder as new files in their partitions. Existing files are not modified."""
    require_folder_exists(rows.sparkSession, root, table)
    _build_writer(rows, table).parquet(f"{root}/{table.name}", mode="append")


def read_folder(
    spark: SparkSession, root: str, table: Table, pattern: str = ""
) -> DataFrame:
    """Read a table's folder, or the part that matches a glob pattern, including partition columns."""
    require_folder_exists(spark, root, table)
    folder = f"{root}/{table.name}"
    if pattern and not storage.glob_exists(spark, f"{folder}/{pattern}"):
        return spark.createDataFrame([], to_ddl(table.columns))
    reader = spark.read.schema(to_ddl(table.columns)).option("basePath", folder)
    return reader.parquet(f"{folder}/{pattern}").select(*table.columns)


def list_partitions(
    spark: SparkSession, folder: str, columns: Iterable[str]
) -> list[str]:
    """The partition folders below a folder, as relative paths such as `year=2020/month=1`."""
    partition_paths = [""]
    for column in columns:
        partition_paths = [
            f"{parent}{name}/"
            for parent in partition_paths
            for name in storage.list_names(spark, f"{folder}/{parent}")
            if name.startswith(f"{column}=")
        ]
    return [path.rstrip("/") for path in partition_paths]


def partition_struct(*columns: str) -> Column:
    """Build a struct of partition values, cast to strings because Python dates cannot exceed the year 9999."""
    return struct(*(col(column).cast("string").alias(column) for column in columns))


def collect_partitions(rows: DataFrame, *columns: str) -> list[Row]:
    """Collect the distinct `partition_struct` values. The result is small: one row per partition folder."""
    return [
        row[0]
        for row in rows.select(*columns)
        .distinct()
        .select(partition_struct(*columns))
        .collect()
    ]


def in_partitions(partitions: Sequence[Row]) -> Column:
    """Build a predicate that prunes a scan to the given partitions. Partition values may be null."""
    columns = list(partitions[0].asDict()) if partitions else []
    predicate = lit(bool(partitions))
    for column in columns:
        values = {partition[column] for partition in partitions}
        in_values = col(column).isin(sorted(values - {None}))
        predicate &= in_values | col(column).isNull() if None in values else in_values
    if len(columns) < 2:
        return predicate
    # Only per-column IN filters can be pushed down to the metastore; Spark then filters to the exact combinations.
    key = concat_ws(
        "/",
        *(
            coalesce(col(column).cast("string"), lit(NULL_PARTITION))
            for column in columns
        ),
    )
    keys = [
        "/".join(NULL_PARTITION if value is None else value for value in partition)
        for partition in partitions
    ]
    return predicate & key.isin(keys)
