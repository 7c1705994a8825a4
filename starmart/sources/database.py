"""Parquet tables in the Spark catalog, with atomic loads.

Spark's own overwrite deletes a table's files before it writes the new ones, and covers one table only. A load here
writes each table's new rows to a new folder, writes a commit marker once all are complete (see `versions`), and then
points the catalog at them with `ALTER TABLE ... LOCATION`. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import atexit
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starmart.schemas import LOAD_ID, SHARD, Table, cast_expressions, to_ddl
from starmart.session import run_concurrently
from starmart.sources import storage
from starmart.sources.folders import (
    repartition_for_write,
    in_partitions,
    collect_partitions,
)
from starmart.sources.scratch import scratch_path, unique_token
from starmart.sources.versions import CREATED, RESET, VersionStore, load_id_of

log = logging.getLogger(__name__)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition.split("/"))
    return (
        "PARTITION ("
        + ", ".join(
            f"`{column}` = {_quote_sql_string(unquote(value))}"
            for column, value in pairs
        )
        + ")"
    )


def _validate_identifier(identifier: str, label: str) -> None:
    if not re.fullmatch(r"\w+", identifier, re.ASCII):
        raise ValueError(
            f"{label} may hold only letters, digits and underscores: {identifier!r}"
        )


def with_shard(df: DataFrame, table: Table) -> DataFrame:
    """Add the hash-based `shard` column if the table is sharded."""
    if not table.shard_by:
        return df
    key_hash = xxhash64(
        *(col(name).cast(table.columns[name]) for name in table.shard_by)
    )
    return df.withColumn(SHARD, pmod(key_hash, lit(table.shards)).cast("int"))


def _layout(table: Table) -> tuple:
    return table.partition_by, table.shard_by, table.shards


def _align_columns_by_name(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in storage order, and cast them to their declared types."""
    column_order = [
        name for name in table.columns if name not in table.partition_by
    ] + list(table.partition_by)
    return with_shard(df, table).selectExpr(
        *cast_expressions({name: table.columns[name] for name in column_order})
    )


def _database_folder(spark: SparkSession, name: str, parent: str | None) -> str:
    _validate_identifier(name, "a database name")
    if spark.catalog.databaseExists(name):
        return spark.catalog.getDatabase(name).locationUri
    return storage.qualify_path(
        spark, f"{parent or spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
    )


class Database:
    """A catalog database, created in `<parent>/<name>.db` if missing. `parent` defaults to Spark's warehouse."""

    INITIAL_LOAD = "initial"

    def __init__(self, spark: SparkSession, name: str, parent: str | None = None):
        self.spark = spark
        self.name = name
        self.folder = _database_folder(spark, name, parent)
        self.versions = VersionStore(spark, self.folder)
        self._published: dict[str, str] = {}
        self._create()

    @classmethod
    def existing(
        cls, spark: SparkSession, name: str, parent: str | None = None
    ) -> Database:
        """Open a previously loaded database and all its tables; raise if it has no commits."""
        folder = _database_folder(spark, name, parent)
        if not VersionStore(spark, folder).committed():
            raise FileNotFoundError(f"nothing has been loaded into {folder}")
        database = cls(spark, name, parent)
        database.open_tables(*database.stored_tables())
        return database

    @classmethod
    def scratch(
        cls, spark: SparkSession, table_dfs: Mapping[Table, DataFrame] | None = None
    ) -> Database:
        """Create a temporary database in scratch space with copies of the given tables. It is dropped on exit."""
        database = cls(
            spark, f"starmart_{unique_token()}", scratch_path(spark, "database")
        )
        atexit.register(database._leave_catalog)
        if table_dfs:
            database.open_tables(*table_dfs)
            database.commit(table_dfs, cls.INITIAL_LOAD)
        return database

    def reset(self, *tables: Table) -> None:
        """Drop everything in the database, reset its streaming checkpoints, and create the given tables empty.

        Only files written by the current run are deleted. The library never deletes files from other runs:
        they are no longer read, and `versions.retired_paths` lists them for manual cleanup.
        """
        self._drop_tables(self.table_names())
        self.versions.complete(self.versions.begin(RESET))
        if retained := self.versions.free_retired():
            log.warning(
                "%d paths of earlier runs stay in %s; `starmart retired` lists them",
                len(retained),
                self.folder,
            )
        self._create_tables(tables)

    def recreate_tables(self, *tables: Table) -> None:
        """Drop the given tables if they exist and recreate them empty. Other tables are unaffected."""
        self._drop_tables([table.name for table in tables])
        self._create_tables(tables)

    def open_tables(self, *tables: Table) -> None:
        """Prepare tables for a load, creating any that are missing.

        Recovers a load that was interrupted between its commit marker and the catalog update. Tables missing from the
        catalog, e.g. an in-memory catalog after a restart, are re-registered from their folders.
        """
        registered = self.table_names()
        missing = {table.name: table for table in tables}
        for stored, history in self.versions.histories(missing).items():
            declared = missing.pop(stored.name)
            if declared.columns != stored.columns:
                raise ValueError(
                    f"{self.name}.{stored.name} exists with other columns: {to_ddl(stored.columns)}"
                )
            if _layout(declared) != _layout(stored):
                raise ValueError(
                    f"{self.name}.{stored.name} exists with other partitions or shards: {_layout(stored)}"
                )
            if stored.name not in registered:
                self._register(stored, history[0])
                self._publish(stored, history)
            elif len(history) > 1 and self._published.get(stored.name) != history[-1]:
                self._publish(stored, history[-1:])
        if untracked := [name for name in registered if name in missing]:
            raise ValueError(
                f"{self.name} holds tables that these loads did not create: {', '.join(untracked)}"
            )
        self._create_tables(list(missing.values()))

    def stored_tables(self) -> list[Table]:
        """Return the table definitions stored in the database folder, including those created by other processes."""
        return list(self.versions.histories())

    def table_names(self) -> list[str]:
        """Return the names of the database's tables in the catalog."""
        table_rows = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table without its internal `load_id` and `shard` columns."""
        return self.read_stored(table).drop(LOAD_ID, SHARD)

    def read_stored(self, table: Table | str) -> DataFrame:
        """Read a table with its full catalog schema, including the `load_id` and `shard` columns if present."""
        name = table if isinstance(table, str) else table.name
        df = self.spark.table(self._qualified(name))
        if not (
            internal_columns := [
                column for column in (LOAD_ID, SHARD) if column in df.columns
            ]
        ):
            return df
        if (
            not isinstance(table, str)
            and table.partition_by
            and not self.partitions(name)
        ):
            # An always-false filter lets the optimizer eliminate joins with the empty table on the initial load.
            return df.filter(lit(False))
        # Spark overestimates a partitioned table's size unless a partition filter makes it use the actual file sizes.
        return df.filter(col(internal_columns[0]).isNotNull())

    def read_matching(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read a partitioned table, pruned to the partitions that the batch touches."""
        columns = [column for column in table.partition_by if column != LOAD_ID]
        partitions = (
            collect_partitions(with_shard(batch_df, table), *columns)
            if self.partitions(table.name)
            else []
        )
        return (
            self.read_stored(table)
            .filter(in_partitions(partitions))
            .drop(LOAD_ID, SHARD)
        )

    def partitions(self, table_name: str) -> set[str]:
        """Return the partitions of a partitioned table, e.g. `day=2020-01-31`."""
        return {
            row.partition
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._qualified(table_name)}"
            ).collect()
        }

    def location(self, table: Table) -> str:
        """Return the current data folder of an unpartitioned table."""
        (history,) = self.versions.histories([table.name]).values()
        return self.versions.folder(table.name, history[-1])

    def checkpoint_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location. It changes after each reset, so the stream starts over."""
        resets = [
            version
            for version in self.versions.committed()
            if load_id_of(version) == RESET
        ]
        return "/".join([self.folder, "_checkpoints", *resets, job_name])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name. Existing files are not modified."""
        if LOAD_ID in table.partition_by:
            self.commit({table: df})
            return
        df = _align_columns_by_name(df, table)
        if table.bucket_by:
            df = df.hint("rebalance", table.buckets, table.bucket_by)
        elif table.partition_by:
            df = repartition_for_write(df, table.partition_by)
        df.write.insertInto(self._qualified(table.name))

    def append_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.append, table, df) for table, df in table_dfs.items()),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with `df`, which may be derived from the same table."""
        self.replace_all({table: df})

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables in a single commit."""
        self.commit(
            table_dfs,
            emptied={
                table: self.partitions(table.name)
                for table in table_dfs
                if table.partition_by
            },
        )

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        load_id: str | None = None,
        emptied: Mapping[Table, Iterable[str]] | None = None,
    ) -> None:
        """Load several tables atomically: if any write fails, no table changes.

        Unpartitioned tables are fully overwritten, partitioned tables have only the affected partitions overwritten,
        and append-only tables gain a new partition. All DataFrames are evaluated against the pre-commit state.
        `emptied` lists partitions, e.g. `day=2020-01-31`, to overwrite even if they receive no rows.
        Commits are idempotent: repeating a `load_id` is a no-op.
        """
        load_id = load_id or f"load_{unique_token()}"
        _validate_identifier(load_id, "a load id")
        if load_id in (CREATED, RESET):
            raise ValueError(f"the load id {load_id!r} is reserved")
        committed = self.versions.committed()
        if load_id in map(load_id_of, committed):
            return
        version = self.versions.begin(load_id, committed)
        run_concurrently(
            self.spark,
            *(
                partial(self._write, table, df, version)
                for table, df in changes.items()
            ),
        )
        for table, partitions in (emptied or {}).items():
            for partition in partitions:
                storage.make_folder(
                    self.spark,
                    f"{self.versions.folder(table.name, version)}/{partition}",
                )
        self.versions.complete(version)
        for table in changes:
            self._publish(table, [version])

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return load_id in map(load_id_of, self.versions.committed())

    def _qualified(self, table_name: str) -> str:
        return f"`{self.name}`.`{table_name}`"

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self.folder)}"
        )

    def _leave_catalog(self) -> None:
        """Drop a scratch database from a persistent catalog, unless the session has stopped."""
        if (
            self.spark.sparkContext._jsc
            and self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")

    def _create_tables(self, tables: Sequence[Table]) -> None:
        if tables:
            version = self.versions.create(tables)
            for table in tables:
                self._register(table, version)

    def _drop_tables(self, table_names: Sequence[str]) -> None:
        """Drop tables and views from the catalog without deleting their data files."""
        for name in (name for name in self.table_names() if name in table_names):
            table_type = self.spark.catalog.getTable(self._qualified(name)).tableType
            if table_type == "MANAGED":
                self._detach(name)
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self._qualified(name)}"
            )

    def _detach(self, table_name: str) -> None:
        """Point a managed table created elsewhere at an unused scratch path, so dropping it preserves its files."""
        qualified_name = self._qualified(table_name)
        placeholder_path = _quote_sql_string(
            storage.qualify_path(self.spark, scratch_path(self.spark, "detached"))
        )
        is_partitioned = any(
            column.isPartition
            for column in self.spark.catalog.listColumns(qualified_name)
        )
        for partition in self.partitions(table_name) if is_partitioned else ():
            self.spark.sql(
                f"ALTER TABLE {qualified_name} {_partition_clause(partition)} SET LOCATION {placeholder_path}"
            )
        self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {placeholder_path}")
        log.warning(
            "%s is dropped, but its files are left in %s", qualified_name, self.folder
        )

    def _register(self, table: Table, version: str) -> None:
        clauses = [
            f"CREATE TABLE {self._qualified(table.name)} ({to_ddl(table.columns)}) USING parquet"
        ]
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
        if table.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({table.bucket_by}) SORTED BY ({table.bucket_by})"
            )
            clauses.append(f"INTO {table.buckets} BUCKETS")
        clauses.append(
            f"LOCATION {_quote_sql_string(self.versions.folder(table.name, version))}"
        )
        self.spark.sql(" ".join(clauses))

    def _write(self, table: Table, df: DataFrame, version: str) -> None:
        if LOAD_ID in table.partition_by and LOAD_ID not in df.columns:
            df = df.withColumn(LOAD_ID, lit(load_id_of(version)))
        df = _align_columns_by_name(df, table)
        folder = self.versions.folder(table.name, version)
        if table.bucket_by:
            # Bucketed writes must go through the catalog, so register the new folder as a temporary staging table.
            staging_table = self._qualified(f"{table.name}_{unique_token()}")
            writer = df.hint("rebalance", table.buckets, table.bucket_by).write.sortBy(
                table.bucket_by
            )
            writer.bucketBy(table.buckets, table.bucket_by).saveAsTable(
                staging_table, "parquet", path=folder
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
            return
        if table.sort_by:
            df = repartition_for_write(df, table.partition_by).sortWithinPartitions(
                *table.partition_by, *table.sort_by
            )
        df.write.partitionBy(*table.partition_by).parquet(folder)

    def _publish(self, table: Table, history: Sequence[str]) -> None:
        """Point the catalog at these versions and record the latest, since republishing costs a call per partition."""
        if table.partition_by:
            self._publish_partitions(table, history)
        else:
            location = _quote_sql_string(self.versions.folder(table.name, history[-1]))
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table.name)} SET LOCATION {location}"
            )
        self._published[table.name] = history[-1]

    def _publish_partitions(self, table: Table, history: Sequence[str]) -> None:
        alter_table = f"ALTER TABLE {self._qualified(table.name)}"
        existing_partitions = self.partitions(table.name)
        add_clauses = []
        for partition, version in self.versions.newest_per_partition(
            table, history
        ).items():
            location = "LOCATION " + _quote_sql_string(
                f"{self.versions.folder(table.name, version)}/{partition}"
            )
            if partition in existing_partitions:
                self.spark.sql(
                    f"{alter_table} {_partition_clause(partition)} SET {location}"
                )
            else:
                add_clauses.append(f"{_partition_clause(partition)} {location}")
        if add_clauses:
            self.spark.sql(f"{alter_table} ADD {' '.join(add_clauses)}")
