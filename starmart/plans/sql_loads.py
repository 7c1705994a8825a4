"""Load a table from a user-supplied SELECT statement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import quoted
from starmart.operators.serial import with_serial
from starmart.quality.gate import validate_and_load
from starmart.schemas import LOAD_ID, SHARD, Table
from starmart.sources.database import Database
from starmart.sources.scratch import transient_scratch


def run_select(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query that can reference `tables` by name, without modifying the session's existing views.

    The statement runs as a subquery, so anything other than a query is a syntax error.
    """
    dfs = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{key}}})"
        for name, key in zip(tables, dfs, strict=True)
    )
    escaped_sql = (
        statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **dfs)


def _align_columns_by_position(
    database: Database, table: Table, df: DataFrame, append: bool
) -> DataFrame:
    columns = [name for name in table.columns if name not in (LOAD_ID, SHARD)]
    if len(df.columns) == len(columns):
        return df.toDF(*columns)
    if len(df.columns) != len(columns) - 1 or table.columns.get(table.key) != "bigint":
        raise ValueError(
            f"the statement gives {len(df.columns)} columns, but {table.name} has {len(columns)}"
        )
    max_key = database.read(table).agg(F.max(table.key)).first()[0] if append else None
    unkeyed_df = df.toDF(*(name for name in columns if name != table.key))
    return with_serial(unkeyed_df, table.key, 1 if max_key is None else max_key + 1)


def load_select(
    database: Database,
    table: Table,
    statement: str,
    append: bool = False,
    sources: Mapping[str, DataFrame] | None = None,
    enforce_constraints: bool = False,
) -> None:
    """Append to or overwrite a table with the result of a SELECT statement, creating the table if needed.

    The statement may reference `sources` and any open table in the database, including the target. Columns are
    matched by position; if a bigint key is omitted, sequential keys are generated after the largest existing one.
    If the statement fails or its result violates an enforced constraint, the table is left unchanged.
    """
    database.open_tables(table)
    tables = {name: database.read(name) for name in database.table_names()} | dict(
        sources or {}
    )
    with transient_scratch():
        df = _align_columns_by_position(
            database, table, run_select(database.spark, statement, tables), append
        )
        if enforce_constraints:
            validate_and_load(database, table, df, append)
        elif append:
            database.append(table, df)
        else:
            database.replace(table, df)
