"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.schemas import to_ddl


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled(rows: DataFrame, /, **labels: object) -> DataFrame:
    """Prepend a literal column for each label."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows. It has a known size and needs no Python worker."""
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(schema))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    return reduce(
        lambda left, right: left & right,
        (col(column).isNotNull() for column in columns),
    )


def quoted(name: str) -> str:
    """Quote a column name for SQL and `F.col`, so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix `name` with underscores until it does not collide with any column in the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
