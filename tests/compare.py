"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.sources.database import Database
from starmart.sources.datasets import DATASETS

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in `data_dir`."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB on `data_dir`."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in result.types)
        ]
        assert actual.dtypes == list(zip(result.columns, types, strict=True)), (
            actual.dtypes,
            result.columns,
            types,
        )
        assert_rows_equal(actual, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(database: Database, table_name: str = "") -> set[Path]:
    """Return all Parquet files under a database or table folder, including files that are not in use."""
    return set(
        Path(database.folder.removeprefix("file:"), table_name).rglob("*.parquet")
    )
