"""Test that each built-in query with an accompanying `.sql` file matches the result of running that SQL in DuckDB."""

from importlib import resources

import pytest

from starmart.queries import all_queries
from starmart.sql_files import load_sql
from tests.compare import assert_matches_sql


def get_queries_with_sql():
    for name, query in all_queries().items():
        package = query.__module__.removesuffix(".queries")
        if resources.files(package).joinpath(f"{name}.sql").is_file():
            yield pytest.param(query, load_sql(package, name), id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))


@pytest.mark.usefixtures("compiled_stages")
def test_matches_sql_on_sample_data(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.usefixtures("nothing_is_small")
def test_matches_sql_on_edge_cases_with_large_input_plans(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
