"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.sources.database import Database
from tests.samples import write_landing_sample, write_edge_case_datasets

# The session time zone is deliberately not UTC. The other settings only speed up small jobs; see `compiled_stages`.
SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks once to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SPARK_CONF | dir_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small edge-case data folder with nulls, duplicates, ties and hot keys."""
    return write_edge_case_datasets(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def landing_dir(tmp_path: Path) -> str:
    """Create the sample landing folder at `tmp_path / "landing"`."""
    return write_landing_sample(tmp_path / "landing")


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to force the large-input code paths: shuffling, salting and splitting."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Enable whole-stage code generation, as in production. Used by the tests on sample data."""
    with session_settings(spark, {"spark.sql.codegen.wholeStage": True}):
        yield


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database.scratch(spark)
