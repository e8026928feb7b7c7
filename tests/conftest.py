"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from farelake.operators.skew import BROADCAST_SETTING, MIN_HOT_ROWS_SETTING
from farelake.queries.dataset import Dataset
from farelake.sources.warehouse import Warehouse
from tests.datasets import generate_edge_case_tables, write_dataset

# Thousands of tiny jobs do not benefit from the optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone whose DST gap on 2024-03-10 must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.retainedExecutions", "100000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Force the large-data code paths: split hot keys and disable lookup broadcasts."""
    settings(MIN_HOT_ROWS_SETTING, 32)
    settings(BROADCAST_SETTING, 0)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 50)


@pytest.fixture
def fixed_plans(settings) -> None:
    """Disable AQE replanning and the automatic broadcast joins that tiny test tables trigger."""
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of about 16,000 realistic taps."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a dataset with hot keys, ties, nulls, extreme values and boundary timestamps."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(spark: SparkSession, tmp_path_factory) -> Callable[..., Dataset]:
    """Build a dataset from lists of rows keyed by table name; other tables are empty."""
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("data"), **tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
