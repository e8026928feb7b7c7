"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark configuration for the CLI. These settings only save time and memory; results are unaffected.
SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(app_name: str = "farelake") -> SparkSession:
    """Return a session for the CLI; the master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run inside the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then falls back to a temporary directory
    that is removed when the process exits.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="farelake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/farelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage; the result survives executor loss."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(get_shared_dir(rows.sparkSession))
    # toDF assigns new expression IDs, so joining the result to its source is not ambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **measures)
    return checkpoint(rows), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate the lineage.

    Prefer this to :func:`checkpoint` for results as large as the tap tables.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **measures)
    return materialize(rows), observation.get


def observe_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected by the next action on the returned DataFrame.

    Call this immediately before the action. The metrics then belong to the final stage, where
    Spark counts each task exactly once regardless of retries.
    """
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    return rows.observe(observation, *metric_columns), observation


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows via Arrow, without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
