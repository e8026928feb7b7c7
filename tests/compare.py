"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its sorted rows."""
    return sorted_rows(run_sql(sql, data_dir))


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-double columns first and with nulls last."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame and return its sorted rows."""
    return sorted_rows(df.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query result, with a small tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(map(_same, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def check_queries(queries: Iterable[Callable], check: Callable, subtests) -> None:
    """Check each query as a subtest, running them concurrently since tiny Spark jobs mostly wait."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {query.__name__: pool.submit(check, query) for query in queries}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with each action's plan, including writes and checkpoints."""
    store = spark._jsparkSession.sharedState().statusStore()

    def count_executions() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsCount()

    plans, initial_count = [], count_executions()
    yield plans
    executions = store.executionsList(
        initial_count, count_executions() - initial_count
    ).iterator()
    while executions.hasNext():
        plans.append(executions.next().physicalPlanDescription())


def count_shuffles(column: str, plans: Iterable[str]) -> int:
    """Count the shuffles that include a column. Plans must be recorded with AQE disabled."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans)))


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
