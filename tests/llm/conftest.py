"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import create_local_dataframe

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row_key rest position key line_hash dropped words matches owner start end digest size node "
    "token prefix fold toxic host cohort vector copies length rank piece count odd.name"
).split()


@pytest.fixture
def table(spark: SparkSession) -> Callable[[Sequence[tuple], str], DataFrame]:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        lambda rows, ddl: create_local_dataframe(spark, rows, ddl)
        .repartition(3)
        .select("*", *extra_cols)
    )


@pytest.fixture
def documents(table) -> Callable[[Sequence[tuple]], DataFrame]:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: table(rows, "doc_id long, text string")
