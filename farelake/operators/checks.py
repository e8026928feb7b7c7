"""Checks for key and length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.columns import any_of

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"


def classify_key_violation(key_cols: Sequence[str], row_count: Column) -> Column:
    """Return the violation type for a key that occurs ``row_count`` times, or null if it is valid."""
    has_null = any_of(F.col(name).isNull() for name in key_cols)
    return F.when(has_null, NULL_KEY).when(row_count > 1, DUPLICATE_KEY)


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key, with its columns, ``violation`` and ``row_count``."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
    violation = classify_key_violation(key_cols, F.col("row_count")).alias("violation")
    return key_counts.select(*key_cols, violation, "row_count").filter(
        "violation IS NOT NULL"
    )


def length_limit_violations(limits: Mapping[str, int]) -> dict[str, Column]:
    """Map each column in ``limits`` to a condition that is true when its value is too long."""
    return {name: F.length(name) > limit for name, limit in limits.items()}
