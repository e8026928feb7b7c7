"""Helpers for schema conformance, filtering, unions and common column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.parsing import PARSERS


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``schema`` by name, filling missing ones with null and dropping extras."""
    existing = {name.lower() for name in df.columns}
    exprs = {
        name: f"`{name}`" if name.lower() in existing else "NULL" for name in schema
    }
    return df.selectExpr(
        *(f"CAST({exprs[name]} AS {schema[name]}) `{name}`" for name in schema)
    )


def coerce_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse string columns to their types, skipping missing columns and types with no parser."""
    parsable = [name for name in df.columns if schema.get(name) in PARSERS]
    return df.withColumns(
        {name: PARSERS[schema[name]](F.col(name)) for name in parsable}
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))
