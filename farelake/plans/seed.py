"""Validate tap file records against a source table's schema and constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.parsing import PARSERS, is_not_blank, is_unfit_for_int
from farelake.functions.text import empty_to_null
from farelake.operators.checks import (
    NULL_KEY,
    DUPLICATE_KEY,
    key_violations,
    length_limit_violations,
)
from farelake.operators.columns import any_of, coerce_columns
from farelake.operators.skew import lookup_join
from farelake.schemas import Table


def judge_records(records: DataFrame, table: Table) -> DataFrame:
    """Add a rejection ``reason`` with each raw record's first failed check, or null if it is valid.

    All records with a duplicate id are rejected, since there is no way to tell which is correct.
    Non-numeric text in an integer column is not rejected: it loads as null.
    """
    (key,) = table.key
    duplicate_keys = key_violations(records, [key]).select(
        key, F.lit(True).alias("_repeated")
    )
    has_bad_int = any_of(
        is_unfit_for_int(F.col(name)) for name in table.columns_of_type("int")
    )
    reason = (
        F.when(empty_to_null(F.col(key)).isNull(), NULL_KEY)
        .when(F.col("_repeated"), DUPLICATE_KEY)
        .when(_any_unparseable(table, "timestamp_ntz"), "bad_time")
        .when(has_bad_int, "bad_integer")
        .when(_any_unparseable(table, "double"), "bad_coordinate")
        .when(any_of(length_limit_violations(table.text_limits).values()), "too_long")
    )
    joined = lookup_join(records, duplicate_keys, [key], "left")
    return joined.select(*records.columns, reason.alias("reason"))


def accepted_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return the valid records, cast to the table's column types."""
    return coerce_columns(
        validated.filter("reason IS NULL").drop("reason"), table.types
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, with their rejection reason."""
    return validated.filter("reason IS NOT NULL")


def _any_unparseable(table: Table, dtype: str) -> Column:
    columns = map(F.col, table.columns_of_type(dtype))
    return any_of(
        is_not_blank(column) & PARSERS[dtype](column).isNull() for column in columns
    )
