"""Test the row digests and checksums used when archiving taps."""

import math
from datetime import timedelta

import pytest
from farelake.operators.digests import checksum, row_digest
from farelake.session import create_local_dataframe
from tests.datasets import MONDAY


def test_digests_match_if_and_only_if_rows_are_equal(spark):
    string_pairs = [
        ("", None),
        (None, ""),
        (None, None),
        ("a,1:b", None),
        ("a", "b"),
        ("a ", "b"),
    ]
    rows = [(*pair, None, None) for pair in string_pairs]
    rows += [
        (None, None, value, None) for value in (0.0, -0.0, math.nan, 0.3, 0.1 + 0.2)
    ]
    rows += [
        (None, None, None, MONDAY + timedelta(microseconds=offset)) for offset in (0, 1)
    ]
    df = create_local_dataframe(
        spark, 2 * rows, "a string, b string, x double, t timestamp_ntz"
    )
    assert df.select(row_digest(dict(df.dtypes))).distinct().count() == len(rows) - 1


def test_checksum_ignores_row_order_but_not_duplicates(spark):
    checksums = [
        checksum(create_local_dataframe(spark, ids, "id string"))
        for ids in ("aab", "baa", "ccb", "abb")
    ]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 3
