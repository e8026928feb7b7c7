"""Pair each tap with the previous tap for the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.ordered import with_previous_row
from farelake.plans.silver import TAP_ORDER


def with_previous_tap(taps: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Add ``previous`` (the prior tap's timestamp and ``columns``) and ``elapsed`` time, per key.

    Both are null for a key's first tap.
    """
    paired = with_previous_row(
        taps, keys, TAP_ORDER, "previous", ["waktu_transaksi", *columns]
    )
    return paired.withColumn(
        "elapsed", F.expr("waktu_transaksi - previous.waktu_transaksi")
    )
