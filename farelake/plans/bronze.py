"""Bronze layer: conform every feed to a common schema, without cleaning or filtering rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.columns import conform_to_schema, union_all
from farelake.schemas import AUDIT_COLUMNS, BRONZE, BUS_SOURCE, SHELTER_SOURCE

COMMON_SCHEMA = {
    name: dtype for name, dtype in BRONZE.types.items() if name not in AUDIT_COLUMNS
}


@dataclass(frozen=True)
class Feed:
    """A tap source, defined by its ``sumber`` value and the name of its location column."""

    name: str
    location: str

    def sent(self) -> Column:
        """Return a predicate that matches the taps from this feed."""
        return F.col("sumber") == self.name


BUS = Feed("BUS", "no_body_var")
SHELTER = Feed("HALTE", "shelter_name_var")
SOURCE_TABLES = {BUS: BUS_SOURCE, SHELTER: SHELTER_SOURCE}


def conform_feed(feed: Feed, df: DataFrame, keep_terminal: bool = False) -> DataFrame:
    """Conform a batch or streaming feed to the common schema, regardless of its source schema.

    The location is not normalized, because the raw value is the join key for routes.
    """
    labelled = df.withColumns(
        {"sumber": F.lit(feed.name), "lokasi_var": F.col(feed.location)}
    )
    schema = (
        {**COMMON_SCHEMA, "terminal_name_var": "string"}
        if keep_terminal
        else COMMON_SCHEMA
    )
    return conform_to_schema(labelled, schema).withColumn(
        "tanggal", F.to_date("waktu_transaksi")
    )


def union_feeds(
    feeds: Mapping[Feed, DataFrame], keep_terminal: bool = False
) -> DataFrame:
    """Union any number of feeds without deduplicating: a tap in two feeds appears twice."""
    return union_all(
        conform_feed(feed, df, keep_terminal) for feed, df in feeds.items()
    )
