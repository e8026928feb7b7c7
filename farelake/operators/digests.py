"""Hashes for comparing rows of strings, numbers, booleans and times without shuffling the rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of hex digits guaranteed to fit in a long.
_LONG_DIGITS = 15


def row_digest(schema: Mapping[str, str]) -> Column:
    """Return the columns' SHA-256 truncated to 128 bits. Null equals only null; NaN equals NaN."""
    # Make the digest non-nullable: Spark recomputes a nullable join key for its null filter.
    return F.coalesce(F.unhex(F.substring(_sha256(schema), 1, 32)), F.lit(b""))


def checksum(df: DataFrame) -> tuple:
    """Return the row count and digest sums, independent of row order and partitioning."""
    digests = df.select(_sha256(dict(df.dtypes)).alias("digest"))
    chunks = [
        F.substring("digest", 1 + i * _LONG_DIGITS, _LONG_DIGITS) for i in range(4)
    ]
    sums = [
        F.sum(F.conv(chunk, 16, 10).cast("long").cast("decimal(28)"))
        for chunk in chunks
    ]
    return tuple(digests.agg(F.count("*"), *sums).first())


def _sha256(schema: Mapping[str, str]) -> Column:
    """Hash the columns, length-prefixing strings so that distinct rows serialize differently."""

    def serialize(name: str) -> Column:
        value = F.col(name)
        if schema[name] == "string":
            value = F.concat(F.octet_length(value), F.lit(":"), value)
        elif schema[name] in ("float", "double"):
            # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
            value += 0
        return F.coalesce(value.cast("string"), F.lit(""))

    return F.sha2(F.concat_ws(",", *map(serialize, schema)), 256)
