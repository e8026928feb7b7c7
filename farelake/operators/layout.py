"""Partitioning helpers for writing to tables that are partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "_piece"

_ROWS_PER_BUCKET = 250_000
_MIN_FILE_ROWS = 10_000
_MAX_SMALL_FILES_PER_DAY = 4


def is_clustered_by_day(df: DataFrame, day_col: str) -> bool:
    """Return whether writing ``df`` as partitioned would yield few files per day or large files."""
    files = df.groupBy(F.spark_partition_id(), day_col).count()
    totals = files.agg(
        F.count("*"), F.count_distinct(F.struct(day_col)), F.sum("count")
    )
    file_count, day_count, row_count = totals.first()
    return file_count <= max(
        day_count * _MAX_SMALL_FILES_PER_DAY, (row_count or 0) // _MIN_FILE_ROWS
    )


def repartition_by_day_bucket(
    df: DataFrame, day_col: str, key: str, sized_like: DataFrame
) -> DataFrame:
    """Repartition by day and a hash bucket of ``key``, which is added as ``BUCKET_COLUMN``.

    Each day gets buckets in proportion to its row count in ``sized_like``, so large days are spread
    across tasks. Windows partitioned by day and bucket, and writes by day, need no further shuffle.
    """
    day_counts = sized_like.groupBy(F.col(day_col).alias("_day")).agg(
        F.count("*").alias("_rows")
    )
    joined = df.join(
        F.broadcast(day_counts), F.col(day_col).eqNullSafe(F.col("_day")), "left"
    )
    num_buckets = F.coalesce(F.ceil(F.col("_rows") / _ROWS_PER_BUCKET), F.lit(1))
    bucketed = joined.select(
        *df.columns, F.pmod(F.xxhash64(key), num_buckets).alias(BUCKET_COLUMN)
    )
    return bucketed.repartition(day_col, BUCKET_COLUMN)
