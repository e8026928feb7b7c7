"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.skew import lookup_join, slice_count


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample the ``ceil(n / one_in)`` rows with the lowest id hashes from each stratum of n rows.

    Adds ``draw_no``, ``stratum_rows`` and ``weight``. The sample depends only on the ids and the
    seed. Row counts per hash range determine which ranges contribute to the sample. Only their
    rows are shuffled, and each range is ranked separately, so no stratum is sorted in one task.
    """
    id_hash = F.xxhash64(F.lit(seed), id_col)
    range_bits = max(slice_count(df.sparkSession), one_in).bit_length()
    bucketed = df.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_range": F.shiftright(id_hash, 64 - range_bits),
        }
    )

    by_stratum = Window.partitionBy("_stratum")
    hash_ranges = (
        bucketed.groupBy("_stratum", "_range")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(by_stratum))
        .withColumn(
            "_before",
            F.sum("count").over(by_stratum.orderBy("_range")) - F.col("count"),
        )
        .withColumn("_wanted", F.ceil(F.col("stratum_rows") / one_in))
        .filter("_before < _wanted")
        .drop("count")
    )

    rank = F.row_number().over(
        Window.partitionBy("_stratum", "_range").orderBy(id_hash, id_col)
    )
    ranked = lookup_join(bucketed, hash_ranges, ["_stratum", "_range"]).withColumns(
        {
            "draw_no": F.col("_before") + rank,
            "weight": F.col("stratum_rows") / F.col("_wanted"),
        }
    )
    return ranked.filter("draw_no <= _wanted").select(
        *df.columns, "draw_no", "stratum_rows", "weight"
    )
