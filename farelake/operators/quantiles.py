"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.columns import filter_not_null
from farelake.operators.ordered import group_sum, running_sum, with_ordered


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    few_values: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and the requested nearest-rank ``percentiles`` for each group.

    Percentile p is the value at rank ``ceil(n * p / 100)`` among the n non-null values, so 50
    gives the lower median. Only a histogram is shuffled and ranked. Set ``few_values`` when the
    cardinality is bounded, so that no histogram needs to be split. ``weight`` names a frequency
    column holding the number of values that each row represents.
    """
    count = F.sum(weight) if weight else F.count("*")
    histogram = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(count.alias("_rows"))
    )
    ranked = with_ordered(
        histogram,
        keys,
        [value_col],
        small_groups=few_values,
        last_rank=running_sum(F.col("_rows")),
        value_count=group_sum(F.col("_rows")),
    )
    rank_reached = {
        name: F.col("last_rank") * 100 >= F.col("value_count") * percentile
        for name, percentile in percentiles.items()
    }
    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"),
        *(
            F.min(F.when(rank_reached[name], F.col(value_col))).alias(name)
            for name in percentiles
        ),
    )
