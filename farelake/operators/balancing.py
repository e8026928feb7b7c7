"""Iterative proportional fitting of a sparse matrix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.session import checkpoint

_ITERATIONS_PER_CHECKPOINT = 4


def fit_margins(
    cells: DataFrame, value_col: str, margins: Mapping[str, str], num_iterations: int
) -> DataFrame:
    """Scale ``value_col`` so that its group sums approach the target totals of every margin.

    ``margins`` maps each grouping column to the column holding its target total. Each iteration
    fits the margins in order, so the last one matches exactly. A group is one row or column of
    the matrix, so its window partition size is bounded by the other dimension.
    """
    for iteration in range(num_iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            cells = checkpoint(cells)
        for group_col, target_col in margins.items():
            factor = F.col(target_col) / F.sum(value_col).over(
                Window.partitionBy(group_col)
            )
            cells = cells.withColumn(value_col, F.col(value_col) * factor)
    return cells
