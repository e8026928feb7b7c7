"""Incrementally update daily summary tables without rescanning the taps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.analytics.estimates import (
    RIDER_SKETCHES,
    merge_rider_sketches,
    build_rider_sketches,
)
from farelake.schemas import Table
from farelake.session import checkpoint
from farelake.sources.warehouse import StagedWrite, Warehouse, collect_day_partitions


def stage_merged_summaries(
    warehouse: Warehouse,
    table: Table,
    partial_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> StagedWrite:
    """Stage a merge of partial summaries into the table, reading only the affected partitions."""
    partial_df = checkpoint(partial_df)
    days = collect_day_partitions(partial_df, table.partition_day)
    return warehouse.stage(
        table, merge(warehouse.read(table, days).unionByName(partial_df)), days
    )


def update_rider_sketches(warehouse: Warehouse, shelter_taps: DataFrame) -> None:
    """Merge a run's shelter taps into the stored rider sketches. The update is idempotent."""
    sketches = build_rider_sketches(shelter_taps)
    warehouse.publish(
        stage_merged_summaries(
            warehouse, RIDER_SKETCHES, sketches, merge_rider_sketches
        )
    )
