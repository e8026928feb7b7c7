"""Entry point for the daily pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from farelake.jobs.accounting import RunRefused, read_row_counts
from farelake.jobs.bronze import load_bronze
from farelake.jobs.dimensions import DimensionFiles, refresh_dimensions
from farelake.jobs.export import export_reports
from farelake.jobs.gold import merge_gold
from farelake.jobs.incremental import CURRENT_BY_CARD_TYPE, refresh_card_type_report
from farelake.jobs.seed import read_stored_feeds
from farelake.jobs.silver import merge_silver
from farelake.plans.bronze import Feed
from farelake.plans.run import Run
from farelake.schemas import BRONZE, SILVER, WAREHOUSE_TABLES
from farelake.session import run_in_parallel
from farelake.sources.warehouse import Warehouse


def run_daily(
    warehouse: Warehouse,
    run: Run,
    dimension_files: DimensionFiles,
    export_dir: str,
    feeds: Mapping[Feed, DataFrame] | None = None,
    strict: bool = False,
) -> dict[str, int]:
    """Run the Bronze, Silver, Gold and export stages, and return the row counts per stage.

    ``feeds`` defaults to the warehouse's source tables. With ``strict``, over-length strings and
    invalid report keys fail the run instead of being reported and quarantined.

    The run stops at the first failed stage, and that stage commits nothing. The latest run can
    always be retried with the same id: this completes an interrupted run, and otherwise only
    updates load timestamps.
    """
    run_bronze(warehouse, run, dimension_files, feeds)
    run_silver(warehouse, run, strict)
    run_gold(warehouse, run, strict)
    export_reports(warehouse, export_dir, run)
    return read_row_counts(warehouse, run.id)


def run_bronze(
    warehouse: Warehouse,
    run: Run,
    dimension_files: DimensionFiles,
    feeds: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Ingest the feeds into Bronze for this run and refresh the dimensions."""
    warehouse.create_missing(WAREHOUSE_TABLES)
    extracts = [
        partial(
            load_bronze,
            warehouse,
            read_stored_feeds(warehouse) if feeds is None else feeds,
            run,
        ),
        partial(refresh_dimensions, warehouse, dimension_files, run),
    ]
    run_in_parallel(warehouse.spark, call, extracts)


def run_silver(warehouse: Warehouse, run: Run, strict: bool = False) -> None:
    """Merge a run into Silver. Any run still in Bronze is accepted, not just the latest."""
    if run.id not in warehouse.partitions(BRONZE):
        raise RunRefused(f"Bronze holds no run {run.id}", None)
    merge_silver(warehouse, run, enforce=SILVER.text_limits if strict else ())


def run_gold(warehouse: Warehouse, run: Run, strict: bool = False) -> None:
    """Recompute the Gold reports from Silver and refresh the incremental report if it exists."""
    merge_gold(warehouse, run, strict=strict)
    if warehouse.has(CURRENT_BY_CARD_TYPE):
        refresh_card_type_report(warehouse, run)
