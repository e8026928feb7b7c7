"""Fully refresh the dimension tables from their CSV files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake.jobs.accounting import publish_stage
from farelake.plans.dimensions import (
    Dimensions,
    clean_assignments,
    tidy_routes,
    tidy_shelters,
)
from farelake.plans.run import Run
from farelake.schemas import ASSIGNMENTS, ROUTES, SHELTERS
from farelake.session import run_in_parallel
from farelake.sources.csv_files import read_csv
from farelake.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionFiles:
    """Paths to the CSV file or directory for each of the three dimensions."""

    routes: str
    shelters: str
    assignments: str


def refresh_dimensions(
    warehouse: Warehouse, files: DimensionFiles, run: Run
) -> dict[str, int]:
    """Overwrite all three dimensions atomically; return counts of rows and unparseable dates."""
    observation = Observation()

    def clean_and_observe_assignments(raw_df: DataFrame) -> DataFrame:
        invalid_date_count = F.count_if("unreadable_date").alias("unreadable_dates")
        return clean_assignments(raw_df).observe(observation, invalid_date_count)

    load_specs = {
        "routes": (files.routes, ROUTES, tidy_routes),
        "shelter_corridors": (files.shelters, SHELTERS, tidy_shelters),
        "bus_assignments": (
            files.assignments,
            ASSIGNMENTS,
            clean_and_observe_assignments,
        ),
    }

    def stage_dimension(name: str) -> StagedWrite:
        path, table, clean = load_specs[name]
        raw_df = read_csv(warehouse.spark, path, table, required=tuple(table.columns))
        return warehouse.stage(table, clean(raw_df))

    staged = run_in_parallel(warehouse.spark, stage_dimension, load_specs)
    counts = {name: write.rows for name, write in zip(load_specs, staged)}
    publish_stage(warehouse, run, staged, counts)
    if invalid_date_count := observation.get["unreadable_dates"]:
        log.warning(
            "%s: %d dates cannot be read and are null",
            files.assignments,
            invalid_date_count,
        )
    return {**counts, **observation.get}


def store_dimensions(warehouse: Warehouse, dimensions: Dimensions) -> None:
    """Overwrite all three dimensions atomically with already cleaned data."""
    table_dfs = {
        ROUTES: dimensions.routes,
        SHELTERS: dimensions.shelters,
        ASSIGNMENTS: dimensions.assignments,
    }
    staged = run_in_parallel(
        warehouse.spark,
        lambda table: warehouse.stage(table, table_dfs[table]),
        table_dfs,
    )
    warehouse.publish(*staged)


def read_stored_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read the current dimension tables from the warehouse."""
    return Dimensions(
        warehouse.read(ROUTES), warehouse.read(SHELTERS), warehouse.read(ASSIGNMENTS)
    )
