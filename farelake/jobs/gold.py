"""Recompute the Gold reports from all of Silver and upsert them into their tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.jobs.accounting import RunRefused
from farelake.jobs.dimensions import read_stored_dimensions
from farelake.operators.checks import NULL_KEY, DUPLICATE_KEY
from farelake.operators.merge import upsert
from farelake.plans import gold
from farelake.plans.dimensions import LOCATION_KEY, Dimensions
from farelake.plans.run import Run
from farelake.schemas import CARD_TYPE_REPORT, FARE_REPORT, ROUTE_REPORT, SILVER, Table
from farelake.session import checkpoint, checkpoint_with_metrics, run_in_parallel
from farelake.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A Gold report definition: its table, export file name and grouping columns."""

    name: str
    table: Table
    file_name: str
    by: tuple[str, ...]

    def groups(self, totals_df: DataFrame, dimensions: Dimensions) -> DataFrame:
        """Roll up daily totals to the report's grain. They must include its grouping columns."""
        if self.table is ROUTE_REPORT:
            return gold.roll_up_by_route(totals_df, dimensions)
        return gold.roll_up(totals_df, *self.by)


BY_CARD_TYPE = Report(
    "card_type", CARD_TYPE_REPORT, "output_by_card_type.csv", ("card_type_var",)
)
BY_FARE = Report("fare", FARE_REPORT, "output_by_tarif.csv", ("fare_int",))
BY_ROUTE = Report("route", ROUTE_REPORT, "output_by_route.csv", tuple(LOCATION_KEY))
REPORTS = (BY_CARD_TYPE, BY_FARE, BY_ROUTE)


@dataclass(frozen=True)
class GoldValidationResult:
    """Counts of candidate groups and key violations for one report in a run."""

    offered_groups: int
    null_key_groups: int
    repeated_keys: int

    @property
    def is_clean(self) -> bool:
        """True if no group has a null or duplicate key."""
        return not (self.null_key_groups or self.repeated_keys)


def merge_gold(
    warehouse: Warehouse,
    run: Run,
    reports: Sequence[Report] = REPORTS,
    strict: bool = False,
    taps: DataFrame | None = None,
) -> dict[Report, GoldValidationResult]:
    """Recompute the reports from Silver or other clean ``taps``; upsert and publish atomically.

    Measures are overwritten, never incremented, and groups are never deleted: a group with no
    successful taps left keeps its old values and run id. Groups with a null or duplicate key are
    quarantined or, with ``strict``, fail the run for all reports. The taps are scanned once and
    pre-aggregated at a grain fine enough for every report.
    """
    spark = warehouse.spark
    dimensions = read_stored_dimensions(warehouse)
    taps = warehouse.read(SILVER) if taps is None else taps
    totals_df = gold.daily_totals(
        taps, *(name for report in reports for name in report.by)
    )
    totals_df = checkpoint(totals_df) if len(reports) > 1 else totals_df
    results = run_in_parallel(
        spark,
        lambda report: build_and_validate_report(report, totals_df, dimensions, run),
        reports,
    )
    validated_dfs = {report: df for report, (df, _) in zip(reports, results)}
    validations = {
        report: validation for report, (_, validation) in zip(reports, results)
    }

    if violations := _format_violations(validations):
        if strict:
            raise RunRefused(f"Gold refuses run {run.id}: {violations}", validations)
        log.warning("run %s quarantines: %s", run.id, violations)

    def stage_upsert(report: Report) -> StagedWrite:
        table = report.table
        valid_df = validated_dfs[report].filter("reason IS NULL")
        return warehouse.stage(
            table, upsert(warehouse.read(table), valid_df, table.key)
        )

    def stage_rejected(report: Report) -> StagedWrite:
        return stage_quarantine(
            warehouse, report, validated_dfs[report], validations[report], run
        )

    writes = [
        partial(stage, r) for r in reports for stage in (stage_upsert, stage_rejected)
    ]
    warehouse.publish(*run_in_parallel(spark, call, writes))
    return validations


def stage_quarantine(
    warehouse: Warehouse,
    report: Report,
    validated_df: DataFrame,
    validation: GoldValidationResult,
    run: Run,
) -> StagedWrite:
    """Stage the report's invalid groups, overwriting the run's quarantine partition."""
    table = report.table.quarantine()
    if validation.is_clean:
        return StagedWrite(table, replacing=[run.id])
    return warehouse.stage_run(table, validated_df.filter("reason IS NOT NULL"), run.id)


def build_and_validate_report(
    report: Report, totals_df: DataFrame, dimensions: Dimensions, run: Run
) -> tuple[DataFrame, GoldValidationResult]:
    """Return groups with audit columns and a rejection ``reason`` (null if valid), plus counts."""
    validated_df = gold.validate_groups(
        report.groups(totals_df, dimensions), report.table.key
    )
    validated_df, metrics = checkpoint_with_metrics(
        validated_df,
        offered_groups=F.count("*"),
        null_key_groups=F.count_if(F.col("reason") == NULL_KEY),
        repeated_keys=F.count_if(
            (F.col("reason") == DUPLICATE_KEY) & F.col("is_first_copy")
        ),
    )
    return run.stamp(validated_df), GoldValidationResult(**metrics)


def _format_violations(validations: Mapping[Report, GoldValidationResult]) -> str:
    return "; ".join(
        f"{report.table.name} has {validation.null_key_groups} groups with a null key"
        f" and {validation.repeated_keys} repeated keys"
        for report, validation in validations.items()
        if not validation.is_clean
    )
