"""Backfill the route report for a date range after a dimension correction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.jobs.dimensions import read_stored_dimensions
from farelake.jobs.gold import BY_ROUTE, build_and_validate_report, stage_quarantine
from farelake.operators.columns import conform_to_schema
from farelake.plans.gold import MEASURES, daily_totals
from farelake.plans.run import Run
from farelake.schemas import AUDIT_COLUMNS, ROUTE_REPORT, SILVER, Table
from farelake.sources.warehouse import Warehouse

_COMPARED_COLUMNS = ("route_name", *MEASURES)
_DIFF_SIDES = ("old", "new")

ROUTE_REPORT_CHANGES = Table(
    "cube_by_route_changes",
    {
        **ROUTE_REPORT.only(*ROUTE_REPORT.key),
        "change_type": "string",
        **{
            f"{side}_{name}": ROUTE_REPORT.columns[name]
            for name in _COMPARED_COLUMNS
            for side in _DIFF_SIDES
        },
        **AUDIT_COLUMNS,
    },
)


def backfill_route_report(
    warehouse: Warehouse, run: Run, start_date: date, end_date: date
) -> int:
    """Recompute the report for an inclusive date range and return the number of changed groups.

    Only those days are read from Silver. Unlike a daily run, this deletes stale groups. The added,
    removed and changed groups are appended to ``cube_by_route_changes`` in the same commit, so
    rerunning a backfill appends no duplicates.
    """
    if start_date > end_date:
        raise ValueError(f"{start_date} lies after {end_date}")
    days = {
        str(start_date + timedelta(offset))
        for offset in range((end_date - start_date).days + 1)
    }
    totals_df = daily_totals(warehouse.read(SILVER, days), *BY_ROUTE.by)
    validated_df, validation = build_and_validate_report(
        BY_ROUTE, totals_df, read_stored_dimensions(warehouse), run
    )
    recomputed_df = conform_to_schema(
        validated_df.filter("reason IS NULL"), ROUTE_REPORT.types
    )

    stored_df = warehouse.read(ROUTE_REPORT)
    in_range = F.col("tanggal").between(start_date, end_date)
    changes_df = compare_reports(stored_df.filter(in_range), recomputed_df).filter(
        "change_type <> 'same'"
    )
    staged_changes = warehouse.stage(
        ROUTE_REPORT_CHANGES, run.stamp(changes_df), replacing=()
    )
    warehouse.publish(
        warehouse.stage(ROUTE_REPORT, stored_df.filter(~in_range).union(recomputed_df)),
        stage_quarantine(warehouse, BY_ROUTE, validated_df, validation, run),
        staged_changes,
    )
    return staged_changes.rows


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return every group in either route report with its ``change_type`` and old and new values."""
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in _COMPARED_COLUMNS
    )
    joined_df = old_df.alias("old").join(
        new_df.alias("new"), list(ROUTE_REPORT.key), "full"
    )
    return joined_df.selectExpr(
        *ROUTE_REPORT.key,
        "CASE WHEN old.etl_run_id IS NULL THEN 'added' WHEN new.etl_run_id IS NULL THEN 'removed'"
        f" WHEN {is_unchanged} THEN 'same' ELSE 'changed' END AS change_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in _COMPARED_COLUMNS
            for side in _DIFF_SIDES
        ),
        "new.etl_run_id",
    )
