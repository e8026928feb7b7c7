"""Export the Gold reports as CSV.

Each report is a directory of ordered part files with a fixed name. All three are written to a
staging location and then renamed into place, so a failed export leaves the previous one intact. The
replaced export is kept under ``_earlier``, for a retention policy to expire.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.accounting import publish_stage
from farelake.jobs.gold import REPORTS, Report
from farelake.operators.columns import union_with_label
from farelake.plans.run import Run
from farelake.schemas import Table
from farelake.session import run_in_parallel
from farelake.sources.csv_files import read_csv_records, write_csv
from farelake.sources.filesystem import Folder
from farelake.sources.warehouse import Warehouse


def export_reports(warehouse: Warehouse, export_dir: str, run: Run) -> dict[str, int]:
    """Replace the three exports in ``export_dir`` with the stored reports; return row counts."""
    export_folder = Folder(warehouse.spark, export_dir)
    attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_prefix = f"_drafts/{attempt_id}"

    def write_report(report: Report) -> int:
        sorted_df = sort_report(warehouse.read(report.table), report.table)
        return write_csv(
            sorted_df, f"{export_folder.path}/{staging_prefix}-{report.file_name}"
        )

    rows_written = run_in_parallel(warehouse.spark, write_report, REPORTS)
    renames = []
    for name in (report.file_name for report in REPORTS):
        if export_folder.has(name):
            export_folder.make(f"_earlier/{attempt_id}")
            renames.append((name, f"_earlier/{attempt_id}/{name}"))
        renames.append((f"{staging_prefix}-{name}", name))
    _rename_with_rollback(export_folder, renames)

    counts = {
        f"export_{report.name}": count for report, count in zip(REPORTS, rows_written)
    }
    publish_stage(warehouse, run, [], counts)
    return counts


def read_exported_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the raw records of all three exports as ``file_name``, ``line_no`` and ``line``."""
    file_names = [report.file_name for report in REPORTS]
    records = {
        name: read_csv_records(spark, f"{export_dir}/{name}") for name in file_names
    }
    return union_with_label("file_name", records)


def sort_report(df: DataFrame, table: Table) -> DataFrame:
    """Sort by day, group and direction. Route codes sort as strings, so ``11`` precedes ``2``."""
    return df.orderBy(*table.key)


def _rename_with_rollback(folder: Folder, renames: list[tuple[str, str]]) -> None:
    """Apply renames in order, rolling back the completed ones if any fails."""
    completed: list[tuple[str, str]] = []
    try:
        for src, dst in renames:
            if not folder.rename(src, dst):
                raise OSError(f"could not rename {src} to {dst} in {folder.path}")
            completed.append((src, dst))
    finally:
        if len(completed) < len(renames):
            for src, dst in reversed(completed):
                folder.rename(dst, src)
