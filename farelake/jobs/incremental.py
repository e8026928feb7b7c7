"""A card type report kept in sync with Silver by incrementally refreshing day partitions.

The Gold tables are fully recomputed and retain groups that no longer have any taps. This table
recomputes only the days that a run modified, and deletes such groups.
"""

from __future__ import annotations

from collections.abc import Collection

from farelake.operators.columns import filter_not_null
from farelake.plans.gold import MEASURES, daily_by_card_type
from farelake.plans.run import Run
from farelake.schemas import AUDIT_COLUMNS, CARD_TYPE_REPORT, SILVER, Table
from farelake.session import checkpoint
from farelake.sources.warehouse import StagedWrite, Warehouse, collect_day_partitions

CURRENT_BY_CARD_TYPE = Table(
    "current_by_card_type",
    CARD_TYPE_REPORT.columns,
    CARD_TYPE_REPORT.key,
    partition_day="tanggal",
)

_REFRESH_CHECKPOINT_KEY = "refreshed_from"


def refresh_card_type_report(warehouse: Warehouse, run: Run) -> set[str]:
    """Incrementally refresh the report from Silver and return the days that were rewritten.

    A checkpoint records which Silver folders have been processed, and every day whose folders have
    changed is recomputed. This covers any number of runs merged since the last refresh.
    """
    current_folders = warehouse.folders(SILVER)
    processed_folders = warehouse.notes(_REFRESH_CHECKPOINT_KEY).get(
        CURRENT_BY_CARD_TYPE.name, {}
    )
    days = {day for _, day in current_folders.items() ^ processed_folders.items()}
    staged = _stage_changed_days(warehouse, days, run)
    warehouse.publish(
        staged,
        notes={_REFRESH_CHECKPOINT_KEY: {CURRENT_BY_CARD_TYPE.name: current_folders}},
    )
    return set(staged.replacing)


def _stage_changed_days(
    warehouse: Warehouse, days: Collection[str], run: Run
) -> StagedWrite:
    """Recompute the given days and stage only those whose results changed.

    A group keeps its audit columns unless it is new or a measure has changed.
    """
    report = CURRENT_BY_CARD_TYPE
    taps_df = warehouse.read(SILVER, days)
    recomputed_df = run.stamp(
        filter_not_null(daily_by_card_type(taps_df), *report.key)
    ).alias("new")
    stored_df = warehouse.read(report, days).alias("old")
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in MEASURES)
    compared_df = checkpoint(
        stored_df.join(recomputed_df, list(report.key), "full").selectExpr(
            *report.key,
            *(f"new.{name}" for name in MEASURES),
            *(
                f"IF({is_unchanged}, old.{name}, new.{name}) AS {name}"
                for name in AUDIT_COLUMNS
            ),
            f"NOT ({is_unchanged}) AS differs",
        )
    )
    changes_df = compared_df.filter("differs")
    changed_days = collect_day_partitions(changes_df, report.partition_day)
    if not changed_days:
        return StagedWrite(report, replacing=())
    replacement_df = compared_df.filter("jumlah_pelanggan > 0").join(
        changes_df, report.partition_day, "semi"
    )
    return warehouse.stage(report, replacement_df, changed_days)
