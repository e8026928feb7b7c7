"""Erase cards' personal data from every table while preserving report totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelake.jobs.accounting import RunRefused
from farelake.jobs.gold import REPORTS
from farelake.operators.columns import union_with_label
from farelake.operators.digests import checksum
from farelake.plans.erasure import (
    flag_erased_cards,
    requested_card_digests,
    apply_erasure,
)
from farelake.plans.gold import daily_totals
from farelake.plans.silver import CARD
from farelake.schemas import ERASED_CARDS, SILVER, Table
from farelake.session import run_in_parallel
from farelake.sources.warehouse import (
    StagedWrite,
    Warehouse,
    combine_staged_writes,
    collect_day_partitions,
)


@dataclass(frozen=True)
class ErasureResult:
    """The rewritten tables, and the old folders that must be deleted to complete the erasure."""

    tables: list[str]
    left_over: list[str]


def erase_cards(warehouse: Warehouse, requests_df: DataFrame) -> ErasureResult:
    """Redact the requested cards' taps, delete their other rows, and suppress them in later loads.

    All tables with a card number are updated atomically, after verifying that report totals are
    unchanged. Unknown, duplicate and already erased cards change no existing rows. Later loads and
    streams redact or drop the cards on ingestion. Stop the streams while this job runs.

    Old table versions still contain the erased values. Those written by this process are deleted.
    The library never deletes any other folder, so the remaining paths are returned as ``left_over``.
    """
    card_digests_df = (
        warehouse.read(ERASED_CARDS)
        .union(requested_card_digests(requests_df))
        .distinct()
    )
    staged_cards = warehouse.stage(ERASED_CARDS, card_digests_df)
    erased_cards_df = warehouse.preview(staged_cards)
    tables = [table for table in warehouse.tables() if CARD in table.columns]
    staged = run_in_parallel(
        warehouse.spark,
        lambda table: _stage_erasure(warehouse, table, erased_cards_df),
        tables,
    )
    writes_by_table = {write.table.name: write for write in staged if write.replacing}
    if SILVER.name in writes_by_table:
        _check_totals(warehouse, writes_by_table[SILVER.name])
    warehouse.publish(staged_cards, *writes_by_table.values())
    remaining_paths = [
        path for table in tables for path in warehouse.discard_old_versions(table)
    ]
    return ErasureResult(list(writes_by_table), remaining_paths)


def apply_prior_erasures(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Apply previously recorded card erasures to a table's incoming rows."""
    if CARD in df.columns and warehouse.has(ERASED_CARDS):
        return apply_erasure(df, table, warehouse.read(ERASED_CARDS))
    return df


def _stage_erasure(
    warehouse: Warehouse, table: Table, erased_cards_df: DataFrame
) -> StagedWrite:
    """Stage a rewrite of the day or run partitions that contain an erased card."""

    def read_redacted(partitions: set[str]) -> DataFrame:
        return apply_erasure(warehouse.read(table, partitions), table, erased_cards_df)

    stored_partitions = set(warehouse.partitions(table))
    if table.precedence or table.is_change_log:
        # Rewrite everything: retracted or superseded rows are hidden from readers but still on disk.
        return warehouse.stage(
            table,
            apply_erasure(warehouse.read(table), table, erased_cards_df),
            stored_partitions,
        )
    if not stored_partitions:
        return StagedWrite(table, replacing=())
    if table.partition_day:
        matches = flag_erased_cards(warehouse.read(table), erased_cards_df).filter(
            "is_erased"
        )
        days = collect_day_partitions(matches, table.partition_day)
        if not days:
            return StagedWrite(table, replacing=())
        return warehouse.stage_in_place(table, read_redacted(days), days)
    labelled_df = union_with_label(
        "partition", {p: warehouse.read(table, [p]) for p in stored_partitions}
    )
    matches = (
        flag_erased_cards(labelled_df, erased_cards_df)
        .filter("is_erased")
        .select("partition")
        .distinct()
        .collect()
    )
    return combine_staged_writes(
        table, [warehouse.stage_run(table, read_redacted({p}), p) for (p,) in matches]
    )


def _check_totals(warehouse: Warehouse, staged_silver: StagedWrite) -> None:
    """Verify that daily totals are unchanged; reports depend only on these and the dimensions."""
    group_columns = [name for report in REPORTS for name in report.by]
    before_df = daily_totals(
        warehouse.read(SILVER, staged_silver.replacing), *group_columns
    )
    after_df = daily_totals(
        warehouse.preview(staged_silver, staged_silver.replacing), *group_columns
    )
    if checksum(before_df) != checksum(after_df):
        raise RunRefused("the erasure would change the reports", None)
