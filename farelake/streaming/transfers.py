"""Detect bus-to-shelter transfers, regardless of which feed's tap arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.analytics.journeys import TRANSFER_WINDOW
from farelake.functions.clock import descending_time_key, interval, whole_seconds
from farelake.operators.columns import conform_to_schema, union_all
from farelake.operators.ordered import following, with_ordered
from farelake.plans.bronze import BUS
from farelake.plans.run import Run
from farelake.plans.silver import CARD, card_taps
from farelake.schemas import BRONZE, Table
from farelake.sources.warehouse import (
    StagedWrite,
    Warehouse,
    collect_day_partitions,
    in_day_partitions,
)
from farelake.streaming.live_table import LiveTable

LIVE_TRANSFERS = Table(
    "live_transfers",
    {
        "shelter_uuid": "string",
        "bus_uuid": "string",
        CARD: "string",
        "no_body_var": "string",
        "shelter_name_var": "string",
        "gap_seconds": "bigint",
        "tanggal": "date",
    },
    key=("shelter_uuid",),
    partition_day="tanggal",
    is_change_log=True,
)
TRANSFER_ENTRIES = Table(
    "live_transfers_entries",
    BRONZE.only("uuid", "sumber", CARD, "waktu_transaksi", "lokasi_var"),
    partition_day="waktu_transaksi",
)


def match_transfers(entries_df: DataFrame) -> DataFrame:
    """As-of join each shelter entry to the card's latest bus entry at most one hour before it.

    Unmatched entries are dropped, and timestamp ties go to the smallest id. A shelter entry must
    not match its own duplicate in the bus feed, so each bus entry carries the next best candidate.
    """
    event_time = F.col("waktu_transaksi")
    latest_first = ["age", "is_bus", "uuid"]
    entries_df = entries_df.withColumns(
        {"age": descending_time_key(event_time), "is_bus": BUS.sent()}
    )
    bus_entry = F.struct("uuid", "waktu_transaksi", "lokasi_var")
    bus_df = with_ordered(
        entries_df.filter("is_bus"),
        [CARD],
        latest_first,
        next_best=following(bus_entry),
    )

    candidates = F.when(F.col("is_bus"), F.struct(bus_entry.alias("best"), "next_best"))
    timeline_df = union_all([bus_df, entries_df.filter("NOT is_bus")])
    candidates_df = with_ordered(
        timeline_df, [CARD], latest_first, offer=following(candidates)
    )
    bus_match = F.expr("IF(offer.best.uuid = uuid, offer.next_best, offer.best)")
    gap = event_time - bus_match.waktu_transaksi
    return candidates_df.filter(
        ~F.col("is_bus") & (gap <= interval(TRANSFER_WINDOW))
    ).select(
        F.col("uuid").alias("shelter_uuid"),
        bus_match.uuid.alias("bus_uuid"),
        CARD,
        bus_match.lokasi_var.alias("no_body_var"),
        F.col("lokasi_var").alias("shelter_name_var"),
        whole_seconds(gap).alias("gap_seconds"),
        F.to_date("waktu_transaksi").alias("tanggal"),
    )


def _select_entries(taps: DataFrame) -> DataFrame:
    return conform_to_schema(
        card_taps(taps).filter("gate_in_boo"), TRANSFER_ENTRIES.types
    )


def _update_transfers(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    """Append the entries and recompute their cards' transfers in the affected day partitions."""
    staged_entries = warehouse.stage(TRANSFER_ENTRIES, batch, replacing=())
    event_time = F.col("waktu_transaksi")
    affected_days = collect_day_partitions(
        batch, event_time, event_time + interval(TRANSFER_WINDOW)
    )
    days_with_lookback = affected_days | collect_day_partitions(
        batch, F.date_sub(F.to_date(event_time), 1)
    )
    entries_df = warehouse.preview(staged_entries, days_with_lookback).join(
        batch, CARD, "semi"
    )
    existing_df = warehouse.read(LIVE_TRANSFERS, affected_days).join(
        batch, CARD, "semi"
    )
    updated_df = match_transfers(entries_df).filter(
        in_day_partitions("tanggal", affected_days)
    )
    return [
        staged_entries,
        warehouse.stage_changes(LIVE_TRANSFERS, existing_df, updated_df),
    ]


BUS_TO_SHELTER_TRANSFERS = LiveTable(LIVE_TRANSFERS, _select_entries, _update_transfers)
