"""Travel sessions and latest balance per card, built from the bus and shelter streams."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import interval
from farelake.operators.columns import conform_to_schema, filter_not_null
from farelake.operators.spans import events_as_spans, sessionize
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

SESSION_GAP = timedelta(minutes=45)

LIVE_SESSIONS = Table(
    "live_card_sessions",
    {
        CARD: "string",
        "first_tap": "timestamp_ntz",
        "last_tap": "timestamp_ntz",
        "row_count": "bigint",
        "bus_rows": "bigint",
        "successful_rows": "bigint",
    },
    key=(CARD, "first_tap"),
    partition_day="first_tap",
    is_change_log=True,
)
# Index of days with sessions that extend into later days: the only extra partitions a batch reads.
_OVERNIGHT_SPANS = Table(
    "live_card_sessions_overnight", {"first_day": "date", "last_day": "date"}
)
LIVE_BALANCES = Table(
    "live_card_balances",
    BRONZE.only(
        CARD, "uuid", "sumber", "waktu_transaksi", "lokasi_var", "balance_after_int"
    ),
    key=(CARD,),
    partition_day="waktu_transaksi",
    precedence="waktu_transaksi DESC, uuid DESC, sumber",
)


def _to_single_tap_sessions(taps: DataFrame) -> DataFrame:
    return events_as_spans(
        filter_not_null(taps, CARD, "waktu_transaksi"),
        CARD,
        "waktu_transaksi",
        row_count=F.lit(1),
        bus_rows=BUS.sent(),
        successful_rows=F.col("is_pelanggan"),
    )


def _merge_sessions(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    """Merge new taps into each card's sessions on nearby days. A tap may bridge two sessions."""
    tap_time = F.col("first")
    gap = interval(SESSION_GAP)
    days = collect_day_partitions(batch, tap_time - gap, tap_time + gap)
    overnight_df = warehouse.read(_OVERNIGHT_SPANS)
    span_days_df = overnight_df.withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    )
    days |= collect_day_partitions(
        span_days_df.filter(in_day_partitions("day", days)), "first_day"
    )

    before_df = _find_affected_sessions(warehouse.read(LIVE_SESSIONS, days), batch)
    merged_df = sessionize(
        before_df.toDF(*batch.columns).unionByName(batch), CARD, SESSION_GAP
    )
    staged = warehouse.stage_changes(
        LIVE_SESSIONS, before_df, merged_df.toDF(*LIVE_SESSIONS.columns)
    )

    staged_df = warehouse.preview(replace(staged, replacing=None))
    spans_df = overnight_df.union(
        staged_df.select(F.to_date("first_tap"), F.to_date("last_tap"))
    )
    max_spans_df = spans_df.groupBy("first_day").agg(
        F.max("last_day").alias("last_day")
    )
    return [
        staged,
        warehouse.stage(_OVERNIGHT_SPANS, max_spans_df.filter("last_day > first_day")),
    ]


def _find_affected_sessions(sessions_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each batch card's sessions on days near its new taps, plus its overnight sessions."""
    tap_time = F.col("first")
    gap = interval(SESSION_GAP)
    days = F.explode(
        F.array(F.to_date(tap_time - gap), F.to_date(tap_time + gap), F.lit(None))
    )
    keys_df = batch.select(F.col(CARD).alias("card"), days.alias("day")).distinct()
    session_day = F.when(
        F.to_date("first_tap") == F.to_date("last_tap"), F.to_date("first_tap")
    )
    return sessions_df.join(
        keys_df,
        (F.col(CARD) == keys_df.card) & session_day.eqNullSafe(keys_df.day),
        "semi",
    )


def _select_balance_readings(taps: DataFrame) -> DataFrame:
    return conform_to_schema(card_taps(taps, "balance_after_int"), LIVE_BALANCES.types)


def _update_balances(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    """Stage the batch's balances as pending upserts.

    Compaction partitions cards by the day of their latest tap, so inactive cards are left as is.
    """
    return [warehouse.stage_rivals(LIVE_BALANCES, batch)]


CARD_SESSIONS = LiveTable(LIVE_SESSIONS, _to_single_tap_sessions, _merge_sessions)
CARD_BALANCES = LiveTable(LIVE_BALANCES, _select_balance_readings, _update_balances)
