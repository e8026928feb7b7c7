"""Time-windowed counts, updated incrementally by each batch of the shelter stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import floor_time, interval
from farelake.jobs.summaries import stage_merged_summaries
from farelake.operators.columns import conform_to_schema, sum_or_zero
from farelake.plans.bronze import SHELTER
from farelake.plans.dimensions import shelter_corridors
from farelake.plans.run import Run
from farelake.plans.silver import successful_taps
from farelake.schemas import SHELTERS, Table
from farelake.sources.warehouse import StagedWrite, Warehouse
from farelake.streaming.live_table import LiveTable

LATENESS_THRESHOLD = timedelta(hours=2)

LIVE_CORRIDOR_HOURS = Table(
    "live_corridor_hours",
    {
        "corridor_code": "string",
        "hour_start": "timestamp_ntz",
        "taps": "bigint",
        "entries": "bigint",
        "amount": "bigint",
        "late_taps": "bigint",
    },
    key=("corridor_code", "hour_start"),
    partition_day="trunc(date(hour_start), 'month')",
)
LIVE_SHELTER_LOAD = Table(
    "live_shelter_load",
    {
        "shelter_name_var": "string",
        "window_start": "timestamp_ntz",
        "entries": "bigint",
        "exits": "bigint",
    },
    key=("shelter_name_var", "window_start"),
    partition_day="trunc(date(window_start), 'week')",
)


def _select_timestamped_taps(taps: DataFrame) -> DataFrame:
    valid_df = successful_taps(taps, "waktu_transaksi")
    return valid_df.select(
        "lokasi_var", "waktu_transaksi", "gate_in_boo", "fare_int", "insert_on_dtm"
    )


def _update_corridor_hours(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    """Stage hourly count increments per corridor.

    A tap counts towards every corridor its shelter maps to in the stored dimension. Unmatched taps
    are counted under a null corridor.
    """
    hour_start = floor_time(F.col("waktu_transaksi"), timedelta(hours=1))
    by_hour = batch.withColumn("hour_start", hour_start).groupBy(
        "lokasi_var", "hour_start"
    )
    counts_df = by_hour.agg(
        F.count("*").alias("taps"),
        F.count_if("gate_in_boo").alias("entries"),
        sum_or_zero("fare_int").alias("amount"),
        F.count_if(
            F.expr("insert_on_dtm - hour_start") > interval(LATENESS_THRESHOLD)
        ).alias("late_taps"),
    )
    enriched_df = counts_df.join(
        shelter_corridors(warehouse.read(SHELTERS)), "lokasi_var", "left"
    )
    return [_stage_count_increments(warehouse, LIVE_CORRIDOR_HOURS, enriched_df)]


def _select_successful_taps(taps: DataFrame) -> DataFrame:
    required_cols = ("lokasi_var", "waktu_transaksi", "gate_in_boo")
    return successful_taps(taps, *required_cols).select(*required_cols)


def _update_shelter_load(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    """Stage entry and exit count increments per shelter and sliding window.

    The 15-minute windows slide every 5 minutes, so each tap falls in three windows.
    """
    by_window = batch.groupBy(
        "lokasi_var", F.window("waktu_transaksi", "15 minutes", "5 minutes")
    )
    counts_df = by_window.agg(
        F.count_if("gate_in_boo").alias("entries"),
        F.count_if(~F.col("gate_in_boo")).alias("exits"),
    )
    load_df = counts_df.selectExpr(
        "*", "lokasi_var AS shelter_name_var", "window.start AS window_start"
    )
    return [_stage_count_increments(warehouse, LIVE_SHELTER_LOAD, load_df)]


def _stage_count_increments(
    warehouse: Warehouse, table: Table, counts_df: DataFrame
) -> StagedWrite:
    def sum_by_key(df: DataFrame) -> DataFrame:
        measures = [name for name in table.columns if name not in table.key]
        return df.groupBy(*table.key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    return stage_merged_summaries(
        warehouse, table, conform_to_schema(counts_df, table.types), sum_by_key
    )


CORRIDOR_HOURLY = LiveTable(
    LIVE_CORRIDOR_HOURS, _select_timestamped_taps, _update_corridor_hours, (SHELTER,)
)
SHELTER_LOAD = LiveTable(
    LIVE_SHELTER_LOAD, _select_successful_taps, _update_shelter_load, (SHELTER,)
)
