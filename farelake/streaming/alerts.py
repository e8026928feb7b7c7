"""Alerts for gates with three or more consecutive failed taps.

A late tap can split, extend or create a failure streak anywhere in a gate's history, and a streak
may span days. Each gate-day is therefore summarised as *daily streaks*, which end at a success or
at midnight. A batch recomputes only its own gate-days, then follows their streaks to the nearest
days with a success, beyond which no alert can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.columns import conform_to_schema, filter_not_null
from farelake.operators.ordered import following, previous, running_sum, with_ordered
from farelake.operators.skew import Lookup
from farelake.plans.bronze import SHELTER
from farelake.plans.run import Run
from farelake.plans.silver import TAP_ORDER
from farelake.schemas import Table
from farelake.session import checkpoint
from farelake.sources.warehouse import StagedWrite, Warehouse, collect_day_partitions
from farelake.streaming.live_table import LiveTable

_GATE_COLUMNS = {"shelter_name_var": "string", "terminal_name_var": "string"}
_GATE_DAY_KEY = [*_GATE_COLUMNS, "tanggal"]

LIVE_ALERTS = Table(
    "live_terminal_alerts",
    {
        "first_uuid": "string",
        **_GATE_COLUMNS,
        "raised_at": "timestamp_ntz",
        "failures": "bigint",
        "cleared_at": "timestamp_ntz",
    },
    key=("first_uuid",),
    partition_day="raised_at",
    is_change_log=True,
)
_GATE_TAPS = Table(
    "live_terminal_alerts_taps",
    {
        **_GATE_COLUMNS,
        "uuid": "string",
        "waktu_transaksi": "timestamp_ntz",
        "failed": "boolean",
    },
    partition_day="waktu_transaksi",
)
_FAILURE_STREAKS = Table(
    "live_terminal_alerts_stretches",
    {
        **_GATE_COLUMNS,
        "tanggal": "date",
        "stretch": "bigint",
        "first_uuid": "string",
        "first_times": "array<timestamp_ntz>",
        "failures": "bigint",
        "cleared_at": "timestamp_ntz",
    },
    partition_day="tanggal",
    is_change_log=True,
)
# Index of the days each gate was used. A batch reads nothing else for unaffected days.
_GATE_DAYS = Table(
    "live_terminal_alerts_days",
    {**_GATE_COLUMNS, "tanggal": "date", "has_success": "boolean"},
)


def find_daily_failure_streaks(gate_taps: DataFrame) -> DataFrame:
    """Return candidate alert streaks: each day's first and last, and any with 3 or more failures.

    ``first_times`` holds the timestamps of up to the first three failures.
    """
    failed = F.col("failed")
    tap_time = F.col("waktu_transaksi")
    succeeded = (~failed).cast("int")
    ordered_df = with_ordered(
        gate_taps.withColumn("tanggal", F.to_date(tap_time)),
        _GATE_DAY_KEY,
        TAP_ORDER,
        successes=running_sum(succeeded),
        after_failure=previous(failed),
        next=following(F.struct(failed, tap_time)),
    )
    ordered_df = ordered_df.withColumn("stretch", F.col("successes") - succeeded)
    is_repeat_failure = failed & F.col("after_failure").eqNullSafe(True)
    first_failure_times = F.array(
        F.min(F.when(failed, tap_time)),
        F.min(F.when(is_repeat_failure, tap_time)),
        F.min(
            F.when(
                is_repeat_failure & F.col("next.failed"), F.col("next.waktu_transaksi")
            )
        ),
    )
    by_streak = ordered_df.filter("failed OR after_failure IS NOT FALSE").groupBy(
        *_GATE_DAY_KEY, "stretch"
    )
    return by_streak.agg(
        F.min(F.when(failed & ~is_repeat_failure, F.col("uuid"))).alias("first_uuid"),
        F.array_compact(first_failure_times).alias("first_times"),
        F.count_if(failed).alias("failures"),
        F.min(F.when(~failed, tap_time)).alias("cleared_at"),
    ).filter("failures >= 3 OR stretch = 0 OR cleared_at IS NULL")


def build_alerts(streaks_df: DataFrame) -> DataFrame:
    """Merge daily streaks across midnight and return those with three or more failures."""
    at_day_boundary = F.expr("stretch = 0 OR cleared_at IS NULL")
    preceding_window = (
        Window.partitionBy(*_GATE_COLUMNS)
        .orderBy("tanggal", "stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chains_df = streaks_df.filter(at_day_boundary).withColumn(
        "chain", F.count("cleared_at").over(preceding_window)
    )
    merged_df = chains_df.groupBy(*_GATE_COLUMNS, "chain").agg(
        F.min_by("first_uuid", "tanggal").alias("first_uuid"),
        F.sort_array(F.flatten(F.collect_list("first_times"))).alias("first_times"),
        F.sum("failures").alias("failures"),
        F.max("cleared_at").alias("cleared_at"),
    )
    all_streaks_df = merged_df.unionByName(
        streaks_df.filter(~at_day_boundary), allowMissingColumns=True
    )
    alerts_df = all_streaks_df.filter("failures >= 3").withColumn(
        "raised_at", F.get("first_times", 2)
    )
    return conform_to_schema(alerts_df, LIVE_ALERTS.types)


def _select_gate_taps(taps: DataFrame) -> DataFrame:
    gate_taps_df = taps.selectExpr(
        "*", "lokasi_var AS shelter_name_var", "NOT is_pelanggan AS failed"
    )
    return filter_not_null(
        conform_to_schema(gate_taps_df, _GATE_TAPS.types), *_GATE_TAPS.columns
    )


def _find_affected_gate_days(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's gate-days (``touched``) and all days up to the nearest stored successes.

    Days with a success split a gate's history into gaps and belong to the gaps on both sides.
    """
    existing_df = existing_df.join(batch, list(_GATE_COLUMNS), "semi").withColumn(
        "touched", F.lit(False)
    )
    touched_df = batch.selectExpr(
        *_GATE_DAY_KEY, "false AS has_success", "true AS touched"
    )
    gate_days = existing_df.unionByName(touched_df).groupBy(_GATE_DAY_KEY)
    gate_days = gate_days.agg(
        *(F.bool_or(name).alias(name) for name in ("has_success", "touched"))
    )
    gap_id = F.count_if("has_success").over(
        Window.partitionBy(*_GATE_COLUMNS).orderBy("tanggal")
    )
    gaps_df = gate_days.withColumn("gap", gap_id)
    gaps_df = gaps_df.withColumn(
        "gap", F.expr("explode(sequence(gap - int(has_success), gap))")
    )
    gaps_df = gaps_df.withColumn(
        "in_reach", F.bool_or("touched").over(Window.partitionBy(*_GATE_COLUMNS, "gap"))
    )
    return gaps_df.filter("in_reach").select(*_GATE_DAY_KEY, "touched").distinct()


def _update_alerts(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    """Stage the alert and state table changes for a batch.

    Streaks truncated at the edge of the affected days are identical before and after the update,
    so they cancel out in the changelog.
    """
    staged_taps = warehouse.stage(_GATE_TAPS, batch, replacing=())
    tap_date = F.to_date("waktu_transaksi").alias("tanggal")
    batch_days_df = batch.groupBy(*_GATE_COLUMNS, tap_date).agg(
        F.bool_or(~F.col("failed")).alias("has_success")
    )
    affected_days = Lookup.measure(
        _find_affected_gate_days(warehouse.read(_GATE_DAYS), batch_days_df)
    )

    taps_df = warehouse.preview(staged_taps, staged_taps.partitions).select(
        "*", tap_date
    )
    recomputed_df = checkpoint(
        find_daily_failure_streaks(
            affected_days.join(taps_df, _GATE_DAY_KEY).filter("touched")
        )
    )
    before_df = affected_days.join(
        warehouse.read(
            _FAILURE_STREAKS, collect_day_partitions(affected_days.rows, "tanggal")
        ),
        _GATE_DAY_KEY,
    )
    after_df = (
        before_df.filter("NOT touched").drop("touched").unionByName(recomputed_df)
    )
    return [
        staged_taps,
        warehouse.stage(
            _GATE_DAYS, batch_days_df.subtract(warehouse.read(_GATE_DAYS)), replacing=()
        ),
        warehouse.stage_changes(
            _FAILURE_STREAKS, before_df.filter("touched"), recomputed_df
        ),
        warehouse.stage_changes(
            LIVE_ALERTS, build_alerts(before_df), build_alerts(after_df)
        ),
    ]


TERMINAL_ALERTS = LiveTable(LIVE_ALERTS, _select_gate_taps, _update_alerts, (SHELTER,))
