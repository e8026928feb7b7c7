"""Demand and reader health at shelters.

Unless noted otherwise, taps are pre-aggregated so that window functions run over days, gates or
shelters rather than individual taps.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import interval, is_weekend, week_start
from farelake.operators.columns import sum_or_zero, filter_not_null
from farelake.operators.ordered import running_sum, with_ordered
from farelake.plans.bronze import SHELTER
from farelake.plans.dimensions import listed_shelters, shelter_corridors
from farelake.plans.silver import is_success, successful_taps
from farelake.session import checkpoint, checkpoint_with_metrics

NAME = "shelter_name_var"


def terminal_failure_rates(shelter_taps: DataFrame) -> DataFrame:
    """Compare each gate's tap failure rate with that of the other gates at its shelter."""
    gate_keys = [NAME, "terminal_name_var"]
    gate_taps = filter_not_null(
        _rename_location_to_shelter(shelter_taps), *gate_keys, "status_var"
    )
    status_counts = gate_taps.groupBy(*gate_keys, "status_var").count()
    failure_count = F.when(~is_success(), F.col("count"))
    failure_sort_key = F.when(~is_success(), F.struct(-F.col("count"), "status_var"))
    gate_stats = status_counts.groupBy(*gate_keys).agg(
        F.sum("count").alias("taps"),
        sum_or_zero(failure_count).alias("failed"),
        F.min_by("status_var", failure_sort_key).alias("top_failure"),
    )
    peer_failed, peer_taps = (
        F.sum(name).over(Window.partitionBy(NAME)) - F.col(name)
        for name in ("failed", "taps")
    )
    return gate_stats.select(
        *gate_keys,
        "taps",
        "failed",
        (F.col("failed") / F.col("taps")).alias("failure_rate"),
        F.try_divide(peer_failed, peer_taps).alias("peer_rate"),
        "top_failure",
    )


def find_shelter_outages(shelter_taps: DataFrame, shelters: DataFrame) -> DataFrame:
    """Find ranges of consecutive service days on which a known shelter reported no taps.

    A service day is one on which any shelter reported a tap. Outages are computed as gaps between
    a shelter's active days, which avoids a cross join of shelters and days.
    """
    active_days = (
        filter_not_null(_rename_location_to_shelter(shelter_taps), "tanggal")
        .select(NAME, "tanggal")
        .distinct()
    )
    active_days = checkpoint(active_days)
    service_days = active_days.agg(F.sort_array(F.collect_set("tanggal")).alias("days"))
    service_days = service_days.select(F.posexplode("days")).selectExpr(
        "col AS tanggal", "pos + 1L AS number"
    )
    service_days, metrics = checkpoint_with_metrics(service_days, length=F.count("*"))

    known_shelters = listed_shelters(shelters)
    numbered_days = (
        active_days.join(known_shelters, NAME, "semi")
        .join(service_days, "tanggal")
        .select(NAME, "number")
    )
    # Sentinels before the first day and after the last capture leading and trailing outages.
    with_sentinels = numbered_days.unionByName(
        known_shelters.withColumn("number", F.lit(0))
    )
    shelter_window = Window.partitionBy(NAME).orderBy("number")
    gaps = with_sentinels.select(
        NAME,
        (F.col("number") + 1).alias("first"),
        (
            F.lead("number", default=metrics["length"] + 1).over(shelter_window) - 1
        ).alias("last"),
    )
    return (
        gaps.filter("first <= last")
        .join(service_days.toDF("first_day", "first"), "first")
        .join(service_days.toDF("last_day", "last"), "last")
        .selectExpr(NAME, "first_day", "last_day", "last - first + 1 AS silent_days")
    )


def find_demand_anomalies(
    taps: DataFrame, min_baseline_days: int = 5, mad_threshold: float = 5
) -> DataFrame:
    """Find outliers in each shelter's daily tap counts using the median absolute deviation (MAD).

    Weekdays and weekends have separate baselines.
    """
    daily_counts = (
        _filter_successful_shelter_taps(taps)
        .groupBy(NAME, "tanggal")
        .agg(F.count("*").alias("taps"))
    )
    baseline_window = Window.partitionBy(NAME, "weekend")
    deviation = F.col("taps") - F.col("usual")
    daily_stats = (
        daily_counts.withColumn("weekend", is_weekend(F.col("tanggal")))
        .withColumns(
            {
                "usual": F.median("taps").over(baseline_window),
                "peers": F.count("*").over(baseline_window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
    )
    is_outlier = F.abs(deviation) > mad_threshold * F.greatest("spread", F.lit(1.0))
    return daily_stats.filter(is_outlier & (F.col("peers") >= min_baseline_days)).drop(
        "weekend", "peers"
    )


def peak_hours(
    taps: DataFrame, window_size: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find each shelter's busiest sliding window per day, among those starting at an entry.

    Uses a sweep line. An entry at time ``t`` falls in the windows that start in
    ``(t - window_size, t]``, so it emits +1 at the lower bound and -1 at the upper bound. A running
    sum then gives every window's count without a self-join.
    """
    tap_time = F.col("waktu_transaksi")
    partition_keys = [NAME, "tanggal"]
    start_event = F.struct(
        (tap_time - interval(window_size)).alias("instant"), F.lit(1).alias("step")
    )
    end_event = F.struct(tap_time.alias("instant"), F.lit(-1).alias("step"))
    entries = _filter_successful_shelter_taps(taps).filter("gate_in_boo")
    events = entries.select(*partition_keys, F.inline(F.array(start_event, end_event)))
    deltas = events.groupBy(*partition_keys, "instant").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") < 0).alias("entries")
    )
    running_totals = with_ordered(
        checkpoint(deltas),
        partition_keys,
        ["instant"],
        after=running_sum(F.col("step")),
    )
    window_entries = F.col("after") - F.col("step")
    window_starts = running_totals.filter("entries > 0").groupBy(*partition_keys)
    return window_starts.agg(
        F.sum("entries").alias("day_entries"),
        F.max(window_entries).alias("peak_entries"),
        F.min_by("instant", F.struct(-window_entries, "instant")).alias("peak_start"),
    )


def busiest_per_corridor(
    taps: DataFrame, shelters: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` shelters by entries per corridor and week, with their share of entries."""
    entries = successful_taps(taps, "tanggal").filter(
        SHELTER.sent() & F.col("gate_in_boo")
    )
    by_shelter_week = entries.groupBy(
        "lokasi_var", week_start(F.col("tanggal")).alias("week_start")
    )
    weekly_counts = by_shelter_week.agg(F.count("*").alias("entries"))
    corridor_week = Window.partitionBy("corridor_code", "week_start")
    ranked = _rename_location_to_shelter(
        weekly_counts.join(shelter_corridors(shelters), "lokasi_var")
    ).select(
        "corridor_code",
        "week_start",
        F.row_number()
        .over(corridor_week.orderBy(F.desc("entries"), NAME))
        .alias("place"),
        NAME,
        "entries",
        (F.col("entries") / F.sum("entries").over(corridor_week)).alias("share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def _rename_location_to_shelter(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("lokasi_var", NAME)


def _filter_successful_shelter_taps(taps: DataFrame) -> DataFrame:
    return _rename_location_to_shelter(
        successful_taps(taps, "tanggal", "lokasi_var").filter(SHELTER.sent())
    )
