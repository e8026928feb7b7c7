"""Gold layer: successful taps and revenue per day and gate direction, by card type, fare and route.

``jumlah_pelanggan`` counts taps rather than cards, including exits and free rides.
``total_amount`` is null when every fare in the group is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.checks import classify_key_violation
from farelake.operators.skew import Lookup
from farelake.plans.dimensions import LOCATION_KEY, Dimensions
from farelake.plans.silver import successful_taps

MEASURES = ("jumlah_pelanggan", "total_amount")


def daily_totals(taps: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the daily count and revenue of successful clean taps, keeping null group keys."""
    grouped = successful_taps(taps).groupBy("tanggal", *group_cols, "gate_in_boo")
    return grouped.agg(
        F.count("*").alias("jumlah_pelanggan"), F.sum("fare_int").alias("total_amount")
    )


def roll_up(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Re-aggregate daily totals to a coarser grain."""
    grouped = totals.groupBy("tanggal", *group_cols, "gate_in_boo")
    return grouped.agg(*(F.sum(measure).alias(measure) for measure in MEASURES))


def daily_by_card_type(taps: DataFrame) -> DataFrame:
    """Aggregate daily totals for the card type report."""
    return daily_totals(taps, "card_type_var")


def daily_by_fare(taps: DataFrame) -> DataFrame:
    """Aggregate daily totals for the fare report."""
    return daily_totals(taps, "fare_int")


def daily_by_route(taps: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate both feeds for the route report, dropping taps that match no route.

    Taps are pre-aggregated by location, so even a hub shelter adds only two rows a day to the join.
    """
    return roll_up_by_route(daily_totals(taps, *LOCATION_KEY), dimensions)


def roll_up_by_route(location_totals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Roll up daily totals at location grain or finer to routes, weighted by ``matches``."""
    matched = location_totals.join(
        Lookup.measure(dimensions.route_matches()).side(), LOCATION_KEY
    )
    weighted = matched.withColumns(
        {name: F.col(name) * F.col("matches") for name in MEASURES}
    )
    return roll_up(weighted, "route_code", "route_name")


def validate_groups(totals: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a rejection ``reason`` for rows that violate the report's key, or null for valid rows.

    ``is_first_copy`` flags one row per key, so that distinct keys can be counted.
    """
    key_window = Window.partitionBy(*key_cols)
    reason = classify_key_violation(key_cols, F.count("*").over(key_window))
    is_first_copy = F.row_number().over(key_window.orderBy(*totals.columns)) == 1
    return totals.withColumns({"reason": reason, "is_first_copy": is_first_copy})
