"""Audits for incorrect charges and suspicious card usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.analytics.locations import POSITION_COLUMNS, filter_valid_positions
from farelake.analytics.sequences import with_previous_tap
from farelake.functions.clock import interval_to_seconds, interval, whole_seconds
from farelake.functions.geo import distance_km
from farelake.operators.graph import symmetrize_edges, connected_components
from farelake.operators.skew import salted_join
from farelake.plans.dimensions import LOCATION_KEY
from farelake.plans.silver import CARD, card_taps
from farelake.session import checkpoint

BALANCE_COLUMNS = ("balance_before_int", "fare_int", "balance_after_int")

# Maximum plausible rider speed. Distances within the margin are ignored as possible GPS error.
MAX_SPEED_KMH = 80
POSITION_MARGIN_KM = 2


def overcharge_amount() -> Column:
    """Return the amount a tap deducted from the balance in excess of its fare."""
    before, fare, after = map(F.col, BALANCE_COLUMNS)
    return before.cast("long") - fare - after


def exceeds_max_speed(kilometres: Column, elapsed: Column) -> Column:
    """Return true if the distance exceeds the error margin and implies an implausible speed."""
    max_distance_km = MAX_SPEED_KMH * interval_to_seconds(elapsed) / 3600
    return (kilometres > POSITION_MARGIN_KM) & (kilometres > max_distance_km)


def distance_from(other_tap: str) -> Column:
    """Return the distance in km between a tap and the position in the named struct column."""
    return distance_km(
        *(F.col(other_tap)[name] for name in POSITION_COLUMNS),
        *map(F.col, POSITION_COLUMNS),
    )


def find_balance_mismatches(taps: DataFrame) -> DataFrame:
    """Find taps whose balances do not reconcile with the fare or the card's previous tap."""
    paired = with_previous_tap(
        card_taps(taps, *BALANCE_COLUMNS), [CARD], "uuid", "balance_after_int"
    )
    carryover_diff = F.col("balance_before_int").cast("long") - F.col(
        "previous.balance_after_int"
    )
    mismatch_type = (
        F.when(overcharge_amount() != 0, "wrong_deduction")
        .when(carryover_diff > 0, "top_up")
        .when(carryover_diff < 0, "unseen_spend")
    )
    return paired.select(
        "uuid",
        CARD,
        "waktu_transaksi",
        F.col("previous.uuid").alias("previous_uuid"),
        overcharge_amount().alias("charge_gap"),
        carryover_diff.alias("carry_gap"),
        mismatch_type.alias("kind"),
    ).filter("kind IS NOT NULL")


def double_charges(
    taps: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find paid entries within ``max_gap`` of the card's last one at the same bus or shelter."""
    charges = card_taps(taps, "lokasi_var").filter("gate_in_boo AND fare_int > 0")
    paired = with_previous_tap(charges, [CARD, *LOCATION_KEY], "uuid")
    return paired.filter(F.col("elapsed") <= interval(max_gap)).select(
        "uuid",
        F.col("previous.uuid").alias("previous_uuid"),
        CARD,
        *LOCATION_KEY,
        whole_seconds(F.col("elapsed")).alias("gap_seconds"),
        F.col("fare_int").alias("refund"),
    )


def find_impossible_travel(taps: DataFrame) -> DataFrame:
    """Find taps implausibly far from the card's previous tap, which suggests a cloned card."""
    paired = with_previous_tap(
        filter_valid_positions(card_taps(taps)), [CARD], "uuid", *POSITION_COLUMNS
    )
    with_distance = paired.withColumn("distance_km", distance_from("previous"))
    return with_distance.filter(
        exceeds_max_speed(F.col("distance_km"), F.col("elapsed"))
    ).select(
        "uuid",
        F.col("previous.uuid").alias("previous_uuid"),
        CARD,
        "distance_km",
        whole_seconds(F.col("elapsed")).alias("gap_seconds"),
    )


def find_companion_groups(
    shelter_taps: DataFrame,
    max_gap: timedelta = timedelta(seconds=5),
    min_days: int = 3,
) -> DataFrame:
    """Group cards linked by back-to-back taps at the same gate on at least ``min_days`` days."""
    gate_key = ["lokasi_var", "terminal_name_var"]
    card = F.col(CARD)
    previous_card = F.col(f"previous.{CARD}")
    paired = with_previous_tap(card_taps(shelter_taps, *gate_key), gate_key, CARD)
    co_occurrences = paired.filter(
        (F.col("elapsed") <= interval(max_gap)) & (card != previous_card)
    )
    pairs = co_occurrences.groupBy(
        F.least(card, previous_card).alias("source"),
        F.greatest(card, previous_card).alias("target"),
    )
    pairs = pairs.agg(F.count_distinct("tanggal").alias("days"))
    edges = checkpoint(pairs.filter(F.col("days") >= min_days))

    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_card"), F.count("*").alias("group_size")
    )
    degrees = symmetrize_edges(edges).groupBy(F.col("source").alias("node")).count()
    enriched = salted_join(members, groups, ["component"]).join(degrees, "node")
    return enriched.selectExpr(
        f"node AS {CARD}", "group_card", "group_size", "count AS links"
    )
