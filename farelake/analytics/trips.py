"""Shelter network trips, built by pairing an entry with the card's next tap if it is an exit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import (
    interval,
    is_weekend,
    slot_number,
    slot_start,
    whole_seconds,
)
from farelake.operators.ordered import (
    following,
    previous,
    running_min,
    with_ordered,
    with_previous_row,
)
from farelake.operators.quantiles import exact_percentiles
from farelake.plans.silver import CARD, TAP_ORDER, card_taps
from farelake.schemas import Table

MAX_TRIP_DURATION = timedelta(hours=3)

TRIPS = Table(
    "shelter_trips",
    {
        "trip_id": "string",
        "entry_uuid": "string",
        "exit_uuid": "string",
        "kind": "string",
        CARD: "string",
        "entry_time": "timestamp_ntz",
        "exit_time": "timestamp_ntz",
        "origin": "string",
        "destination": "string",
        "amount": "bigint",
    },
    key=("trip_id",),
)

_TRIP_ENDPOINT_COLUMNS = (
    "uuid",
    "waktu_transaksi",
    "gate_in_boo",
    "lokasi_var",
    "fare_int",
)


def filter_pairable_taps(shelter_taps: DataFrame) -> DataFrame:
    """Return the successful shelter taps that have all fields required for pairing."""
    return card_taps(shelter_taps, "gate_in_boo", "lokasi_var")


def pair_taps(shelter_taps: DataFrame) -> DataFrame:
    """Build the trip table, with each pairable tap in one ``trip``, ``no_exit`` or ``no_entry`` row."""
    tap = F.struct(*_TRIP_ENDPOINT_COLUMNS)
    with_adjacent_taps = with_ordered(
        filter_pairable_taps(shelter_taps),
        [CARD],
        TAP_ORDER,
        before=previous(_gate_event_struct()),
        after=following(tap),
    )
    is_entry = F.col("gate_in_boo")
    next_tap = F.col("after")
    endpoints = with_adjacent_taps.filter(~_is_trip(F.col("before"), tap)).select(
        CARD,
        F.when(is_entry, tap).alias("entry"),
        F.when(~is_entry, tap).when(_is_trip(tap, next_tap), next_tap).alias("exit"),
    )
    return _build_trip_rows(endpoints)


def build_complete_trips(shelter_taps: DataFrame) -> DataFrame:
    """Build only the rows of kind ``trip``; cheaper than filtering :func:`pair_taps`."""
    endpoints = with_previous_row(
        filter_pairable_taps(shelter_taps),
        [CARD],
        TAP_ORDER,
        "entry",
        _TRIP_ENDPOINT_COLUMNS,
    )
    endpoints = endpoints.withColumn("exit", F.struct(*_TRIP_ENDPOINT_COLUMNS))
    return _build_trip_rows(endpoints.filter(_is_trip(F.col("entry"), F.col("exit"))))


def trip_duration_seconds() -> Column:
    """Return the trip duration in whole seconds, which keeps its cardinality low."""
    return whole_seconds(F.col("exit_time") - F.col("entry_time"))


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate complete trips, distinct cards and travel times by shelter pair and weekend flag."""
    group_keys = ["origin", "destination", "weekend"]
    trips = trips.withColumns(
        {"weekend": is_weekend(F.col("entry_time")), "seconds": trip_duration_seconds()}
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    travel_times = exact_percentiles(
        trips, group_keys, "seconds", percentiles, few_values=True
    )
    card_counts = trips.groupBy(*group_keys).agg(F.count_distinct(CARD).alias("cards"))
    return travel_times.join(card_counts, group_keys).selectExpr(
        *group_keys, "value_count AS trips", "cards", *percentiles
    )


def infer_missing_exits(shelter_taps: DataFrame) -> DataFrame:
    """Infer the destination of each entry without an exit by trip chaining.

    Uses the shelter of the card's next entry on the same day, falling back to its first entry
    that day. The destination is null if that shelter is the origin.
    """
    # Negate the day so that the running minimum is the first entry of the latest day.
    negated_day = -F.unix_date("tanggal")
    entry = F.when(
        F.col("gate_in_boo"),
        F.struct(negated_day.alias("day"), *TAP_ORDER, "lokasi_var"),
    )
    history = with_ordered(
        filter_pairable_taps(shelter_taps),
        [CARD],
        TAP_ORDER,
        after=following(_gate_event_struct()),
        next_entry=following(entry),
        first_entry=running_min(entry),
    )
    reenters_same_day = F.col("next_entry.day") == negated_day
    candidate = (
        F.when(reenters_same_day, F.col("next_entry"))
        .otherwise(F.col("first_entry"))
        .lokasi_var
    )
    differs_from_origin = candidate != F.col("lokasi_var")
    basis = (
        F.when(~differs_from_origin, "none")
        .when(reenters_same_day, "next_entry")
        .otherwise("first_entry")
    )
    return history.filter(
        F.col("gate_in_boo") & ~_is_trip(_gate_event_struct(), F.col("after"))
    ).select(
        "uuid",
        CARD,
        F.col("lokasi_var").alias("origin"),
        F.when(differs_from_origin, candidate).alias("inferred_destination"),
        basis.alias("basis"),
    )


def network_occupancy(
    trips: DataFrame, slot_size: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Count the complete trips in progress at regular intervals, with the most common origin."""
    slots = F.sequence(
        *(
            slot_number(F.col(time_col), slot_size)
            for time_col in ("entry_time", "exit_time")
        )
    )
    active_trips = (
        trips.withColumn("slot", F.explode(slots))
        .withColumn("at_time", slot_start(F.col("slot"), slot_size))
        .filter("entry_time <= at_time AND at_time < exit_time")
    )
    origin_counts = active_trips.groupBy("at_time", "origin").count()
    return origin_counts.groupBy("at_time").agg(
        F.sum("count").alias("riders"),
        F.min_by("origin", F.struct(-F.col("count"), "origin")).alias("top_origin"),
        F.max("count").alias("top_origin_riders"),
    )


def _gate_event_struct() -> Column:
    return F.struct("waktu_transaksi", "gate_in_boo")


def _is_trip(first_tap: Column, second_tap: Column) -> Column:
    within_max_duration = (
        second_tap.waktu_transaksi - first_tap.waktu_transaksi
        <= interval(MAX_TRIP_DURATION)
    )
    return (
        first_tap.gate_in_boo & ~second_tap.gate_in_boo & within_max_duration
    ).eqNullSafe(True)


def _build_trip_rows(endpoints: DataFrame) -> DataFrame:
    return endpoints.selectExpr(
        "coalesce(entry.uuid, exit.uuid) AS trip_id",
        "entry.uuid AS entry_uuid",
        "exit.uuid AS exit_uuid",
        "CASE WHEN entry IS NULL THEN 'no_entry' WHEN exit IS NULL THEN 'no_exit' ELSE 'trip' END"
        " AS kind",
        CARD,
        "entry.waktu_transaksi AS entry_time",
        "exit.waktu_transaksi AS exit_time",
        "entry.lokasi_var AS origin",
        "exit.lokasi_var AS destination",
        "coalesce(entry.fare_int, 0L) + coalesce(exit.fare_int, 0L) AS amount",
    )
