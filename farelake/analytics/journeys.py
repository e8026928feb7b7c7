"""Journeys and transfers derived from bus and shelter entry taps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.analytics.sequences import with_previous_tap
from farelake.functions.clock import interval, whole_seconds
from farelake.operators.skew import HotKeys
from farelake.operators.spans import anchored_windows, events_as_spans
from farelake.plans.bronze import BUS, SHELTER
from farelake.plans.dimensions import with_effective_route
from farelake.plans.silver import CARD, card_taps
from farelake.session import checkpoint

TRANSFER_WINDOW = timedelta(hours=1)


def sessionize_journeys(
    taps: DataFrame, ticket_validity: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Group each card's entries into fixed-length sessions, each anchored at its first entry."""
    entries = card_taps(taps).filter("gate_in_boo")
    measures = {"legs": F.lit(1), "bus_legs": BUS.sent(), "amount": F.col("fare_int")}
    legs = events_as_spans(entries, CARD, "waktu_transaksi", **measures)
    journeys = anchored_windows(
        legs, CARD, ticket_validity, HotKeys.find(entries, [CARD], row_id="uuid")
    )
    return journeys.selectExpr(
        CARD,
        "number AS journey_no",
        "first AS first_entry",
        "last AS last_entry",
        *measures,
    )


def feeder_transfer_matrix(taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate transfers (a bus entry directly followed by a shelter entry) by route and shelter."""
    paired = with_previous_tap(
        card_taps(taps).filter("gate_in_boo"), [CARD], "sumber", "lokasi_var"
    )
    within_window = F.col("elapsed") <= interval(TRANSFER_WINDOW)
    transfers = paired.filter(
        SHELTER.sent() & (F.col("previous.sumber") == BUS.name) & within_window
    )
    transfers = transfers.select(
        "previous.lokasi_var",
        F.to_date("previous.waktu_transaksi").alias("tanggal"),
        F.col("lokasi_var").alias("shelter_name_var"),
        CARD,
        whole_seconds(F.col("elapsed")).alias("seconds"),
    )
    with_routes = with_effective_route(checkpoint(transfers), assignments)
    return with_routes.groupBy("route_code", "shelter_name_var").agg(
        F.count("*").alias("transfers"),
        F.count_distinct(CARD).alias("cards"),
        F.avg("seconds").alias("mean_seconds"),
    )
