"""Ridership on scheduled routes, by bus stop and by segment between shelters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.locations import POSITION_COLUMNS, filter_valid_positions
from farelake.functions.clock import floor_time
from farelake.functions.geo import is_valid_position
from farelake.functions.text import strip_key
from farelake.operators.columns import sum_or_zero, filter_not_null
from farelake.operators.graph import fewest_hop_paths
from farelake.operators.skew import lookup_join
from farelake.operators.spatial import with_nearest_place
from farelake.plans.bronze import BUS
from farelake.plans.dimensions import with_effective_route
from farelake.plans.silver import successful_taps
from farelake.session import checkpoint


def stop_ridership(
    taps: DataFrame,
    assignments: DataFrame,
    route_stops: DataFrame,
    radius_metres: float = 150,
) -> DataFrame:
    """Aggregate daily boardings, alightings and revenue by the nearest stop on each bus's route.

    Every tap counts once. For taps without a stop, ``placement`` gives the reason: ``no_route``
    (the bus had no route that day), ``no_position`` (no valid coordinates) or ``off_route`` (no
    stop within ``radius_metres``).
    """
    bus_taps = successful_taps(taps, "tanggal", "gate_in_boo").filter(BUS.sent())
    bus_taps = bus_taps.select(
        "uuid", "lokasi_var", "tanggal", "gate_in_boo", "fare_int", *POSITION_COLUMNS
    )
    with_stops = with_nearest_place(
        with_effective_route(bus_taps, assignments),
        filter_valid_positions(_clean_route_stops(route_stops)),
        "stop_no",
        POSITION_COLUMNS,
        radius_metres / 1000,
        matching=("route_code",),
    )
    placement = (
        F.when(F.col("route_code").isNull(), "no_route")
        .when(F.col("stop_no").isNotNull(), "at_stop")
        .when(is_valid_position(*map(F.col, POSITION_COLUMNS)), "off_route")
        .otherwise("no_position")
    )
    return with_stops.groupBy(
        "tanggal", "route_code", placement.alias("placement"), "stop_no"
    ).agg(
        F.count_if("gate_in_boo").alias("boardings"),
        F.count_if(~F.col("gate_in_boo")).alias("alightings"),
        sum_or_zero("fare_int").alias("amount"),
    )


def build_segments(route_stops: DataFrame) -> DataFrame:
    """Build edges in both directions between adjacent shelters, each with its lowest route code."""
    stops = _clean_route_stops(route_stops).withColumn(
        "one", strip_key(F.col("shelter_name_var"))
    )
    route_window = Window.partitionBy("route_code").orderBy("stop_no", "one")
    pairs = filter_not_null(stops, "one").withColumn(
        "other", F.lead("one").over(route_window)
    )
    symmetrize_expr = "stack(2, one, other, other, one) AS (source, target)"
    edges = pairs.filter("one <> other").selectExpr("route_code", symmetrize_expr)
    return edges.groupBy("source", "target").agg(
        F.min("route_code").alias("route_code")
    )


def segment_load(trips: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Count riders between adjacent shelters by corridor, direction and hour of segment entry.

    Assumes a trip takes the fewest segments, transfers between corridors at no cost and spends
    equal time on each segment. Paths are computed once per shelter pair rather than per trip.
    """
    paths = fewest_hop_paths(checkpoint(build_segments(route_stops)))
    join_keys = ["origin", "destination"]
    trip_paths = lookup_join(trips, paths.toDF(*join_keys, "path"), join_keys)
    trip_segments = trip_paths.selectExpr(
        "entry_time",
        "bigint(CAST(exit_time - entry_time AS decimal(20, 6)) * 1000000) AS microseconds",
        "size(path) AS length",
        "posexplode(path) AS (place, step)",
    )
    segment_entry_time = F.expr(
        "entry_time + INTERVAL '0.000001' SECOND * (microseconds * place DIV length)"
    )
    return trip_segments.groupBy(
        F.col("step.route_code").alias("corridor_code"),
        F.col("step.source").alias("from_shelter"),
        F.col("step.target").alias("to_shelter"),
        floor_time(segment_entry_time, timedelta(hours=1)).alias("hour_start"),
    ).agg(
        F.count("*").alias("riders"),
        F.count_if(F.expr("place = 0")).alias("boardings"),
        F.count_if(F.expr("place = length - 1")).alias("alightings"),
    )


def _clean_route_stops(route_stops: DataFrame) -> DataFrame:
    normalized = route_stops.withColumn("route_code", strip_key(F.col("route_code")))
    return filter_not_null(normalized, "route_code", "stop_no").distinct()
