"""Match reported bus and shelter names to the dimensions and measure the impact on reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import is_valid_position
from farelake.functions.text import (
    ascii_lower,
    empty_to_null,
    normalize_body_number,
    strip_key,
    strip_white_space,
)
from farelake.operators.columns import sum_or_zero, filter_not_null
from farelake.operators.fuzzy import near_matches
from farelake.operators.quantiles import exact_percentiles
from farelake.operators.skew import lookup_join
from farelake.operators.spatial import with_nearest_place
from farelake.plans.dimensions import LOCATION_KEY, Dimensions, listed_shelters

POSITION_COLUMNS = ("p_latitude_flo", "p_longitude_flo")


def filter_valid_positions(taps: DataFrame) -> DataFrame:
    """Return the taps with valid coordinates."""
    return taps.filter(is_valid_position(*map(F.col, POSITION_COLUMNS)))


def join_taps_to_routes(taps: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join clean taps to routes: one row per matching route, or a null route if unmatched."""
    return lookup_join(taps, dimensions.location_routes(), LOCATION_KEY, "left").select(
        "uuid",
        "route_code",
        "sumber",
        "tanggal",
        "lokasi_var",
        "fare_int",
        "route_name",
        F.coalesce("matches", F.lit(0)).alias("matches"),
    )


def find_unmatched_locations(taps: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the buses and shelters whose successful taps match no route, with the reason."""
    totals = taps.filter("is_pelanggan").groupBy(*LOCATION_KEY)
    totals = totals.agg(F.count("*").alias("taps"), F.sum("fare_int").alias("amount"))
    known_locations = (
        dimensions.location_codes()
        .select(*LOCATION_KEY, F.lit(True).alias("listed"))
        .distinct()
    )
    reason = (
        F.when(empty_to_null(F.col("lokasi_var")).isNull(), "no_location")
        .when(F.col("listed"), "unknown_route")
        .otherwise("unknown_location")
    )
    unmatched = totals.join(dimensions.location_routes(), LOCATION_KEY, "anti")
    return unmatched.join(known_locations, LOCATION_KEY, "left").select(
        *LOCATION_KEY, reason.alias("reason"), "taps", "amount"
    )


def reconcile_reports(taps: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Reconcile daily report totals, accounting for null keys, unmatched taps and join fan-out."""
    reportable_taps = filter_not_null(
        taps.filter("is_pelanggan"), "tanggal", "gate_in_boo"
    )
    totals = reportable_taps.groupBy("tanggal", *LOCATION_KEY).agg(
        F.count("*").alias("taps"),
        F.count("card_type_var").alias("card_type_taps"),
        F.count("fare_int").alias("fare_taps"),
        sum_or_zero("fare_int").alias("amount"),
    )
    match_counts = (
        dimensions.location_routes()
        .groupBy(*LOCATION_KEY)
        .agg(F.sum("matches").alias("matches"))
    )
    tap_count = F.col("taps")
    matches = F.col("matches")
    by_day = totals.join(match_counts, LOCATION_KEY, "left").groupBy("tanggal")
    return by_day.agg(
        *(F.sum(name).alias(name) for name in ("taps", "card_type_taps", "fare_taps")),
        sum_or_zero(F.when(matches.isNull(), tap_count)).alias("unmatched_taps"),
        sum_or_zero(tap_count * (matches - 1)).alias("extra_matches"),
        sum_or_zero(tap_count * matches).alias("route_matches"),
        F.sum("amount").alias("amount"),
        sum_or_zero(F.col("amount") * matches).alias("route_amount"),
    )


def find_body_number_collisions(
    bus_taps: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Find normalized body numbers shared by multiple assigned buses, with route and tap counts."""
    buses = _get_assigned_buses(assignments).join(
        _count_taps_by_location(bus_taps), "lokasi_var", "left"
    )
    code_stats = buses.groupBy("lokasi_standardized").agg(
        F.count("*").alias("bus_count"),
        F.min("lokasi_var").alias("first_body"),
        F.max("lokasi_var").alias("last_body"),
        sum_or_zero("taps").alias("tap_count"),
    )
    normalized_code = normalize_body_number(F.col("bus_body_no")).alias(
        "lokasi_standardized"
    )
    route_count = F.count_distinct(strip_key(F.col("rute_realisasi"))).alias(
        "route_count"
    )
    routes_per_code = assignments.groupBy(normalized_code).agg(route_count)
    collisions = code_stats.filter("bus_count > 1").join(
        routes_per_code, "lokasi_standardized"
    )
    return collisions.select(
        "lokasi_standardized",
        "bus_count",
        "first_body",
        "last_body",
        "route_count",
        "tap_count",
    )


def match_unknown_body_numbers(
    bus_taps: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Match each unknown body number to an assigned bus by normalized code, if unambiguous."""
    known_buses = _get_assigned_buses(assignments)
    candidates = known_buses.groupBy("lokasi_standardized").agg(
        F.count("*").alias("candidates"),
        F.when(F.count("*") == 1, F.min("lokasi_var")).alias("matched_body"),
    )
    unknown_buses = _count_taps_by_location(bus_taps).join(
        known_buses, "lokasi_var", "anti"
    )
    normalized = unknown_buses.withColumn(
        "lokasi_standardized", normalize_body_number(F.col("lokasi_var"))
    )
    return normalized.join(candidates, "lokasi_standardized", "left").select(
        F.col("lokasi_var").alias("no_body_var"),
        "lokasi_standardized",
        "taps",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "matched_body",
    )


def suggest_shelter_names(
    shelter_taps: DataFrame, shelters: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match unknown shelter names to the closest known one, ignoring padding and ASCII case."""
    known_names = listed_shelters(shelters).toDF("suggestion")
    unknown_names = (
        _count_taps_by_location(shelter_taps)
        .join(known_names, F.col("lokasi_var") == F.col("suggestion"), "anti")
        .withColumn("text", ascii_lower(strip_white_space(F.col("lokasi_var"))))
    )
    vocabulary = known_names.withColumn("word", ascii_lower(F.col("suggestion")))
    candidates = near_matches(unknown_names, vocabulary, max_distance).join(
        vocabulary, "word"
    )
    best_matches = candidates.groupBy("text").agg(
        F.min(F.struct("distance", "suggestion")).alias("best")
    )
    return unknown_names.join(best_matches, "text", "left").select(
        F.col("lokasi_var").alias("shelter_name_var"),
        "taps",
        "best.suggestion",
        "best.distance",
    )


def estimate_shelter_positions(
    shelter_taps: DataFrame, shelters: DataFrame
) -> DataFrame:
    """Estimate each known shelter's position as the lower medians of its reported coordinates."""
    readings = filter_valid_positions(shelter_taps).withColumnRenamed(
        "lokasi_var", "shelter_name_var"
    )
    readings = lookup_join(readings, listed_shelters(shelters), ["shelter_name_var"])
    readings = readings.unpivot(
        "shelter_name_var", list(POSITION_COLUMNS), "axis", "degrees"
    )
    medians = exact_percentiles(
        readings, ["shelter_name_var", "axis"], "degrees", {"median": 50}
    )
    return (
        medians.groupBy("shelter_name_var")
        .pivot("axis", list(POSITION_COLUMNS))
        .max("median")
    )


def find_nearest_shelters(
    bus_taps: DataFrame, shelter_positions: DataFrame, radius_metres: float = 300
) -> DataFrame:
    """Return every bus tap with its nearest shelter within ``radius_metres``, if any."""
    points = bus_taps.select("uuid", *POSITION_COLUMNS)
    nearest = with_nearest_place(
        points,
        shelter_positions,
        "shelter_name_var",
        POSITION_COLUMNS,
        radius_metres / 1000,
    )
    return nearest.selectExpr(
        "uuid", "shelter_name_var", "distance_km * 1000 AS distance_m"
    )


def _count_taps_by_location(taps: DataFrame) -> DataFrame:
    return (
        filter_not_null(taps, "lokasi_var")
        .groupBy("lokasi_var")
        .agg(F.count("*").alias("taps"))
    )


def _get_assigned_buses(assignments: DataFrame) -> DataFrame:
    buses = filter_not_null(assignments, "bus_body_no").select(
        F.col("bus_body_no").alias("lokasi_var")
    )
    normalized_code = normalize_body_number(F.col("lokasi_var"))
    return buses.distinct().withColumn("lokasi_standardized", normalized_code)
