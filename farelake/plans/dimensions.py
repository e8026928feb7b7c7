"""Route, shelter and bus assignment dimensions, and the lookups that map taps to routes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.parsing import parse_month_first_date
from farelake.functions.text import empty_to_null, strip_key
from farelake.operators.asof import asof_join
from farelake.operators.columns import union_all, filter_not_null
from farelake.plans.bronze import BUS, SHELTER

LOCATION_KEY = ["sumber", "lokasi_var"]


def tidy_routes(fields: DataFrame) -> DataFrame:
    """Trim the route code. As in the other dimensions, rows are not filtered or deduplicated."""
    return fields.select(
        strip_key(F.col("route_code")).alias("route_code"),
        empty_to_null(F.col("route_name")).alias("route_name"),
    )


def tidy_shelters(fields: DataFrame) -> DataFrame:
    """Trim the shelter name and the corridor code."""
    return fields.select(
        strip_key(F.col("shelter_name_var")).alias("shelter_name_var"),
        strip_key(F.col("corridor_code")).alias("corridor_code"),
        empty_to_null(F.col("corridor_name")).alias("corridor_name"),
    )


def clean_assignments(fields: DataFrame) -> DataFrame:
    """Parse dates, flag unparseable ones and trim the body number. The route is not trimmed."""
    raw_date = empty_to_null(F.col("tanggal_realisasi"))
    parsed_date = parse_month_first_date(raw_date)
    return fields.select(
        parsed_date.alias("tanggal_realisasi"),
        strip_key(F.col("bus_body_no")).alias("bus_body_no"),
        empty_to_null(F.col("rute_realisasi")).alias("rute_realisasi"),
        (raw_date.isNotNull() & parsed_date.isNull()).alias("unreadable_date"),
    )


@dataclass(frozen=True)
class Dimensions:
    """The three cleaned dimension tables."""

    routes: DataFrame
    shelters: DataFrame
    assignments: DataFrame

    def location_codes(self) -> DataFrame:
        """Count the dimension rows per bus or shelter and route code, as ``listings``."""
        buses = self.assignments.select(
            F.lit(BUS.name).alias("sumber"),
            F.col("bus_body_no").alias("lokasi_var"),
            F.col("rute_realisasi").alias("route_code"),
        )
        shelters = self.shelters.select(
            F.lit(SHELTER.name).alias("sumber"),
            F.col("shelter_name_var").alias("lokasi_var"),
            F.col("corridor_code").alias("route_code"),
        )
        locations = filter_not_null(union_all([buses, shelters]), "lokasi_var")
        return locations.groupBy(*LOCATION_KEY, "route_code").agg(
            F.count("*").alias("listings")
        )

    def route_matches(self) -> DataFrame:
        """Return the route report's join fan-out per location, route code and route name.

        The report ignores assignment dates and counts a tap once for every pair of dimension rows
        that joins it to a route. Using that count, ``matches``, as a weight avoids duplicating taps.
        """
        counts = self.routes.groupBy("route_code", "route_name").agg(
            F.count("*").alias("copies")
        )
        return self._matches(counts)

    def location_routes(self) -> DataFrame:
        """Like :meth:`route_matches`, but grouped by route code, using the minimum route name."""
        counts = self.routes.groupBy("route_code").agg(
            F.min("route_name").alias("route_name"), F.count("*").alias("copies")
        )
        return self._matches(counts)

    def _matches(self, route_counts: DataFrame) -> DataFrame:
        matches = (F.col("listings") * F.col("copies")).alias("matches")
        joined = self.location_codes().join(route_counts, "route_code")
        return joined.select(*LOCATION_KEY, "route_code", "route_name", matches)


def listed_shelters(shelters: DataFrame) -> DataFrame:
    """Return the distinct non-null shelter names."""
    return (
        filter_not_null(shelters, "shelter_name_var")
        .select("shelter_name_var")
        .distinct()
    )


def shelter_corridors(shelters: DataFrame) -> DataFrame:
    """Return the distinct (shelter, corridor) pairs, with the shelter aliased to ``lokasi_var``."""
    pairs = filter_not_null(shelters, "shelter_name_var", "corridor_code")
    return pairs.select(
        F.col("shelter_name_var").alias("lokasi_var"), "corridor_code"
    ).distinct()


def dated_assignments(assignments: DataFrame) -> DataFrame:
    """Select ``lokasi_var``, ``tanggal`` and a trimmed ``route_code``, dropping rows with nulls."""
    renamed = assignments.select(
        F.col("bus_body_no").alias("lokasi_var"),
        F.col("tanggal_realisasi").alias("tanggal"),
        strip_key(F.col("rute_realisasi")).alias("route_code"),
    )
    return filter_not_null(renamed, *renamed.columns)


def daily_assignments(assignments: DataFrame) -> DataFrame:
    """Return one route per bus and assignment date, breaking ties by the lowest route code."""
    dated = dated_assignments(assignments)
    return dated.groupBy("lokasi_var", "tanggal").agg(
        F.min("route_code").alias("route_code")
    )


def with_effective_route(
    df: DataFrame, assignments: DataFrame, small_groups: bool = False
) -> DataFrame:
    """Add the latest ``route_code`` assigned to bus ``lokasi_var`` as of date ``tanggal``.

    Set ``small_groups`` when ``df`` is already aggregated to a few rows per bus and day.
    """
    return asof_join(
        df, daily_assignments(assignments), ["lokasi_var"], "tanggal", small_groups
    )
