"""A directory of Parquet tables that holds the raw inputs of the warehouse.

=========================================  =====================================================
``bus_taps``, ``shelter_taps``             snapshots of the typed source tables for one run
``bus_taps_next``, ``shelter_taps_next``   snapshots of the same tables for the next run
``bus_tap_csv``, ``shelter_tap_csv``       unvalidated string columns of the two tap files
``routes``, ``shelter_corridors``,         raw string columns of the three dimension files
``bus_assignments``
the same three with ``_fixed``             corrected versions of the dimension files
``route_stops``                            scheduled stops along each route
``erasure_requests``                       cards whose holders requested erasure
=========================================  =====================================================

``uuid`` is the primary key of the four typed tables. No other constraints are assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics.trips import build_complete_trips
from farelake.plans.bronze import BUS, SHELTER, Feed, conform_feed, union_feeds
from farelake.plans.dimensions import (
    Dimensions,
    clean_assignments,
    tidy_routes,
    tidy_shelters,
)
from farelake.plans.silver import clean_taps, standardize, drop_superseded_duplicates
from farelake.schemas import (
    ASSIGNMENTS,
    BUS_SOURCE,
    ERASURE_REQUESTS,
    ROUTE_STOPS,
    ROUTES,
    SHELTER_SOURCE,
    SHELTERS,
)
from farelake.session import new_scratch_path
from farelake.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "bus_taps": BUS_SOURCE,
    "shelter_taps": SHELTER_SOURCE,
    "bus_taps_next": BUS_SOURCE,
    "shelter_taps_next": SHELTER_SOURCE,
    "bus_tap_csv": BUS_SOURCE.as_text(),
    "shelter_tap_csv": SHELTER_SOURCE.as_text(),
    "routes": ROUTES.as_text(),
    "shelter_corridors": SHELTERS.as_text(),
    "bus_assignments": ASSIGNMENTS.as_text(),
    "routes_fixed": ROUTES.as_text(),
    "shelter_corridors_fixed": SHELTERS.as_text(),
    "bus_assignments_fixed": ASSIGNMENTS.as_text(),
    "route_stops": ROUTE_STOPS,
    "erasure_requests": ERASURE_REQUESTS,
}


@dataclass(frozen=True)
class Dataset:
    """Lazy access to the tables in a dataset directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name].ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def feeds(self) -> dict[Feed, DataFrame]:
        """Return the source tables for the first run."""
        return {BUS: self.table("bus_taps"), SHELTER: self.table("shelter_taps")}

    def next_feeds(self) -> dict[Feed, DataFrame]:
        """Return the source tables for the next run."""
        return {
            BUS: self.table("bus_taps_next"),
            SHELTER: self.table("shelter_taps_next"),
        }

    def file_records(self) -> dict[Feed, DataFrame]:
        """Return the raw string records of the two tap files."""
        return {BUS: self.table("bus_tap_csv"), SHELTER: self.table("shelter_tap_csv")}

    def taps(self, keep_terminal: bool = False) -> DataFrame:
        """Return the cleaned taps from both feeds, deduplicated by id."""
        return clean_taps(
            union_feeds(self.feeds(), keep_terminal), unique_per_feed=True
        )

    def unshuffled_taps(self) -> DataFrame:
        """Like :meth:`taps`, but avoid the shuffle by id, for per-card sorts or repeated scans."""
        return standardize(drop_superseded_duplicates(union_feeds(self.feeds())))

    def next_taps(self) -> DataFrame:
        """Return the cleaned taps for the next run."""
        return clean_taps(union_feeds(self.next_feeds()), unique_per_feed=True)

    def bus_taps(self) -> DataFrame:
        """Return the standardized bus feed, without deduplication."""
        return standardize(conform_feed(BUS, self.table("bus_taps")))

    def shelter_taps(self) -> DataFrame:
        """Return the standardized shelter feed with its terminal column, without deduplication."""
        return standardize(
            conform_feed(SHELTER, self.table("shelter_taps"), keep_terminal=True)
        )

    def trips(self) -> DataFrame:
        """Return the complete trips in the shelter feed."""
        return build_complete_trips(self.shelter_taps())

    def shelters(self) -> DataFrame:
        """Return the cleaned shelter dimension."""
        return tidy_shelters(self.table("shelter_corridors"))

    def assignments(self) -> DataFrame:
        """Return the cleaned bus assignments."""
        return clean_assignments(self.table("bus_assignments"))

    def dimensions(self) -> Dimensions:
        """Return all three cleaned dimensions."""
        return Dimensions(
            tidy_routes(self.table("routes")), self.shelters(), self.assignments()
        )

    def fixed_dimensions(self) -> Dimensions:
        """Return all three cleaned dimensions from the corrected ``_fixed`` tables."""
        return Dimensions(
            tidy_routes(self.table("routes_fixed")),
            tidy_shelters(self.table("shelter_corridors_fixed")),
            clean_assignments(self.table("bus_assignments_fixed")),
        )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
