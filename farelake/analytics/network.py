"""Graph analytics on the shelter network, built from observed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.analytics.trips import (
    build_complete_trips,
    trip_duration_seconds,
    filter_pairable_taps,
)
from farelake.operators.balancing import fit_margins
from farelake.operators.graph import page_rank, shortest_paths
from farelake.operators.quantiles import exact_percentiles
from farelake.plans.dimensions import listed_shelters
from farelake.session import checkpoint

OD_COLUMNS = ["origin", "destination"]


def compute_shelter_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each shelter's PageRank, weighting edges by the number of complete trips."""
    edges = trips.filter("origin <> destination").groupBy(*OD_COLUMNS).count()
    edges = checkpoint(edges.toDF("source", "target", "weight"))
    outbound = edges.selectExpr(
        "source AS node", "weight AS trips_out", "0L AS trips_in"
    )
    volumes = outbound.union(edges.selectExpr("target", "0L", "weight")).groupBy("node")
    volumes = volumes.agg(
        *(F.sum(name).alias(name) for name in ("trips_out", "trips_in"))
    )
    return volumes.join(page_rank(edges), "node").withColumnRenamed(
        "node", "shelter_name_var"
    )


def find_fastest_paths(
    trips: DataFrame, shelters: DataFrame, min_trips: int = 2
) -> DataFrame:
    """Find shortest paths between known shelters, using median trip duration as the edge cost."""
    durations = trips.filter("origin <> destination").withColumn(
        "seconds", trip_duration_seconds()
    )
    edges = exact_percentiles(
        durations, OD_COLUMNS, "seconds", {"cost": 50}, few_values=True
    )
    edges = edges.filter(F.col("value_count") >= min_trips)
    for endpoint in OD_COLUMNS:
        edges = edges.join(listed_shelters(shelters).toDF(endpoint), endpoint, "semi")
    paths = shortest_paths(
        edges.selectExpr("origin AS source", "destination AS target", "cost")
    )
    return paths.toDF(*OD_COLUMNS, "total_seconds", "links")


def balance_od_matrix(shelter_taps: DataFrame, iterations: int = 20) -> DataFrame:
    """Scale the origin-destination matrix to gate counts by iterative proportional fitting.

    Exits are scaled by one common factor first, so that both margins have the same total.
    """
    od_counts = (
        build_complete_trips(shelter_taps)
        .groupBy(*OD_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )
    od_counts = checkpoint(od_counts)
    gate_counts = checkpoint(
        filter_pairable_taps(shelter_taps).groupBy("lokasi_var", "gate_in_boo").count()
    )
    entries = gate_counts.filter("gate_in_boo").selectExpr(
        "lokasi_var AS origin", "count AS entries"
    )
    exits = gate_counts.filter("NOT gate_in_boo").selectExpr(
        "lokasi_var AS destination", "count AS exits"
    )
    entries = entries.join(od_counts, "origin", "semi")
    exits = exits.join(od_counts, "destination", "semi")

    scale_factor = (
        entries.agg(F.sum("entries")).scalar() / exits.agg(F.sum("exits")).scalar()
    )
    seed_matrix = od_counts.join(entries, "origin").join(exits, "destination")
    seed_matrix = seed_matrix.withColumns(
        {
            "exits": F.col("exits") * scale_factor,
            "balanced_trips": F.col("trips").cast("double"),
        }
    )
    margins = {"origin": "entries", "destination": "exits"}
    balanced = fit_margins(
        checkpoint(seed_matrix), "balanced_trips", margins, iterations
    )
    return balanced.select(*OD_COLUMNS, "trips", "balanced_trips")
