"""Bus fleet deployment and utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.locations import POSITION_COLUMNS, filter_valid_positions
from farelake.operators.columns import sum_or_zero
from farelake.operators.graph import connected_components
from farelake.plans.bronze import BUS
from farelake.plans.dimensions import (
    daily_assignments,
    dated_assignments,
    with_effective_route,
)
from farelake.plans.gold import daily_totals, roll_up
from farelake.plans.silver import successful_taps
from farelake.schemas import Table
from farelake.session import checkpoint_with_metrics

ASSIGNMENT_PERIODS = Table(
    "assignment_periods",
    {
        "bus_body_no": "string",
        "valid_from": "date",
        "route_code": "string",
        "valid_to": "date",
        "assigned_days": "bigint",
    },
    key=("bus_body_no", "valid_from"),
)

BUS_DAY_KEY = ["lokasi_var", "tanggal"]


def build_assignment_periods(assignments: DataFrame) -> DataFrame:
    """Build each bus's SCD Type 2 route history. ``valid_to`` is exclusive, or null if current."""
    bus_window = Window.partitionBy("lokasi_var").orderBy("tanggal")
    route_changed = F.col("route_code") != F.lag("route_code").over(bus_window)
    with_period = (
        daily_assignments(assignments)
        .withColumn("changes", route_changed)
        .withColumn("period", F.count_if("changes").over(bus_window))
    )
    periods = with_period.groupBy("lokasi_var", "period", "route_code").agg(
        F.min("tanggal").alias("tanggal"), F.count("*").alias("assigned_days")
    )
    return periods.select(
        F.col("lokasi_var").alias("bus_body_no"),
        F.col("tanggal").alias("valid_from"),
        "route_code",
        F.lead("tanggal").over(bus_window).alias("valid_to"),
        "assigned_days",
    )


def point_in_time_route_report(taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Report daily bus taps and revenue by the route in effect that day, counting each tap once."""
    bus_days = daily_totals(taps.filter(BUS.sent()), "lokasi_var")
    bus_days = bus_days.filter("tanggal IS NOT NULL AND gate_in_boo IS NOT NULL")
    return roll_up(
        with_effective_route(bus_days, assignments, small_groups=True), "route_code"
    )


def daily_productivity(taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return usage metrics for each bus and day with taps, a route assignment, or both."""
    hour_bitmask = F.bit_or(F.expr("shiftleft(1, hour(waktu_transaksi))"))
    usage = successful_taps(taps, *BUS_DAY_KEY).filter(BUS.sent()).groupBy(*BUS_DAY_KEY)
    usage = usage.agg(
        F.count("*").alias("taps"),
        F.count_if("gate_in_boo").alias("entries"),
        F.bit_count(hour_bitmask).cast("long").alias("active_hours"),
        sum_or_zero("fare_int").alias("amount"),
        F.min("waktu_transaksi").alias("first_tap"),
        F.max("waktu_transaksi").alias("last_tap"),
    )
    route_count = F.count_distinct("route_code").alias("assigned_routes")
    deployments = dated_assignments(assignments).groupBy(*BUS_DAY_KEY).agg(route_count)
    return (
        deployments.join(usage, BUS_DAY_KEY, "full")
        .fillna(0)
        .withColumnRenamed("lokasi_var", "body_no")
    )


def discover_stops(
    bus_taps: DataFrame,
    cells_per_degree: int = 4000,
    min_taps: int = 3,
    max_dense_cells: int = 20_000,
) -> DataFrame:
    """Detect roadside stops by clustering adjacent grid cells with a high tap density.

    A dense cell has at least ``min_taps`` taps and at least ``1 / max_dense_cells`` of all taps,
    which bounds the number of dense cells. A stop is identified by its lowest-numbered cell.
    """
    latitude, longitude = map(F.col, POSITION_COLUMNS)
    cells = filter_valid_positions(bus_taps).groupBy(
        F.floor(latitude * cells_per_degree).alias("lat_cell"),
        F.floor(longitude * cells_per_degree).alias("lon_cell"),
    )
    cells = cells.agg(
        F.count("*").alias("taps"),
        F.sum(latitude).alias("north"),
        F.sum(longitude).alias("east"),
    )
    cells, metrics = checkpoint_with_metrics(cells, taps=sum_or_zero("taps"))

    # Cell ids are row-major, with a padded stride so that neighbours never wrap into the next row.
    stride = 362 * cells_per_degree
    dense_cells = cells.filter(
        (F.col("taps") >= min_taps)
        & (F.col("taps") * max_dense_cells >= metrics["taps"])
    )
    dense_cells = dense_cells.withColumn(
        "node", F.col("lat_cell") * stride + F.col("lon_cell")
    )
    candidate_nodes = F.array(
        *(F.col("node") + offset for offset in (0, 1, stride - 1, stride, stride + 1))
    )
    edges = dense_cells.select("node", F.explode(candidate_nodes)).toDF(
        "source", "node"
    )
    edges = edges.join(dense_cells, "node", "semi").withColumnRenamed("node", "target")

    stops = dense_cells.join(connected_components(edges), "node").groupBy("component")
    return stops.agg(
        F.min_by("lat_cell", "node").alias("lat_cell"),
        F.min_by("lon_cell", "node").alias("lon_cell"),
        F.count("*").alias("cells"),
        F.sum("taps").alias("taps"),
        (F.sum("north") / F.sum("taps")).alias("latitude"),
        (F.sum("east") / F.sum("taps")).alias("longitude"),
    ).drop("component")
