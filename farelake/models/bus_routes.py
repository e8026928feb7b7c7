"""Infer a bus's route from its tap locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.fleet import BUS_DAY_KEY
from farelake.analytics.locations import POSITION_COLUMNS, filter_valid_positions
from farelake.operators.columns import filter_not_null
from farelake.operators.skew import lookup_join
from farelake.plans.dimensions import with_effective_route
from farelake.session import checkpoint

# Cells of about 55 m resolve single stops; 4x4 and 16x16 blocks of cells resolve neighbourhoods.
CELLS_PER_DEGREE = 2000
_BLOCK_SIDES = [1, 4, 16]

# Smoothing term: the share given to a route in a cell where it was never observed.
_UNSEEN_ROUTE_SHARE = 0.02
_AXES = ["lat_cell", "lon_cell"]
_CELL_KEY = ["side", *_AXES]


def infer_routes(
    bus_taps: DataFrame, assignments: DataFrame, cutoff: date
) -> DataFrame:
    """Return the assigned and predicted route for each bus and day on or after the cutoff.

    Each route's share of a grid cell is estimated from days before the cutoff that have a route
    assignment. The prediction is the route that maximises the product of shares over the cells the
    bus visited, or the most common route if none of those cells appear in the training data.
    """
    valid_taps = filter_valid_positions(filter_not_null(bus_taps, *BUS_DAY_KEY))
    cells = (F.floor(F.col(name) * CELLS_PER_DEGREE) for name in POSITION_COLUMNS)
    visits = checkpoint(
        valid_taps.select(*BUS_DAY_KEY, *cells).toDF(*BUS_DAY_KEY, *_AXES).distinct()
    )
    visits = (
        checkpoint(with_effective_route(visits, assignments))
        .withColumn("side", F.explode(F.lit(_BLOCK_SIDES)))
        .withColumns({axis: F.floor(F.col(axis) / F.col("side")) for axis in _AXES})
    )
    is_training = F.col("tanggal") < cutoff
    train_df = filter_not_null(visits, "route_code").filter(is_training)
    test_df = visits.filter(~is_training).withColumnRenamed(
        "route_code", "assigned_route"
    )

    share = F.col("count") / F.sum("count").over(Window.partitionBy(*_CELL_KEY))
    route_weights = train_df.groupBy(*_CELL_KEY, "route_code").count()
    route_weights = route_weights.select(
        *_CELL_KEY, "route_code", F.log1p(share / _UNSEEN_ROUTE_SHARE).alias("weight")
    )

    group_keys = [*BUS_DAY_KEY, "assigned_route"]
    scores = lookup_join(test_df, route_weights, _CELL_KEY, "left").groupBy(
        *group_keys, "route_code"
    )
    scores = scores.agg(F.round(F.sum("weight"), 6).alias("score"))
    best_route = F.min_by(
        "route_code", F.when(F.col("score") > 0, F.expr("struct(-score, route_code)"))
    )
    most_common_route = (
        train_df.groupBy("route_code")
        .agg(F.count("*").alias("score"))
        .agg(best_route)
        .scalar()
    )
    return (
        scores.groupBy(*group_keys)
        .agg(best_route.alias("predicted_route"))
        .withColumn("predicted_route", F.coalesce("predicted_route", most_common_route))
        .withColumnRenamed("lokasi_var", "no_body_var")
    )
