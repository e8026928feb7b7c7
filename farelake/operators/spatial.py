"""Spatial nearest-neighbour search as an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import cartesian_km, distance_km, is_valid_position
from farelake.operators.skew import lookup_join

_AXES = ("_x", "_y", "_z")


def with_nearest_place(
    points: DataFrame,
    places: DataFrame,
    name_col: str,
    coords: tuple[str, str],
    radius_km: float,
    matching: tuple[str, ...] = (),
) -> DataFrame:
    """Add the ``name_col`` and ``distance_km`` of the nearest place within the radius, or nulls.

    ``coords`` names the latitude and longitude columns of both DataFrames, and ``matching`` lists
    additional join keys. Ties are broken by the smallest name. Places are indexed on a 3D grid with
    cells as wide as the radius, each under its own cell and the 26 adjacent ones. A point then finds
    all its candidates in one lookup, and points are not shuffled if the index can be broadcast.
    """
    latitude, longitude = map(F.col, coords)
    is_valid = is_valid_position(latitude, longitude)
    grid_cell = {
        axis: F.when(is_valid, F.floor(km / radius_km))
        for axis, km in zip(_AXES, cartesian_km(latitude, longitude))
    }

    index = places
    for axis, cell_coord in grid_cell.items():
        index = index.withColumn(
            axis, F.explode(F.sequence(cell_coord - 1, cell_coord + 1))
        )
    keys = [*matching, *_AXES]
    index = index.groupBy(keys).agg(
        F.collect_list(F.struct(name_col, *coords)).alias("_places")
    )

    def with_distance(place):
        distance = distance_km(latitude, longitude, place[coords[0]], place[coords[1]])
        return F.struct(distance.alias("distance_km"), place[name_col].alias(name_col))

    nearby = F.filter(
        F.transform("_places", with_distance), lambda p: p.distance_km <= radius_km
    )
    joined = lookup_join(points.withColumns(grid_cell), index, keys, "left")
    joined = joined.withColumn("_nearest", F.array_min(nearby))
    return joined.select(
        *points.columns, f"_nearest.{name_col}", "_nearest.distance_km"
    )
