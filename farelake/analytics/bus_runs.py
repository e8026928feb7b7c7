"""Reconstruct bus runs from tap data alone.

Each route is projected onto its principal axis, fitted to the tap positions of its buses. A run
ends after a long idle gap, or when the bus has reversed a set distance from its farthest point on
that axis. This makes the result independent of tap frequency. Loop routes produce two runs
per lap.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.card_audit import distance_from, exceeds_max_speed
from farelake.analytics.fleet import BUS_DAY_KEY
from farelake.analytics.locations import POSITION_COLUMNS
from farelake.functions.clock import interval, slot_number, slot_start, whole_seconds
from farelake.functions.geo import EARTH_RADIUS_KM, is_valid_position
from farelake.operators.ordered import previous, with_ordered
from farelake.operators.skew import lookup_join
from farelake.plans.dimensions import with_effective_route
from farelake.plans.silver import successful_taps
from farelake.session import checkpoint

MAX_IDLE_GAP = timedelta(minutes=45)

_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
# A position is an outlier beyond this multiple of the 75th-percentile distance from the midpoint.
_OUTLIER_SPREAD_FACTOR = 3
_MIN_RELIABLE_GPS_FIXES = 3


def reconstruct_runs(
    bus_taps: DataFrame, assignments: DataFrame, turn_km: float = 0.5
) -> DataFrame:
    """Return one row per bus, day and run, covering all successful taps with a bus and timestamp.

    - ``direction`` is 1 or -1 along the axis, or null if the bus moved less than ``turn_km``.
    - ``peak_load`` is the minimum peak occupancy consistent with the taps.
    - ``fixes`` counts the minutes with an accepted GPS fix, and ``wrong_fixes`` those with a
      rejected one. ``is_reliable`` is true for a run with a direction and at least three fixes.
    - ``at_middle`` is when the run passed the route's midpoint. If the bus was not observed on both
      sides of the midpoint, the time is extrapolated from the route's median pace.
    - ``headway_seconds`` is the time at the midpoint since that day's previous run by any bus on
      the same route and in the same direction.
    """
    bus_minutes = checkpoint(
        with_effective_route(
            _aggregate_taps_by_minute(bus_taps), assignments, small_groups=True
        )
    )
    runs = checkpoint(
        _summarise_runs(
            _assign_run_numbers(_project_onto_route_axis(bus_minutes), turn_km)
        )
    )
    runs = with_ordered(
        _with_midpoint_metrics(runs, turn_km),
        ["route_code", "tanggal", "direction"],
        ["at_middle", "lokasi_var"],
        run_before=previous(F.col("at_middle")),
    )
    elapsed = whole_seconds(F.col("at_middle") - F.col("run_before"))
    with_headway = runs.withColumn(
        "headway_seconds", F.when(F.col("route_code").isNotNull(), elapsed)
    )
    return with_headway.drop("run_before").withColumnRenamed(
        "lokasi_var", "no_body_var"
    )


def _aggregate_taps_by_minute(bus_taps: DataFrame) -> DataFrame:
    """Aggregate taps and median position per bus and minute (at most 1,440 rows per bus-day)."""
    minute = slot_number(F.col("waktu_transaksi"), timedelta(minutes=1)).alias("minute")
    is_valid = is_valid_position(*map(F.col, POSITION_COLUMNS))
    by_minute = successful_taps(bus_taps, *BUS_DAY_KEY).groupBy(*BUS_DAY_KEY, minute)
    return by_minute.agg(
        F.min("waktu_transaksi").alias("first_tap"),
        F.max("waktu_transaksi").alias("last_tap"),
        F.count_if("gate_in_boo").alias("boardings"),
        F.count_if(~F.col("gate_in_boo")).alias("alightings"),
        *(
            F.percentile_approx(F.when(is_valid, F.col(name)), 0.5).alias(name)
            for name in POSITION_COLUMNS
        ),
    )


def _with_line_stats(df: DataFrame, **aggregations: Column) -> DataFrame:
    line_stats = df.groupBy("line").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return lookup_join(df, line_stats, ["line"])


def _project_onto_route_axis(bus_minutes: DataFrame) -> DataFrame:
    """Add ``km``, the offset on the route's principal axis. An unassigned bus gets its own axis."""
    line = F.struct(
        "route_code", F.when(F.col("route_code").isNull(), F.col("lokasi_var"))
    )
    latitude, longitude = map(F.col, POSITION_COLUMNS)
    bus_minutes = _with_line_stats(
        bus_minutes.withColumn("line", line),
        middle_lat=F.percentile_approx(latitude, 0.5),
        middle_lon=F.percentile_approx(longitude, 0.5),
    )
    north = (latitude - F.col("middle_lat")) * _KM_PER_DEGREE
    east = (
        (longitude - F.col("middle_lon"))
        * _KM_PER_DEGREE
        * F.cos(F.radians("middle_lat"))
    )
    distance = F.hypot(east, north)
    bus_minutes = _with_line_stats(
        bus_minutes, spread=F.percentile_approx(distance, 0.75)
    )
    is_inlier = distance <= _OUTLIER_SPREAD_FACTOR * F.col("spread")
    x = F.when(is_inlier, east)
    y = F.when(is_inlier, north)
    angle = F.atan2(2 * F.covar_pop(x, y), F.var_pop(x) - F.var_pop(y)) / 2
    km = east * F.cos("angle") + north * F.sin("angle")
    flagged = _flag_plausible_positions(
        _with_line_stats(bus_minutes, angle=angle), is_inlier
    )
    return flagged.withColumn("km", F.when(F.col("is_credible"), km))


def _flag_plausible_positions(bus_minutes: DataFrame, is_inlier: Column) -> DataFrame:
    """Add ``is_credible``, true for inliers and for outliers reachable from the adjacent inliers.

    This retains the far ends of a route, even if it is long or has few taps there.
    """
    day_window = Window.partitionBy(*BUS_DAY_KEY).orderBy("minute")
    bus_minutes = bus_minutes.withColumn(
        "fix", F.when(is_inlier, F.struct("first_tap", *POSITION_COLUMNS))
    )
    bus_minutes = bus_minutes.withColumns(
        {
            side: F.expr(f"{side}(fix) IGNORE NULLS").over(day_window)
            for side in ("lag", "lead")
        }
    )
    speed_checks = [
        ~exceeds_max_speed(
            distance_from(side), F.abs(F.col("first_tap") - F.col(f"{side}.first_tap"))
        )
        for side in ("lag", "lead")
    ]
    is_reachable = F.least(*speed_checks).eqNullSafe(True)
    return bus_minutes.withColumn("is_credible", is_inlier | is_reachable).drop(
        "fix", "lag", "lead"
    )


def _assign_run_numbers(bus_minutes: DataFrame, turn_km: float) -> DataFrame:
    """Sessionize on idle gaps, then split each session (``stint``) into runs at every reversal."""
    day_window = Window.partitionBy(*BUS_DAY_KEY).orderBy("minute")
    is_new_session = F.col("first_tap") - F.lag("last_tap").over(day_window) > interval(
        MAX_IDLE_GAP
    )
    bus_minutes = bus_minutes.withColumn("paused", is_new_session)
    bus_minutes = bus_minutes.withColumn("stint", F.count_if("paused").over(day_window))
    fields = (
        "minute",
        "km",
        "is_credible",
        "first_tap",
        "last_tap",
        "boardings",
        "alightings",
    )
    sessions = bus_minutes.groupBy(*BUS_DAY_KEY, "line", "stint")
    sessions = sessions.agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("calls")
    )
    sessions = sessions.withColumn("course", _detect_turns(F.col("calls"), turn_km))
    remaining_turns = F.size(
        F.filter("course.turns", lambda turn: turn >= F.col("minute"))
    )
    rank_window = Window.partitionBy(*BUS_DAY_KEY).orderBy(
        "stint", F.desc("turns_ahead")
    )
    return (
        sessions.select(*BUS_DAY_KEY, "line", "stint", "course", F.inline("calls"))
        .withColumn("turns_ahead", remaining_turns)
        .withColumn(
            "direction", F.expr("nullif(course.heading, 0) * (1 - turns_ahead % 2 * 2)")
        )
        .withColumn("run_no", F.dense_rank().over(rank_window).cast("long"))
    )


def _detect_turns(points: Column, turn_km: float) -> Column:
    """Return a struct with a session's reversal minutes (``turns``) and its final ``heading``.

    ``farthest`` is the minute when the heading was last set or confirmed, and ``low`` and ``high``
    are the minimum and maximum ``km`` since then.
    """

    def make_state(*values: Column) -> Column:
        names = "heading", "low", "high", "farthest", "turns"
        return F.struct(*(value.alias(name) for name, value in zip(names, values)))

    def update_state(acc: Column, point: Column) -> Column:
        km, heading = point.km, acc.heading
        low = F.least(acc.low, km)
        high = F.greatest(acc.high, km)
        new_heading = (
            F.when(km - low >= turn_km, 1)
            .when(high - km >= turn_km, -1)
            .otherwise(heading)
        )
        is_advancing = ((heading == 1) & (km > acc.high)) | (
            (heading == -1) & (km < acc.low)
        )
        turns = F.when(
            new_heading * heading < 0, F.array_append(acc.turns, acc.farthest)
        )
        return F.when(
            (new_heading != heading) | is_advancing,
            make_state(new_heading, km, km, point.minute, turns.otherwise(acc.turns)),
        ).otherwise(make_state(heading, low, high, acc.farthest, acc.turns))

    null_km = F.lit(None).cast("double")
    initial_state = make_state(
        F.lit(0), null_km, null_km, F.lit(0).cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(points, initial_state, update_state)


def _summarise_runs(bus_minutes: DataFrame) -> DataFrame:
    run_window = Window.partitionBy(*BUS_DAY_KEY, "run_no").orderBy("minute")
    with_load = bus_minutes.withColumn(
        "load", F.sum(F.expr("boardings - alightings")).over(run_window)
    )
    return with_load.groupBy(
        *BUS_DAY_KEY, "run_no", "line", "line.route_code", "direction"
    ).agg(
        F.min("first_tap").alias("started_at"),
        F.max("last_tap").alias("ended_at"),
        F.round(F.max("km") - F.min("km"), 2).alias("length_km"),
        F.sum("boardings").alias("boardings"),
        F.sum("alightings").alias("alightings"),
        F.expr("greatest(max(load), 0) - least(min(load), 0) AS peak_load"),
        F.count("km").alias("fixes"),
        F.count_if(~F.col("is_credible")).alias("wrong_fixes"),
        F.expr(
            f"direction IS NOT NULL AND count(km) >= {_MIN_RELIABLE_GPS_FIXES} AS is_reliable"
        ),
        F.expr("min(km) <= 0 AND max(km) >= 0 AS spans_middle"),
        F.expr("regr_avgx(minute, km) AS mean_km"),
        F.expr("regr_avgy(minute, km) AS mean_minute"),
        F.expr("direction * regr_slope(minute, km) AS pace"),
    )


def _with_midpoint_metrics(runs: DataFrame, turn_km: float) -> DataFrame:
    """Add ``at_middle``. Pace is in minutes per km, and is ignored for runs that barely moved."""
    run_pace = F.when(
        (F.col("pace") > 0) & (F.col("length_km") >= turn_km), F.col("pace")
    )
    runs = _with_line_stats(runs, usual_pace=F.percentile_approx(run_pace, 0.5))
    pace = F.coalesce(F.when(F.col("spans_middle"), run_pace), "usual_pace")
    minute = F.col("mean_minute") - F.col("direction") * pace * F.col("mean_km")
    second = F.round(60 * minute).cast("long")
    with_midpoint = runs.withColumn(
        "at_middle", slot_start(second, timedelta(seconds=1))
    )
    return with_midpoint.drop(
        "line", "spans_middle", "mean_km", "mean_minute", "pace", "usual_pace"
    )
