"""Queries for bus route assignments and tap locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import bus_runs, fleet, locations, stops
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset, create_temp_warehouse


def assignment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each bus's route assignments."""
    periods = fleet.build_assignment_periods(Dataset(spark, data_dir).assignments())
    return create_temp_warehouse(spark).replace(fleet.ASSIGNMENT_PERIODS, periods)


ASSIGNMENT_PERIODS_SQL = f"""
WITH {sql.ASSIGNED},
starts AS (
    SELECT * FROM in_force
    QUALIFY route_code IS DISTINCT FROM lag(route_code) OVER (PARTITION BY bus ORDER BY since)),
periods AS (SELECT *, lead(since) OVER (PARTITION BY bus ORDER BY since) AS valid_to FROM starts)
SELECT p.bus AS bus_body_no, p.since AS valid_from, p.route_code, valid_to,
    count(*) AS assigned_days
FROM periods p JOIN in_force d
    ON p.bus = d.bus AND d.since >= p.since AND coalesce(d.since < valid_to, true)
GROUP BY ALL"""


def route_report_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily bus report, counting each tap once under its point-in-time route."""
    dataset = Dataset(spark, data_dir)
    return fleet.point_in_time_route_report(dataset.taps(), dataset.assignments())


ROUTE_REPORT_IN_FORCE_SQL = f"""
WITH {sql.TAPS}, {sql.ASSIGNED}
SELECT tanggal, route_code, gate_in_boo, count(*) AS jumlah_pelanggan,
    sum(fare_int)::BIGINT AS total_amount
FROM taps ASOF LEFT JOIN in_force ON lokasi_var = bus AND tanggal >= since
WHERE is_pelanggan AND sumber = 'BUS' AND tanggal IS NOT NULL AND gate_in_boo IS NOT NULL
GROUP BY ALL"""


def bus_daily_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate route assignments, ridership and revenue per bus and day."""
    dataset = Dataset(spark, data_dir)
    return fleet.daily_productivity(dataset.taps(), dataset.assignments())


BUS_DAILY_PRODUCTIVITY_SQL = f"""
WITH {sql.TAPS}, {sql.ASSIGNED}
SELECT lokasi_var AS body_no, tanggal, count(DISTINCT route_code) AS assigned_routes,
    count(uuid) AS taps, count(*) FILTER (gate_in_boo) AS entries,
    count(DISTINCT hour(waktu_transaksi)) AS active_hours,
    coalesce(sum(fare_int), 0)::BIGINT AS amount,
    min(waktu_transaksi) AS first_tap, max(waktu_transaksi) AS last_tap
FROM (
    SELECT * FROM taps WHERE is_pelanggan AND sumber = 'BUS'
    UNION ALL BY NAME SELECT bus AS lokasi_var, since AS tanggal, route_code FROM assigned)
WHERE lokasi_var IS NOT NULL AND tanggal IS NOT NULL GROUP BY ALL"""


def bus_tap_nearest_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bus tap with the nearest known shelter within 300 metres, if any."""
    dataset = Dataset(spark, data_dir)
    positions = locations.estimate_shelter_positions(
        dataset.shelter_taps(), dataset.shelters()
    )
    return locations.find_nearest_shelters(dataset.bus_taps(), positions)


BUS_TAP_NEAREST_SHELTER_SQL = f"""
WITH {sql.LISTED_SHELTERS},
places AS (
    SELECT shelter, {sql.nearest_rank("p_latitude_flo", 50)} AS lat,
        {sql.nearest_rank("p_longitude_flo", 50)} AS lon
    FROM shelter_taps JOIN listed ON shelter_name_var = shelter
    WHERE {sql.VALID_POSITION} GROUP BY 1),
nearest AS (
    SELECT uuid, shelter AS shelter_name_var,
        1000 * {sql.great_circle_km("p_latitude_flo", "p_longitude_flo", "lat", "lon")} distance_m
    FROM (FROM bus_taps WHERE {sql.VALID_POSITION})
    JOIN places ON p_latitude_flo BETWEEN lat - 0.003 AND lat + 0.003
    WHERE distance_m <= 300
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY distance_m, shelter) = 1)
SELECT uuid, shelter_name_var, distance_m FROM bus_taps LEFT JOIN nearest USING (uuid)"""


def bus_stop_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells dense in bus taps to find roadside stops not in any dimension."""
    return fleet.discover_stops(Dataset(spark, data_dir).bus_taps())


BUS_STOP_DISCOVERY_SQL = f"""
WITH RECURSIVE
placed AS (
    SELECT floor(p_latitude_flo * 4000)::BIGINT AS y, floor(p_longitude_flo * 4000)::BIGINT AS x, *
    FROM bus_taps WHERE {sql.VALID_POSITION}),
dense AS (
    SELECT y, x FROM placed GROUP BY ALL
    HAVING count(*) >= 3 AND count(*) * 20000 >= (SELECT count(*) FROM placed)),
reach AS (
    SELECT y, x, y AS to_y, x AS to_x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x FROM reach r
    JOIN dense d ON d.y BETWEEN to_y - 1 AND to_y + 1 AND d.x BETWEEN to_x - 1 AND to_x + 1),
named AS (SELECT y, x, min([to_y, to_x]) AS corner FROM reach GROUP BY ALL)
SELECT corner[1] AS lat_cell, corner[2] AS lon_cell, count(DISTINCT (y, x)) AS cells,
    count(*) AS taps, avg(p_latitude_flo) AS latitude, avg(p_longitude_flo) AS longitude
FROM placed JOIN named USING (y, x) GROUP BY ALL"""


def bus_stop_ridership(
    spark: SparkSession, data_dir: str, reach_metres: float = 150
) -> DataFrame:
    """Return daily boardings, alightings and revenue per route stop, including unmatched taps."""
    dataset = Dataset(spark, data_dir)
    taps = dataset.unshuffled_taps()
    route_stops = dataset.table("route_stops")
    return stops.stop_ridership(taps, dataset.assignments(), route_stops, reach_metres)


BUS_STOP_RIDERSHIP_SQL = f"""
WITH {sql.TAPS}, {sql.ASSIGNED},
rides AS (
    SELECT *, coalesce({sql.VALID_POSITION}, false) AS is_valid
    FROM taps ASOF LEFT JOIN in_force ON lokasi_var = bus AND tanggal >= since
    WHERE is_pelanggan AND sumber = 'BUS' AND tanggal IS NOT NULL AND gate_in_boo IS NOT NULL),
stops AS (
    SELECT {sql.trimmed_or_null("route_code")} AS route_code, stop_no, p_latitude_flo AS lat,
        p_longitude_flo AS lon
    FROM route_stops WHERE stop_no IS NOT NULL AND {sql.VALID_POSITION}),
nearest AS (
    SELECT uuid, stop_no,
        {sql.great_circle_km("p_latitude_flo", "p_longitude_flo", "lat", "lon")} AS km
    FROM (FROM rides WHERE is_valid) JOIN stops USING (route_code) WHERE km <= 0.15
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY km, stop_no) = 1)
SELECT tanggal, route_code,
    CASE WHEN route_code IS NULL THEN 'no_route' WHEN NOT is_valid THEN 'no_position'
        WHEN stop_no IS NULL THEN 'off_route' ELSE 'at_stop' END AS placement,
    stop_no, count(*) FILTER (gate_in_boo) AS boardings,
    count(*) FILTER (NOT gate_in_boo) AS alightings, coalesce(sum(fare_int), 0)::BIGINT AS amount
FROM rides LEFT JOIN nearest USING (uuid) GROUP BY ALL"""


def bus_run_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bus's daily taps into runs along its route, with loads and headways."""
    dataset = Dataset(spark, data_dir)
    return bus_runs.reconstruct_runs(dataset.bus_taps(), dataset.assignments())
