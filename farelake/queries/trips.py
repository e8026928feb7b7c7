"""Queries for shelter-to-shelter trips and network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import network, stops, trips
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset, create_temp_warehouse


def shelter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair entry and exit taps, then write and return the trips and unmatched taps."""
    paired_df = trips.pair_taps(Dataset(spark, data_dir).shelter_taps())
    return create_temp_warehouse(spark).replace(trips.TRIPS, paired_df)


SHELTER_TRIPS_SQL = f"""
WITH {sql.TRIPS}
SELECT entry_uuid AS trip_id, entry_uuid, exit_uuid, 'trip' AS kind, card_number_var,
    entry_time, exit_time, origin, destination, amount
FROM trips
UNION ALL
SELECT uuid, uuid, NULL, 'no_exit', card_number_var, waktu_transaksi, NULL, shelter_name_var, NULL,
    coalesce(fare_int, 0)
FROM gate_taps ANTI JOIN trips ON uuid = entry_uuid WHERE gate_in_boo
UNION ALL
SELECT uuid, NULL, uuid, 'no_entry', card_number_var, NULL, waktu_transaksi, NULL, shelter_name_var,
    coalesce(fare_int, 0)
FROM gate_taps ANTI JOIN trips ON uuid = exit_uuid WHERE NOT gate_in_boo"""


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday and weekend trips, riders and travel time percentiles per shelter pair."""
    return trips.origin_destination_matrix(Dataset(spark, data_dir).trips())


ORIGIN_DESTINATION_MATRIX_SQL = f"""
WITH {sql.TRIPS}
SELECT origin, destination, isodow(entry_time) > 5 AS weekend, count(*) AS trips,
    count(DISTINCT card_number_var) AS cards, {sql.nearest_rank("duration", 50)} AS p50_seconds,
    {sql.nearest_rank("duration", 90)} AS p90_seconds
FROM trips GROUP BY 1, 2, 3"""


def missing_exit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely destination of entries that have no exit tap."""
    return trips.infer_missing_exits(Dataset(spark, data_dir).shelter_taps())


MISSING_EXIT_INFERENCE_SQL = f"""
WITH {sql.TRIPS},
entries AS (
    SELECT uuid, card_number_var, shelter_name_var AS origin,
        lead(shelter_name_var) OVER w AS later, first(shelter_name_var) OVER w AS earliest
    FROM gate_taps WHERE gate_in_boo
    WINDOW w AS (PARTITION BY card_number_var, waktu_transaksi::DATE ORDER BY n))
SELECT uuid, card_number_var, origin,
    nullif(coalesce(later, earliest), origin) AS inferred_destination,
    CASE WHEN inferred_destination IS NULL THEN 'none' WHEN later IS NULL THEN 'first_entry'
        ELSE 'next_entry' END AS basis
FROM entries ANTI JOIN trips ON uuid = entry_uuid"""


def network_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the riders inside the shelter network at 15-minute intervals."""
    return trips.network_occupancy(Dataset(spark, data_dir).trips())


NETWORK_OCCUPANCY_SQL = f"""
WITH {sql.TRIPS},
origins AS (
    SELECT at_time, origin, count(*) AS n
    FROM (SELECT *, unnest(range(date_trunc('hour', entry_time), exit_time, INTERVAL 15 MINUTE))
        AS at_time FROM trips)
    WHERE at_time >= entry_time GROUP BY ALL)
SELECT at_time, sum(n)::BIGINT AS riders, first(origin ORDER BY n DESC, origin) AS top_origin,
    max(n) AS top_origin_riders
FROM origins GROUP BY 1"""


def corridor_segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the riders on board between adjacent shelters, per corridor, direction and hour."""
    data = Dataset(spark, data_dir)
    return stops.segment_load(data.trips(), data.table("route_stops"))


CORRIDOR_SEGMENT_LOAD_SQL = f"""
WITH RECURSIVE {sql.TRIPS},
stops AS (
    SELECT {sql.trimmed_or_null("route_code")} AS route, stop_no, {sql.trimmed_or_null("shelter_name_var")} AS a
    FROM route_stops WHERE route IS NOT NULL AND stop_no IS NOT NULL AND a IS NOT NULL),
pairs AS (SELECT route, a, lead(a) OVER (PARTITION BY route ORDER BY stop_no, a) AS b FROM stops),
links AS (FROM (FROM pairs UNION SELECT route, b, a FROM pairs) WHERE a <> b),
walks AS (
    SELECT DISTINCT a AS b, a AS destination, 0 AS length FROM links
    UNION
    SELECT a, destination, length + 1 FROM walks JOIN links USING (b) WHERE length < 60),
next_steps AS (
    SELECT * FROM links JOIN walks USING (b) WHERE a <> destination
    QUALIFY row_number() OVER (PARTITION BY a, destination ORDER BY length, b, route) = 1),
ridden AS (
    SELECT entry_time, exit_time, t.destination, route, a, b, 0 AS k, length + 1 AS n
    FROM trips t JOIN next_steps s ON a = origin AND s.destination = t.destination
    UNION ALL
    SELECT entry_time, exit_time, r.destination, s.route, s.a, s.b, k + 1, n
    FROM ridden r JOIN next_steps s ON s.a = r.b AND s.destination = r.destination)
SELECT route AS corridor_code, a AS from_shelter, b AS to_shelter,
    date_trunc('hour', entry_time
        + to_microseconds((epoch_us(exit_time) - epoch_us(entry_time)) * k // n)) AS hour_start,
    count(*) AS riders, count(*) FILTER (k = 0) AS boardings,
    count(*) FILTER (b = destination) AS alightings
FROM ridden GROUP BY ALL"""


def shelter_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shelter's PageRank in the rider flow graph."""
    return network.compute_shelter_pagerank(Dataset(spark, data_dir).trips())


SHELTER_FLOWS_SQL = f"""
WITH {sql.TRIPS}
SELECT origin, destination, count(*) AS trips FROM trips WHERE origin <> destination GROUP BY ALL"""


def shelter_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest travel time between all listed shelters, even without direct trips."""
    data = Dataset(spark, data_dir)
    return network.find_fastest_paths(data.trips(), data.shelters())


SHELTER_LINKS_SQL = f"""
WITH {sql.TRIPS}, {sql.LISTED_SHELTERS}
SELECT origin, destination, {sql.nearest_rank("duration", 50)} AS seconds FROM trips
WHERE origin <> destination AND origin IN (FROM listed) AND destination IN (FROM listed)
GROUP BY 1, 2 HAVING count(*) >= 2"""


def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the origin-destination matrix to compensate for missing entry and exit taps."""
    return network.balance_od_matrix(Dataset(spark, data_dir).shelter_taps())


OD_MATRIX_BALANCING_SQL = f"""
WITH RECURSIVE {sql.TRIPS},
entries AS (
    SELECT shelter_name_var AS origin, count(*) AS wanted_out FROM gate_taps
    WHERE gate_in_boo AND shelter_name_var IN (SELECT origin FROM trips) GROUP BY 1),
exits AS (
    SELECT shelter_name_var AS destination,
        count(*) * (SELECT sum(wanted_out) FROM entries) / sum(count(*)) OVER () AS wanted_in
    FROM gate_taps
    WHERE NOT gate_in_boo AND shelter_name_var IN (SELECT destination FROM trips) GROUP BY 1),
fitted AS (
    SELECT origin, destination, wanted_out, wanted_in, count(*) AS trips, count(*)::DOUBLE AS cell,
        0 AS step
    FROM trips JOIN entries USING (origin) JOIN exits USING (destination) GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, cell * if(step % 2 = 0,
        wanted_out / sum(cell) OVER (PARTITION BY origin),
        wanted_in / sum(cell) OVER (PARTITION BY destination)) AS cell)
    FROM fitted WHERE step < 40)
SELECT origin, destination, trips, cell AS balanced_trips FROM fitted WHERE step = 40"""
