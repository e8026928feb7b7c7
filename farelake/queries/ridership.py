"""Ridership and revenue queries at network, route and shelter level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import ridership, shelters
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset


def ridership_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate taps, cards and revenue over a cube of day, feed, card type and direction."""
    return ridership.subtotals(Dataset(spark, data_dir).taps())


RIDERSHIP_SUBTOTALS_SQL = f"""
WITH {sql.TAPS}
SELECT grouping(tanggal, sumber, card_type_var, gate_in_boo)::INTEGER AS rolled_up,
    tanggal, sumber, card_type_var, gate_in_boo, count(*) AS taps,
    count(DISTINCT card_number_var) AS cards, sum(fare_int)::BIGINT AS amount
FROM taps WHERE is_pelanggan
GROUP BY CUBE (tanggal, sumber, card_type_var, gate_in_boo) HAVING count(*) > 0"""


def card_type_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly settlement per card brand: taps, charges, refunds and revenue share."""
    return ridership.card_type_settlement(Dataset(spark, data_dir).taps())


CARD_TYPE_SETTLEMENT_SQL = f"""
WITH {sql.TAPS}
SELECT *, charged - refunded AS net_amount,
    charged / nullif(sum(charged) OVER (PARTITION BY month_start), 0) AS share
FROM (
    SELECT date_trunc('month', tanggal)::DATE AS month_start, {sql.BRAND} AS brand,
        count(*) AS taps, count(*) FILTER (free_service_boo) AS free_taps,
        count(*) - count(fare_int) AS unpriced_taps, sum(greatest(fare_int, 0))::BIGINT AS charged,
        -sum(least(fare_int, 0))::BIGINT AS refunded
    FROM taps WHERE is_pelanggan AND tanggal IS NOT NULL GROUP BY 1, 2)"""


def route_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily entries per route with a rolling 7-day sum, 7-day lag and month-to-date sum."""
    dataset = Dataset(spark, data_dir)
    return ridership.route_daily_trend(dataset.taps(), dataset.dimensions())


ROUTE_DAILY_TREND_SQL = f"""
WITH {sql.TAPS}, {sql.ROUTE_PAIRS},
days AS (
    SELECT route_code, tanggal, count(DISTINCT uuid) AS entries
    FROM taps JOIN route_pairs USING (sumber, lokasi_var)
    WHERE is_pelanggan AND gate_in_boo GROUP BY ALL)
SELECT d.*, sum(if(d.tanggal - e.tanggal < 7, e.entries, 0))::BIGINT AS entries_7d,
    sum(if(d.tanggal - e.tanggal = 7, e.entries, 0))::BIGINT AS week_before,
    sum(if(e.tanggal >= date_trunc('month', d.tanggal), e.entries, 0))::BIGINT AS month_to_date
FROM days d JOIN days e ON d.route_code = e.route_code AND e.tanggal <= d.tanggal GROUP BY ALL"""


def revenue_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample of successful taps, stratified by day and feed."""
    return ridership.sample_taps_for_audit(Dataset(spark, data_dir).taps())


AUDIT_POPULATION_SQL = f"""
WITH {sql.TAPS}
SELECT uuid, tanggal, sumber, fare_int, count(*) OVER w AS stratum_taps,
    (row_number() OVER (w ORDER BY waktu_transaksi, uuid) - 0.5) / count(*) OVER w AS position
FROM taps WHERE is_pelanggan WINDOW w AS (PARTITION BY tanggal, sumber)"""


def top_shelters_per_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest shelters per corridor and week, with their share of its entries."""
    dataset = Dataset(spark, data_dir)
    return shelters.busiest_per_corridor(dataset.taps(), dataset.shelters())


TOP_SHELTERS_PER_CORRIDOR_SQL = f"""
WITH {sql.TAPS}, {sql.CORRIDORS}
SELECT corridor_code, week_start,
    row_number() OVER (w ORDER BY entries DESC, shelter)::INTEGER AS place,
    shelter AS shelter_name_var, entries, entries / sum(entries) OVER w AS share
FROM (
    SELECT corridor_code, date_trunc('week', tanggal)::DATE AS week_start, shelter,
        count(*) AS entries
    FROM taps JOIN corridors ON lokasi_var = shelter
    WHERE is_pelanggan AND sumber = 'HALTE' AND gate_in_boo AND tanggal IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY corridor_code, week_start)
QUALIFY place <= 3"""


def shelter_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each shelter's daily tap counts using the median absolute deviation."""
    return shelters.find_demand_anomalies(Dataset(spark, data_dir).taps())


SHELTER_DEMAND_ANOMALIES_SQL = f"""
WITH {sql.TAPS},
days AS (
    SELECT lokasi_var AS shelter_name_var, tanggal, isodow(tanggal) > 5 AS weekend, count(*) AS n
    FROM taps
    WHERE is_pelanggan AND sumber = 'HALTE' AND tanggal IS NOT NULL AND lokasi_var IS NOT NULL
    GROUP BY ALL),
levelled AS (SELECT *, median(n) OVER (PARTITION BY shelter_name_var, weekend) AS usual FROM days)
SELECT shelter_name_var, tanggal, n AS taps, usual, median(abs(n - usual)) OVER w AS spread,
    if(n > usual, 'high', 'low') AS direction
FROM levelled WINDOW w AS (PARTITION BY shelter_name_var, weekend)
QUALIFY count(*) OVER w >= 5 AND abs(n - usual) > 5 * greatest(spread, 1)"""


def shelter_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute sliding window with the most entries per shelter and day."""
    return shelters.peak_hours(Dataset(spark, data_dir).taps())


SHELTER_PEAK_HOUR_SQL = f"""
WITH {sql.TAPS}
SELECT lokasi_var AS shelter_name_var, tanggal, count(*) AS day_entries, max(n) AS peak_entries,
    first(waktu_transaksi ORDER BY n DESC, waktu_transaksi) AS peak_start
FROM (
    SELECT *, count(*) OVER (PARTITION BY lokasi_var, tanggal ORDER BY epoch_us(waktu_transaksi)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n
    FROM taps
    WHERE is_pelanggan AND sumber = 'HALTE' AND gate_in_boo AND tanggal IS NOT NULL
        AND lokasi_var IS NOT NULL)
GROUP BY 1, 2"""


def terminal_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gate's failure rate with its shelter's other gates to find faulty readers."""
    return shelters.terminal_failure_rates(Dataset(spark, data_dir).shelter_taps())


TERMINAL_FAILURE_RATES_SQL = """
WITH statuses AS (
    SELECT shelter_name_var, terminal_name_var, status_var, count(*) AS n FROM shelter_taps
    WHERE shelter_name_var IS NOT NULL AND terminal_name_var IS NOT NULL AND status_var IS NOT NULL
    GROUP BY ALL),
gates AS (
    SELECT shelter_name_var, terminal_name_var, sum(n)::BIGINT AS taps,
        sum(if(status_var = 'S', 0, n))::BIGINT AS failed,
        first(status_var ORDER BY n DESC, status_var) FILTER (status_var <> 'S') AS top_failure
    FROM statuses GROUP BY ALL)
SELECT * EXCLUDE (top_failure), failed / taps AS failure_rate,
    (SELECT sum(p.failed) / sum(p.taps) FROM gates p
        WHERE p.shelter_name_var = g.shelter_name_var
            AND p.terminal_name_var <> g.terminal_name_var) AS peer_rate,
    top_failure
FROM gates g"""


def shelter_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: consecutive network service days on which a known shelter reported no taps."""
    dataset = Dataset(spark, data_dir)
    return shelters.find_shelter_outages(dataset.shelter_taps(), dataset.shelters())


SHELTER_SILENT_DAYS_SQL = f"""
WITH {sql.LISTED_SHELTERS},
active AS (
    SELECT DISTINCT shelter_name_var AS shelter, waktu_transaksi::DATE AS tanggal, true AS sent
    FROM shelter_taps WHERE tanggal IS NOT NULL),
grid AS (
    SELECT *, count(sent) OVER (PARTITION BY shelter ORDER BY tanggal) AS stretch
    FROM (SELECT shelter, unnest((SELECT list(DISTINCT tanggal) FROM active)) tanggal FROM listed)
    LEFT JOIN active USING (shelter, tanggal))
SELECT shelter AS shelter_name_var, min(tanggal) AS first_day, max(tanggal) AS last_day,
    count(*) AS silent_days
FROM grid WHERE sent IS NULL GROUP BY shelter, stretch"""
