"""Approximate rider counts, quantiles and heavy hitters for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import estimates
from farelake.jobs.summaries import update_rider_sketches
from farelake.plans.bronze import SHELTER, conform_feed, union_feeds
from farelake.plans.silver import CARD
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset, create_temp_warehouse


def approx_route_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards per route and week."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_route_riders(dataset.taps(), dataset.dimensions())


EXACT_ROUTE_RIDERS_SQL = f"""
WITH {sql.CARD_TAPS}, {sql.ROUTE_PAIRS}
SELECT route_code, date_trunc('week', tanggal)::DATE AS week_start, count(DISTINCT uuid) AS taps,
    count(DISTINCT card_number_var) AS cards
FROM card_taps JOIN route_pairs USING (sumber, lokasi_var) GROUP BY 1, 2"""


def approx_riders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two runs into stored daily sketches and use them to estimate riders per shelter."""
    warehouse = create_temp_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    for feeds in (dataset.feeds(), dataset.next_feeds()):
        update_rider_sketches(warehouse, conform_feed(SHELTER, feeds[SHELTER]))
    return estimates.estimate_riders_by_period(warehouse.read(estimates.RIDER_SKETCHES))


EXACT_SHELTER_RIDERS_SQL = """
SELECT shelter_name_var, period, date_trunc(period, waktu_transaksi)::DATE AS period_start,
    count(DISTINCT card_number_var) AS cards
FROM (
    SELECT *, unnest(['day', 'week', 'month']) AS period
    FROM (FROM shelter_taps UNION ALL FROM shelter_taps_next))
WHERE shelter_name_var IS NOT NULL AND card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL
GROUP BY 1, 2, 3"""


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate card balance quantiles per card type and week."""
    return estimates.estimate_balance_quantiles(Dataset(spark, data_dir).taps())


SORTED_BALANCES_SQL = f"""
WITH {sql.TAPS}
SELECT card_type_var, date_trunc('week', tanggal)::DATE AS week_start,
    list_sort(list(balance_before_int)) AS balances
FROM taps
WHERE is_pelanggan AND card_type_var IS NOT NULL AND tanggal IS NOT NULL
    AND balance_before_int IS NOT NULL
GROUP BY 1, 2"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 cards, buses and shelters by row count in the feeds."""
    dataset = Dataset(spark, data_dir)
    return estimates.find_heavy_hitters(
        {
            "card": union_feeds(dataset.feeds()).select(CARD),
            "bus": dataset.table("bus_taps").select("no_body_var"),
            "shelter": dataset.table("shelter_taps").select("shelter_name_var"),
        }
    )


APPROX_HEAVY_KEYS_SQL = """
SELECT kind, row_number() OVER (w ORDER BY count(*) DESC, key_value)::INTEGER AS place, key_value,
    count(*) AS approx_taps, sum(count(*)) OVER w::BIGINT AS total_taps
FROM (
    SELECT 'card' AS kind, card_number_var AS key_value FROM bus_taps
    UNION ALL SELECT 'card', card_number_var FROM shelter_taps
    UNION ALL SELECT 'bus', no_body_var FROM bus_taps
    UNION ALL SELECT 'shelter', shelter_name_var FROM shelter_taps)
WHERE key_value IS NOT NULL GROUP BY kind, key_value
WINDOW w AS (PARTITION BY kind) QUALIFY place <= 20"""


def approx_corridor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cards shared by each pair of corridors."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_corridor_overlap(
        dataset.shelter_taps(), dataset.shelters()
    )


CORRIDOR_CARDS_SQL = f"""
WITH {sql.CORRIDORS}
SELECT corridor_code, list(DISTINCT card_number_var) AS cards
FROM shelter_taps JOIN corridors ON shelter_name_var = shelter
WHERE status_var = 'S' AND card_number_var IS NOT NULL GROUP BY 1"""
