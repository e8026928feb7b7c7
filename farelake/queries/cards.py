"""Card queries: active card counts, travel patterns and charge anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import card_audit, customers, journeys
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset, create_temp_warehouse

_CARD_HISTORY = (
    "WINDOW w AS (PARTITION BY card_number_var ORDER BY waktu_transaksi, uuid)"
)
_GAP_SECONDS = sql.seconds_between("previous_time", "waktu_transaksi")


def rolling_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new cards per day and distinct active cards over rolling 1, 7 and 28-day windows."""
    return customers.rolling_active_cards(Dataset(spark, data_dir).taps())


ROLLING_ACTIVE_CARDS_SQL = f"""
WITH {sql.CARD_TAPS},
seen AS (
    SELECT DISTINCT card_number_var AS card, tanggal AS seen_on,
        min(tanggal) OVER (PARTITION BY card_number_var) AS since
    FROM card_taps)
SELECT tanggal, count(DISTINCT card) FILTER (seen_on = tanggal) AS cards_1d,
    count(DISTINCT card) FILTER (seen_on > tanggal - 7) AS cards_7d,
    count(DISTINCT card) AS cards_28d, count(DISTINCT card) FILTER (since = tanggal) AS new_cards
FROM (SELECT DISTINCT tanggal FROM card_taps) JOIN seen ON seen_on BETWEEN tanggal - 27 AND tanggal
GROUP BY 1"""


def card_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for weekly cohorts of new cards."""
    return customers.retention_cohorts(Dataset(spark, data_dir).taps())


CARD_RETENTION_COHORTS_SQL = f"""
WITH {sql.CARD_TAPS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_cards
    FROM (SELECT card_number_var, date_trunc('week', min(tanggal))::DATE AS cohort_week
        FROM card_taps GROUP BY 1))
SELECT cohort_week, ((tanggal - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT card_number_var) AS active_cards, cohort_cards,
    active_cards / cohort_cards AS retention
FROM card_taps JOIN cohorts USING (card_number_var) GROUP BY 1, 2, 4"""


def card_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer table: each card's usage, spend, balance and home shelter."""
    profiles = customers.build_card_profiles(Dataset(spark, data_dir).taps())
    return create_temp_warehouse(spark).replace(customers.CARD_PROFILES, profiles)


CARD_USAGE_PROFILE_SQL = f"""
WITH {sql.CARD_TAPS},
streaks AS (
    SELECT card_number_var, count(DISTINCT tanggal) AS n
    FROM (SELECT *, dense_rank() OVER (PARTITION BY card_number_var ORDER BY tanggal) AS day_no
        FROM card_taps)
    GROUP BY card_number_var, tanggal - day_no::INTEGER),
homes AS (
    SELECT card_number_var, shelter, count(*) AS n
    FROM (SELECT card_number_var, first(lokasi_var ORDER BY waktu_transaksi, uuid) AS shelter
        FROM card_taps WHERE sumber = 'HALTE' AND gate_in_boo AND lokasi_var IS NOT NULL
        GROUP BY card_number_var, tanggal)
    GROUP BY ALL)
SELECT card_number_var, count(*) AS taps, count(*) FILTER (sumber = 'BUS') AS bus_taps,
    coalesce(sum(fare_int), 0)::BIGINT AS amount, min(waktu_transaksi) AS first_tap,
    max(waktu_transaksi) AS last_tap, count(DISTINCT tanggal) AS active_days,
    (SELECT max(n) FROM streaks s WHERE s.card_number_var = t.card_number_var) AS longest_streak,
    last(balance_after_int ORDER BY waktu_transaksi, uuid)
        FILTER (balance_after_int IS NOT NULL) AS last_balance,
    (SELECT first(shelter ORDER BY n DESC, shelter) FROM homes h
        WHERE h.card_number_var = t.card_number_var) AS home_shelter
FROM card_taps t GROUP BY card_number_var"""


def card_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's entries into journeys using a three-hour ticket window."""
    return journeys.sessionize_journeys(Dataset(spark, data_dir).unshuffled_taps())


CARD_JOURNEYS_SQL = f"""
WITH RECURSIVE {sql.CARD_TAPS},
entries AS MATERIALIZED (FROM card_taps WHERE gate_in_boo),
tickets AS (
    SELECT card_number_var, 1::BIGINT AS journey_no, min(waktu_transaksi) AS first_entry
    FROM entries GROUP BY 1
    UNION ALL
    SELECT card_number_var, journey_no + 1, min(waktu_transaksi)
    FROM tickets JOIN entries USING (card_number_var)
    WHERE waktu_transaksi > first_entry + INTERVAL 3 HOUR GROUP BY 1, 2)
SELECT card_number_var, journey_no, first_entry, max(waktu_transaksi) AS last_entry,
    count(*) AS legs, count(*) FILTER (sumber = 'BUS') AS bus_legs,
    coalesce(sum(fare_int), 0)::BIGINT AS amount
FROM tickets JOIN entries USING (card_number_var)
WHERE waktu_transaksi BETWEEN first_entry AND first_entry + INTERVAL 3 HOUR GROUP BY ALL"""


def feeder_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers from each bus route to each shelter."""
    dataset = Dataset(spark, data_dir)
    return journeys.feeder_transfer_matrix(
        dataset.unshuffled_taps(), dataset.assignments()
    )


FEEDER_TRANSFER_MATRIX_SQL = f"""
WITH {sql.CARD_TAPS}, {sql.ASSIGNED},
changes AS (
    SELECT *, lag(waktu_transaksi) OVER w AS previous_time, lag(lokasi_var) OVER w AS from_bus
    FROM card_taps WHERE gate_in_boo {_CARD_HISTORY}
    QUALIFY sumber = 'HALTE' AND lag(sumber) OVER w = 'BUS'
        AND waktu_transaksi <= previous_time + INTERVAL 1 HOUR)
SELECT route_code, lokasi_var AS shelter_name_var, count(*) AS transfers,
    count(DISTINCT card_number_var) AS cards, avg({_GAP_SECONDS}) AS mean_seconds
FROM changes ASOF LEFT JOIN in_force ON from_bus = bus AND previous_time::DATE >= since
GROUP BY ALL"""


def card_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card balance mismatches caused by top-ups, missing taps and incorrect deductions."""
    return card_audit.find_balance_mismatches(
        Dataset(spark, data_dir).unshuffled_taps()
    )


CARD_BALANCE_BREAKS_SQL = f"""
WITH {sql.CARD_TAPS}
SELECT *, CASE WHEN charge_gap <> 0 THEN 'wrong_deduction' WHEN carry_gap > 0 THEN 'top_up'
    ELSE 'unseen_spend' END AS kind
FROM (
    SELECT uuid, card_number_var, waktu_transaksi, lag(uuid) OVER w AS previous_uuid,
        balance_before_int::BIGINT - fare_int - balance_after_int AS charge_gap,
        balance_before_int::BIGINT - lag(balance_after_int) OVER w AS carry_gap
    FROM card_taps WHERE charge_gap IS NOT NULL {_CARD_HISTORY})
WHERE charge_gap <> 0 OR carry_gap <> 0"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries charged again within a minute at the same bus or shelter, for refunds."""
    return card_audit.double_charges(Dataset(spark, data_dir).unshuffled_taps())


DOUBLE_CHARGES_SQL = f"""
WITH {sql.CARD_TAPS}
SELECT uuid, previous_uuid, card_number_var, sumber, lokasi_var, {_GAP_SECONDS} AS gap_seconds,
    fare_int AS refund
FROM (
    SELECT *, lag(uuid) OVER w AS previous_uuid, lag(waktu_transaksi) OVER w AS previous_time
    FROM card_taps WHERE gate_in_boo AND fare_int > 0 AND lokasi_var IS NOT NULL
    WINDOW w AS (PARTITION BY card_number_var, sumber, lokasi_var ORDER BY waktu_transaksi, uuid))
WHERE waktu_transaksi <= previous_time + INTERVAL 60 SECOND"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive taps of a card that imply an impossible travel speed."""
    return card_audit.find_impossible_travel(Dataset(spark, data_dir).unshuffled_taps())


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {sql.CARD_TAPS}
SELECT uuid, previous_uuid, card_number_var,
    {sql.great_circle_km("lat", "lon", "p_latitude_flo", "p_longitude_flo")} AS distance_km,
    {_GAP_SECONDS} AS gap_seconds
FROM (
    SELECT *, lag(uuid) OVER w AS previous_uuid, lag(waktu_transaksi) OVER w AS previous_time,
        lag(p_latitude_flo) OVER w AS lat, lag(p_longitude_flo) OVER w AS lon
    FROM card_taps WHERE {sql.VALID_POSITION} {_CARD_HISTORY})
WHERE distance_km > 2
    AND distance_km > 80 * ((epoch_us(waktu_transaksi) - epoch_us(previous_time)) / 3.6e9)"""


def companion_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards that repeatedly pass the same gate together, such as households."""
    return card_audit.find_companion_groups(Dataset(spark, data_dir).shelter_taps())


COMPANION_CARD_GROUPS_SQL = """
WITH RECURSIVE
meetings AS (
    SELECT card_number_var AS card, lag(card_number_var) OVER w AS other,
        waktu_transaksi::DATE AS tanggal
    FROM shelter_taps
    WHERE status_var = 'S' AND card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL
        AND shelter_name_var IS NOT NULL AND terminal_name_var IS NOT NULL
    WINDOW w AS (PARTITION BY shelter_name_var, terminal_name_var ORDER BY waktu_transaksi, uuid)
    QUALIFY card <> other AND waktu_transaksi <= lag(waktu_transaksi) OVER w + INTERVAL 5 SECOND),
linked AS MATERIALIZED (
    SELECT card, other FROM (FROM meetings UNION SELECT other, card, tanggal FROM meetings)
    GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT card, card AS member FROM linked
    UNION SELECT reach.card, other FROM reach JOIN linked ON member = linked.card)
SELECT card AS card_number_var, min(member) AS group_card, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.card = reach.card) AS links
FROM reach GROUP BY card"""
