"""Fare queries: stored value, declined entries and fare caps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import fares
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset


def stored_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total end-of-day card balance per brand and day."""
    return fares.stored_value(Dataset(spark, data_dir).taps())


STORED_VALUE_BY_DAY_SQL = f"""
WITH {sql.TAPS},
mended AS (
    SELECT * REPLACE (if(coalesce(insert_on_dtm > waktu_transaksi + INTERVAL 365 DAY,
        year(waktu_transaksi) <= 2000), insert_on_dtm, waktu_transaksi) AS waktu_transaksi)
    FROM taps WHERE is_pelanggan AND card_number_var IS NOT NULL),
readings AS (
    SELECT * REPLACE (waktu_transaksi::DATE AS tanggal), first({sql.BRAND})
        OVER (PARTITION BY card_number_var ORDER BY waktu_transaksi, uuid) AS brand
    FROM mended WHERE balance_after_int <> 2147483647 AND waktu_transaksi IS NOT NULL),
held AS (
    SELECT brand, d.tanggal, last(balance_after_int ORDER BY waktu_transaksi, uuid) AS balance,
        min(r.tanggal) = d.tanggal AS is_new
    FROM (SELECT DISTINCT tanggal FROM readings) d, readings r
    WHERE r.tanggal <= d.tanggal GROUP BY brand, d.tanggal, card_number_var)
SELECT brand, tanggal, count(*) FILTER (is_new) AS new_cards,
    (sum(balance) - lag(sum(balance), 1, 0) OVER (PARTITION BY brand ORDER BY tanggal))::BIGINT
        AS change,
    count(*) AS cards, sum(balance)::BIGINT AS stored_value
FROM held GROUP BY 1, 2"""


def declined_entry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily insufficient-funds declines by time until the card's next successful entry."""
    return fares.decline_recovery(Dataset(spark, data_dir).unshuffled_taps())


DECLINED_ENTRY_RECOVERY_SQL = f"""
WITH {sql.TAPS},
waits AS (
    SELECT d.uuid, d.tanggal, min(epoch_us(s.waktu_transaksi) - epoch_us(d.waktu_transaksi)) AS wait
    FROM taps d LEFT JOIN (FROM taps WHERE is_pelanggan AND gate_in_boo AND tanggal IS NOT NULL) s
        ON d.card_number_var = s.card_number_var
        AND (d.waktu_transaksi, d.uuid) < (s.waktu_transaksi, s.uuid)
    WHERE d.status_var = 'F' AND d.gate_in_boo AND d.card_number_var IS NOT NULL
        AND d.tanggal IS NOT NULL
    GROUP BY ALL)
SELECT tanggal, count(*) AS declined, count(*) FILTER (wait <= 3600e6) AS back_within_hour,
    count(*) FILTER (wait > 3600e6 AND wait <= 86400e6) AS back_within_day,
    count(*) FILTER (wait > 86400e6) AS back_later, count(*) - count(wait) AS not_back
FROM waits GROUP BY 1"""


def daily_fare_cap_impact(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (6_400, 9_600, 12_800, 20_000),
) -> DataFrame:
    """Compute the monthly revenue lost by capping each card's daily spend at several levels."""
    return fares.fare_cap_impact(Dataset(spark, data_dir).taps(), caps)


DAILY_FARE_CAP_IMPACT_SQL = f"""
WITH {sql.CARD_TAPS},
card_days AS (
    SELECT tanggal, coalesce(sum(fare_int), 0) AS spent,
        unnest([6400, 9600, 12800, 20000]) AS daily_cap
    FROM card_taps GROUP BY card_number_var, tanggal)
SELECT date_trunc('month', tanggal)::DATE AS month_start, daily_cap, count(*) AS card_days,
    count(*) FILTER (spent > daily_cap) AS capped_days, sum(spent)::BIGINT AS amount,
    (sum(spent) - sum(least(spent, daily_cap)))::BIGINT AS forgone
FROM card_days GROUP BY 1, 2"""
