"""Queries that train models on taps before a cutoff date and score taps on or after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.models import (
    bus_routes,
    churn,
    demand,
    exits,
    misuse,
    segments,
    tap_failure,
)
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset

DEFAULT_CUTOFF = date(2024, 4, 8)
DEFAULT_CHURN_CUTOFF = date(2024, 4, 1)

_CUTOFF = f"DATE '{DEFAULT_CUTOFF}'"
_CHURN_CUTOFF = f"DATE '{DEFAULT_CHURN_CUTOFF}'"


def shelter_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a one-week forecast of daily entries per shelter, with the actual counts."""
    dataset = Dataset(spark, data_dir)
    return demand.forecast_entries(dataset.shelter_taps(), dataset.shelters(), cutoff)


def _week_of_entries_sql(lag_days: int) -> str:
    return f"""
    WITH {sql.LISTED_SHELTERS}
    SELECT shelter AS shelter_name_var, tanggal, count(uuid) AS actual
    FROM (SELECT shelter, {_CUTOFF} + unnest(range(7))::INTEGER AS tanggal FROM listed)
    LEFT JOIN (FROM shelter_taps WHERE status_var = 'S' AND gate_in_boo) t
        ON t.shelter_name_var = shelter AND waktu_transaksi::DATE = tanggal - {lag_days}
    GROUP BY 1, 2"""


ACTUAL_ENTRIES_SQL = _week_of_entries_sql(0)
WEEK_BEFORE_ENTRIES_SQL = _week_of_entries_sql(7)


def tap_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each holdout tap's failure probability from its reader, card type and balance."""
    return tap_failure.score_taps(
        Dataset(spark, data_dir).taps(keep_terminal=True), cutoff
    )


TAP_OUTCOMES_SQL = f"""
WITH {sql.TAPS}
SELECT uuid, NOT is_pelanggan AS failed FROM taps
WHERE status_var IS NOT NULL AND tanggal >= {_CUTOFF}"""


def card_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CHURN_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active card has no rides in the next two weeks."""
    return churn.score_cards(Dataset(spark, data_dir).taps(), cutoff)


CHURN_OUTCOMES_SQL = f"""
WITH {sql.CARD_TAPS}
SELECT card_number_var, max(tanggal) < {_CHURN_CUTOFF} AS churned FROM card_taps
WHERE tanggal - {_CHURN_CUTOFF} BETWEEN -14 AND 13
GROUP BY 1 HAVING min(tanggal) < {_CHURN_CUTOFF}"""


def exit_shelter_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each holdout trip's exit shelter from the trip history of its card and origin."""
    return exits.predict_exits(Dataset(spark, data_dir).trips(), cutoff)


LATER_TRIPS_SQL = f"""
WITH {sql.TRIPS} SELECT entry_uuid, origin, destination FROM trips WHERE entry_time >= {_CUTOFF}"""

EARLIER_DESTINATIONS_SQL = f"""
WITH {sql.TRIPS} SELECT DISTINCT destination FROM trips WHERE entry_time < {_CUTOFF}"""

HABITUAL_LATER_TRIPS_SQL = f"""
WITH {sql.TRIPS},
habits AS (
    SELECT card_number_var, origin, destination FROM trips WHERE entry_time < {_CUTOFF}
    GROUP BY 1, 2, 3
    QUALIFY 1 = row_number()
        OVER (PARTITION BY card_number_var, origin ORDER BY count(*) DESC, destination))
SELECT entry_uuid FROM trips NATURAL JOIN habits WHERE entry_time >= {_CUTOFF}"""


def bus_route_inference(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Infer each bus's route from its taps to impute or validate its assignment."""
    dataset = Dataset(spark, data_dir)
    return bus_routes.infer_routes(dataset.bus_taps(), dataset.assignments(), cutoff)


LATER_BUS_DAYS_SQL = f"""
WITH {sql.ASSIGNED}
SELECT DISTINCT no_body_var, waktu_transaksi::DATE AS tanggal, route_code AS assigned_route
FROM bus_taps ASOF LEFT JOIN in_force ON no_body_var = bus AND waktu_transaksi::DATE >= since
WHERE no_body_var IS NOT NULL AND waktu_transaksi >= {_CUTOFF} AND {sql.VALID_POSITION}"""


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all cards into five segments by travel pattern. No cutoff is required."""
    return segments.segment_riders(Dataset(spark, data_dir).taps())


ENTRY_SHARES_SQL = f"""
WITH {sql.CARD_TAPS}
SELECT card_number_var, avg((isodow(tanggal) > 5)::INTEGER) AS weekend_share,
    avg((hour(waktu_transaksi) < 10)::INTEGER) AS morning_share,
    avg((hour(waktu_transaksi) >= 16)::INTEGER) AS evening_share,
    avg((sumber = 'BUS')::INTEGER) AS bus_share
FROM card_taps WHERE gate_in_boo GROUP BY 1"""


def card_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all cards for cloning, free-pass sharing and tampering. No cutoff is required."""
    return misuse.score_cards(Dataset(spark, data_dir).unshuffled_taps())
