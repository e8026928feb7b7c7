"""Score cards by how far their misuse signals exceed the counts expected by chance."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.analytics.card_audit import overcharge_amount, exceeds_max_speed
from farelake.analytics.locations import POSITION_COLUMNS
from farelake.functions.clock import interval
from farelake.functions.geo import distance_km, is_valid_position
from farelake.operators.columns import sum_or_zero
from farelake.operators.ordered import previous, with_ordered
from farelake.plans.silver import CARD, TAP_ORDER, card_taps
from farelake.session import checkpoint_with_metrics

PASSBACK_WINDOW = timedelta(minutes=10)


class Sign(NamedTuple):
    """A misuse signal, defined by an event count column and an exposure column (``occasions``).

    ``allowance`` is the multiple of the network-wide rate that legitimate regular use can reach.
    """

    events: str
    occasions: str
    allowance: float = 1


MISUSE_SIGNALS = {
    "cloned": Sign("impossible_moves", "taps"),
    "shared_pass": Sign("passed_back", "free_entries"),
    "tampered": Sign("undercharges", "taps"),
    "overused": Sign("entries", "active_days", allowance=3),
}


def score_cards(taps: DataFrame) -> DataFrame:
    """Return each card's signal counts, score per misuse type, total score and most likely type.

    Faulty readers produce some anomalous taps on every card, so each count is compared with the
    network-wide rate. Scores approximate the negative log probability of the count; legitimate
    cards rarely score above 7. ``likeliest`` is null if no signal exceeds its expected rate.
    """
    count_cols = {
        name
        for signal in MISUSE_SIGNALS.values()
        for name in (signal.events, signal.occasions)
    }
    cards, network_totals = checkpoint_with_metrics(
        _count_signals(taps), **{name: sum_or_zero(name) for name in count_cols}
    )

    def score_signal(signal: Sign) -> Column:
        rate = (
            signal.allowance
            * (network_totals[signal.events] + 1)
            / (network_totals[signal.occasions] + 1)
        )
        return _poisson_excess(F.col(signal.events), F.col(signal.occasions) * rate)

    scores = {
        f"{kind}_score": score_signal(signal) for kind, signal in MISUSE_SIGNALS.items()
    }
    max_score = F.greatest(*scores)
    likeliest = F.coalesce(
        *(F.when(F.col(f"{kind}_score") == max_score, kind) for kind in MISUSE_SIGNALS)
    )
    return cards.withColumns(scores).withColumns(
        {
            "score": sum(map(F.col, scores)),
            "likeliest": F.when(max_score > 0, likeliest),
        }
    )


def _count_signals(taps: DataFrame) -> DataFrame:
    tap_time = F.col("waktu_transaksi")
    has_position = is_valid_position(*map(F.col, POSITION_COLUMNS))
    is_free_entry = F.col("gate_in_boo") & F.col("free_service_boo")
    history = with_ordered(
        card_taps(taps),
        [CARD],
        TAP_ORDER,
        last_day=previous(F.col("tanggal")),
        last_fix=previous(F.when(has_position, F.struct(tap_time, *POSITION_COLUMNS))),
        last_free_entry=previous(F.when(is_free_entry, tap_time)),
    )
    history = history.withColumn(
        "jump_km", F.when(has_position, _min_distance_km("last_fix"))
    )
    is_impossible_travel = exceeds_max_speed(
        F.col("jump_km"), tap_time - F.col("last_fix.waktu_transaksi")
    )
    in_passback_window = tap_time - F.col("last_free_entry") <= interval(
        PASSBACK_WINDOW
    )
    return history.groupBy(CARD).agg(
        F.count("*").alias("taps"),
        F.count_if(F.expr("tanggal IS DISTINCT FROM last_day")).alias("active_days"),
        F.count_if("gate_in_boo").alias("entries"),
        F.count_if(is_free_entry).alias("free_entries"),
        F.count_if(is_impossible_travel).alias("impossible_moves"),
        F.count_if(is_free_entry & in_passback_window).alias("passed_back"),
        F.count_if(overcharge_amount() < 0).alias("undercharges"),
    )


def _min_distance_km(other_tap_col: str) -> Column:
    """Return the uncapped distance to another tap, allowing for reader coordinate errors.

    Readers can swap latitude and longitude or drop signs, so this takes the minimum over all eight
    combinations of axis order and sign.
    """
    position = list(map(F.col, POSITION_COLUMNS))
    other_position = [F.col(other_tap_col)[name] for name in POSITION_COLUMNS]
    candidates = [
        (lat_sign * latitude, lon_sign * longitude)
        for latitude, longitude in (position, position[::-1])
        for lat_sign in (1, -1)
        for lon_sign in (1, -1)
    ]
    return F.least(
        *(distance_km(*other_position, *candidate) for candidate in candidates)
    )


def _poisson_excess(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio if ``observed`` exceeds ``expected``, otherwise 0."""
    log_ratio = observed * F.log(observed / expected) - (observed - expected)
    return F.when(observed > expected, log_ratio).otherwise(0.0)
