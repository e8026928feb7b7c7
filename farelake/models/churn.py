"""Predict card churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.models.logistic import fit_probability
from farelake.plans.silver import CARD, card_taps
from farelake.session import checkpoint

PERIOD_DAYS = 14


def score_cards(taps: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability of each card active in the period before the cutoff.

    ``churned`` is the observed label: no taps in the next period. The model is trained on the same
    task shifted back one period, so all training features and labels precede the cutoff.
    """
    day_index = F.datediff("tanggal", F.lit(cutoff)) + 2 * PERIOD_DAYS
    period_taps = (
        card_taps(taps)
        .withColumn("day", day_index)
        .filter(day_index.between(0, 3 * PERIOD_DAYS - 1))
    )
    # One bit per day for two periods before the cutoff and one after; bit 0 is the oldest day.
    activity_masks = checkpoint(
        period_taps.groupBy(CARD).agg(F.expr("bit_or(shiftleft(1L, day)) AS calendar"))
    )

    active_mask = F.col("active")
    active_days = F.bit_count(active_mask)
    idle_days = PERIOD_DAYS - F.length(F.bin(active_mask))
    spanned_days = F.length(F.btrim(F.bin(active_mask), F.lit("0")))
    missed_days = idle_days * (active_days - 1) / spanned_days
    last_week_days = F.bit_count(F.shiftright(active_mask, PERIOD_DAYS - 7))
    features = [
        F.log1p(count)
        for count in (active_days, idle_days, missed_days, last_week_days)
    ]

    train_df = (
        _build_period_examples(activity_masks, 0).groupBy("active", "churned").count()
    )
    probability = fit_probability(train_df, "churned", features)
    return _build_period_examples(activity_masks, 1).select(
        CARD, "churned", probability.alias("probability")
    )


def _build_period_examples(activity_masks: DataFrame, period_index: int) -> DataFrame:
    """Return the cards active in a period, with their activity bitmask and next-period churn label."""
    active_mask, next_mask = (
        F.shiftright("calendar", period * PERIOD_DAYS).bitwiseAND(2**PERIOD_DAYS - 1)
        for period in (period_index, period_index + 1)
    )
    return activity_masks.withColumns(
        {"active": active_mask, "churned": next_mask == 0}
    ).filter("active > 0")
