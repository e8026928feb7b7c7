"""Stored card value and the impact of fare rules on riders and revenue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.feed_quality import has_reset_clock
from farelake.functions.clock import interval
from farelake.functions.parsing import INT_MAX
from farelake.operators.columns import sum_or_zero, filter_not_null
from farelake.operators.ordered import following, with_ordered
from farelake.plans.silver import CARD, TAP_ORDER, card_brand, card_taps
from farelake.session import checkpoint_with_metrics

INSUFFICIENT_FUNDS_STATUS = "F"
# Reader clocks reset to either 1970 or 2000.
MAX_CLOCK_RESET_YEAR = 2000


def stored_value(taps: DataFrame) -> DataFrame:
    """Return the cumulative card count and the sum of latest balances per brand and service day.

    A service day is any day with a balance reading, and a brand has a row for each one from its
    first reading onward. Each card contributes only the delta since its previous active day, so
    dormant cards stay in the total without a row for every day. A card keeps the brand of its first
    reading. ``INT_MAX`` is a reader's error sentinel and is excluded. Readings from a reset clock
    use their ingestion time instead, and are dropped if that is null.
    """
    sort_key = F.struct(*TAP_ORDER)
    tap_time = F.col("waktu_transaksi")
    was_reset = F.coalesce(has_reset_clock(), F.year(tap_time) <= MAX_CLOCK_RESET_YEAR)
    corrected_time = F.when(was_reset, F.col("insert_on_dtm")).otherwise(tap_time)
    corrected_taps = taps.withColumns(
        {"waktu_transaksi": corrected_time, "tanggal": F.to_date(corrected_time)}
    )
    readings = card_taps(corrected_taps).filter(F.col("balance_after_int") < INT_MAX)
    card_days = readings.groupBy(CARD, "tanggal").agg(
        F.min_by("card_type_var", sort_key).alias("card_type_var"),
        F.max_by("balance_after_int", sort_key).cast("long").alias("closing"),
    )
    card_window = Window.partitionBy(CARD).orderBy("tanggal")
    card_days = card_days.withColumns(
        {
            "brand": F.first(card_brand()).over(card_window),
            "before": F.lag("closing").over(card_window),
        }
    )
    deltas = card_days.groupBy("brand", "tanggal").agg(
        F.expr("count_if(before IS NULL) AS new_cards"),
        F.expr("sum(closing - coalesce(before, 0)) AS change"),
    )
    deltas, metrics = checkpoint_with_metrics(
        deltas, days=F.collect_set(F.unix_date("tanggal"))
    )
    service_days = F.explode(F.lit(list(metrics["days"])).cast("array<int>")).alias(
        "day"
    )
    date_spine = (
        deltas.groupBy("brand")
        .agg(F.min("tanggal").alias("first_day"))
        .select("*", service_days)
    )
    date_spine = date_spine.filter("day > unix_date(first_day)").selectExpr(
        "brand", "date_from_unix_date(day)"
    )
    deltas = deltas.join(
        date_spine.toDF("brand", "tanggal"), ["brand", "tanggal"], "full"
    ).fillna(0)
    brand_window = Window.partitionBy("brand").orderBy("tanggal")
    return deltas.withColumns(
        {
            "cards": F.sum("new_cards").over(brand_window),
            "stored_value": F.sum("change").over(brand_window),
        }
    )


def decline_recovery(taps: DataFrame) -> DataFrame:
    """Count daily insufficient-funds declines by time until the card's next successful entry."""
    is_declined = F.col("status_var") == INSUFFICIENT_FUNDS_STATUS
    attempts = filter_not_null(taps, CARD, "waktu_transaksi").filter("gate_in_boo")
    attempts = with_ordered(
        attempts.filter(is_declined | F.col("is_pelanggan")),
        [CARD],
        TAP_ORDER,
        next_success=following(F.when(F.col("is_pelanggan"), F.col("waktu_transaksi"))),
    )
    recovery_time = F.col("next_success") - F.col("waktu_transaksi")
    hour = interval(timedelta(hours=1))
    day = interval(timedelta(days=1))
    by_day = attempts.filter(is_declined).groupBy("tanggal")
    return by_day.agg(
        F.count("*").alias("declined"),
        F.count_if(recovery_time <= hour).alias("back_within_hour"),
        F.count_if((recovery_time > hour) & (recovery_time <= day)).alias(
            "back_within_day"
        ),
        F.count_if(recovery_time > day).alias("back_later"),
        F.count_if(recovery_time.isNull()).alias("not_back"),
    )


def fare_cap_impact(taps: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Compute the monthly revenue forgone under each candidate cap on a card's daily spending."""
    card_days = (
        card_taps(taps)
        .groupBy(CARD, "tanggal")
        .agg(sum_or_zero("fare_int").alias("spent"))
    )
    with_caps = card_days.withColumn("daily_cap", F.explode(F.lit(list(caps))))
    by_month = with_caps.groupBy(
        F.trunc("tanggal", "month").alias("month_start"), "daily_cap"
    )
    return by_month.agg(
        F.count("*").alias("card_days"),
        F.expr("count_if(spent > daily_cap) AS capped_days"),
        F.sum("spent").alias("amount"),
        F.expr("sum(greatest(spent - daily_cap, 0)) AS forgone"),
    )
