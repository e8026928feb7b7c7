"""Ridership and revenue analytics that supplement the three Gold reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.columns import sum_or_zero
from farelake.operators.sampling import stratified_sample
from farelake.plans.dimensions import LOCATION_KEY, Dimensions
from farelake.plans.silver import CARD, card_brand, successful_taps

SUBTOTAL_COLUMNS = ("tanggal", "sumber", "card_type_var", "gate_in_boo")


def subtotals(taps: DataFrame) -> DataFrame:
    """Aggregate taps, exact distinct cards and revenue for every subset of ``SUBTOTAL_COLUMNS``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up column, with the first column as
    the most significant bit. A cube with a distinct count would hold state for every card in all
    sixteen grouping sets. Instead, each card is pre-aggregated only per day and across all days.
    Each resulting row is compared with the card's few other rows for that period, and counts the
    card only in groups that contain no preceding row. The grouping sets then reduce to plain sums,
    so a task's aggregation state is bounded by the number of output groups.
    """
    date_col, *other_cols = SUBTOTAL_COLUMNS
    bits = {
        name: 2**position for position, name in enumerate(reversed(SUBTOTAL_COLUMNS))
    }
    rolled_up = F.col("rolled_up")

    def expand_grouping_sets(
        df: DataFrame, grouping_ids: Column, cols: Sequence[str]
    ) -> DataFrame:
        masked = {
            name: F.when(rolled_up.bitwiseAND(bits[name]) == 0, F.col(name))
            for name in cols
        }
        return df.withColumn("rolled_up", F.explode(grouping_ids)).withColumns(masked)

    def build_diff_mask(other: Column) -> Column:
        return sum(
            F.when(other[name].eqNullSafe(F.col(name)), 0).otherwise(bits[name])
            for name in other_cols
        )

    period_taps = expand_grouping_sets(
        successful_taps(taps), F.lit([0, bits[date_col]]), [date_col]
    )
    card_totals = period_taps.groupBy(CARD, "rolled_up", *SUBTOTAL_COLUMNS)
    card_totals = card_totals.agg(
        F.count("*").alias("taps"), F.sum("fare_int").alias("amount")
    )

    has_card = F.col(CARD).isNotNull()
    period_window = Window.partitionBy(CARD, "rolled_up", date_col).orderBy(*other_cols)
    preceding_keys = F.collect_list(F.when(has_card, F.struct(*other_cols)))
    preceding_keys = preceding_keys.over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_diff_masks = card_totals.withColumn("earlier", preceding_keys).withColumn(
        "differences", F.array_distinct(F.transform("earlier", build_diff_mask))
    )

    expanded = expand_grouping_sets(
        with_diff_masks,
        F.sequence(rolled_up, rolled_up + bits[date_col] - 1),
        other_cols,
    )
    already_counted = F.exists(
        "differences", lambda mask: mask.bitwiseOR(rolled_up) == rolled_up
    )
    return expanded.groupBy("rolled_up", *SUBTOTAL_COLUMNS).agg(
        F.sum("taps").alias("taps"),
        F.count_if(has_card & ~already_counted).alias("cards"),
        F.sum("amount").alias("amount"),
    )


def card_type_settlement(taps: DataFrame) -> DataFrame:
    """Compute monthly settlement totals per card brand, ignoring case and padding in its name."""
    month = F.trunc("tanggal", "month").alias("month_start")
    fare = F.col("fare_int").cast("long")
    by_month_brand = successful_taps(taps, "tanggal").groupBy(
        month, card_brand().alias("brand")
    )
    settlement = by_month_brand.agg(
        F.count("*").alias("taps"),
        F.count_if("free_service_boo").alias("free_taps"),
        F.count_if(fare.isNull()).alias("unpriced_taps"),
        sum_or_zero(F.when(fare > 0, fare)).alias("charged"),
        sum_or_zero(F.when(fare < 0, -fare)).alias("refunded"),
        sum_or_zero(fare).alias("net_amount"),
    )
    monthly_charged = F.sum("charged").over(Window.partitionBy("month_start"))
    return settlement.withColumn("share", F.try_divide("charged", monthly_charged))


def route_daily_trend(taps: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count daily entries per route, with rolling 7-day, 7-day lag and month-to-date totals.

    Each entry is counted once.
    """
    entries = (
        successful_taps(taps, "tanggal")
        .filter("gate_in_boo")
        .groupBy("tanggal", *LOCATION_KEY)
        .count()
    )
    route_entries = entries.join(dimensions.location_routes(), LOCATION_KEY)
    daily_totals = route_entries.groupBy("route_code", "tanggal").agg(
        F.sum("count").alias("entries")
    )
    date_window = Window.partitionBy("route_code").orderBy(F.unix_date("tanggal"))
    month_window = Window.partitionBy(
        "route_code", F.trunc("tanggal", "month")
    ).orderBy("tanggal")
    total_entries = F.sum("entries")
    return daily_totals.withColumns(
        {
            "entries_7d": total_entries.over(date_window.rangeBetween(-6, 0)),
            "week_before": F.coalesce(
                total_entries.over(date_window.rangeBetween(-7, -7)), F.lit(0)
            ),
            "month_to_date": total_entries.over(month_window),
        }
    )


def sample_taps_for_audit(
    taps: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample successful taps reproducibly, stratified by day and feed, with sampling weights."""
    strata = ["tanggal", "sumber"]
    population = successful_taps(taps).select(*strata, "uuid", "fare_int")
    return stratified_sample(population, strata, "uuid", one_in, seed).selectExpr(
        *strata, "draw_no", "uuid", "fare_int", "stratum_rows AS stratum_taps", "weight"
    )
