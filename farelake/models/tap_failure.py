"""Predict tap failures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.models.logistic import fit_probability
from farelake.operators.columns import sum_or_zero, filter_not_null
from farelake.operators.skew import lookup_join
from farelake.plans.bronze import BUS
from farelake.plans.silver import card_brand
from farelake.session import checkpoint_with_metrics

# Prior strength: a reader's or brand's own rate outweighs the network-wide rate once it has enough
# taps to expect this many failures.
_PRIOR_FAILURES = 1


def score_taps(taps: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``failed`` label and failure probability of clean taps on or after the cutoff.

    A tap fails due to insufficient funds, or because its reader or card brand is prone to read
    errors. A logistic regression combines a balance check with the historical failure rates of the
    reader and brand. ``taps`` must include ``terminal_name_var``.
    """
    is_training = F.col("tanggal") < cutoff
    # Null out training tap ids so they aggregate into counts, while each test tap keeps its own row.
    tap_counts = filter_not_null(taps, "status_var", "tanggal").groupBy(
        F.when(~is_training, F.col("uuid")).alias("uuid"),
        is_training.alias("is_training"),
        F.struct("sumber", "lokasi_var", "terminal_name_var").alias("reader"),
        card_brand().alias("brand"),
        F.expr("(balance_before_int < fare_int) IS TRUE").alias("lacks_funds"),
        (~F.col("is_pelanggan")).alias("failed"),
    )
    tap_counts = tap_counts.count().withColumn(
        "on_record", F.expr("is_training AND NOT lacks_funds")
    )
    tap_counts, network_totals = checkpoint_with_metrics(
        tap_counts, **_training_count_columns()
    )
    base_rate = (network_totals["failures"] + 1) / (network_totals["taps"] + 2)

    examples = tap_counts
    for group_col in ("reader", "brand"):
        aggregates = (
            total.alias(f"{group_col}_{name}")
            for name, total in _training_count_columns().items()
        )
        examples = lookup_join(
            examples, tap_counts.groupBy(group_col).agg(*aggregates), [group_col]
        )

    reader_rate = _leave_one_out_failure_rate("reader", base_rate)
    brand_rate = _leave_one_out_failure_rate("brand", base_rate)
    is_bus = F.col("reader.sumber") == BUS.name
    features = [
        F.col("lacks_funds"),
        is_bus,
        F.log(reader_rate + brand_rate),
        F.log(brand_rate),
    ]
    probability = fit_probability(examples.filter("is_training"), "failed", features)
    return examples.filter("NOT is_training").select(
        "uuid", "failed", probability.alias("probability")
    )


def _training_count_columns() -> dict[str, Column]:
    """Return aggregates counting training taps and failures, excluding taps with insufficient funds."""
    tap_count = F.when(F.col("on_record"), F.col("count"))
    return {
        "taps": sum_or_zero(tap_count),
        "failures": sum_or_zero(F.when(F.col("failed"), tap_count)),
    }


def _leave_one_out_failure_rate(group_col: str, base_rate: float) -> Column:
    """Return the smoothed failure rate over the group's other training taps to avoid target leakage."""
    taps = F.expr(f"{group_col}_taps - int(on_record)")
    failures = F.expr(f"{group_col}_failures - int(on_record AND failed)")
    return (failures + _PRIOR_FAILURES) / (taps + _PRIOR_FAILURES / base_rate)
