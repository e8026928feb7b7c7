"""Forecast daily entries per shelter."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import is_weekend
from farelake.plans.dimensions import listed_shelters
from farelake.plans.silver import successful_taps
from farelake.session import checkpoint

HALF_LIFE_DAYS = 28

_SHELTER_COLUMN = "shelter_name_var"


def forecast_entries(
    shelter_taps: DataFrame,
    shelters: DataFrame,
    cutoff: date,
    horizon_days: int = 7,
    outage_share: float = 0.5,
) -> DataFrame:
    """Return each listed shelter's ``predicted`` and ``actual`` daily entries from the cutoff on.

    The forecast is the shelter's exponentially weighted mean over earlier days of the same type
    (weekday or weekend). Days on which the shelter has no entries count as 0.

    Days on which network-wide entries fall below ``outage_share`` of the typical total are treated
    as outages or clock errors and excluded from training. Set it to 0 to train on every day.
    """
    entries = successful_taps(shelter_taps, "tanggal").filter("gate_in_boo")
    daily = entries.groupBy(F.col("lokasi_var").alias(_SHELTER_COLUMN), "tanggal")
    daily = checkpoint(daily.agg(F.count("*").alias("actual")))
    history = daily.filter(F.col("tanggal") < cutoff)
    weighted = history.join(_day_weights(history, outage_share), "tanggal")
    forecasts = weighted.groupBy(_SHELTER_COLUMN, "weekend").agg(
        F.expr("sum(actual * weight) AS predicted")
    )

    forecast_date = F.explode(
        F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=horizon_days - 1)))
    )
    return (
        listed_shelters(shelters)
        .withColumn("tanggal", forecast_date)
        .withColumn("weekend", is_weekend(F.col("tanggal")))
        .join(forecasts, [_SHELTER_COLUMN, "weekend"], "left")
        .join(daily, [_SHELTER_COLUMN, "tanggal"], "left")
        .select(_SHELTER_COLUMN, "tanggal", "actual", "predicted")
        .fillna(0)
    )


def _day_weights(history: DataFrame, outage_share: float) -> DataFrame:
    """Return exponential decay weights that sum to 1 over the non-outage days of each day type.

    The typical daily total is an entry-weighted mean, which is robust to many near-empty days.
    """
    day_type_window = Window.partitionBy("weekend")
    day = F.col("tanggal")
    total = F.col("total")
    totals = history.groupBy(day, is_weekend(day).alias("weekend"))
    totals = totals.agg(F.sum("actual").cast("double").alias("total"))
    typical_total = F.sum(total * total).over(day_type_window) / F.sum(total).over(
        day_type_window
    )
    normal_days = totals.withColumn("typical", typical_total).filter(
        total >= outage_share * F.col("typical")
    )
    age_days = F.datediff(F.max(day).over(day_type_window), day)
    weighted_days = normal_days.withColumn(
        "weight", F.pow(F.lit(0.5), age_days / HALF_LIFE_DAYS)
    )
    normalized_weight = F.col("weight") / F.sum("weight").over(day_type_window)
    return weighted_days.select(day, "weekend", normalized_weight.alias("weight"))
