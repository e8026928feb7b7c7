"""Customer-level analytics, treating each card as a customer.

Taps are first aggregated to one row per card and day or week, so the size of a card's window
partition is bounded by the date range rather than by its tap volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import week_start
from farelake.operators.columns import sum_or_zero
from farelake.plans.bronze import BUS, SHELTER
from farelake.plans.silver import CARD, TAP_ORDER, card_taps
from farelake.schemas import Table

CARD_PROFILES = Table(
    "card_profiles",
    {
        CARD: "string",
        "taps": "bigint",
        "bus_taps": "bigint",
        "amount": "bigint",
        "first_tap": "timestamp_ntz",
        "last_tap": "timestamp_ntz",
        "active_days": "bigint",
        "longest_streak": "bigint",
        "last_balance": "int",
        "home_shelter": "string",
    },
    key=(CARD,),
)


def rolling_active_cards(
    taps: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count new cards and exact distinct cards over the trailing n days, for each day with taps.

    On any day a card is represented by its latest active day, so it is never double-counted. Active
    days are pre-aggregated by how long they remain the latest, and only those counts are exploded
    over the following days.
    """
    day = F.col("tanggal")
    max_days = F.lit(max(window_days))
    card_window = Window.partitionBy(CARD).orderBy(day)
    card_days = card_taps(taps).select(CARD, day).distinct()
    counts = card_days.select(
        day,
        F.least(F.datediff(F.lead(day).over(card_window), day), max_days).alias(
            "stays_latest"
        ),
        F.lag(day).over(card_window).isNull().alias("is_new"),
    )
    counts = counts.groupBy(*counts.columns).count()
    exploded = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stays_latest") - 1))
    )

    def count_cards(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    age = F.col("age")
    daily_counts = exploded.groupBy(F.date_add(day, age).alias("tanggal")).agg(
        *(count_cards(age < days).alias(f"cards_{days}d") for days in window_days),
        count_cards((age == 0) & F.col("is_new")).alias("new_cards"),
        (F.min(age) == 0).alias("has_taps"),
    )
    return daily_counts.filter("has_taps").drop("has_taps")


def retention_cohorts(taps: DataFrame) -> DataFrame:
    """Compute weekly retention, with cards grouped into cohorts by their first active week."""
    card_weeks = (
        card_taps(taps)
        .select(CARD, week_start(F.col("tanggal")).alias("week"))
        .distinct()
    )
    card_weeks = card_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy(CARD))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohorts = card_weeks.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_cards")
    )
    cohort_size = F.max("active_cards").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumns(
        {"cohort_cards": cohort_size, "retention": F.col("active_cards") / cohort_size}
    )


def build_card_profiles(taps: DataFrame) -> DataFrame:
    """Build one profile per card. ``home_shelter`` is the mode of its daily first shelter entry."""
    is_shelter_entry = (
        SHELTER.sent() & F.col("gate_in_boo") & F.col("lokasi_var").isNotNull()
    )
    has_balance = F.col("balance_after_int").isNotNull()
    card_days = card_taps(taps).groupBy(CARD, "tanggal")
    card_days = card_days.agg(
        F.count("*").alias("taps"),
        F.count_if(BUS.sent()).alias("bus_taps"),
        sum_or_zero("fare_int").alias("amount"),
        F.min("waktu_transaksi").alias("first_tap"),
        F.max("waktu_transaksi").alias("last_tap"),
        F.max_by("balance_after_int", F.when(has_balance, F.struct(*TAP_ORDER))).alias(
            "balance"
        ),
        F.min_by("lokasi_var", F.when(is_shelter_entry, F.struct(*TAP_ORDER))).alias(
            "shelter"
        ),
    )

    card_window = Window.partitionBy(CARD).orderBy("tanggal")
    is_consecutive = F.datediff(
        "tanggal", F.lag("tanggal").over(card_window)
    ).eqNullSafe(1)
    card_days = card_days.withColumn(
        "streak_start", F.when(~is_consecutive, F.col("tanggal"))
    )
    card_days = card_days.withColumn(
        "streak", F.datediff("tanggal", F.max("streak_start").over(card_window)) + 1
    )
    day_with_balance = F.when(F.col("balance").isNotNull(), F.col("tanggal"))
    return card_days.groupBy(CARD).agg(
        *(F.sum(name).alias(name) for name in ("taps", "bus_taps", "amount")),
        F.min("first_tap").alias("first_tap"),
        F.max("last_tap").alias("last_tap"),
        F.count("*").alias("active_days"),
        F.max("streak").cast("long").alias("longest_streak"),
        F.max_by("balance", day_with_balance).alias("last_balance"),
        F.mode("shelter", deterministic=True).alias("home_shelter"),
    )
