"""Approximate counts and quantiles from mergeable sketches, bounded in size at any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import week_start
from farelake.operators.columns import union_with_label, filter_not_null
from farelake.plans.dimensions import LOCATION_KEY, Dimensions, shelter_corridors
from farelake.plans.silver import CARD, card_taps, successful_taps
from farelake.schemas import Table
from farelake.session import checkpoint

# 2**13 registers or samples: a standard error of about 1.1% in a few kilobytes.
_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

RIDER_SKETCHES = Table(
    "shelter_rider_sketches",
    {"shelter_name_var": "string", "tanggal": "date", "cards": "binary"},
    key=("shelter_name_var", "tanggal"),
    partition_day="trunc(tanggal, 'month')",
)


def estimate_route_riders(taps: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return exact tap counts and approximate distinct cards per route and week.

    Cards are sketched per location, and the sketches rather than the taps are joined to routes.
    """
    by_week = card_taps(taps).groupBy(
        *LOCATION_KEY, week_start(F.col("tanggal")).alias("week_start")
    )
    sketches = by_week.agg(F.count("*").alias("taps"), _card_sketch().alias("cards"))
    with_routes = sketches.join(dimensions.location_routes(), LOCATION_KEY)
    return with_routes.groupBy("route_code", "week_start").agg(
        F.sum("taps").alias("taps"), _estimate_distinct_cards()
    )


def build_rider_sketches(shelter_taps: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of cards per shelter and day, regardless of tap status."""
    non_null_taps = filter_not_null(shelter_taps, "lokasi_var", CARD, "tanggal")
    by_day = non_null_taps.groupBy(
        F.col("lokasi_var").alias("shelter_name_var"), "tanggal"
    )
    return by_day.agg(_card_sketch().alias("cards"))


def merge_rider_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches for each shelter and day. The merge is idempotent."""
    return sketches.groupBy(*RIDER_SKETCHES.key).agg(
        F.hll_union_agg("cards").alias("cards")
    )


def estimate_riders_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per shelter by day, week and month, using only the daily sketches."""
    day = F.col("tanggal")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["shelter_name_var", "cards"], list(period_starts), "period", "period_start"
    )
    return periods.groupBy("shelter_name_var", "period", "period_start").agg(
        _estimate_distinct_cards()
    )


def estimate_balance_quantiles(
    taps: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the balance before a successful tap, per card type and week."""
    balance_column = "balance_before_int"
    fractions = [percentile / 100 for percentile in percentiles]
    by_week = successful_taps(taps, "card_type_var", "tanggal", balance_column).groupBy(
        "card_type_var", week_start(F.col("tanggal")).alias("week_start")
    )
    summaries = by_week.agg(
        F.count("*").alias("taps"),
        F.percentile_approx(balance_column, fractions, _QUANTILE_ACCURACY).alias(
            "balances"
        ),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "balances"))
    return summaries.select("*", by_percentile.alias("percentile", "balance")).select(
        "card_type_var", "week_start", "percentile", "taps", "balance"
    )


def find_heavy_hitters(key_dfs: Mapping[str, DataFrame], top_k: int = 20) -> DataFrame:
    """Return the ``top_k`` most frequent values of each named single-column DataFrame.

    The counts are exact. A frequent-items sketch would detect only the few keys above its error
    threshold and leave the other ranks empty. Each task emits only its local top-k for ranking.
    """
    values = union_with_label(
        "kind", {kind: df.toDF("key_value") for kind, df in key_dfs.items()}
    )
    counts = filter_not_null(values, "key_value").groupBy("kind", "key_value").count()
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(F.desc("count"), "key_value")
    )
    top_values = counts.withColumn("place", rank).filter(F.col("place") <= top_k)
    totals = counts.groupBy("kind").agg(F.sum("count").alias("total_taps"))
    return top_values.join(totals, "kind").selectExpr(
        "kind", "place", "key_value", "count AS approx_taps", "total_taps"
    )


def estimate_corridor_overlap(
    shelter_taps: DataFrame, shelters: DataFrame
) -> DataFrame:
    """Estimate the distinct cards in the union and intersection of each pair of active corridors.

    Only one theta sketch per corridor is joined, never individual cards. Each pair yields one row.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(CARD), _SKETCH_BITS).alias("cards")
    shelter_sketches = (
        successful_taps(shelter_taps, CARD).groupBy("lokasi_var").agg(sketch)
    )
    corridors = shelter_sketches.join(
        shelter_corridors(shelters), "lokasi_var"
    ).groupBy("corridor_code")
    corridors = checkpoint(corridors.agg(F.theta_union_agg("cards", _SKETCH_BITS)))

    codes = corridors.agg(F.sort_array(F.collect_set("corridor_code")).alias("codes"))
    pairs = codes.selectExpr("codes", "posexplode(codes)").selectExpr(
        "col AS corridor_b", "explode(slice(codes, 1, pos)) AS corridor_a"
    )
    for side in "ab":
        pairs = pairs.join(
            corridors.toDF(f"corridor_{side}", f"cards_{side}"), f"corridor_{side}"
        )
    union_size = F.theta_sketch_estimate(
        F.theta_union("cards_a", "cards_b", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("cards_a", "cards_b")
    )
    return pairs.select(
        "corridor_a",
        "corridor_b",
        union_size.alias("either_cards"),
        F.least(intersection_size, union_size).alias("shared_cards"),
    )


def _card_sketch() -> Column:
    """Build an HLL sketch of card numbers, hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(CARD), _SKETCH_BITS)


def _estimate_distinct_cards() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards")
