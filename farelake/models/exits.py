"""Predict a rider's destination at entry time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.skew import lookup_join, salted_join
from farelake.plans.silver import CARD
from farelake.session import checkpoint, materialize


def predict_exits(trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict destinations for complete trips entered on or after the cutoff, using earlier trips.

    Uses the first available of: the card's most frequent destination from this shelter; the card's
    most frequent origin for trips to this shelter, since riders make return trips; the most frequent
    destination from this shelter across all riders; the most frequent destination network-wide.
    """
    is_training = (F.to_date("entry_time") < cutoff).alias("is_training")
    trips = materialize(
        trips.select("entry_uuid", CARD, "origin", "destination", is_training)
    )
    train_df = trips.filter("is_training").withColumns(
        {"went": F.lit(1), "came": F.lit(0)}
    )
    flows = checkpoint(_aggregate_by_destination(train_df, ["origin"]))

    reversed_trips = train_df.selectExpr(
        CARD, "destination AS origin", "origin AS destination", "0 AS went", "1 AS came"
    )
    reversed_trips = lookup_join(
        reversed_trips, flows.select("destination").distinct(), ["destination"]
    )
    card_flows = _aggregate_by_destination(
        train_df.select(*reversed_trips.columns).union(reversed_trips), [CARD, "origin"]
    )

    card_destinations = _top_destination(card_flows, [CARD, "origin"], "personal")
    test_df = salted_join(
        trips.filter("NOT is_training"), card_destinations, [CARD, "origin"], "left"
    )
    test_df = lookup_join(
        test_df, _top_destination(flows, ["origin"], "common"), ["origin"], "left"
    )
    default_destination = _top_destination(
        _aggregate_by_destination(flows, []), [], "overall"
    ).scalar()
    predicted = F.coalesce("personal", "common", default_destination).alias("predicted")
    return test_df.select("entry_uuid", "origin", "destination", predicted)


def _aggregate_by_destination(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("went", "came"))
    return trips.groupBy(*keys, "destination").agg(*totals)


def _top_destination(
    trip_counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    sort_key = F.struct(-F.col("went"), -F.col("came"), "destination")
    return trip_counts.groupBy(*keys).agg(
        F.min_by("destination", sort_key).alias(output_col)
    )
