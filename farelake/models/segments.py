"""Cluster cards by travel pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import is_weekend
from farelake.plans.bronze import BUS
from farelake.plans.silver import CARD, card_taps
from farelake.session import checkpoint, checkpoint_with_metrics, run_in_parallel

_NUM_RESTARTS = 3


def segment_riders(taps: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each card's shares of weekend, morning, evening and bus entries and its k-means segment.

    Cards with identical shares are aggregated into one weighted training point. The lowest-cost
    model from several restarts is used, and segments are numbered in sorted centroid order.
    """
    hour = F.hour("waktu_transaksi")
    indicators = {
        "weekend_share": is_weekend(F.col("tanggal")),
        "morning_share": hour < 10,
        "evening_share": hour >= 16,
        "bus_share": BUS.sent(),
    }
    shares = (
        F.avg(indicator.cast("int")).alias(name)
        for name, indicator in indicators.items()
    )
    cards = checkpoint(card_taps(taps).filter("gate_in_boo").groupBy(CARD).agg(*shares))

    features = array_to_vector(F.array(*indicators))
    points = cards.groupBy(*indicators).count().withColumn("features", features)
    points, metrics = checkpoint_with_metrics(points, size=F.count("*"))
    if metrics["size"] < 2:
        return cards.withColumn("segment", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, weightCol="count", seed=seed, tol=0.01).fit(
            points
        )

    models = run_in_parallel(taps.sparkSession, fit, range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = F.array(
        *(
            sum((F.col(name) - share) ** 2 for name, share in zip(indicators, centroid))
            for centroid in sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return cards.withColumn("segment", nearest_index.cast("int"))
