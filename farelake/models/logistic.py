"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.columns import sum_or_zero
from farelake.session import checkpoint_with_metrics


def fit_probability(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    Each row of ``train_df`` is weighted by ``count``. Features must not be null. Unless both classes
    are present in the training data, the result is the Laplace-smoothed positive rate.
    """
    examples = train_df.select(
        F.col(label_col).cast("double").alias("label"),
        array_to_vector(
            F.array(*(feature.cast("double") for feature in features))
        ).alias("features"),
        "count",
    )
    examples, metrics = checkpoint_with_metrics(
        examples,
        total=sum_or_zero("count"),
        positive=sum_or_zero(F.expr("label * count")),
    )
    if metrics["positive"] in (0, metrics["total"]):
        return F.lit((metrics["positive"] + 1) / (metrics["total"] + 2))

    estimator = LogisticRegression(
        weightCol="count", regParam=0.1 / metrics["total"], tol=1e-4
    )
    model = estimator.fit(examples)
    terms = (
        float(w) * feature.cast("double")
        for w, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-(model.intercept + sum(terms))))
