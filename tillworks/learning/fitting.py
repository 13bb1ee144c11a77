"""Shared model-fitting utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from tillworks.functions.measures import sum_counts
from tillworks.session import materialize

# Summation order varies between runs; rounding hides the resulting floating-point noise.
ROUNDING_DIGITS = 6


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into a dense vector, replacing nulls with 0."""
    return array_to_vector(
        array(*[coalesce(feature.cast("double"), lit(0.0)) for feature in features])
    )


def fit_predict_probability(
    train_df: DataFrame,
    label_col: str,
    scoring_df: DataFrame,
    features: Sequence[Column],
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add the predicted `probability` to `scoring_df`.

    Training rows with identical features and label are aggregated into one weighted row, so the input
    is scanned once regardless of the number of iterations. If either class is missing from the
    training data, every row gets the Laplace-smoothed base rate.
    """
    feature_cols = [
        feature.cast("double").alias(f"feature_{i}")
        for i, feature in enumerate(features)
    ]
    weighted_df = materialize(
        train_df.groupBy(
            *feature_cols, col(label_col).cast("int").alias("label")
        ).count()
    )
    row_count, positive_count = weighted_df.agg(
        sum_counts("count"), sum_counts(col("count") * col("label"))
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (row_count + 2))
        )

    estimator = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=50, tol=1e-5, family="binomial"
    )
    model = estimator.fit(
        weighted_df.withColumn(
            "features",
            build_feature_vector([weighted_df[i] for i in range(len(features))]),
        )
    )
    probability = F.round(vector_to_array("probability")[1], ROUNDING_DIGITS)
    predictions_df = model.transform(
        scoring_df.withColumn("features", build_feature_vector(features))
    )
    return predictions_df.select(*scoring_df.columns, probability.alias("probability"))


def compute_smoothed_group_effects(
    df: DataFrame, group_col: str, residual: Column, output_col: str, prior_count: float
) -> DataFrame:
    """Compute the mean residual per group, shrunk towards 0 by `prior_count` zero-valued pseudo-observations."""
    return df.groupBy(group_col).agg(
        (F.sum(residual) / (count("*") + prior_count)).alias(output_col)
    )
