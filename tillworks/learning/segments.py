"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_divide,
)

from tillworks.learning.fitting import build_feature_vector
from tillworks.session import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def assign_customer_segments(
    customers: DataFrame, num_segments: int, seed: int = 1
) -> DataFrame:
    """Add a `segment` column to customer RFM metrics, with segments numbered by ascending spend.

    Features are log-transformed and standardised so that neither the few largest customers nor
    the scale of a single feature dominates the clustering.
    """
    customers = materialize(customers)
    log_features = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    moments = customers.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", lit(0))

    scaled_features = [
        try_divide(feature - mean, lit(stddev))
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    customer_features = customers.withColumn(
        "features", build_feature_vector(scaled_features)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(
        customer_features
    )
    centroid_spends = [
        centroid[_RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(customer_features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
