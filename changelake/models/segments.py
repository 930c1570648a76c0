"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import sum_decimal_amounts
from changelake.functions.times import utc_day
from changelake.session import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")
_SEEDS = (1, 2, 3, 4, 5)
# k-means can converge to a poor local optimum. Retry with another seed if unexplained variance exceeds this fraction.
_TARGET_UNEXPLAINED_VARIANCE = 0.35


def compute_customer_rfm(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's days since last order, order count and revenue for orders created before ``as_of``."""
    return (
        orders.where(F.col("customer_id").isNotNull() & (F.col("created_at") < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(utc_day(F.lit(as_of)), utc_day(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            sum_decimal_amounts("total_amount").alias("revenue"),
        )
    )


def segment_customers(
    orders: DataFrame, as_of: datetime, num_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM metrics and k-means ``segment``, numbered by ascending revenue.

    The metrics are log-transformed so that a few very large customers don't dominate the clustering.
    """
    rfm = materialize(compute_customer_rfm(orders, as_of))
    log_metrics = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    stats = rfm.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_metrics]
    ).first()
    if stats[0][0] is None:
        return rfm.withColumn("segment", F.lit(0))
    features = [
        (value - mean) / std if std > 1e-9 else F.lit(0.0)
        for value, (mean, std) in zip(log_metrics, stats)
    ]
    centroids = _fit_centroids(
        rfm.select(array_to_vector(F.array(*features)).alias("features")), num_segments
    )
    distances = F.array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return rfm.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(features_df: DataFrame, num_segments: int) -> list[list[float]]:
    total_variance = features_df.count() * len(_RFM_COLUMNS)
    best_model = None
    for seed in _SEEDS:
        # The block solver fails when there are fewer distinct points than clusters.
        model = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row"
        ).fit(features_df)
        if (
            best_model is None
            or model.summary.trainingCost < best_model.summary.trainingCost
        ):
            best_model = model
        if (
            best_model.summary.trainingCost
            <= _TARGET_UNEXPLAINED_VARIANCE * total_variance
        ):
            break
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
