"""Unsupervised k-means clustering of IP addresses."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.config import MINUTE
from clicksieve.functions.times import floor_time
from clicksieve.models.training import (
    MOST_ITERATIONS,
    repartition_deterministically,
    warn_if_not_converged,
    vector,
)
from clicksieve.operators.windows import finalize_measures, partial_aggregate

CLUSTER_FEATURES = ("amount", "click_share", "categories", "peak_minute_events")


def compute_cluster_features(events: DataFrame) -> DataFrame:
    """Compute event count, click share, category count and peak events per minute by address."""
    peaks = (
        events.groupBy("ip", floor_time("event_time", MINUTE))
        .count()
        .groupBy("ip")
        .agg(F.max("count").alias("peak_minute_events"))
    )
    return (
        finalize_measures(partial_aggregate(events, ["ip"]), ["ip"])
        .join(peaks, "ip")
        .withColumn("click_share", F.col("clicks") / F.col("amount"))
        .select("ip", *CLUSTER_FEATURES)
    )


def cluster_addresses(
    features: DataFrame, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id``. Counts are log-transformed and all features are standardized.

    Addresses with identical features collapse into one weighted point, so training cost grows
    only slowly with traffic volume.
    """
    points = repartition_deterministically(
        features.groupBy(*CLUSTER_FEATURES).count(), CLUSTER_FEATURES
    )
    n_clusters = min(n_clusters, points.count())
    if n_clusters < 2:
        return features.withColumn("cluster_id", F.lit(0))
    columns = _feature_columns()
    stats = features.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in columns)
    ).first()
    scaled = vector(
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(columns, stats)
    )
    kmeans = KMeans(
        k=n_clusters, seed=seed, weightCol="count", maxIter=MOST_ITERATIONS, tol=0.003
    )
    model = kmeans.setPredictionCol("cluster_id").fit(
        points.withColumn("features", scaled)
    )
    warn_if_not_converged(model, model.summary.numIter)
    return model.transform(features.withColumn("features", scaled)).drop("features")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, using the geometric mean for count features."""
    centroid = [
        (F.avg(col) if name == "click_share" else F.exp(F.avg(col))).alias(name)
        for name, col in zip(CLUSTER_FEATURES, _feature_columns())
    ]
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("ips"), *centroid)


def _feature_columns() -> list[Column]:
    return [
        F.col(name) if name == "click_share" else F.log(name)
        for name in CLUSTER_FEATURES
    ]
