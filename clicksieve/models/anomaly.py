"""Anomaly scoring of windows by Mahalanobis distance from the unflagged baseline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUT_COLUMNS = ("clicks", "views", "categories")

# A covariance matrix whose smallest eigenvalue is below this is numerically singular.
_MIN_VARIANCE = 1e-12


def fit_baseline_distribution(verdicts: DataFrame) -> DataFrame:
    """Return one row: the feature ``mean`` and population ``covariance`` of unflagged windows."""
    features = _log_features()
    covariance = F.array(
        *(F.array(*(F.covar_pop(a, b) for b in features)) for a in features)
    )
    return verdicts.filter(~F.col("is_bot")).agg(
        F.count("*").alias("windows"),
        F.array(*map(F.avg, features)).alias("mean"),
        covariance.alias("covariance"),
    )


def score_anomalies(verdicts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute each window's squared Mahalanobis distance, or null if the baseline is degenerate."""
    stats = baseline.first()
    score = F.lit(None).cast("double")
    if stats.windows:
        eigenvalues, eigenvectors = np.linalg.eigh(np.array(stats.covariance))
        if eigenvalues[0] > _MIN_VARIANCE:
            centred = [col - mean for col, mean in zip(_log_features(), stats.mean)]
            whitening = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
            score = sum(
                sum(w * col for w, col in zip(row, centred)) ** 2 for row in whitening
            )
    return verdicts.select("ip", "window_end", "is_bot", score.alias("anomaly_score"))


def _log_features() -> list[Column]:
    return [F.log1p("clicks"), F.log1p("views"), F.log("categories")]
