"""Per-window bot scoring from the four metrics that the streaming detector already tracks."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.rules import METRIC_COLUMNS
from clicksieve.models.training import (
    MOST_ITERATIONS,
    fit_bot_estimator,
    warn_if_not_converged,
    vector,
    with_bot_score,
)
from clicksieve.operators.skew import lookup_join


def count_windows(windows: DataFrame) -> DataFrame:
    """Count ``windows`` per address and combination of metric values."""
    return windows.groupBy("ip", *METRIC_COLUMNS).agg(F.count("*").alias("windows"))


def build_weighted_examples(window_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build weighted examples by joining window counts to each address's ``is_bot`` label.

    Every address gets the same total weight, so a few constantly active ones cannot dominate the
    model. Windows with equal metrics and label collapse into one example to keep training cheap.
    """
    valid_labels = labels.filter(F.isnotnull("is_bot")).select("ip", "is_bot")
    share = F.col("windows") / F.sum("windows").over(Window.partitionBy("ip"))
    return (
        lookup_join(window_counts, valid_labels, ["ip"])
        .withColumn("share", share.cast("decimal(18, 15)"))
        .groupBy(*METRIC_COLUMNS, "is_bot")
        .agg(F.sum("share").cast("double").alias("weight"))
    )


def fit_window_model(examples: DataFrame) -> LogisticRegressionModel | None:
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.003, maxIter=MOST_ITERATIONS, tol=1e-4
    )
    model = fit_bot_estimator(
        estimator, examples, [*METRIC_COLUMNS, "is_bot"], _features()
    )
    if model is not None:
        warn_if_not_converged(model, model.summary.totalIterations)
    return model


def log_loss(examples: DataFrame, model: LogisticRegressionModel) -> float:
    """Return the total weighted log loss, or 0 if there are no examples."""
    label_prob = F.when(F.col("is_bot"), F.col("bot_score")).otherwise(
        1 - F.col("bot_score")
    )
    loss = F.sum(-F.col("weight") * F.log(F.greatest(label_prob, F.lit(1e-15))))
    return score_windows(examples, model).agg(loss).first()[0] or 0.0


def score_windows(windows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``bot_score``, between 0 and 1."""
    return with_bot_score(windows, model, _features())


def _features() -> Column:
    """Build volume, click share and category features, with quadratic terms for non-linearity."""
    amount = F.col("amount")
    terms = [
        F.log(amount),
        F.log1p("clicks"),
        F.log1p("views"),
        F.log("categories"),
        F.col("clicks") / amount,
    ]
    return vector(
        [*terms, *(a * b for a, b in combinations_with_replacement(terms, 2))]
    )
