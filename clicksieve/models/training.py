"""Shared helpers for training and scoring with Spark ML."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.storage.workspace import checkpoint

logger = logging.getLogger(__name__)

# Safety limit: training normally stops at its convergence tolerance. Reaching it logs a warning.
MOST_ITERATIONS = 10_000

_EXAMPLES_PER_PARTITION = 50_000


def vector(features: Iterable[Column]) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def repartition_deterministically(
    examples: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort by a unique key so seeded fits do not depend on input partitioning."""
    examples = checkpoint(examples)
    n_partitions = examples.count() // _EXAMPLES_PER_PARTITION + 1
    return examples.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


def fit_bot_estimator(
    estimator: Estimator, examples: DataFrame, key_cols: Sequence[str], features: Column
) -> Model | None:
    """Fit with ``is_bot`` as the label. Return ``None`` unless both classes are present."""
    examples = repartition_deterministically(examples, key_cols)
    if examples.select("is_bot").distinct().count() < 2:
        logger.warning(
            "nothing fitted: that takes reviewed bots and reviewed people with traffic"
        )
        return None
    label = F.col("is_bot").cast("double")
    return estimator.fit(examples.withColumns({"label": label, "features": features}))


def warn_if_not_converged(model: Model, iterations: int) -> None:
    if iterations >= model.getMaxIter():
        logger.warning(
            "%s has not converged after %d iterations", type(model).__name__, iterations
        )


def with_bot_score(
    df: DataFrame, model: ProbabilisticClassificationModel, features: Column
) -> DataFrame:
    """Add the predicted bot probability as ``bot_score``."""
    probability_only_params = {model.predictionCol: "", model.rawPredictionCol: ""}
    scored = model.transform(
        df.withColumn("features", features), probability_only_params
    )
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("bot_score")
    )
