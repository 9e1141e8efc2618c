"""Random forest bot classifier over behavioural features aggregated per IP address."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, MINUTE, Settings
from clicksieve.functions.rules import is_bot, sum_where
from clicksieve.models.labels import HELD_OUT, TRAIN, UNLABELLED
from clicksieve.models.training import fit_bot_estimator, vector, with_bot_score
from clicksieve.operators.skew import lookup_join
from clicksieve.operators.windows import window_measures
from clicksieve.reports.botnets import TARGET_KEY, click_links
from clicksieve.reports.click_farms import click_bursts
from clicksieve.reports.profiles import gap_histogram
from clicksieve.storage.tables import require_version

_PAUSE = _BURST_SPAN = 10 * MINUTE

FEATURES = (
    "amount",
    "click_share",
    "active_windows",
    "mean_window_events",
    "peak_window_events",
    "peak_window_categories",
    "categories_per_event",
    "flagged_share",
    "mean_gap",
    "modal_gap_share",
    "longest_gap_run",
    "burst_targets",
)


def address_features(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute traffic volume, event timing and click burst features for each address."""
    total_window_events = F.sum("amount")
    volume = (
        window_measures(events, settings.windows)
        .groupBy("ip")
        .agg(
            (total_window_events / settings.windows.panes).cast("long").alias("amount"),
            (F.sum("clicks") / total_window_events).alias("click_share"),
            F.count("*").alias("active_windows"),
            F.avg("amount").alias("mean_window_events"),
            F.max("amount").alias("peak_window_events"),
            F.max("categories").alias("peak_window_categories"),
            (F.sum("categories") / total_window_events).alias("categories_per_event"),
            F.avg(is_bot(settings.rules).cast("int")).alias("flagged_share"),
        )
    )
    gap_stats = (
        gap_histogram(events, _PAUSE)
        .groupBy("ip")
        .agg(
            (F.sum(F.col("gap") * F.col("gaps")) / F.sum("gaps")).alias("mean_gap"),
            (F.max("gaps") / F.sum("gaps")).alias("modal_gap_share"),
            F.max("longest_run").alias("longest_gap_run"),
        )
    )
    links = click_links(events, _BURST_SPAN)
    burst_links = lookup_join(links, click_bursts(links), TARGET_KEY)
    burst_counts = burst_links.groupBy("ip").agg(F.count("*").alias("burst_targets"))
    return (
        volume.join(gap_stats, "ip", "left").join(burst_counts, "ip", "left").fillna(0)
    )


def fit_classifier(
    features: DataFrame, labels: DataFrame
) -> RandomForestClassificationModel | None:
    """Fit the classifier on the training split of ``label_use``, ignoring all other labels."""
    examples = features.join(labels.filter(F.col("label_use") == TRAIN), "ip")
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=7, minInstancesPerNode=3, seed=0
    )
    return fit_bot_estimator(forest, examples, ["ip"], _features())


def load_classifier(spark: SparkSession, path: str) -> RandomForestClassificationModel:
    """Load the latest model version published under ``path``."""
    return RandomForestClassificationModel.load(require_version(spark, path))


def score_features(
    features: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Return each address's ``bot_score`` and its prediction at a threshold of 0.5.

    Without a model, the score falls back to the fraction of its windows flagged by the rules.
    """
    if model is None:
        scored = features.withColumn("bot_score", F.col("flagged_share"))
    else:
        scored = with_bot_score(features, model, _features())
    prediction = (F.col("bot_score") >= 0.5).alias("predicted_bot")
    return scored.select("ip", "amount", "bot_score", prediction)


def score_addresses(
    features: DataFrame,
    labels: DataFrame,
    model: RandomForestClassificationModel | None,
) -> DataFrame:
    """Apply :func:`score_features` and add each address's dataset split as ``label_use``."""
    label_use = F.coalesce("label_use", F.lit(UNLABELLED)).alias("label_use")
    return (
        score_features(features, model)
        .join(labels, "ip", "left")
        .select("ip", label_use, "amount", "bot_score", "predicted_bot")
    )


def held_out_quality(
    scores: DataFrame, features: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute held-out ROC AUC, precision and recall for the ``model`` and the ``rules``.

    Scores are bucketed in steps of 0.0001, which limits the ROC curve to 10,001 points.
    """
    scorers = F.create_map(
        F.lit("model"),
        F.floor(F.col("bot_score") * 10_000) / 10_000,
        F.lit("rules"),
        (F.col("flagged_share") > 0).cast("double"),
    )
    bots = F.col("bots")
    humans = F.col("people")
    flagged = F.col("score") >= 0.5
    humans_below = (
        F.sum(humans).over(Window.partitionBy("scorer").orderBy("score")) - humans / 2
    )
    return (
        scores.select("ip", "bot_score")
        .join(labels.filter(F.col("label_use") == HELD_OUT), "ip")
        .join(features.select("ip", "flagged_share"), "ip")
        .select("is_bot", F.explode(scorers).alias("scorer", "score"))
        .groupBy("scorer", "score")
        .agg(
            F.count_if("is_bot").alias("bots"),
            F.count_if(~F.col("is_bot")).alias("people"),
        )
        .withColumn("wins", bots * humans_below)
        .groupBy("scorer")
        .agg(
            F.sum(bots).alias("bots"),
            F.sum(humans).alias("people"),
            F.try_divide(F.sum("wins"), F.sum(bots) * F.sum(humans)).alias("auc"),
            F.try_divide(
                sum_where(flagged, bots), sum_where(flagged, bots + humans)
            ).alias("bot_precision"),
            F.try_divide(sum_where(flagged, bots), F.sum(bots)).alias("bot_recall"),
        )
    )


def _features() -> Column:
    return vector(map(F.col, FEATURES))
