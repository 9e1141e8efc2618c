"""Exhaustive grid search for the three rule thresholds on labelled addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import Rules
from clicksieve.functions.rules import sum_columns
from clicksieve.models.labels import HELD_OUT, TRAIN
from clicksieve.reports.grid import ParameterGrid

# The search covers every integer threshold from 1 up to these values.
MAX_THRESHOLDS = Rules(max_events=1000, max_ratio=20, max_categories=50)

_THRESHOLD_NAMES = ("max_events", "max_ratio", "max_categories")


def fit_rules(
    labelled_peaks: DataFrame, max_thresholds: Rules = MAX_THRESHOLDS
) -> Rules:
    """Find the thresholds with the best training F1, preferring the most lenient on ties.

    ``labelled_peaks`` holds each address's label and peak ``amount``, ``rate`` and ``categories``.
    An address passes every combination at or above its minimum passing thresholds, so cumulative
    sums over a histogram of those minimums score the whole grid. The histogram is never larger
    than the grid.
    """
    train_df = labelled_peaks.filter(F.col("label_use") == TRAIN)
    n_bots = train_df.filter("is_bot").count()
    min_thresholds = train_df.filter(~_is_flagged(max_thresholds)).select(
        F.col("amount").alias("max_events"),
        F.greatest(F.ceil("rate"), F.lit(1)).alias("max_ratio"),
        F.col("categories").alias("max_categories"),
        F.col("is_bot").cast("long").alias("passed_bots"),
        (~F.col("is_bot")).cast("long").alias("passed_people"),
    )
    # Include the strictest combination as a candidate even if no address passes it.
    strictest = labelled_peaks.sparkSession.range(1).select(
        *map(F.lit, (1, 1, 1, 0, 0))
    )
    pass_counts = sum_columns("passed_bots", "passed_people")
    histogram = (
        min_thresholds.union(strictest).groupBy(*_THRESHOLD_NAMES).agg(*pass_counts)
    )
    for name in ("max_ratio", "max_categories"):
        passing_values = F.explode(
            F.sequence(F.col(name), F.lit(int(getattr(max_thresholds, name))))
        )
        histogram = (
            histogram.withColumn(name, passing_values)
            .groupBy(*_THRESHOLD_NAMES)
            .agg(*pass_counts)
        )

    # F1 is constant until the next observed amount, so only evaluate the threshold just below it.
    by_amount = Window.partitionBy("max_ratio", "max_categories").orderBy("max_events")
    fn = F.sum("passed_bots").over(by_amount)
    tn = F.sum("passed_people").over(by_amount)
    n_humans = train_df.count() - n_bots
    candidates = histogram.select(
        (
            F.lead("max_events", 1, max_thresholds.max_events + 1).over(by_amount) - 1
        ).alias("max_events"),
        "max_ratio",
        "max_categories",
        _f1(n_bots - fn, n_humans - tn, fn).alias("f1"),
    )
    best = candidates.orderBy(*map(F.desc, ("f1", *_THRESHOLD_NAMES))).first()
    return Rules(*(best[name] for name in _THRESHOLD_NAMES))


def evaluate_rules(labelled_peaks: DataFrame, rules: Rules) -> DataFrame:
    """Compute TP, FP, FN and F1 for ``rules`` on the training and held-out splits."""
    predicted = _is_flagged(rules)
    actual = F.col("is_bot")
    counts = labelled_peaks.groupBy("label_use").agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
    )
    return (
        ParameterGrid(["label_use"], zip((TRAIN, HELD_OUT)))
        .complete(counts)
        .select(
            "label_use",
            *(F.lit(getattr(rules, name)).alias(name) for name in _THRESHOLD_NAMES),
            "tp",
            "fp",
            "fn",
            _f1(*map(F.col, ("tp", "fp", "fn"))).alias("f1"),
        )
    )


def _is_flagged(rules: Rules) -> Column:
    return (
        (F.col("amount") > rules.max_events)
        | (F.col("rate") > rules.max_ratio)
        | (F.col("categories") > rules.max_categories)
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
