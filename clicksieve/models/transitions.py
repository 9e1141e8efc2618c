"""Markov model of human transitions between ad categories, used to score addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import MINUTE
from clicksieve.functions.rules import sum_where, sum_columns
from clicksieve.functions.times import seconds_between
from clicksieve.operators.skew import in_own_block, lookup_join, with_time_blocks

TRANSITION_COLUMNS = ("from_category", "to_category")


def count_address_transitions(
    events: DataFrame, max_gap: int = 10 * MINUTE
) -> DataFrame:
    """Count each address's transitions between consecutive events at most ``max_gap`` apart.

    Events are ordered by time, then category. Events that tie on both are aggregated before
    sorting, and all but the first count as self-transitions.
    """
    window_spec = Window.partitionBy("ip", "block").orderBy("event_time", "category_id")
    within_gap = (
        seconds_between(F.lag("event_time").over(window_spec), "event_time") <= max_gap
    )
    incoming = _outgoing_count_struct("previous", F.lit(1))
    self_transitions = _outgoing_count_struct("category_id", F.col("count") - 1)
    event_counts = events.groupBy("ip", "event_time", "category_id").count()
    return (
        with_time_blocks(event_counts, "event_time", max_gap)
        .withColumn(
            "previous", F.when(within_gap, F.lag("category_id").over(window_spec))
        )
        .filter(in_own_block("event_time", max_gap))
        .select("ip", "category_id", F.inline(F.array(incoming, self_transitions)))
        .withColumnRenamed("category_id", "to_category")
        .filter(F.isnotnull("from_category") & (F.col("moves") > 0))
        .groupBy("ip", *TRANSITION_COLUMNS)
        .agg(*sum_columns("moves"))
    )


def fit_transition_counts(transitions: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum the counts of each transition over the addresses labelled as human."""
    human_ips = labels.filter(~F.col("is_bot")).select("ip")
    return (
        lookup_join(transitions, human_ips, ["ip"])
        .groupBy(*TRANSITION_COLUMNS)
        .agg(F.sum("moves").alias("seen"))
    )


def score_transitions(
    transitions: DataFrame, baseline: DataFrame, n_categories: int
) -> DataFrame:
    """Compute each address's mean transition negative log-likelihood, with add-one smoothing."""
    outgoing_totals = baseline.groupBy("from_category").agg(
        F.sum("seen").alias("departures")
    )
    joined = lookup_join(transitions, baseline, TRANSITION_COLUMNS, "left")
    joined = lookup_join(joined, outgoing_totals, ["from_category"], "left").fillna(0)
    neg_log_prob = F.log((F.col("departures") + n_categories) / (F.col("seen") + 1))
    return joined.groupBy("ip").agg(
        *sum_columns("moves"),
        sum_where(F.col("seen") == 0, "moves").alias("unseen_moves"),
        (F.sum(F.col("moves") * neg_log_prob) / F.sum("moves")).alias("surprise"),
    )


def _outgoing_count_struct(from_col: str, count: Column) -> Column:
    return F.struct(
        F.col(from_col).alias("from_category"), count.cast("long").alias("moves")
    )
