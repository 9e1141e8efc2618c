"""Detection of coordinated IPs that may individually stay within the rule thresholds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.config import HOUR, MINUTE
from clicksieve.functions.rules import is_click
from clicksieve.functions.times import floor_time
from clicksieve.operators.graph import connected_components
from clicksieve.operators.similarity import (
    SimilarSets,
    likely_similar_sets,
    similar_sets,
)
from clicksieve.operators.skew import lookup_join
from clicksieve.storage.workspace import checkpoint

# A target is a (category, time bucket) pair.
TARGET_KEY = ("category_id", "span")

_ITERATIONS_PER_CHECKPOINT = 5


def lockstep_sets(
    events: DataFrame, threshold: Fraction = Fraction(1, 2), min_shared: int = 5
) -> SimilarSets:
    """Compare IPs by set similarity of their *slots*, which are (second, category) pairs."""
    return similar_sets(events, ["event_time", "category_id"], threshold, min_shared)


def lockstep_pairs(lockstep: SimilarSets) -> DataFrame:
    """Return IP pairs that share most of their slots, typical of bots running the same script."""
    renames = {"shared": "shared_slots", "size_a": "slots_a", "size_b": "slots_b"}
    return lockstep.pairs().withColumnsRenamed(renames)


def botnets(lockstep: SimilarSets) -> DataFrame:
    """Group IPs into connected components of the lockstep graph, each keyed by its minimum IP.

    IPs with identical slots are collapsed into one node to avoid building very large cliques.
    """
    edges = checkpoint(lockstep.links.select("a", "b"))
    groups = lockstep.membership.filter(F.col("ip") == F.col("group")).select(
        "group", "twins"
    )
    symmetric_edges = edges.union(edges.select("b", "a")).distinct()
    degrees = (
        lookup_join(symmetric_edges, groups.withColumnRenamed("group", "b"), ["b"])
        .groupBy(F.col("a").alias("group"))
        .agg(
            F.sum(F.col("twins") - (F.col("a") == F.col("b")).cast("int")).alias(
                "partners"
            )
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "group")
    botnet_groups = checkpoint(
        degrees.join(groups, "group")
        .join(components, "group", "left")
        .withColumn("botnet", F.coalesce("root", "group"))
    )
    sizes = botnet_groups.groupBy("botnet").agg(F.sum("twins").alias("botnet_size"))
    group_stats = lookup_join(botnet_groups.drop("twins"), sizes, ["botnet"])
    return lookup_join(lockstep.membership, group_stats, ["group"]).select(
        "ip", "botnet", "botnet_size", "partners"
    )


def lookalike_pairs(
    events: DataFrame, threshold: Fraction = Fraction(7, 10), min_set_size: int = 10
) -> DataFrame:
    """Return IP pairs that visit nearly the same categories in the same hours."""
    visits = events.withColumn("hour", floor_time("event_time", HOUR))
    similar = likely_similar_sets(
        visits, ["hour", "category_id"], threshold, min_set_size
    )
    return similar.pairs().select("ip_a", "ip_b", "similarity")


def click_links(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """Build the edges of the bipartite IP-target graph, with a click count per edge."""
    return (
        events.filter(is_click())
        .groupBy(
            "ip", "category_id", floor_time("event_time", bucket_seconds).alias("span")
        )
        .agg(F.count("*").alias("clicks"))
    )


def propagate_suspicion(
    events: DataFrame,
    labels: DataFrame,
    bucket_seconds: int = 10 * MINUTE,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Propagate suspicion scores from confirmed bots to IPs that click the same targets.

    Each iteration sets a target's score to the mean score of its IPs. An IP's score then becomes
    ``damping`` times the mean score of its targets, plus ``1 - damping`` for confirmed bots.
    """
    seeds = labels.filter("is_bot").select("ip", F.lit(True).alias("is_seed"))
    edges = lookup_join(
        click_links(events, bucket_seconds).drop("clicks"), seeds, ["ip"], "left"
    )
    edges = checkpoint(edges.fillna(False))
    seed_score = F.col("is_seed").cast("double")

    def compute_ip_scores(scored_edges: DataFrame) -> DataFrame:
        score = damping * F.avg("score") + (1 - damping) * seed_score
        return scored_edges.groupBy("ip", "is_seed").agg(
            F.count("*").alias("targets"), score.alias("score")
        )

    scores = compute_ip_scores(edges.withColumn("score", seed_score))
    for iteration in range(iterations):
        # Iterations between checkpoints form one query plan, so they reuse the edge shuffles.
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        target_scores = (
            lookup_join(edges, scores.select("ip", "score"), ["ip"])
            .groupBy(*TARGET_KEY)
            .agg(F.avg("score").alias("score"))
        )
        scores = compute_ip_scores(lookup_join(edges, target_scores, TARGET_KEY))
    return scores
