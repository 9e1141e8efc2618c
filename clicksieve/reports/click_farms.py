"""Detection of click farms: groups of IPs that repeatedly co-occur in click bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import MINUTE
from clicksieve.functions.times import plus_seconds
from clicksieve.operators.skew import lookup_join
from clicksieve.reports.botnets import TARGET_KEY, click_links
from clicksieve.storage.workspace import checkpoint


def click_bursts(edges: DataFrame, min_ips: int = 5, min_llr: float = 4.0) -> DataFrame:
    """Find targets clicked by far more IPs than expected for their category and time bucket.

    ``chance`` is the target's expected share of all edges. ``min_llr`` is the minimum Poisson
    log-likelihood ratio of the observed count to the expected count.
    """
    targets = checkpoint(edges.groupBy(*TARGET_KEY).agg(F.count("*").alias("ips")))
    total = F.lit(targets.agg(F.sum("ips")).first()[0])
    ips = F.col("ips")
    expected = F.col("chance") * total
    category_share, bucket_share = (
        F.sum(ips).over(Window.partitionBy(key)) / total for key in TARGET_KEY
    )
    llr = ips * F.log(ips / expected) - (ips - expected)
    return (
        targets.withColumn("chance", category_share * bucket_share)
        .filter((ips >= min_ips) & (ips > expected) & (llr >= min_llr))
        .select(*TARGET_KEY, "chance")
    )


def dense_click_blocks(
    events: DataFrame,
    bucket_seconds: int = 10 * MINUTE,
    min_ips: int = 5,
    min_targets: int = 3,
    min_lift: float = 10.0,
    min_density: float = 0.25,
) -> DataFrame:
    """Find unusually dense blocks of IPs, categories and time buckets.

    Only clicks in bursts are clustered, so a farm's camouflage traffic does not dilute its block.
    A member must click at least ``min_targets`` of the block's targets, and at least ``min_lift``
    times the number expected by chance at its activity level, which excludes gateways.

    Returns one row per member, with its ``targets`` and ``clicks`` in the block and block-level
    statistics. ``density`` is the fraction of the block's possible IP-target pairs that occur.
    """
    edges = checkpoint(click_links(events, bucket_seconds))
    block_edges = assign_block_ids(
        checkpoint(lookup_join(edges, click_bursts(edges, min_ips), TARGET_KEY))
    )

    activity = edges.groupBy("ip").agg(F.count("*").alias("all_targets"))
    bursts = block_edges.select("block_id", *TARGET_KEY, "chance").distinct()
    expected_shares = bursts.groupBy("block_id").agg(F.sum("chance").alias("chance"))
    candidates = (
        block_edges.groupBy("block_id", "ip")
        .agg(F.count("*").alias("targets"), F.sum("clicks").alias("clicks"))
        .filter(F.col("targets") >= min_targets)
    )
    members = checkpoint(
        lookup_join(
            lookup_join(candidates, activity, ["ip"]), expected_shares, ["block_id"]
        )
        .filter(F.col("targets") >= min_lift * F.col("all_targets") * F.col("chance"))
        .select(*candidates.columns)
    )

    density = F.col("links") / F.col("block_ips") / F.col("block_targets")
    blocks = (
        lookup_join(block_edges, members.select("block_id", "ip"), ["block_id", "ip"])
        .groupBy("block_id")
        .agg(
            F.count_distinct("ip").alias("block_ips"),
            F.count_distinct("category_id").alias("block_categories"),
            F.count_distinct(*TARGET_KEY).alias("block_targets"),
            F.sum("clicks").alias("block_clicks"),
            F.min("span").alias("block_start"),
            plus_seconds(F.max("span"), bucket_seconds).alias("block_end"),
            F.count("*").alias("links"),
        )
        .withColumn("density", density)
        .filter((F.col("block_ips") >= min_ips) & (F.col("density") >= min_density))
    )
    return lookup_join(members, blocks.drop("links"), ["block_id"])


def assign_block_ids(edges: DataFrame) -> DataFrame:
    """Add the ``block_id`` of each edge's target using label propagation.

    IPs and targets alternately adopt the most common label among their neighbours. An IP that
    clicks every target has the same weight as any other, so it cannot merge two blocks.

    Iterates until no target changes label. This converges because only one side updates at a time:
    each change either increases the number of intra-block edges or, on a tie, the block ID.
    """

    def get_majority_label(labelled: DataFrame, *keys: str) -> DataFrame:
        votes = labelled.groupBy(*keys, "block_id").agg(F.count("*").alias("votes"))
        top_label = F.max(F.struct("votes", "block_id"))["block_id"]
        return votes.groupBy(*keys).agg(top_label.alias("block_id"))

    block_edges = edges.withColumn("block_id", F.xxhash64(*TARGET_KEY))
    while True:
        previous_edges = block_edges.withColumnRenamed("block_id", "left_from")
        with_ip_labels = lookup_join(
            previous_edges, get_majority_label(block_edges, "ip"), ["ip"]
        )
        target_labels = checkpoint(
            get_majority_label(with_ip_labels, *TARGET_KEY, "left_from")
        )
        if target_labels.filter(F.col("block_id") != F.col("left_from")).isEmpty():
            return block_edges
        block_edges = lookup_join(edges, target_labels.drop("left_from"), TARGET_KEY)
