"""Reports backed by compact stored sketches, which avoid rescanning the summarized data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.times import utc_date
from clicksieve.operators.bloom import probe_filter
from clicksieve.operators.labelling import mark_bot_events

# HyperLogLog with 2**13 registers: about 1% error using at most 8 KB.
_REGISTER_BITS = 13


def reach_summaries(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the event count and HLL sketches of all IPs and bot IPs per category and day."""
    # Hash first because the sketch ignores empty strings, which count as valid IPs here.
    ip_hash = F.xxhash64("ip")
    return (
        mark_bot_events(events, settings)
        .groupBy("category_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("amount"),
            F.hll_sketch_agg(ip_hash, _REGISTER_BITS).alias("ips"),
            F.hll_sketch_agg(F.when(F.col("is_bot"), ip_hash), _REGISTER_BITS).alias(
                "bot_ips"
            ),
        )
    )


def category_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct IPs and bot IPs per category, for each day and across ``all`` days."""
    date_labels = F.array(F.col("event_date").cast("string"), F.lit("all"))
    return (
        summaries.withColumn("date_label", F.explode(date_labels))
        .groupBy("category_id", "date_label")
        .agg(
            F.sum("amount").alias("amount"),
            F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("ips"),
            F.hll_sketch_estimate(F.hll_union_agg("bot_ips")).alias("bot_ips"),
        )
    )


def screen_addresses(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count events per IP and probe ``bloom_filter`` for IPs that may have been blocklisted."""
    ip_counts = events.groupBy("ip").agg(F.count("*").alias("amount"))
    return probe_filter(ip_counts, bloom_filter, "ip", answer="maybe_listed")
