"""Reports that identify bots, quantify their impact and detect coordinated groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import DEFAULTS, Settings
from clicksieve.reports import botnets, click_farms, offenders, profiles, summaries
from clicksieve.sources.archive import read_events, read_labels
from clicksieve.storage.tables import publish
from clicksieve.storage.workspace import new_folder


def category_invalid_traffic(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report bot traffic and the click rate excluding bots, per category and day."""
    return offenders.category_invalid_traffic(read_events(spark, tables), settings)


def approx_category_reach(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct IPs and bot IPs per category from stored daily sketches."""
    daily_sketches = summaries.reach_summaries(read_events(spark, tables), settings)
    return summaries.category_reach(
        publish(daily_sketches, f"{output or new_folder(spark)}/daily_reach")
    )


def top_offenders(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 IPs per day by bot event count."""
    return offenders.top_offenders(read_events(spark, tables), settings)


def bot_episodes(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each IP's flagged windows into episodes, each with its time span and size."""
    return offenders.bot_episodes(read_events(spark, tables), settings)


def repeat_offenders(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each daily cohort of newly flagged IPs returns on later days."""
    return offenders.repeat_offenders(read_events(spark, tables), settings)


def review_sample(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS, seed: int = 0
) -> DataFrame:
    """Draw a stratified, weighted sample of unreviewed IPs for manual review."""
    events = read_events(spark, tables)
    labels = read_labels(spark, tables)
    return offenders.review_sample(events, labels, settings, seed=seed)


def ip_daily_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Build a daily profile of each IP: volume, category spread, burstiness and clock lag."""
    return profiles.daily_profiles(read_events(spark, tables))


def ip_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the regularity of each IP's inter-event intervals to detect timer-driven traffic."""
    return profiles.cadence(read_events(spark, tables))


def lockstep_ip_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of IPs that hit the same categories in the same seconds."""
    return botnets.lockstep_pairs(botnets.lockstep_sets(read_events(spark, tables)))


def botnet_components(spark: SparkSession, tables: str) -> DataFrame:
    """Group IPs into botnets using the connected components of the lockstep graph."""
    return botnets.botnets(botnets.lockstep_sets(read_events(spark, tables)))


def approx_lookalike_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of IPs that visit approximately the same categories in the same hours."""
    return botnets.lookalike_pairs(read_events(spark, tables))


def suspicion_propagation(spark: SparkSession, tables: str) -> DataFrame:
    """Propagate suspicion scores from confirmed bots to IPs with co-occurring clicks."""
    return botnets.propagate_suspicion(
        read_events(spark, tables), read_labels(spark, tables)
    )


def dense_click_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Find unusually dense blocks of IPs, categories and time spans to detect click farms."""
    return click_farms.dense_click_blocks(read_events(spark, tables))
