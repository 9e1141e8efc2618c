"""Reports for tuning thresholds, windows, allowed lateness and the blocklist TTL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import DEFAULTS, Settings
from clicksieve.reports import blind_spots, blocklist_tuning, rule_tuning, stream_tuning
from clicksieve.sources.archive import read_events, read_labels


def rule_attribution(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each day's flags to the rules and rule combinations that triggered them."""
    return rule_tuning.rule_attribution(read_events(spark, tables), settings)


def rule_threshold_sweep(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rule precision and recall against reviewed IPs over a grid of thresholds."""
    events = read_events(spark, tables)
    labels = read_labels(spark, tables)
    return rule_tuning.threshold_sweep(events, labels, settings)


def window_length_sweep(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare flagged traffic volume across window lengths and slide intervals."""
    return rule_tuning.window_sweep(read_events(spark, tables), settings)


def approx_feature_quantiles(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate upper quantiles of the three metrics to compare thresholds with real traffic."""
    return rule_tuning.measure_quantiles(read_events(spark, tables), settings)


def volume_threshold_clipping(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive a volume threshold for each hour of the day from observed traffic."""
    return rule_tuning.clipped_volume_thresholds(read_events(spark, tables), settings)


def lateness_allowance_sweep(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the events the streaming detector would drop at each allowed lateness."""
    return stream_tuning.lateness_sweep(read_events(spark, tables), settings)


def gate_loss_report(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report hourly traffic dropped by the event-time gate and what a lookback would recover."""
    return stream_tuning.gate_losses(read_events(spark, tables), settings)


def detector_agreement(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which of the three detectors flag each IP given the same events."""
    return stream_tuning.detector_agreement(read_events(spark, tables), settings)


def blocklist_ttl_sweep(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare TTLs by the blocklist entries created and the subsequent traffic they cover."""
    return blocklist_tuning.ttl_sweep(read_events(spark, tables), settings)


def enforced_blocklist_backtest(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the blocklist with feedback: blocked events never reach the detector."""
    return blocklist_tuning.enforcement_backtest(read_events(spark, tables), settings)


def duplicate_driven_verdicts(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows whose verdict changes when events are deduplicated."""
    return blind_spots.duplicate_driven_verdicts(read_events(spark, tables), settings)


def time_to_detect(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report when each window is first flagged and its click count up to that point."""
    return blind_spots.time_to_detect(read_events(spark, tables), settings)


def trailing_window_misses(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find bursts that trigger a rule in an exact trailing window but not in any fixed window."""
    return blind_spots.trailing_window_misses(read_events(spark, tables), settings)


def subnet_bot_windows(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find bots distributed over a /24 subnet whose individual IPs stay within the thresholds."""
    return blind_spots.subnet_bot_windows(read_events(spark, tables), settings)
