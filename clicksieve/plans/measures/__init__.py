"""Batch plans for windows, metrics, rules and labels on archived events, end to end and by step."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import DAY, DEFAULTS, Settings, Windows
from clicksieve.functions.times import plus_seconds
from clicksieve.operators import arrivals, labelling, windows
from clicksieve.operators.skew import lookup_join
from clicksieve.operators.windows import WINDOW_KEY
from clicksieve.schemas import EVENT_KEY
from clicksieve.sources.archive import read_events, read_product_events

# Product users generate only a few events per day, so they need much longer windows.
PRODUCT_SETTINGS = replace(DEFAULTS, windows=Windows(length=2 * DAY, slide=DAY))


def window_verdicts(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute metrics and evaluate the three rules per IP and sliding window."""
    return windows.window_verdicts(read_events(spark, tables), settings)


def label_events(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label the events in each window with that window's verdict."""
    return labelling.label_events(read_events(spark, tables), settings)


def bots_only(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labelled events of flagged windows, which are the input to the blocklist."""
    return labelling.flagged_window_events(read_events(spark, tables), settings)


def bot_window_evidence(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one record per flagged window with all its events, for reviews and refund claims."""
    return labelling.window_evidence(read_events(spark, tables), settings)


def bot_evidence_pages(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Paginate evidence by minute, with duplicate counts, for windows too large for one record."""
    return labelling.paged_evidence(read_events(spark, tables), settings)


def collect_window_events(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect all events per IP and window, flagged or not, into records of bounded size."""
    return labelling.collect_window_members(
        read_events(spark, tables), settings.windows
    )


def shared_events_bot_windows(
    spark: SparkSession, tables: str, settings: Settings = PRODUCT_SETTINGS
) -> DataFrame:
    """Return the flagged windows of the product analytics events, with user IDs mapped to IPs."""
    verdicts = windows.window_verdicts(read_product_events(spark, tables), settings)
    return verdicts.filter("is_bot").drop("is_bot")


def sliding_event_window(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each event into one row per window containing it, with the window bounds."""
    window_ends = windows.explode_window_ends("event_time", settings.windows).alias(
        "window_end"
    )
    windowed = read_events(spark, tables).select(*EVENT_KEY, window_ends)
    return windowed.withColumn(
        "window_start", plus_seconds("window_end", -settings.windows.length)
    )


def active_windows(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows in which each IP was active, keyed by their exclusive end time."""
    return window_verdicts(spark, tables, settings).select(*WINDOW_KEY)


def event_count(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events of all types per IP and window, including duplicates."""
    return window_verdicts(spark, tables, settings).select(*WINDOW_KEY, "amount")


def click_view_counts(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clicks and views per IP and window."""
    return window_verdicts(spark, tables, settings).select(
        *WINDOW_KEY, "clicks", "views"
    )


def click_view_ratio(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the click-to-view ratio per IP and window, or null if there are no views."""
    return window_verdicts(spark, tables, settings).select(*WINDOW_KEY, "rate")


def distinct_categories(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exact distinct category count per IP and window."""
    return window_verdicts(spark, tables, settings).select(*WINDOW_KEY, "categories")


def rule_volume(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows that exceed the event count threshold."""
    return (
        window_verdicts(spark, tables, settings)
        .filter("by_volume")
        .select(*WINDOW_KEY, "amount")
    )


def rule_click_ratio(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows that exceed the click-to-view ratio threshold."""
    return (
        window_verdicts(spark, tables, settings)
        .filter("by_ratio")
        .select(*WINDOW_KEY, "rate")
    )


def rule_category_spread(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows that exceed the distinct category threshold."""
    flagged = window_verdicts(spark, tables, settings).filter("by_categories")
    return flagged.select(*WINDOW_KEY, "categories")


def bot_verdict(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the combined verdict per IP and window."""
    return window_verdicts(spark, tables, settings).select(*WINDOW_KEY, "is_bot")


def event_time_gate(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the events that pass the gate (a forward-looking time filter), with batch times."""
    admitted = arrivals.filter_admitted_events(
        read_events(spark, tables), settings.gate
    )
    return admitted.select(*EVENT_KEY, "batch_time")


def ip_volume_flag(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each event that passes the gate to its IP's event count and verdict for that batch."""
    verdicts = arrivals.gated_verdicts(read_events(spark, tables), settings)
    return lookup_join(
        event_time_gate(spark, tables, settings), verdicts, ["ip", "batch_time"]
    )


def union_batches(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each gate batch's events, including those carried over from earlier batches."""
    admitted = arrivals.filter_admitted_events_with_carry_over(
        read_events(spark, tables), settings.gate
    )
    return admitted.select(*EVENT_KEY, "batch_time", "carried")


def gate_with_carry_over(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute volume verdicts per gate batch, with future-dated events deferred, not dropped."""
    return arrivals.carry_over_verdicts(read_events(spark, tables), settings)


def sliding_arrival_window(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute volume verdicts per IP over short sliding windows of arrival time."""
    return arrivals.arrival_verdicts(read_events(spark, tables), settings)
