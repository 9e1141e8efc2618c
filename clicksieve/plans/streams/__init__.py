"""Streaming queries that run alongside the detectors. Each plan reads the archive as a backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import DEFAULTS, Settings
from clicksieve.sources.archive import stream_events, topic
from clicksieve.storage.workspace import new_folder
from clicksieve.streaming.clicks import ClickMatching
from clicksieve.streaming.events import (
    ArrivalDelay,
    ClosedWindowAlerts,
    Deduplication,
    HeavyHitters,
)
from clicksieve.streaming.sessions import Sessions


def stream_closed_window_alerts(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Emit one final alert per flagged window after the window closes."""
    alerts = ClosedWindowAlerts(spark, output or new_folder(spark), settings)
    return alerts.start(stream_events(spark, tables)).read()


def stream_dedup_events(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate resent events so they do not inflate the detector's counts."""
    deduplication = Deduplication(spark, output or new_folder(spark), settings)
    return deduplication.start(stream_events(spark, tables)).read()


def stream_ip_sessions(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Sessionize events by IP and apply the rules to each session."""
    sessions = Sessions(spark, output or new_folder(spark), settings)
    return sessions.start(stream_events(spark, tables)).read()


def stream_clicks_without_view(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Match each click to its preceding view and identify unmatched clicks."""
    matching = ClickMatching(spark, output or new_folder(spark), settings)
    return matching.start(stream_events(spark, tables)).read()


def approx_heavy_ips(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Estimate each day's heavy-hitter IPs without keeping a counter for every IP."""
    heavy_hitters = HeavyHitters(spark, output or new_folder(spark), settings)
    return heavy_hitters.start(stream_events(spark, tables)).read()


def approx_arrival_delay(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Estimate hourly arrival delay quantiles to monitor late data and clock skew."""
    delays = ArrivalDelay(spark, output or new_folder(spark), settings)
    return delays.start(stream_events(spark, tables)).read()
