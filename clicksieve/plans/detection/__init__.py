"""Queries that run the detectors end to end."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.config import (
    DEFAULTS,
    HOUR,
    MINUTE,
    UNBOUNDED_LATENESS_SETTINGS,
    Settings,
)
from clicksieve.jobs.detection import (
    DailyVerdicts,
    detect_in_logs,
    export_clean_traffic,
)
from clicksieve.operators.event_table import compare_text_rows
from clicksieve.operators.windows import WINDOW_KEY, window_measures
from clicksieve.schemas import EVENT_KEY
from clicksieve.sources import archive
from clicksieve.storage.workspace import new_folder
from clicksieve.streaming import recovery
from clicksieve.streaming.events import WindowCounts
from clicksieve.streaming.labeller import Labeller
from clicksieve.streaming.replay import ReplayFeed, replay

# Replays ingest the archive in 12-hour batches by arrival time.
REPLAY_PERIOD = 12 * HOUR

# Falls inside two open windows.
RECOVERY_STOP_TIME = dt.datetime(2024, 2, 29, 15, 2, tzinfo=dt.UTC)


def detector_resume_after_stop(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    stop_at: dt.datetime = RECOVERY_STOP_TIME,
) -> DataFrame:
    """Stop the detector mid-window, resume it and return its stored windows."""
    events = archive.read_events(spark, tables)
    output = output or new_folder(spark)
    detector = recovery.stop_and_resume(events, F.lit(stop_at), output, settings)
    return recovery.stored_windows(detector)


def stream_late_data_windows(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Replay the archive and count events per window, dropping late events for closed windows."""
    events = archive.read_events(spark, tables)
    with WindowCounts(
        spark, output or new_folder(spark), settings, trigger_seconds=0
    ) as count_job:
        feed = ReplayFeed.beside(count_job, events, "arrival_time", REPLAY_PERIOD)
        replay(count_job.start(feed.journal.read_stream()), feed)
    return count_job.read()


def watermark_late_data(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Replay the archive and count the events dropped by the watermark in each affected window."""
    stream_counts = stream_late_data_windows(spark, tables, settings, output)
    batch_measures = window_measures(
        archive.read_events(spark, tables), settings.windows
    )
    return (
        batch_measures.select(*WINDOW_KEY, F.col("amount").alias("sent"))
        .join(stream_counts, list(WINDOW_KEY), "left")
        .select(
            *WINDOW_KEY,
            "sent",
            (F.col("sent") - F.zeroifnull("amount")).alias("dropped"),
        )
        .filter(F.col("dropped") > 0)
    )


def late_event_backfill(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Replay the archive, backfill late events into the table and report the changes."""
    events = archive.read_events(spark, tables)
    with Labeller(
        spark, output or new_folder(spark), settings, trigger_seconds=0
    ) as labeller:
        feed = ReplayFeed(events, "arrival_time", REPLAY_PERIOD, labeller.events)
        replay(labeller.follow_events(), feed)
    labeller.backfill()
    return recovery.backfill_report(labeller)


def stream_verdict_changes(
    spark: SparkSession,
    tables: str,
    settings: Settings = UNBOUNDED_LATENESS_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Replay the archive and return each change of a window's verdict to true or back to false."""
    return _replay_with_relabelling(spark, tables, settings, output).verdict_turns()


def update_mode_relabel(
    spark: SparkSession,
    tables: str,
    settings: Settings = UNBOUNDED_LATENESS_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Replay the archive and return each batch's writes of all events in the windows it updated."""
    writes = _replay_with_relabelling(spark, tables, settings, output).labelled.read()
    return writes.select("batch_id", *EVENT_KEY, "window_end", "is_bot")


def clean_traffic_export(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish human traffic for billing, excluding bot events and deduplicating resent events."""
    events = archive.read(spark, tables, "ad_events")
    return export_clean_traffic(events, output or new_folder(spark), settings)


def incremental_verdict_refresh(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the verdict table with daily incremental loads; late events correct past windows."""
    verdicts = DailyVerdicts(spark, output or new_folder(spark), settings)
    verdicts.load_all(archive.read_events(spark, tables))
    return verdicts.read()


def _replay_with_relabelling(
    spark: SparkSession, tables: str, settings: Settings, output: str | None
) -> Labeller:
    events = archive.read_events(spark, tables)
    output = output or new_folder(spark)
    with Labeller(
        spark, output, settings, trigger_seconds=0, relabel_all=True
    ) as labeller:
        feed = ReplayFeed(events, "arrival_time", REPLAY_PERIOD, labeller.events)
        replay(labeller.follow_events(), feed)
    return labeller
