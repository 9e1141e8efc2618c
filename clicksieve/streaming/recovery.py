"""Data-loss checks for a detector: a crash-recovery test and output reconciliation reports."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators.event_table import current_events, current_windows
from clicksieve.operators.windows import WINDOW_KEY, window_ends
from clicksieve.schemas import EVENT_KEY
from clicksieve.streaming.detector import Detector
from clicksieve.streaming.labeller import Labeller


class PlannedStop(Exception):
    """Raised to abort the first run of a crash-recovery test."""


class _FailBeforeCommitDetector(Detector):
    """Detector that fully writes its first batch, then fails before Spark commits it."""

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        super()._store(updates, batch_id)
        raise PlannedStop


def stop_and_resume(
    events: DataFrame, stop_at: Column, output: str, settings: Settings = DEFAULTS
) -> Detector:
    """Run the detector on events before ``stop_at``, inject a failure, and resume with the rest.

    The second run must reprocess the uncommitted batch and continue the open windows.
    """
    spark = events.sparkSession
    first_run = _FailBeforeCommitDetector(spark, output, settings)
    first_run.events.append(events.filter(F.col("event_time") < stop_at), 0)
    try:
        first_run.follow_events()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise

    second_run = Detector(spark, output, settings)
    second_run.events.append(events.filter(F.col("event_time") >= stop_at), 1)
    return second_run.follow_events()


def stored_windows(detector: Detector) -> DataFrame:
    """Compare each window's streaming event count with its distinct events in the table."""
    stored = current_windows(detector.writes(), detector.method.windows)
    stream_counts = detector.window_verdicts().select(*WINDOW_KEY, "amount")
    return stream_counts.join(stored, list(WINDOW_KEY), "full")


def outputs_by_address(detector: Detector) -> DataFrame:
    """Count stored events, bot events and blocklist entries per IP address."""
    event_counts = (
        current_events(detector.writes())
        .groupBy("ip")
        .agg(
            F.count("*").alias("stored_events"),
            F.count_if("is_bot").alias("bot_events"),
        )
    )
    entry_counts = (
        detector.blocklist.entries().groupBy("ip").agg(F.count("*").alias("entries"))
    )
    return event_counts.join(entry_counts, "ip", "full").fillna(0)


def backfill_report(labeller: Labeller) -> DataFrame:
    """Return each event's ``late_copies``, streaming-only verdict and current verdict.

    ``was_bot`` is null for an event that was not counted in any window.
    """
    # Windows close in order, so every late copy has missed its first window.
    first_window = window_ends(labeller.method.time_column, labeller.method.windows)[0]
    late_events = (
        labeller.late.read()
        .filter(F.col("window_end") == first_window)
        .select(*EVENT_KEY)
    )
    verdict = labeller.method.event_verdict
    is_streamed = F.col("streamed")
    return (
        labeller.streamed_writes()
        .withColumn("streamed", F.lit(True))
        .unionByName(labeller.backfill_writes().withColumn("streamed", F.lit(False)))
        .unionByName(late_events, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count_if(F.isnull(is_streamed)).alias("late_copies"),
            F.when(F.bool_or(is_streamed), verdict(among=is_streamed)).alias("was_bot"),
            F.when(F.isnotnull(F.bool_or(is_streamed)), verdict()).alias("is_bot"),
        )
        .filter(F.isnotnull("is_bot"))
    )
