"""Arrival-based bot detection using the event-time gate or arrival-time windows.

Both apply only the volume rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Gate, Settings
from clicksieve.functions import ColumnOrName
from clicksieve.functions.rules import by_volume
from clicksieve.functions.times import (
    ceil_time,
    next_tick,
    plus_seconds,
    seconds_between,
)
from clicksieve.operators.windows import WINDOW_KEY, explode_window_ends


def arrival_batch_time(gate: Gate) -> Column:
    """Return the time of the first batch triggered after an event arrives."""
    return next_tick("arrival_time", gate.step)


def is_admitted(gate: Gate, batch_time: ColumnOrName) -> Column:
    """Check whether ``event_time`` is within the gate's lookback and horizon of ``batch_time``."""
    return seconds_between(batch_time, "event_time").between(
        -gate.lookback, gate.horizon
    )


def filter_admitted_events(events: DataFrame, gate: Gate) -> DataFrame:
    """Add ``batch_time`` and keep the events admitted by their arrival batch."""
    batched = events.withColumn("batch_time", arrival_batch_time(gate))
    return batched.filter(is_admitted(gate, "batch_time"))


def filter_admitted_events_with_carry_over(events: DataFrame, gate: Gate) -> DataFrame:
    """Like :func:`filter_admitted_events`, but defer events beyond the horizon to a later batch.

    The earliest eligible batch is derived from the event's timestamp, so no buffering is needed.
    ``carried`` indicates whether the event was deferred.
    """
    earliest_batch_time = ceil_time(
        plus_seconds("event_time", -gate.horizon), gate.step
    )
    return events.withColumns(
        {
            "batch_time": F.greatest(arrival_batch_time(gate), earliest_batch_time),
            "carried": earliest_batch_time > arrival_batch_time(gate),
        }
    ).filter(is_admitted(gate, "batch_time"))


def gated_verdicts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count admitted events per ``ip`` and ``batch_time``, and apply the volume rule."""
    return (
        filter_admitted_events(events, settings.gate)
        .groupBy("ip", "batch_time")
        .agg(F.count("*").alias("amount"))
        .withColumn("is_bot", by_volume(settings.rules))
    )


def carry_over_verdicts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Like :func:`gated_verdicts`, but with carry-over. ``carried`` counts the deferred events."""
    return (
        filter_admitted_events_with_carry_over(events, settings.gate)
        .groupBy("ip", "batch_time")
        .agg(F.count("*").alias("amount"), F.count_if("carried").alias("carried"))
        .withColumn("is_bot", by_volume(settings.rules))
    )


def arrival_verdicts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count events per ``ip`` and sliding arrival-time window, and apply the volume rule."""
    window_ends = explode_window_ends("arrival_time", settings.arrival_windows)
    return (
        events.withColumn("window_end", window_ends)
        .groupBy(*WINDOW_KEY)
        .agg(F.count("*").alias("amount"))
        .withColumn("is_bot", by_volume(settings.rules))
    )
