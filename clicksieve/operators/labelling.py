"""Propagate window labels to events using joins rather than collected event lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, MINUTE, Settings, Windows
from clicksieve.functions.times import floor_time
from clicksieve.operators.skew import lookup_join, estimate_task_count
from clicksieve.operators.windows import (
    WINDOW_KEY,
    explode_panes,
    explode_window_ends,
    flagged_panes,
    flagged_windows,
    pane_start,
)
from clicksieve.schemas import EVENT_KEY


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Deduplicate events, recording the number of occurrences in ``copies``."""
    return events.groupBy(*EVENT_KEY).agg(F.count("*").alias("copies"))


def label_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per event and containing window, with that window's label."""
    flagged = flagged_windows(events, settings)
    return label_by_windows(events.select(*EVENT_KEY), flagged, settings.windows)


def label_by_windows(
    events: DataFrame, flagged: DataFrame, windows: Windows, time: str = "event_time"
) -> DataFrame:
    """Explode events into windows by ``time``, setting ``is_bot`` for windows in ``flagged``.

    Events are joined by pane before being exploded, so each is shuffled only once.
    """
    flagged_ends = (
        flagged.withColumn("pane", explode_panes("window_end", windows))
        .groupBy("ip", "pane")
        .agg(F.collect_list("window_end").alias("flagged_ends"))
    )
    is_bot = F.coalesce(
        F.array_contains("flagged_ends", F.col("window_end")), F.lit(False)
    )
    return (
        _join_by_pane(events, flagged_ends, windows, time=time)
        .withColumn("window_end", explode_window_ends(time, windows))
        .select(*EVENT_KEY, "window_end", is_bot.alias("is_bot"))
    )


def mark_bot_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``is_bot``: whether the event falls in at least one flagged window for its IP."""
    return mark_panes(events, flagged_panes(events, settings), settings.windows)


def mark_panes(df: DataFrame, flagged: DataFrame, windows: Windows) -> DataFrame:
    """Add ``is_bot``: whether the pane containing ``event_time`` is flagged for the row's IP."""
    joined = _join_by_pane(df, flagged.withColumn("is_bot", F.lit(True)), windows)
    return joined.withColumn("is_bot", F.isnotnull("is_bot"))


def flagged_window_events(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the flagged rows of :func:`label_events` without exploding unflagged events."""
    windows = settings.windows
    flagged = flagged_windows(events, settings).select(*WINDOW_KEY)
    panes = flagged.withColumn("pane", explode_panes("window_end", windows))
    return _join_by_pane(events.select(*EVENT_KEY), panes, windows, "inner")


def collect_window_members(
    events: DataFrame, windows: Windows, part_size: int = 10_000
) -> DataFrame:
    """Return ``amount`` and sorted ``members`` with ``copies`` per ``ip``, window and ``part``.

    A window with more than ``part_size`` distinct events is hash-partitioned into ``parts`` of
    about that size, numbered from 0, so row and task sizes stay bounded for hot IPs.
    """
    num_partitions = estimate_task_count(events, copies=windows.panes)
    part_counts = (
        deduplicate_with_counts(events)
        .repartition(num_partitions, "ip", "event_time")
        .withColumn("window_end", explode_window_ends("event_time", windows))
        .groupBy(*WINDOW_KEY)
        .agg(F.ceil(F.count("*") / part_size).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    return (
        lookup_join(
            _window_member_counts(events, windows), part_counts, WINDOW_KEY, "left"
        )
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64(*EVENT_KEY), "parts"))
        .repartition(num_partitions, *WINDOW_KEY, "part")
        .groupBy(*WINDOW_KEY, "part", "parts")
        .agg(
            F.sum("copies").alias("amount"), _collect_sorted_members().alias("members")
        )
    )


def window_evidence(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``amount`` and sorted ``members``, including duplicates, for each flagged window.

    Row size grows with the window's event count. See also :func:`paged_evidence`.
    """
    return _aggregate_members(_flagged_member_counts(events, settings))


def paged_evidence(
    events: DataFrame, settings: Settings = DEFAULTS, page_seconds: int = MINUTE
) -> DataFrame:
    """Paginate the evidence so rows stay small regardless of a flagged window's event count.

    Each page spans ``page_seconds`` and lists its distinct events with their ``copies`` counts.
    """
    return (
        _flagged_member_counts(events, settings)
        .groupBy(
            *WINDOW_KEY, floor_time("event_time", page_seconds).alias("page_start")
        )
        .agg(
            F.sum("copies").alias("amount"), _collect_sorted_members().alias("members")
        )
    )


def _window_member_counts(events: DataFrame, windows: Windows) -> DataFrame:
    window_end = explode_window_ends("event_time", windows)
    return deduplicate_with_counts(events).withColumn("window_end", window_end)


def _flagged_member_counts(events: DataFrame, settings: Settings) -> DataFrame:
    flagged = flagged_windows(events, settings).select(*WINDOW_KEY)
    return _window_member_counts(events, settings.windows).join(
        flagged, list(WINDOW_KEY), "left_semi"
    )


def _collect_sorted_members() -> Column:
    member = F.struct("event_time", "category_id", "event_type", "copies")
    return F.sort_array(F.collect_list(member))


def _aggregate_members(member_counts: DataFrame) -> DataFrame:
    repeated = F.transform(
        _collect_sorted_members(),
        lambda member: F.array_repeat(
            member.dropFields("copies"), member.copies.cast("int")
        ),
    )
    return member_counts.groupBy(*WINDOW_KEY).agg(
        F.sum("copies").alias("amount"), F.flatten(repeated).alias("members")
    )


def _join_by_pane(
    df: DataFrame,
    panes: DataFrame,
    windows: Windows,
    how: str = "left",
    time: str = "event_time",
) -> DataFrame:
    with_pane = df.withColumn("pane", pane_start(time, windows))
    return lookup_join(with_pane, panes, ["ip", "pane"], how).drop("pane")
