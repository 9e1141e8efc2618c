"""Aggregate events per IP and sliding window, and apply the bot detection rules.

Events are reduced to *partial aggregates* map-side, before any shuffle. Distinct categories are
encoded as a bitmap, with 64 consecutive ids per *word*. The distinct count stays exact, every
aggregate is a fixed-width number, and even the hottest IP reduces to a few rows per window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Settings, Windows
from clicksieve.functions import ColumnOrName, bit_mask
from clicksieve.functions.rules import (
    COUNT_COLUMNS,
    RULE_FLAGS,
    event_weights,
    is_bot,
    sum_columns,
    verdict_columns,
)
from clicksieve.functions.times import floor_time, floor_to, plus_seconds
from clicksieve.operators.skew import in_own_block, with_time_blocks

WINDOW_KEY = ("ip", "window_end")


def pane_start(time: ColumnOrName, windows: Windows) -> Column:
    """Return the start of the pane containing ``time``."""
    return floor_time(time, windows.slide)


def window_ends(time: ColumnOrName, windows: Windows) -> list[Column]:
    """Return the exclusive end of each window containing ``time``."""
    pane = floor_to(F.unix_seconds(time), windows.slide)
    offsets = range(windows.slide, windows.length + 1, windows.slide)
    return [F.timestamp_seconds(pane + offset) for offset in offsets]


def explode_window_ends(time: ColumnOrName, windows: Windows) -> Column:
    """Explode :func:`window_ends` into one row per window."""
    return F.explode(F.array(*window_ends(time, windows)))


def explode_panes(window_end: ColumnOrName, windows: Windows) -> Column:
    """Explode a window into one row per pane start."""
    offsets = range(windows.slide, windows.length + 1, windows.slide)
    return F.explode(
        F.array(*(plus_seconds(window_end, -offset) for offset in offsets))
    )


def partial_aggregate(
    events: DataFrame,
    keys: Sequence[ColumnOrName],
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate counts, ``category_bits`` and the event time span per key and ``category_word``.

    ``weights`` defines each row's contribution to each count; by default a row is one event.
    """
    return events.groupBy(*keys, _category_word().alias("category_word")).agg(
        *(
            F.sum(weight).alias(name)
            for name, weight in (weights or event_weights()).items()
        ),
        F.bit_or(bit_mask("category_id")).alias("category_bits"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def pane_partials(events: DataFrame, windows: Windows) -> DataFrame:
    """Compute partial aggregates per ``ip`` and ``pane``, counting each event once."""
    return partial_aggregate(
        events, ["ip", pane_start("event_time", windows).alias("pane")]
    )


def window_partials(
    events: DataFrame, windows: Windows, weights: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute partial aggregates per ``ip`` and ``window_end``."""
    windowed_events = events.withColumn(
        "window_end", explode_window_ends("event_time", windows)
    )
    return partial_aggregate(windowed_events, WINDOW_KEY, weights)


def merge_partials(
    partials: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Roll up partial aggregates to one row per coarser key and ``category_word``."""
    return partials.groupBy(*keys, "category_word").agg(
        *sum_columns(*count_cols),
        F.bit_or("category_bits").alias("category_bits"),
        *_time_span(),
    )


def finalize_measures(
    partials: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Reduce one partial per key and word to one row per key, counting distinct ``categories``."""
    category_count = F.sum(F.bit_count("category_bits")).cast("int").alias("categories")
    return partials.groupBy(*keys).agg(
        *sum_columns(*count_cols), category_count, *_time_span()
    )


def merge_and_finalize(
    partials: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Roll up partial aggregates to coarser keys, then apply :func:`finalize_measures`."""
    return finalize_measures(
        merge_partials(partials, keys, count_cols), keys, count_cols
    )


def window_measures(
    events: DataFrame, windows: Windows, weights: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute counts, ``categories`` and the event time span per ``ip`` and non-empty window."""
    return finalize_measures(
        window_partials(events, windows, weights),
        WINDOW_KEY,
        list(weights or COUNT_COLUMNS),
    )


def distinct_window_measures(
    distinct_events: DataFrame,
    windows: Windows,
    weights: Mapping[str, Column],
    num_partitions: int,
) -> DataFrame:
    """Compute :func:`window_measures` for deduplicated events in ``num_partitions`` partitions.

    Deduplication scatters a window's events, so map-side aggregation would only multiply the rows.
    They are first repartitioned by IP, time block and category word, which also splits a hot IP.
    """
    windowed_events = (
        with_time_blocks(distinct_events, "event_time", windows.length)
        .withColumn("word", _category_word())
        .repartition(num_partitions, "ip", "block", "word")
        .withColumn("window_end", explode_window_ends("event_time", windows))
        .filter(in_own_block("window_end", windows.length))
    )
    partials = partial_aggregate(
        windowed_events, [*WINDOW_KEY, "block", "word"], weights
    )
    return finalize_measures(
        partials.repartition(num_partitions, *WINDOW_KEY), WINDOW_KEY, list(weights)
    )


def window_verdicts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the measures, rule flags and verdict per ``ip`` and non-empty window."""
    return (
        window_measures(events, settings.windows)
        .withColumns(verdict_columns(settings.rules))
        .select(
            *WINDOW_KEY, *COUNT_COLUMNS, "rate", "categories", *RULE_FLAGS, "is_bot"
        )
    )


def flagged_windows(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows of :func:`window_measures` that trigger a rule."""
    return window_measures(events, settings.windows).filter(is_bot(settings.rules))


def flagged_panes(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the distinct ``ip`` and ``pane`` pairs covered by at least one flagged window."""
    return panes_of_windows(flagged_windows(events, settings), settings.windows)


def panes_of_windows(ip_windows: DataFrame, windows: Windows) -> DataFrame:
    """Return the distinct ``ip`` and ``pane`` pairs covered by the given windows."""
    panes = explode_panes("window_end", windows).alias("pane")
    return ip_windows.select("ip", panes).distinct()


def _category_word() -> Column:
    return F.shiftright("category_id", 6)


def _time_span() -> list[Column]:
    return [
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
    ]
