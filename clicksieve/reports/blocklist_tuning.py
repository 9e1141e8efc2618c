"""Blocklist backtests on archived traffic.

Both reports replay each IP's detections to derive its blocklist entries, then sum the traffic they
cover. Entries start and end on pane boundaries, so a pane is never partially covered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, MINUTE, Settings, Windows
from clicksieve.functions import bit_mask
from clicksieve.functions.rules import event_counts, is_bot, sum_columns
from clicksieve.functions.times import (
    MICROS_PER_SECOND,
    floor_divide,
    plus_seconds,
    seconds_between,
)
from clicksieve.operators.blocklist import replay_listings
from clicksieve.operators.skew import lookup_join, estimate_task_count
from clicksieve.operators.windows import (
    WINDOW_KEY,
    explode_window_ends,
    flagged_windows,
    merge_and_finalize,
    pane_start,
    pane_partials,
)
from clicksieve.reports.grid import ParameterGrid
from clicksieve.storage.workspace import checkpoint

# The backtest's ``offer`` column is a bitmask with one bit per pane in the window.
_MAX_PANES = 62


def ttl_sweep(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    ttl_minutes: Sequence[int] = (5, 10, 30, 60, 1440),
) -> DataFrame:
    """Count entries created, traffic covered and entries that cover no traffic for each TTL."""
    for minutes in ttl_minutes:
        _require_whole_panes(minutes * MINUTE, settings.windows)
    grid = ParameterGrid(["ttl_minutes"], zip(ttl_minutes))
    detections = flagged_windows(events, settings).select(
        *WINDOW_KEY, F.lit(1).alias("offer")
    )
    ttl = F.col("ttl_minutes") * MINUTE
    timelines = grid.expand(detections.withColumnRenamed("window_end", "time"))
    replayed = replay_listings(timelines, ttl, keys=["ip", "ttl_minutes"])
    totals = (
        _entries_with_traffic(replayed, ttl, events, settings.windows)
        .groupBy("ttl_minutes")
        .agg(
            F.count("*").alias("entries"),
            F.sum("amount").alias("covered_events"),
            F.sum("clicks").alias("covered_clicks"),
            F.count_if(F.col("amount") == 0).alias("idle_entries"),
        )
    )
    return grid.complete(totals)


def enforcement_backtest(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count entries and blocked events per listed IP, excluding blocked events from detection.

    Just after an entry expires, only the latest panes of a window contain unblocked traffic.
    Verdicts are therefore precomputed for each window's latest 1, 2, ... panes, and the replay
    selects the one that applies.
    """
    windows = settings.windows
    ttl = settings.blocklist_ttl
    _require_whole_panes(ttl, windows)
    if ttl < windows.length or windows.panes > _MAX_PANES:
        raise ValueError(
            f"entries must outlive a window, of {_MAX_PANES} panes at most"
        )
    num_panes = windows.panes
    pane_micros = windows.slide * MICROS_PER_SECOND

    pane_age = floor_divide(seconds_between("pane", "window_end"), windows.slide).cast(
        "int"
    )
    partials = (
        pane_partials(events, windows)
        .withColumn("window_end", explode_window_ends("pane", windows))
        .repartition(
            estimate_task_count(events, copies=num_panes * (num_panes + 1) // 2),
            *WINDOW_KEY,
        )
        .withColumn("open_panes", F.explode(F.sequence(pane_age, F.lit(num_panes))))
    )
    detections = (
        merge_and_finalize(partials, [*WINDOW_KEY, "open_panes"])
        .filter(is_bot(settings.rules))
        .groupBy(*WINDOW_KEY)
        .agg(F.bit_or(bit_mask("open_panes")).alias("offer"))
    )

    def is_flagged_on_unblocked_panes(verdict_mask: int, unblocked_micros: int) -> bool:
        return bool(verdict_mask >> min(unblocked_micros // pane_micros, num_panes) & 1)

    timeline = detections.withColumnRenamed("window_end", "time")
    replayed = replay_listings(timeline, ttl, accepts=is_flagged_on_unblocked_panes)
    return (
        _entries_with_traffic(replayed, ttl, events, windows)
        .groupBy("ip")
        .agg(
            F.count("*").alias("entries"),
            F.min("listed_at").alias("first_listed_at"),
            F.max("listed_at").alias("last_listed_at"),
            F.sum("amount").alias("blocked_events"),
            (F.max("all_events") - F.sum("amount")).alias("allowed_events"),
        )
    )


def _entries_with_traffic(
    replayed: DataFrame, ttl: Column | int, events: DataFrame, windows: Windows
) -> DataFrame:
    """Return replayed entries with covered ``amount`` and ``clicks``, and the IP's ``all_events``.

    Covered traffic is the difference between the IP's running totals at an entry's start and
    expiry, so traffic is aggregated only once regardless of how many TTLs are compared.
    """
    entries = checkpoint(
        replayed.filter(F.col("time") == F.col("listed_at")).drop("time", "offer")
    )
    panes = events.groupBy("ip", pane_start("event_time", windows).alias("time")).agg(
        *event_counts()
    )
    traffic = lookup_join(panes, entries.select("ip").distinct(), ["ip"])
    boundary_times = F.posexplode(F.array("listed_at", plus_seconds("listed_at", ttl)))
    boundaries = entries.select("*", boundary_times.alias("is_expiry", "time"))

    running_window = Window.partitionBy("ip").orderBy(
        "time", F.asc_nulls_last("is_expiry")
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sign = 2 * F.col("is_expiry") - 1
    signed_totals = {
        name: sign * F.zeroifnull(F.sum(name).over(running_window))
        for name in ("amount", "clicks")
    }
    return (
        boundaries.unionByName(traffic, allowMissingColumns=True)
        .withColumns({**signed_totals, "all_events": F.sum("amount").over(full_window)})
        .filter(F.isnotnull("is_expiry"))
        .groupBy(*entries.columns, "all_events")
        .agg(*sum_columns(*signed_totals))
    )


def _require_whole_panes(ttl: int, windows: Windows) -> None:
    if ttl % windows.slide:
        raise ValueError(
            f"a lifetime of {ttl} s is no multiple of the slide, {windows.slide} s"
        )
