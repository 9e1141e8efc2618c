"""Apply the bot rules per session instead of per fixed window."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import MINUTE, Windows
from clicksieve.functions.rules import METRIC_COLUMNS, is_bot
from clicksieve.functions.times import seconds_between
from clicksieve.operators.skew import lookup_join
from clicksieve.operators.windows import (
    finalize_measures,
    merge_partials,
    pane_partials,
)
from clicksieve.schemas import RECEIVED_EVENT
from clicksieve.storage.tables import Journal
from clicksieve.streaming.job import StreamJob


class Sessions(StreamJob):
    """Sessionizes events per IP address, splitting on inactivity longer than ``gap``.

    Spark's ``session_window`` only emits a session once it closes, and a bot's session never
    does. Instead, each batch merges its events into the previous batch's open sessions and
    rewrites them all, marking as closed those that no on-time event can extend.

    An event past the lateness limit is still counted if it falls within ``gap`` of an open session
    for its IP. Otherwise it is written to ``late``.
    """

    @property
    def tallies(self) -> Journal:
        return self._journal(
            "tallies",
            "ip string, first_event_time timestamp, last_event_time timestamp, category_word int, "
            "category_bits bigint, amount bigint, clicks bigint, views bigint, closed boolean",
        )

    @property
    def late(self) -> Journal:
        return self._journal("late", RECEIVED_EVENT)

    def start(self, events: DataFrame, gap: int = 10 * MINUTE) -> Self:
        self._each_batch("tallies", events, partial(self._advance, gap))
        return self

    def read(self) -> DataFrame:
        """Return all sessions, both closed and open."""
        batch_ids = self.tallies.batch_ids()
        is_current = F.col("closed") | (F.col("batch_id") == max(batch_ids, default=0))
        current = self.tallies.read(batch_ids).filter(is_current)
        by_session = current.withColumn("session_start", F.col("first_event_time"))
        return finalize_measures(by_session, ["ip", "session_start"]).select(
            "ip",
            "session_start",
            "last_event_time",
            *METRIC_COLUMNS,
            is_bot(self.settings.rules).alias("is_bot"),
        )

    def _advance(self, gap: int, events: DataFrame, batch_id: int) -> None:
        lateness = self.settings.lateness
        event_seconds = F.unix_seconds("event_time")
        prior_max_time = self.tallies.horizon(batch_id - 1)
        (max_time,) = events.agg(
            F.greatest(F.max(event_seconds), F.lit(prior_max_time))
        ).first()
        active = self.tallies.read([batch_id - 1] if batch_id else []).filter(
            ~F.col("closed")
        )
        is_closed = F.lit(False)
        if lateness is not None and prior_max_time is not None:
            marked = _mark_late(events, active, prior_max_time - lateness, gap)
            self.late.append(marked.filter("is_late"), batch_id)
            events = marked.filter(~F.col("is_late"))
        if lateness is not None and max_time is not None:
            is_closed = F.unix_seconds("last_event_time") + gap < max_time - lateness

        # A pane of length gap cannot contain a session boundary, so it is safe to pre-aggregate.
        partials = pane_partials(events, Windows(gap, gap)).drop("pane")
        merged = merge_partial_sessions(
            partials.unionByName(active.select(*partials.columns)), gap
        )
        self.tallies.append(
            merged.withColumn("closed", is_closed), batch_id, horizon=max_time
        )


def _mark_late(
    events: DataFrame, open_sessions: DataFrame, watermark: int, gap: int
) -> DataFrame:
    """Add ``is_late``: true for events behind the watermark that cannot join an open session."""
    is_behind_watermark = F.unix_seconds("event_time") < watermark
    on_time = events.filter(~is_behind_watermark).select("ip", "event_time")
    start_times = open_sessions.select("ip", "first_event_time").union(on_time)
    earliest_starts = start_times.groupBy("ip").agg(
        F.min("first_event_time").alias("open_from")
    )
    is_within_gap = F.coalesce(
        seconds_between("event_time", "open_from") <= gap, F.lit(False)
    )
    joined = lookup_join(events, earliest_starts, ["ip"], "left")
    return joined.withColumn("is_late", is_behind_watermark & ~is_within_gap)


def merge_partial_sessions(partials: DataFrame, gap: int) -> DataFrame:
    """Merge partial aggregates at most ``gap`` apart. Each output row spans its whole session.

    An IP has only a few partials per pane regardless of its traffic, so sorting them is cheap.
    """
    ip_window = Window.partitionBy("ip").orderBy("first_event_time")
    prior_end = F.max("last_event_time").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("ip", "session")
    sessionized = partials.withColumn(
        "after_break", seconds_between(prior_end, "first_event_time") > gap
    ).withColumn("session", F.count_if("after_break").over(ip_window))
    return merge_partials(sessionized, ["ip", "session"]).withColumns(
        {
            "first_event_time": F.min("first_event_time").over(session_window),
            "last_event_time": F.max("last_event_time").over(session_window),
        }
    )
