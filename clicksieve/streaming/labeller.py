"""Stateful core of a detector: turns a log of typed events into labelled events.

Streaming state holds a few counters per IP address and open window. Events are not kept in state,
because a hot IP would produce one huge row. Instead, the state tracks which log batches
contributed to each window, and verdicts are joined back to those batches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.rules import METRIC_COLUMNS
from clicksieve.functions.times import MICROS_PER_SECOND, instant
from clicksieve.operators.event_table import current_labels, to_text_rows
from clicksieve.operators.labelling import label_by_windows
from clicksieve.operators.skew import lookup_join, sparse_join
from clicksieve.operators.windows import WINDOW_KEY, explode_window_ends
from clicksieve.schemas import (
    EVENT,
    EVENT_KEY,
    LABELLED_EVENT,
    RECEIVED_EVENT,
    WINDOW_MEASURES,
)
from clicksieve.session import ROCKSDB_STATE_CONFIG
from clicksieve.storage.tables import QueuedJournal
from clicksieve.streaming.job import StreamJob, record_batch, time_window
from clicksieve.streaming.methods import ByEventTime, Method

_VERDICT_SCHEMA = (
    f"{WINDOW_MEASURES}, is_bot boolean, batch_time timestamp, "
    "first_log_batch bigint, last_log_batch bigint"
)
_VERDICT_CHANGE_SCHEMA = (
    "ip string, window_end timestamp, is_bot boolean, amount bigint, relabelled bigint, "
    "batch_time timestamp, first_log_batch bigint"
)
_LABEL_SCHEMA = f"{EVENT}, window_end timestamp, is_bot boolean"
_LATE_EVENT_SCHEMA = f"{RECEIVED_EVENT}, window_end timestamp, reason string"

# A backfill only writes to closed windows, so it is ordered after every streaming batch.
_MAX_BATCH_ID = 2**62

# Defaults for a backlog, which opens all its windows in one batch. Session config takes precedence.
_BACKLOG_CONFIG = {
    **ROCKSDB_STATE_CONFIG,
    # A task sorts its split once per window of an event, so keep splits small to avoid spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # One concurrent writer per route avoids sorting the batch by route before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


class StoredBatch(NamedTuple):
    """A batch of ``labelled`` and the ``earlier`` batches that wrote to the same windows.

    Windows ending at or before ``closing`` (epoch microseconds) accept no events after the next
    batch.
    """

    batch_id: int
    earlier: range
    closing: int | None


class Labeller(StreamJob):
    """Streaming job that consumes the ``events`` journal and writes four output journals.

    * ``verdicts``: a window's measures and verdict, each time it receives new events;
    * ``turns``: every verdict change, to true or back to false;
    * ``labelled``: the upserts that make up the keyed event table;
    * ``late``: one row per event and closed window that it missed, for :meth:`backfill`.

    Each batch writes its new events and relabels earlier events in windows whose verdict changed.
    With ``relabel_all``, it writes all events of every updated window. Writes use the wall-clock
    time if ``live`` is set, and otherwise the window end, which is deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: Settings = DEFAULTS,
        trigger_seconds: int | None = None,
        *,
        method: type[Method] = ByEventTime,
        live: bool = False,
        relabel_all: bool = False,
    ) -> None:
        super().__init__(spark, output, settings, trigger_seconds)
        self.method = method(settings)
        self.live = live
        self.relabel_all = relabel_all
        self.events = QueuedJournal(spark, f"{output}/events", RECEIVED_EVENT)
        self.verdicts = self._journal("verdicts", _VERDICT_SCHEMA)
        self.turns = self._journal("turns", _VERDICT_CHANGE_SCHEMA)
        self.labelled = self._journal("labelled", LABELLED_EVENT)
        self.late = self._journal("late", _LATE_EVENT_SCHEMA)
        self.compacted = self._journal("compacted", _LABEL_SCHEMA)
        self.backfilled = self._journal("backfilled", _LABEL_SCHEMA)

    def follow_events(self) -> Self:
        """Start the streaming query that labels rows appended to ``events``."""
        method = self.method
        event_log = self.events.waiting.read_stream()
        admitted = self._watermarked(method.admit(event_log), method.time_column)
        windowed = admitted.select("*", time_window(method.time_column, method.windows))
        # A sentinel group with a null IP and window never closes. It tracks the read position in
        # the log even when all new events are late.
        updates = (
            windowed.unionByName(event_log.select("batch_id"), allowMissingColumns=True)
            .groupBy("ip", "window")
            .agg(
                *method.measures(),
                F.min("batch_id").alias("first_log_batch"),
                F.max("batch_id").alias("last_log_batch"),
            )
            .withColumns(
                {
                    "window_end": F.col("window.end"),
                    "is_bot": method.window_verdict(),
                    "batch_time": (
                        F.current_timestamp() if self.live else F.col("window.end")
                    ),
                }
            )
        )
        self._each_batch("verdicts", updates, self._store, mode="update")
        if self.trigger_seconds is None:
            self.stop()
        return self

    def stop(self) -> None:
        super().stop()
        if "verdicts" in self._last_noted:
            self.events.settle(self._read_through(self._last_noted["verdicts"]))

    def read(self) -> DataFrame:
        """Return the keyed event table, with one row of string columns per distinct event."""
        return self._text_rows(self.writes())

    def writes(self) -> DataFrame:
        """Return the streaming and backfill writes that make up the event table."""
        return self.streamed_writes().union(self.backfill_writes())

    def streamed_writes(self) -> DataFrame:
        """Return the streaming writes: the compacted segments and all later batches."""
        segments = self.compacted.batch_ids()
        return self._read_writes(segments, self._batches_after(segments))

    def backfill_writes(self) -> DataFrame:
        """Return all backfill writes, with batch IDs offset to sort after the streaming ones."""
        return self.backfilled.read().withColumn(
            "batch_id", F.col("batch_id") + _MAX_BATCH_ID
        )

    def compact(self) -> None:
        """Merge all uncompacted batches into one segment. Safe to call while the job is running."""
        if batch_ids := self._batches_after(self.compacted.batch_ids()):
            self.compacted.append(
                current_labels(self.labelled.read(batch_ids)), batch_ids[-1]
            )

    def backfill(self) -> DataFrame:
        """Recompute windows that missed late events from all their events, and update the table.

        Returns the latest backfill's writes: late events and events whose verdict they changed.
        Nothing is written unless the stream has advanced since the last backfill. While the stream
        is running, its latest batch is deferred to the next call. Reads of the log and the table
        are pruned to batches with events for the same window end as an affected window.
        """
        batch_ids = self._batches_after(self.backfilled.batch_ids())
        while batch_ids and self.events.waiting.holds(
            self._read_through(batch_ids[-1])
        ):
            batch_ids = batch_ids[:-1]
        if batch_ids:
            late_windows = self.late.read(batch_ids).select(*WINDOW_KEY).distinct()
            source_batches = self._batches_feeding(late_windows, through=batch_ids[-1])
            log = self._members(
                self._admitted(chain.from_iterable(source_batches.values()))
            )
            table = self._writes_holding(list(source_batches)).union(
                self.backfill_writes()
            )
            events, existing = (
                sparse_join(df, late_windows, WINDOW_KEY) for df in (log, table)
            )
            measures = events.groupBy(*WINDOW_KEY).agg(*self.method.measures())
            verdicts = measures.select(
                *WINDOW_KEY, self.method.window_verdict().alias("is_bot")
            )
            distinct_events = events.select(*EVENT_KEY, "window_end").distinct()
            labels = lookup_join(distinct_events, verdicts, WINDOW_KEY)
            changed = labels.join(current_labels(existing), labels.columns, "left_anti")
            self.backfilled.append(changed, batch_ids[-1])
        return self.backfilled.read(self.backfilled.batch_ids()[-1:]).drop("batch_id")

    def window_verdicts(self) -> DataFrame:
        """Return each window's measures and verdict, based on the events the stream counted."""
        windows = self.verdicts.read_latest(WINDOW_KEY).filter(
            F.isnotnull("window_end")
        )
        return windows.select(*WINDOW_KEY, *METRIC_COLUMNS, "is_bot")

    def verdict_turns(self) -> DataFrame:
        """Return verdict changes. ``relabelled`` counts a window's events from earlier batches."""
        batch_no = F.col("batch_id").alias("batch_no")
        return self.turns.read().select(
            *WINDOW_KEY, batch_no, "is_bot", "amount", "relabelled"
        )

    def _stream_config(self, mode: str) -> dict[str, str]:
        config = {
            key: self.spark.conf.get(key, value)
            for key, value in _BACKLOG_CONFIG.items()
        }
        return super()._stream_config(mode) | config

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output journals.

        Each step reads what the previous step persisted, so any step can be retried.
        """
        record_batch(self.verdicts, updates, batch_id)
        start_batch = self._read_through(batch_id - 1) + 1
        self.events.settle(start_batch - 1)
        verdicts = self.verdicts.read([batch_id])
        is_window = F.isnotnull("window_end")
        min_log_batch, max_log_batch, min_window_end, max_window_end, batch_time = (
            verdicts.agg(
                F.least(
                    F.min(F.when(is_window, F.col("first_log_batch"))),
                    F.lit(start_batch),
                ),
                F.greatest(F.max("last_log_batch"), F.lit(start_batch - 1)),
                F.min(F.unix_micros("window_end")),
                F.max(F.unix_seconds("window_end")),
                F.max(F.unix_micros("batch_time")),
            ).first()
        )
        prior_ids = self.labelled.recent(batch_id, reaching=min_log_batch)
        new_events = self._admitted(range(start_batch, max_log_batch + 1))
        updated = verdicts.filter(is_window)
        new_rows = self._members(new_events)

        is_existing = F.col("first_log_batch") < start_batch
        flips = updated.filter(~is_existing & F.col("is_bot")).withColumn(
            "relabelled", F.lit(0)
        )
        if prior_ids:
            flips = flips.unionByName(
                self._turned(updated.filter(is_existing), new_rows, prior_ids)
            )
        self.turns.append(flips, batch_id)

        # Windows close in end-time order, and every new event updates its open windows.
        is_open = F.coalesce(
            F.col("window_end") >= instant(min_window_end), F.lit(False)
        )
        late_events = new_rows.filter(~is_open).withColumn(
            "reason", F.lit("window_closed")
        )
        self.late.append(late_events, batch_id, horizon=max_log_batch)

        method = self.method
        flagged = updated.filter("is_bot")
        writes = (
            label_by_windows(new_events, flagged, method.windows, method.time_column)
            .filter(is_open)
            .withColumn(
                "batch_time", instant(batch_time) if self.live else F.col("window_end")
            )
        )
        if prior_ids:
            changed = updated if self.relabel_all else self.turns.read([batch_id])
            stale = changed.filter(is_existing)
            (first_stale_batch,) = stale.agg(F.min("first_log_batch")).first()
            if first_stale_batch is not None:
                prior_rows = self._members(
                    self._admitted(range(first_stale_batch, start_batch))
                )
                labels = stale.select(*WINDOW_KEY, "is_bot", "batch_time")
                relabelled = sparse_join(prior_rows, labels, WINDOW_KEY)
                writes = writes.union(relabelled.select(writes.columns))
        self.labelled.append(writes, batch_id, horizon=max_log_batch)
        self._after_labelling(
            StoredBatch(batch_id, prior_ids, self._closing(max_window_end))
        )

    def _after_labelling(self, batch: StoredBatch) -> None:
        """Hook for subclasses to write additional outputs."""

    def _read_through(self, batch_id: int) -> int:
        """Return the last ``events`` batch ID labelled as of ``batch_id``, or -1 if none."""
        horizon = self.labelled.horizon(batch_id)
        return -1 if horizon is None else horizon

    def _batches_feeding(self, windows: DataFrame, through: int) -> dict[int, range]:
        """Map each micro-batch with events for these window ends to its range of log batches.

        Uses ``verdicts`` and ``late``, since retention may have deleted data from ``labelled``.
        """
        counted, late = (
            journal.read(range(through + 1)) for journal in (self.verdicts, self.late)
        )
        columns = ["window_end", "batch_id"]
        sources = counted.select(columns).union(late.select(columns)).distinct()
        sources = sources.join(
            windows.select("window_end").distinct(), "window_end", "left_semi"
        )
        ranges = (
            counted.groupBy("batch_id")
            .agg((F.max("last_log_batch") + 1).alias("stop"))
            .withColumn(
                "start", F.lag("stop", default=0).over(Window.orderBy("batch_id"))
            )
            .join(sources, "batch_id", "left_semi")
        )
        return {
            batch_id: range(start, stop)
            for batch_id, stop, start in sorted(ranges.collect())
        }

    def _writes_holding(self, batch_ids: list[int]) -> DataFrame:
        """Read the given micro-batches, or the segments they were compacted into."""
        segments = self.compacted.batch_ids()
        cutoff = bisect_left(batch_ids, self._batches_after(segments).start)
        segment_ids = {
            segments[bisect_left(segments, batch_id)] for batch_id in batch_ids[:cutoff]
        }
        return self._read_writes(sorted(segment_ids), batch_ids[cutoff:])

    def _read_writes(
        self, segments: Iterable[int], batch_ids: Iterable[int]
    ) -> DataFrame:
        uncompacted = self.labelled.read(batch_ids).drop("batch_time")
        return self.compacted.read(segments).unionByName(uncompacted)

    def _batches_after(self, processed_ids: list[int]) -> range:
        return range(max(processed_ids, default=-1) + 1, self.labelled.newest() + 1)

    def _closing(self, end_time: int | None) -> int | None:
        """Return a watermark lower bound, given an event in the window ending at ``end_time``."""
        if end_time is None or self.settings.lateness is None:
            return None
        return (
            end_time - self.method.windows.length - self.settings.lateness
        ) * MICROS_PER_SECOND

    def _admitted(self, log_batches: Iterable[int]) -> DataFrame:
        return self.method.admit(self.events.read(log_batches))

    def _members(self, events: DataFrame) -> DataFrame:
        window_ends = explode_window_ends(self.method.time_column, self.method.windows)
        return events.withColumn("window_end", window_ends)

    def _turned(
        self, windows: DataFrame, new_rows: DataFrame, prior_ids: range
    ) -> DataFrame:
        """Return the existing windows whose verdict flipped in this batch.

        Flips alternate, so a window was previously flagged if it has flipped an odd number of times.
        """
        was_bot = (F.count("*") % 2 == 1).alias("was_bot")
        prior_verdicts = self.turns.read(prior_ids).groupBy(*WINDOW_KEY).agg(was_bot)
        new_counts = new_rows.groupBy(*WINDOW_KEY).agg(F.count("*").alias("added"))
        return (
            windows.join(prior_verdicts, list(WINDOW_KEY), "left")
            .filter(F.col("is_bot") != F.coalesce("was_bot", F.lit(False)))
            .join(new_counts, list(WINDOW_KEY))
            .select(
                *windows.columns, (F.col("amount") - F.col("added")).alias("relabelled")
            )
        )

    def _text_rows(self, writes: DataFrame) -> DataFrame:
        events = writes.groupBy(*EVENT_KEY).agg(
            self.method.event_verdict().alias("is_bot")
        )
        return to_text_rows(events, self.method.time_text)
