"""Blocklist shared by all three detectors, stored in a directory that other services read."""

from __future__ import annotations

import datetime as dt
import threading
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    instant,
    plus_seconds,
)
from clicksieve.operators.blocklist import accept_non_overlapping_candidates
from clicksieve.operators.windows import WINDOW_KEY
from clicksieve.schemas import PUBLISHED_ENTRY
from clicksieve.storage import files
from clicksieve.storage.tables import Journal, latest_rows
from clicksieve.storage.workspace import checkpoint
from clicksieve.streaming.job import StreamJob, record_batch, time_window
from clicksieve.streaming.methods import ByArrivalTime, ByEventTime, ByGate

#: Detectors in priority order: the first wins when several flag an IP at the same timestamp.
DETECTORS = {"event_time": ByEventTime, "gated": ByGate, "arrival": ByArrivalTime}

_VERDICT_SCHEMA = (
    "ip string, window_end timestamp, first_event_time timestamp, is_bot boolean"
)


class SharedBlocklist:
    """Blocklist whose entries store their own expiry time, so readers only need the directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = Journal(spark, path, f"{PUBLISHED_ENTRY}, detector string")
        self._writing = threading.Lock()

    def entries(self) -> DataFrame:
        """Return all entries, including expired ones."""
        return self.journal.read().drop("batch_id")

    def live(self, now: dt.datetime | None = None) -> DataFrame:
        """Return the entries active at ``now``, which defaults to the current time."""
        micros = epoch_micros(now)
        is_live = (F.col("listed_at") <= instant(micros)) & (
            instant(micros) < F.col("expires_at")
        )
        return (
            self.journal.read(self._unexpired(micros)).filter(is_live).drop("batch_id")
        )

    def look_up(self, ip: str, now: dt.datetime | None = None) -> DataFrame:
        """Return the active entry for an IP address, if any."""
        return self.live(now).filter(F.col("ip") == ip)

    def put_if_absent(self, candidates: DataFrame, ttl: int) -> None:
        """Insert candidates (``ip``, ``time``, ``detector``, ``first_event_time``) in time order.

        Candidates that would overlap an existing entry are skipped, so the write is idempotent.
        """
        precedence = F.array_position(F.lit(list(DETECTORS)), F.col("detector"))
        winner = F.min(F.struct(precedence, "first_event_time", "detector")).alias(
            "winner"
        )
        candidates = checkpoint(
            candidates.groupBy("ip", "time")
            .agg(winner)
            .select("ip", "time", "winner.first_event_time", "winner.detector")
            .withColumn("expires_at", plus_seconds("time", ttl))
        )
        start, end = candidates.agg(
            F.min(F.unix_micros("time")), F.max(F.unix_micros("time"))
        ).first()
        if start is None:
            return
        with self._writing:
            unexpired_ids = self._unexpired(start)
            entries = self.journal.read(unexpired_ids) if unexpired_ids else None
            new_entries = accept_non_overlapping_candidates(candidates, ttl, entries)
            max_expiry = end + ttl * MICROS_PER_SECOND
            self.journal.append(
                new_entries, self.journal.newest() + 1, horizon=max_expiry
            )

    def _unexpired(self, micros: int) -> range:
        return self.journal.recent(self.journal.newest() + 1, reaching=micros)


class SharedBlocklistJob(StreamJob):
    """Runs all three detection methods on a stream of typed events and writes to one blocklist.

    A backlog is processed in full first, then its flagged windows are blocklisted in order, as of
    their end times. With a trigger, each flagged update is blocklisted at wall-clock time instead.
    """

    def start(self, events: DataFrame, blocklist: SharedBlocklist) -> Self:
        for name, method_class in DETECTORS.items():
            method = method_class(self.settings)
            verdicts = (
                self._watermarked(method.admit(events), method.time_column)
                .groupBy("ip", time_window(method.time_column, method.windows))
                .agg(*method.measures(), F.min("event_time").alias("first_event_time"))
                .withColumns(
                    {
                        "window_end": F.col("window.end"),
                        "is_bot": method.window_verdict(),
                    }
                )
            )
            self._each_batch(
                name, verdicts, partial(self._record, name, blocklist), mode="update"
            )
        if self.trigger_seconds is None:
            self._list_backlog(blocklist)
        return self

    def _record(
        self, name: str, blocklist: SharedBlocklist, verdicts: DataFrame, batch_id: int
    ) -> None:
        record_batch(self._journal(name, _VERDICT_SCHEMA), verdicts, batch_id)
        if self.trigger_seconds is not None:
            self._list(blocklist, {name: batch_id + 1}, instant(epoch_micros()))

    def _list_backlog(self, blocklist: SharedBlocklist) -> None:
        end_ids = {
            name: self._journal(name, _VERDICT_SCHEMA).next_batch_id()
            for name in DETECTORS
        }
        self._list(blocklist, end_ids, F.col("window_end"))

    def _list(
        self, blocklist: SharedBlocklist, end_ids: dict[str, int], time: Column
    ) -> None:
        """Publish flagged windows from each detector's unpublished batches before ``end_ids``."""
        pending_batches = {
            name: self._unlisted(name, end_id) for name, end_id in end_ids.items()
        }
        if not any(pending_batches.values()):
            return
        candidates = []
        for name, batch_ids in pending_batches.items():
            verdicts = self._journal(name, _VERDICT_SCHEMA).read(batch_ids)
            latest = (
                latest_rows(verdicts, WINDOW_KEY) if len(batch_ids) > 1 else verdicts
            )
            flagged = latest.filter("is_bot")
            candidates.append(
                flagged.withColumns({"detector": F.lit(name), "time": time})
            )
        blocklist.put_if_absent(
            reduce(DataFrame.union, candidates), self.settings.blocklist_ttl
        )
        for name, end_id in end_ids.items():
            files.write_text_if_absent(self.spark, self._receipt(name, end_id), "")

    def _unlisted(self, name: str, end_id: int) -> range:
        start_id = end_id
        while start_id and not files.exists(self.spark, self._receipt(name, start_id)):
            start_id -= 1
        return range(start_id, end_id)

    def _receipt(self, name: str, end_id: int) -> str:
        return f"{self.output}/listed/{name}-{end_id}"
