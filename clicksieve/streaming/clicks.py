"""Streaming attribution of clicks to preceding views."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import MINUTE
from clicksieve.functions.rules import event_counts, is_click, is_view
from clicksieve.functions.times import seconds_between
from clicksieve.operators.skew import in_own_block, repeat_rows, with_time_blocks
from clicksieve.storage.tables import Journal, latest_rows
from clicksieve.streaming.job import StreamJob, record_batch

_MATCH_KEY = ("ip", "category_id", "event_time")
_MATCH_KEY_SCHEMA = "ip string, category_id int, event_time timestamp"


class ClickMatching(StreamJob):
    """Matches each click to the latest view with the same IP and category within ``lookback``.

    A stream-stream join would pair every click from a bot with every one of its views, and delay
    unmatched clicks. Instead, the stream aggregates clicks and views per second, and each batch
    does an as-of lookup on those counts. A late-arriving view updates the match.
    """

    @property
    def moments(self) -> Journal:
        return self._journal(
            "moments", f"{_MATCH_KEY_SCHEMA}, clicks bigint, views bigint"
        )

    @property
    def matches(self) -> Journal:
        return self._journal(
            "matches", f"{_MATCH_KEY_SCHEMA}, clicks bigint, view_time timestamp"
        )

    def start(self, events: DataFrame, lookback: int = 10 * MINUTE) -> Self:
        counts_df = self._by_second(
            events.filter(is_click() | is_view()), _MATCH_KEY
        ).agg(*event_counts())
        self._each_batch(
            "moments", counts_df, partial(self._match, lookback), mode="update"
        )
        return self

    def read(self) -> DataFrame:
        """Return one row per click; ``unsupported`` flags clicks with no matching view."""
        matches_df = self.matches.read_latest(_MATCH_KEY).select(
            "ip",
            "category_id",
            F.col("event_time").alias("click_time"),
            "view_time",
            F.isnull("view_time").alias("unsupported"),
            "clicks",
        )
        return repeat_rows(matches_df, "clicks")

    def _match(self, lookback: int, batch_df: DataFrame, batch_id: int) -> None:
        record_batch(self.moments, batch_df, batch_id)
        event_ts = F.unix_seconds("event_time")
        counts_df = self.moments.read([batch_id])
        min_ts, max_ts = counts_df.agg(F.min(event_ts), F.max(event_ts)).first()
        if min_ts is not None and (
            prior_ids := self.matches.recent(batch_id, min_ts - lookback)
        ):
            recent_df = self.moments.read([*prior_ids, batch_id]).filter(
                event_ts >= min_ts - lookback
            )
            counts_df = latest_rows(recent_df, _MATCH_KEY)

        running_window = Window.partitionBy("ip", "category_id", "block").orderBy(
            "event_time"
        )
        view = F.when(F.col("views") > 0, F.struct("event_time", "batch_id"))
        within_lookback = seconds_between("view.event_time", "event_time") <= lookback
        is_updated = (F.col("batch_id") == batch_id) | (
            F.col("view.batch_id") == batch_id
        )
        matches_df = (
            with_time_blocks(counts_df, "event_time", lookback)
            .withColumn("view", F.last(view, ignorenulls=True).over(running_window))
            .filter(
                (F.col("clicks") > 0)
                & in_own_block("event_time", lookback)
                & is_updated
            )
            .withColumn("view_time", F.when(within_lookback, F.col("view.event_time")))
        )
        self.matches.append(matches_df, batch_id, horizon=max_ts)
