"""Streaming jobs that run a single stateful aggregation over typed events."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.config import DAY, HOUR, Windows
from clicksieve.functions.rules import event_counts, is_bot
from clicksieve.functions.times import millis_between, utc_date
from clicksieve.schemas import EVENT_KEY, RECEIVED_EVENT, WINDOW_MEASURES
from clicksieve.storage.tables import Journal
from clicksieve.streaming.job import (
    StreamJob,
    distinct_categories,
    record_batch,
    time_window,
)


def stream_window_measures(events: DataFrame, windows: Windows) -> DataFrame:
    """Compute running measures per IP address and event-time window."""
    return (
        events.groupBy("ip", time_window("event_time", windows))
        .agg(*event_counts(), distinct_categories())
        .withColumn("window_end", F.col("window.end"))
    )


class WindowCounts(StreamJob):
    """Counts events per IP address and window. Late events count in windows that are still open.

    :meth:`progress` reports whether the watermark dropped any rows in each batch.
    """

    @property
    def counts(self) -> Journal:
        return self._journal("counts", "ip string, window_end timestamp, amount bigint")

    def start(self, events: DataFrame) -> Self:
        counts_df = self._changed_counts(events)
        self._each_batch(
            "counts", counts_df, partial(record_batch, self.counts), mode="update"
        )
        return self

    def read(self) -> DataFrame:
        latest_df = self.counts.read_latest(["ip", "window_end"])
        return latest_df.withColumnRenamed("batch_id", "last_batch")

    def _changed_counts(self, events: DataFrame) -> DataFrame:
        return (
            self._watermarked(events, "event_time")
            .groupBy("ip", time_window("event_time", self.settings.windows))
            .agg(F.count("*").alias("amount"))
            .withColumn("window_end", F.col("window.end"))
        )


class ClosedWindowAlerts(StreamJob):
    """Emits one final alert per flagged window once it closes, for append-only consumers."""

    @property
    def alerts(self) -> Journal:
        return self._journal("alerts", WINDOW_MEASURES)

    def start(self, events: DataFrame) -> Self:
        watermarked_df = self._watermarked(events, "event_time")
        measures_df = stream_window_measures(watermarked_df, self.settings.windows)
        flagged_df = measures_df.filter(is_bot(self.settings.rules))
        self._each_batch("alerts", flagged_df, partial(record_batch, self.alerts))
        return self

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


class Deduplication(StreamJob):
    """Deduplicates events, keeping each key in state until the watermark passes it.

    Uses an aggregation rather than ``dropDuplicates``, which would shuffle every duplicate of an
    event to one task. Partial aggregation combines duplicates before the shuffle.
    """

    @property
    def events(self) -> Journal:
        return self._journal("events", RECEIVED_EVENT)

    def start(self, events: DataFrame) -> Self:
        # In a streaming query, current_timestamp() is fixed per micro-batch, even across retries.
        timestamped_df = events.withColumn("batch_time", F.current_timestamp())
        new_events_df = (
            self._by_second(timestamped_df, EVENT_KEY)
            .agg(
                F.min("arrival_time").alias("arrival_time"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
        )
        self._each_batch(
            "events", new_events_df, partial(record_batch, self.events), "update"
        )
        return self

    def read(self) -> DataFrame:
        return self.events.read().drop("batch_id")


class HeavyHitters(StreamJob):
    """Finds IPs that send at least ``min_share`` of a day's events, using a fixed-size sketch.

    IPs below ``min_share / 2`` are never reported, and the estimation error is at most
    ``min_share / 2`` of the daily total.
    """

    @property
    def days(self) -> Journal:
        return self._journal(
            "days",
            "event_date date, day_events bigint, heavy array<struct<item: string, count: bigint>>",
        )

    def start(self, events: DataFrame, min_share: float = 0.002) -> Self:
        # A frequent-items sketch overcounts by less than 3 / num_counters of the total, which is
        # under min_share / 4 here, so at most 2 / min_share IPs can pass the filter.
        k = round(2 / min_share)
        num_counters = round(12 / min_share)
        top_k = F.call_function(
            "approx_top_k", F.col("ip"), F.lit(k), F.lit(num_counters)
        )
        min_count = F.col("day_events") * (0.75 * min_share)
        daily_df = (
            self._watermarked(events, "event_time")
            .groupBy(time_window("event_time", Windows(DAY, DAY)))
            .agg(F.count("*").alias("day_events"), top_k.alias("top"))
            .select(
                utc_date("window.start").alias("event_date"),
                "day_events",
                F.filter("top", lambda entry: entry["count"] >= min_count).alias(
                    "heavy"
                ),
            )
        )
        self._each_batch(
            "days", daily_df, partial(record_batch, self.days), mode="update"
        )
        return self

    def read(self) -> DataFrame:
        return self.days.read_latest(["event_date"]).select(
            "event_date",
            F.inline("heavy").alias("ip", "estimated_events"),
            "day_events",
        )


class ArrivalDelay(StreamJob):
    """Computes approximate hourly percentiles of event arrival delay with bounded state."""

    _PERCENTS = (50, 90, 99)

    @property
    def hours(self) -> Journal:
        percentile_ddl = ", ".join(
            f"p{percent}_millis bigint" for percent in self._PERCENTS
        )
        return self._journal(
            "hours",
            f"arrival_hour timestamp, amount bigint, {percentile_ddl}, max_millis bigint",
        )

    def start(self, events: DataFrame, rank_error: float = 0.0005) -> Self:
        delay = millis_between("event_time", "arrival_time")
        probabilities = [percent / 100 for percent in self._PERCENTS]
        percentile_columns = {
            f"p{percent}_millis": F.col("quantiles")[index]
            for index, percent in enumerate(self._PERCENTS)
        }
        hourly_df = (
            self._watermarked(events, "arrival_time")
            .groupBy(time_window("arrival_time", Windows(HOUR, HOUR)))
            .agg(
                F.count("*").alias("amount"),
                F.percentile_approx(delay, probabilities, round(1 / rank_error)).alias(
                    "quantiles"
                ),
                F.max(delay).alias("max_millis"),
            )
            .withColumns({"arrival_hour": F.col("window.start"), **percentile_columns})
        )
        self._each_batch(
            "hours", hourly_df, partial(record_batch, self.hours), mode="update"
        )
        return self

    def read(self) -> DataFrame:
        return self.hours.read_latest(["arrival_hour"]).drop("batch_id")
