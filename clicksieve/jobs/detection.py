"""Batch jobs that apply the main detector's rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.config import DAY, DEFAULTS, Settings
from clicksieve.functions import all_not_null
from clicksieve.functions.rules import COUNT_COLUMNS, event_counts, is_bot
from clicksieve.functions.times import date_slot, utc_date
from clicksieve.operators.blocklist import entries_from_windows
from clicksieve.operators.labelling import deduplicate_with_counts, mark_panes
from clicksieve.operators.parsing import is_accepted, parse_lenient
from clicksieve.operators.windows import (
    WINDOW_KEY,
    explode_window_ends,
    flagged_panes,
    flagged_windows,
    panes_of_windows,
)
from clicksieve.schemas import EVENT_KEY
from clicksieve.sources.archive import complete_events
from clicksieve.storage.files import numbered_folders
from clicksieve.storage.tables import (
    Journal,
    latest_rows,
    publish,
    publish_routed,
    stage,
)
from clicksieve.storage.workspace import checkpoint

_EPOCH = dt.date(1970, 1, 1)


def detect_in_logs(
    lines: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write ``blocklist`` and the keyed ``event_table`` from raw log lines; return the latter.

    Lines are parsed once, into the ``events`` and ``quarantine`` tables.
    """
    parsed_tables = publish_routed(
        parse_lenient(lines, "line_text"),
        F.when(is_accepted(), "events").otherwise("quarantine"),
        output,
        {"events": EVENT_KEY, "quarantine": ["file_name", "line_text", "reason"]},
    )
    bot_windows = checkpoint(flagged_windows(parsed_tables["events"], settings))
    publish(
        entries_from_windows(bot_windows, settings.blocklist_ttl), f"{output}/blocklist"
    )

    bot_panes = panes_of_windows(bot_windows, settings.windows)
    labelled_events = mark_panes(
        deduplicate_with_counts(parsed_tables["events"]), bot_panes, settings.windows
    )
    return publish(labelled_events, f"{output}/event_table")


def export_clean_traffic(
    events: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish deduplicated human traffic for billing as ``clean``, partitioned by event date.

    Every row is first routed in a single pass to ``human_events``, ``bot_events`` or, if a field
    is missing, ``incomplete``, so that excluded rows can be audited.
    """
    bot_panes = flagged_panes(complete_events(events), settings)
    route = (
        F.when(~all_not_null(EVENT_KEY), "incomplete")
        .when(F.col("is_bot"), "bot_events")
        .otherwise("human_events")
    )
    columns_by_table = dict.fromkeys(
        ["incomplete", "bot_events", "human_events"], events.columns
    )
    routed_tables = publish_routed(
        mark_panes(events, bot_panes, settings.windows), route, output, columns_by_table
    )
    clean_events = (
        routed_tables["human_events"]
        .groupBy(*EVENT_KEY)
        .agg(F.min("arrival_time").alias("first_arrival"))
        .withColumn("event_date", utc_date("event_time"))
    )
    return publish(clean_events, f"{output}/clean", partition_by=["event_date"])


class DailyVerdicts:
    """A table of window verdicts, loaded incrementally by arrival date.

    Each row stores its window's aggregation state, so a load reads only that day's events and
    the stored windows for the dates they affect, no matter how late the events arrive.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self.loads = Journal(
            spark,
            f"{output}/verdicts",
            "ip string, window_end timestamp, amount bigint, clicks bigint, views bigint, "
            "category_ids array<int>, is_bot boolean, first_load date, last_load date, "
            "first_is_bot boolean, window_date date",
        )

    def load(self, events: DataFrame, arrival_date: dt.date) -> None:
        """Upsert the windows affected by one UTC arrival date. Reloading a date is a no-op."""
        day = (arrival_date - _EPOCH).days
        if self.loads.holds(day):
            return
        if any(loaded_day > day for loaded_day in self.loads.batch_ids()):
            raise ValueError(
                f"{arrival_date} is earlier than a date that is loaded already"
            )
        start, end = (
            F.timestamp_seconds(F.lit(DAY * boundary)) for boundary in (day, day + 1)
        )
        daily_events = events.filter(
            (F.col("arrival_time") >= start) & (F.col("arrival_time") < end)
        )
        windowed_events = daily_events.withColumn(
            "window_end", explode_window_ends("event_time", self.settings.windows)
        )
        increments = windowed_events.groupBy(*WINDOW_KEY).agg(
            *event_counts(), F.collect_set("category_id").alias("category_ids")
        )
        merged = self._merge(
            increments, self._stored_near(windowed_events), F.lit(arrival_date)
        )
        self.loads.append(merged, day, partition_by=["window_date"])

    def load_all(self, events: DataFrame) -> None:
        """Partition the events by arrival date in a single pass, then load each date in order."""
        spark = events.sparkSession
        arrival_day = F.unix_date(utc_date("arrival_time"))
        staging_path = stage(
            events.withColumn("day", arrival_day), self.loads.path, ["day"]
        )
        for day in numbered_folders(spark, staging_path, "day"):
            daily_events = spark.read.schema(events.schema).parquet(
                f"{staging_path}/day={day}"
            )
            self.load(daily_events, _EPOCH + dt.timedelta(day))

    def read(self) -> DataFrame:
        """Return each window's current verdict and its verdict when it was first loaded."""
        return self.loads.read_latest(WINDOW_KEY).select(
            *WINDOW_KEY, "amount", "is_bot", "first_load", "last_load", "first_is_bot"
        )

    def _stored_near(self, windowed_events: DataFrame) -> DataFrame:
        stored_windows = self.loads.read()
        if self.loads.batch_ids():
            slots = (
                windowed_events.select(date_slot(utc_date("window_end")))
                .distinct()
                .collect()
            )
            stored_windows = stored_windows.filter(
                date_slot("window_date").isin([slot for (slot,) in slots])
            )
        return latest_rows(stored_windows, WINDOW_KEY)

    def _merge(
        self, increments: DataFrame, stored_windows: DataFrame, load_date: Column
    ) -> DataFrame:
        old_state = F.struct(
            *COUNT_COLUMNS, "category_ids", "first_load", "first_is_bot"
        ).alias("old")
        totals = {
            name: F.col(name) + F.coalesce(f"old.{name}", F.lit(0))
            for name in COUNT_COLUMNS
        }
        categories = F.coalesce(
            F.array_union("category_ids", "old.category_ids"), "category_ids"
        )
        verdict = is_bot(self.settings.rules, categories=F.size("category_ids"))
        return (
            increments.join(
                stored_windows.select(*WINDOW_KEY, old_state), list(WINDOW_KEY), "left"
            )
            .withColumns({**totals, "category_ids": categories})
            .withColumns(
                {
                    "is_bot": verdict,
                    "first_load": F.coalesce("old.first_load", load_date),
                    "last_load": load_date,
                    "first_is_bot": F.coalesce("old.first_is_bot", verdict),
                    "window_date": utc_date("window_end"),
                }
            )
        )
