"""The keyed table of labelled events, stored as a log of writes and merged on read.

Each write identifies an event, a window and a batch. The latest batch takes precedence within a
window, and an event is a bot event if it is flagged in any of its windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.config import Windows
from clicksieve.functions import ColumnOrName, to_column
from clicksieve.functions.times import (
    floor_to,
    plain_text,
    plus_seconds,
    parse_stored_timestamp,
    seconds_between,
)
from clicksieve.operators.windows import window_ends
from clicksieve.schemas import EVENT_KEY, TEXT_KEY


def latest_verdict(order_col: ColumnOrName) -> Column:
    """Aggregate to true if any row with the maximum ``order_col`` is flagged (null is not)."""
    latest_flagged = F.max(F.when(F.col("is_bot"), to_column(order_col)))
    return F.coalesce(latest_flagged == F.max(order_col), F.lit(False))


def current_labels(writes: DataFrame) -> DataFrame:
    """Return the latest ``batch_id``, its label and the superseded count per event and window."""
    return writes.groupBy(*EVENT_KEY, "window_end").agg(
        F.max("batch_id").alias("batch_id"),
        latest_verdict("batch_id").alias("is_bot"),
        (F.count("*") - 1).alias("dropped"),
    )


def current_events(writes: DataFrame) -> DataFrame:
    """Return one row per event, with ``window_count``, ``is_bot`` and ``last_batch_id``."""
    return (
        current_labels(writes)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("window_count"),
            F.bool_or("is_bot").alias("is_bot"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


def current_windows(writes: DataFrame, windows: Windows) -> DataFrame:
    """Count ``distinct_events`` per ``ip`` and window, and report if any is currently flagged.

    Each event is shuffled as one row with a label for each of its windows. Arrival-time windows
    may be offset from those by any multiple of the window length, and need one row per ``shift``.
    """
    first_end = window_ends("event_time", windows)[0]
    offset = seconds_between(first_end, "window_end")

    def label_at(index: int) -> Column:
        batch_id = F.when(
            F.pmod(offset, windows.length) == index * windows.slide, F.col("batch_id")
        )
        return F.when(F.isnotnull(F.max(batch_id)), latest_verdict(batch_id))

    window_end = plus_seconds(
        first_end, F.col("shift") + F.col("place") * windows.slide
    )
    return (
        writes.groupBy(*EVENT_KEY, floor_to(offset, windows.length).alias("shift"))
        .agg(F.array(*map(label_at, range(windows.panes))).alias("labels"))
        .select(
            "ip", "event_time", "shift", F.posexplode("labels").alias("place", "is_bot")
        )
        .filter(F.isnotnull("is_bot"))
        .groupBy("ip", window_end.alias("window_end"))
        .agg(F.count("*").alias("distinct_events"), F.bool_or("is_bot").alias("is_bot"))
    )


def to_text_rows(
    events: DataFrame, format_time: Callable[[str], Column] = plain_text
) -> DataFrame:
    """Convert labelled events to the five string columns of the stored table."""
    return events.select(
        F.col("ip").alias("ip_address"),
        F.col("category_id").cast("string"),
        format_time("event_time").alias("unix_time"),
        "event_type",
        F.col("is_bot").cast("string"),
    )


def parse_text_rows(stored: DataFrame) -> DataFrame:
    """Add typed ``event_time`` and ``category`` columns, and a ``reason`` where parsing fails."""
    is_integer = F.col("category_id").rlike(r"^-?[0-9]+\z")
    reason = F.when(F.isnull("event_time"), "unreadable_time").when(
        F.isnull("category"), "unreadable_category"
    )
    return stored.withColumns(
        {
            "event_time": parse_stored_timestamp("unix_time"),
            "category": F.when(is_integer, F.col("category_id").try_cast("int")),
        }
    ).withColumn("reason", reason)


def upsert_text_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rows by key; ``outcome`` is ``inserted``, ``updated`` or ``unchanged``."""
    old = stored.select(
        *TEXT_KEY, F.col("is_bot").alias("old"), F.lit(True).alias("was_stored")
    )
    merged_label = F.coalesce("is_bot", "old")
    outcome = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(merged_label.eqNullSafe(F.col("old")), "unchanged")
        .otherwise("updated")
    )
    return old.join(updates, list(TEXT_KEY), "full").select(
        *TEXT_KEY, merged_label.alias("is_bot"), outcome.alias("outcome")
    )


def compare_text_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both labels for every key in either table, and whether the key was ``dropped``."""
    old = before.withColumnRenamed("is_bot", "is_bot_before")
    new = after.withColumnRenamed("is_bot", "is_bot_after").withColumn(
        "dropped", F.lit(False)
    )
    return old.join(new, list(TEXT_KEY), "full").fillna({"dropped": True})
