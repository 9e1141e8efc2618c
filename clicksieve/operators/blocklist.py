"""An IP blocklist with TTL-based expiry.

An entry is active during ``[listed_at, listed_at + ttl)``. A *candidate* creates an entry only if
the IP has no active entry, and never extends or updates an existing one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, MINUTE, Settings
from clicksieve.functions.times import (
    MICROS_PER_SECOND,
    ceil_time,
    floor_divide,
    plus_seconds,
)
from clicksieve.operators.skew import lookup_join, with_parts
from clicksieve.operators.windows import flagged_windows

# Entries are joined on IP and time slice; one TTL spans about this many slices.
_SLICES_PER_TTL = 2
_INTERVALS_PER_BUCKET = 4


def is_live(now: Column, ttl: int) -> Column:
    """Return whether an entry is active at ``now``."""
    return (F.col("listed_at") <= now) & (now < plus_seconds("listed_at", ttl))


def replay_listings(
    timeline: DataFrame,
    ttl: Column | int,
    keys: Sequence[str] = ("ip",),
    accepts: Callable[[int, int], bool] | None = None,
) -> DataFrame:
    """Replay each key's timeline and add the ``listed_at`` of each row's active entry, or null.

    Each row has a ``time`` and an integer ``offer``, which is non-zero for a candidate. A candidate
    creates an entry if none is active and ``accepts(offer, microseconds since the last expiry)``,
    when given, returns true. Candidates sort first among rows with the same time.

    Each entry depends on the previously accepted one, which no window function can express. Spark
    sorts the rows and streams them through in Arrow batches, with one timestamp as the only state.
    Pass one row per window or batch, not per event, so that timeline length does not depend on an
    IP's event volume.
    """

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        never_listed = listed_at = -(2**62)
        for batch in batches:
            starts = []
            arrays = (
                batch[name].to_numpy().tolist()
                for name in ("_row", "_now", "_ttl", "offer")
            )
            for row_number, now, ttl_micros, offer in zip(*arrays):
                if row_number == 1:
                    listed_at = never_listed
                idle_micros = now - listed_at - ttl_micros
                if (
                    offer
                    and idle_micros >= 0
                    and (accepts is None or accepts(offer, idle_micros))
                ):
                    listed_at = now
                starts.append(listed_at if now - listed_at < ttl_micros else None)
            yield batch.select(columns).append_column(
                "listed_at", pa.array(starts, pa.int64())
            )

    columns = timeline.columns
    order = ["time", F.desc("offer")]
    schema = timeline.withColumn("listed_at", F.lit(None).cast("long")).schema
    return (
        timeline.withColumns(
            {
                "_row": F.row_number().over(Window.partitionBy(*keys).orderBy(*order)),
                "_now": F.unix_micros("time"),
                "_ttl": F.lit(ttl).cast("long") * MICROS_PER_SECOND,
            }
        )
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(replay_partition, schema)
        .withColumn("listed_at", F.timestamp_micros("listed_at"))
    )


def entries_from_windows(flagged: DataFrame, ttl: int) -> DataFrame:
    """Build blocklist entries, treating each flagged window as a candidate at its end time.

    ``absorbed`` counts the later detections that occurred while the entry was active.
    """
    candidates = flagged.select(
        "ip",
        F.col("window_end").alias("time"),
        "first_event_time",
        F.lit(1).alias("offer"),
    )
    is_accepted = F.col("time") == F.col("listed_at")
    return (
        replay_listings(candidates, ttl)
        .groupBy("ip", "listed_at")
        .agg(
            plus_seconds("listed_at", ttl).alias("expires_at"),
            F.min(F.when(is_accepted, F.col("first_event_time"))).alias(
                "first_event_time"
            ),
            (F.count("*") - 1).alias("absorbed"),
        )
    )


def blocklist_history(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every blocklist entry that the events would have created."""
    return entries_from_windows(
        flagged_windows(events, settings), settings.blocklist_ttl
    )


def candidates_from_labels(labelled: DataFrame) -> DataFrame:
    """Return the earliest flagged event per ``ip`` and batch ``time`` as a candidate."""
    trigger = F.min(F.struct("event_time", "category_id", "event_type"))
    return (
        labelled.filter("is_bot")
        .groupBy("ip", F.col("batch_time").alias("time"))
        .agg(trigger.alias("trigger"))
        .select("ip", "time", "trigger.*")
    )


def accept_candidates(
    candidates: DataFrame, ttl: int, entries: DataFrame | None = None
) -> DataFrame:
    """Return the candidates that become entries, with ``time`` renamed to ``listed_at``.

    A candidate is rejected while a previously accepted one, or one of ``entries``, is active.
    """
    if entries is not None:
        checked = with_blocked_until(candidates, entries, "time", ttl)
        candidates = checked.filter(F.isnull("blocked_until")).drop("blocked_until")
    replayed = replay_listings(candidates.withColumn("offer", F.lit(1)), ttl)
    return replayed.filter(F.col("time") == F.col("listed_at")).drop("time", "offer")


def accept_non_overlapping_candidates(
    candidates: DataFrame, ttl: int, entries: DataFrame | None
) -> DataFrame:
    """Like :func:`accept_candidates`, but also reject candidates that overlap a later entry."""
    if entries is not None:
        last_instant = F.timestamp_micros(F.unix_micros(plus_seconds("time", ttl)) - 1)
        with_end_time = candidates.withColumn("_last", last_instant)
        checked = with_blocked_until(with_end_time, entries, "_last", ttl)
        candidates = checked.filter(F.isnull("blocked_until")).select(
            *candidates.columns
        )
    return accept_candidates(candidates, ttl, entries)


def new_entries(
    labelled: DataFrame, ttl: int, entries: DataFrame | None = None
) -> DataFrame:
    """Return the entries created by flagged events, each listed at its ``batch_time``."""
    accepted = accept_candidates(candidates_from_labels(labelled), ttl, entries)
    return _with_expiry(
        accepted.withColumnRenamed("event_time", "first_event_time"), ttl
    )


def put_if_absent(entries: DataFrame, labelled: DataFrame, ttl: int) -> DataFrame:
    """Deduplicate the existing entries and append those from flagged events, marked ``is_new``."""
    existing = _with_expiry(entries, ttl).distinct().withColumn("is_new", F.lit(False))
    return existing.unionByName(
        new_entries(labelled, ttl, entries).withColumn("is_new", F.lit(True))
    )


def with_blocked_until(
    df: DataFrame, entries: DataFrame, time_col: str, ttl: int
) -> DataFrame:
    """Add ``blocked_until``: the latest expiry among the entries active at ``time_col``, or null.

    Overlapping entries are split into disjoint intervals, so each row matches at most one. The
    range join is keyed on IP and time slice. Slices with many entries are subdivided into buckets,
    so each row is compared with only a few nearby intervals.
    """
    width = ttl * MICROS_PER_SECOND // _SLICES_PER_TTL
    slice_keys = ["ip", "_slice"]

    def slice_id(column: str) -> Column:
        return floor_divide(F.unix_micros(column), width)

    def bucket_id(column: str) -> Column:
        bucket = F.floor(
            (F.unix_micros(column) - F.col("_slice") * width) / width * F.col("parts")
        )
        return F.least(F.greatest(bucket, F.lit(0)), F.col("parts") - 1)

    def with_slice(source: DataFrame, column: str) -> DataFrame:
        return source.withColumn("_slice", slice_id(column))

    starts = entries.select("ip", F.col("listed_at").alias("_from")).distinct()
    bucket_args = with_slice(starts, "_from"), slice_keys, _INTERVALS_PER_BUCKET
    next_start = F.lead("_from").over(Window.partitionBy(*slice_keys).orderBy("_from"))
    intervals = (
        starts.withColumn("blocked_until", plus_seconds("_from", ttl))
        .withColumn(
            "_slice",
            F.explode(F.sequence(slice_id("_from"), slice_id("blocked_until"))),
        )
        .withColumn("_to", F.least(next_start, "blocked_until"))
        .filter(slice_id("_to") >= F.col("_slice"))
        .transform(with_parts, *bucket_args)
        .withColumn(
            "_part", F.explode(F.sequence(bucket_id("_from"), bucket_id("_to")))
        )
        .drop("parts")
    )
    bucketed = with_parts(with_slice(df, time_col), *bucket_args).withColumn(
        "_part", bucket_id(time_col)
    )
    in_interval = (F.col("_from") <= F.col(time_col)) & (F.col(time_col) < F.col("_to"))
    joined = lookup_join(
        bucketed, intervals, [*slice_keys, "_part"], "left", where=in_interval
    )
    return joined.select(*df.columns, "blocked_until")


def status_at(entries: DataFrame, now: Column, ttl: int) -> DataFrame:
    """Return each IP's number of inactive entries and its oldest active entry as of ``now``."""
    oldest_active = F.min(
        F.when(F.col("is_live"), F.struct("listed_at", "first_event_time"))
    )
    return (
        entries.select("ip", "listed_at", "first_event_time")
        .distinct()
        .withColumn("is_live", is_live(now, ttl))
        .groupBy("ip")
        .agg(
            F.count_if(~F.col("is_live")).alias("expired_entries"),
            oldest_active.alias("live"),
        )
        .select(
            "ip",
            "expired_entries",
            F.isnotnull("live").alias("is_listed"),
            "live.first_event_time",
            plus_seconds("live.listed_at", ttl).alias("expires_at"),
        )
    )


def size_timeline(entries: DataFrame, ttl: int, step: int = MINUTE) -> DataFrame:
    """Count the IPs listed at each ``tick``, and those newly listed since the previous tick.

    Each entry is exploded into the ticks it covers plus the following one, which avoids sorting
    or joining adjacent ticks.
    """
    start = F.col("first")
    end = F.col("after")
    tick = F.col("tick")
    return (
        entries.select(
            "ip",
            F.unix_seconds(ceil_time("listed_at", step)).alias("first"),
            F.unix_seconds(ceil_time(plus_seconds("listed_at", ttl), step)).alias(
                "after"
            ),
        )
        .withColumn("tick", F.explode(F.sequence(start, end, F.lit(step).cast("long"))))
        .groupBy("ip", "tick")
        .agg(
            F.bool_or(tick < end).alias("listed"),
            F.bool_or(tick > start).alias("was_listed"),
        )
        .filter("listed")
        .groupBy(F.timestamp_seconds(tick).alias("tick"))
        .agg(
            F.count("*").alias("listed_ips"),
            F.count_if(~F.col("was_listed")).alias("newly_listed"),
        )
    )


def find_unlisted_flagged_ips(
    labelled: DataFrame, entries: DataFrame, ttl: int
) -> DataFrame:
    """Return the IPs that were flagged in a batch while they had no active blocklist entry."""
    detections = labelled.filter("is_bot").select("ip", "batch_time").distinct()
    missed_at = F.when(F.isnull("blocked_until"), F.col("batch_time"))
    listed_ips = entries.select("ip", F.lit(True).alias("ever_listed")).distinct()
    return (
        with_blocked_until(detections, entries, "batch_time", ttl)
        .groupBy("ip")
        .agg(
            F.count("*").alias("flaggings"),
            F.count(missed_at).alias("missed"),
            F.min(missed_at).alias("first_missed"),
            F.max(missed_at).alias("last_missed"),
        )
        .filter(F.col("missed") > 0)
        .join(listed_ips, "ip", "left")
        .withColumn("ever_listed", F.isnotnull("ever_listed"))
    )


def _with_expiry(entries: DataFrame, ttl: int) -> DataFrame:
    expires_at = plus_seconds("listed_at", ttl).alias("expires_at")
    return entries.select("ip", "listed_at", "first_event_time", expires_at)
