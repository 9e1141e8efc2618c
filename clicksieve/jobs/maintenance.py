"""Maintenance jobs for the keyed event table and the blocklist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.times import (
    date_slot,
    plus_seconds,
    parse_stored_timestamp,
    utc_date,
)
from clicksieve.operators import blocklist, event_table
from clicksieve.storage.tables import (
    current_version,
    publish,
    publish_partitions,
    read_table,
)
from clicksieve.storage.workspace import checkpoint


def create_event_table(
    initial_df: DataFrame, output_dir: str, reset: bool = False
) -> DataFrame:
    """Create the text table ``output/event_table`` from ``initial`` and return its content.

    An existing table is kept unless ``reset`` is set.
    """
    spark = initial_df.sparkSession
    path = f"{output_dir}/event_table"
    if reset or current_version(spark, path) is None:
        publish_partitions(initial_df, _row_date_slot(), path, keep_others=False)
    return read_table(spark, path)


def merge_labels(
    writes_df: DataFrame, initial_df: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a run's labelled events into the text table ``output/event_table``.

    The table starts from ``initial`` if it does not exist yet. It is stored by date, and only the
    dates that the run touches are read and written again. ``outcome`` tells what this merge did to
    each row.
    """
    spark = writes_df.sparkSession
    path = f"{output_dir}/event_table"
    updates = checkpoint(
        event_table.to_text_rows(event_table.current_events(writes_df))
    )
    days = {day for (day,) in updates.select(_row_date_slot()).distinct().collect()}
    unchanged_outcome = {"outcome": F.lit("unchanged")}
    if current_version(spark, path) is None:
        is_affected = _row_date_slot().isin(*days)
        merged = event_table.upsert_text_rows(initial_df.filter(is_affected), updates)
        all_rows = merged.unionByName(
            initial_df.filter(~is_affected).withColumns(unchanged_outcome)
        )
        return publish_partitions(all_rows, _row_date_slot(), path, remarks=["outcome"])
    merged = event_table.upsert_text_rows(
        read_table(spark, path, lambda day: day in days), updates
    )
    rewritten = publish_partitions(merged, _row_date_slot(), path, remarks=["outcome"])
    unaffected = read_table(spark, path, lambda day: day not in days)
    return rewritten.unionByName(unaffected.withColumns(unchanged_outcome))


def compact_labels(writes_df: DataFrame, output_dir: str) -> DataFrame:
    """Drop superseded and duplicate journal rows and write the rest to ``output_dir/compacted``."""
    return publish(
        event_table.current_labels(writes_df),
        f"{output_dir}/compacted",
        remarks=["dropped"],
    )


def migrate_text_table(source_df: DataFrame, output_dir: str) -> DataFrame:
    """Migrate the event table to a typed schema, deduplicating events across timestamp formats.

    The result is written to ``output_dir/events``, and invalid rows to ``output_dir/quarantine``.
    """
    parsed = event_table.parse_text_rows(source_df)
    invalid_rows = parsed.filter(F.isnotnull("reason")).select(
        *source_df.columns, "reason"
    )
    publish(invalid_rows, f"{output_dir}/quarantine")

    has_true, has_false = (
        F.count_if(F.col("is_bot") == label) > 0 for label in ("true", "false")
    )
    merged = (
        parsed.filter(F.isnull("reason"))
        .groupBy(
            F.col("ip_address").alias("ip"),
            "event_time",
            F.col("category").alias("category_id"),
            "event_type",
        )
        .agg(
            F.count("*").alias("source_rows"),
            has_true.alias("is_bot"),
            (has_true & has_false).alias("conflicting"),
        )
    )
    return publish(merged, f"{output_dir}/events")


def merge_blocklist(
    writes_df: DataFrame, initial_df: DataFrame, output_dir: str, ttl: int
) -> DataFrame:
    """Insert flagged IPs, if absent, into ``output_dir/blocklist`` (seeded from ``initial_df``)."""
    path = f"{output_dir}/blocklist"
    merged = blocklist.put_if_absent(
        _read_table_or_initial(initial_df, path), writes_df, ttl
    )
    return publish(merged, path, remarks=["is_new"])


def sweep_blocklist(
    entries_df: DataFrame, output_dir: str, ttl: int, now: Column | None = None
) -> DataFrame:
    """Write one active entry per IP to ``output_dir/blocklist`` and return every IP's status.

    ``now`` defaults to the latest ``listed_at`` timestamp.
    """
    if now is None:
        (latest_micros,) = entries_df.agg(F.max(F.unix_micros("listed_at"))).first()
        now = F.timestamp_micros(F.lit(latest_micros).cast("long"))
    status = publish(blocklist.status_at(entries_df, now, ttl), f"{output_dir}/sweep")
    active_entries = status.filter("is_listed").select(
        "ip",
        "first_event_time",
        plus_seconds("expires_at", -ttl).alias("listed_at"),
        "expires_at",
    )
    publish(active_entries, f"{output_dir}/blocklist")
    return status


def _row_date_slot() -> Column:
    return date_slot(utc_date(parse_stored_timestamp("unix_time")))


def _read_table_or_initial(initial_df: DataFrame, path: str) -> DataFrame:
    spark = initial_df.sparkSession
    return read_table(spark, path) if current_version(spark, path) else initial_df
