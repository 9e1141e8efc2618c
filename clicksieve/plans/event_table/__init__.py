"""Queries that create, read and maintain the keyed table of labelled events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions import times
from clicksieve.jobs import maintenance
from clicksieve.operators.event_table import current_events, to_text_rows
from clicksieve.schemas import EVENT_KEY
from clicksieve.sources import archive
from clicksieve.storage.workspace import new_folder


def event_table_init(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Create the keyed table from the stored events if it does not exist, and return its rows."""
    stored_events = archive.read(spark, tables, "stored_events")
    return maintenance.create_event_table(stored_events, output or new_folder(spark))


def event_table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the current labelled event for each key from the journal of batch writes."""
    return current_events(archive.read(spark, tables, "event_writes"))


def to_sink_row(spark: SparkSession, tables: str) -> DataFrame:
    """Format the current labelled events as the five string columns an external sink expects."""
    return to_text_rows(event_table_scan(spark, tables))


def render_sink_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Render each distinct event key as text, in every timestamp format the detectors use."""
    events = archive.read_events(spark, tables).select(*EVENT_KEY).distinct()
    return events.select(
        F.col("ip").alias("ip_address"),
        F.col("category_id").cast("string"),
        "event_type",
        times.plain_text("event_time").alias("time_plain"),
        times.epoch_text("event_time").alias("time_epoch"),
        (F.unix_seconds("event_time") * 1000).alias("epoch_millis"),
        times.iso_text("event_time").alias("time_iso"),
        times.zoned_iso_text("event_time").alias("time_iso_zoned"),
    )


def event_table_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert a run's labelled events into the keyed table; newer verdicts overwrite stored ones."""
    writes = archive.read(spark, tables, "event_writes")
    stored_events = archive.read(spark, tables, "stored_events")
    return maintenance.merge_labels(writes, stored_events, output or new_folder(spark))


def event_table_compaction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Drop superseded and duplicate writes from the journal without changing read results."""
    writes = archive.read(spark, tables, "event_writes")
    return maintenance.compact_labels(writes, output or new_folder(spark))


def stored_time_migration(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Migrate the all-string table to a typed schema, deduplicating across timestamp formats."""
    stored_events = archive.read(spark, tables, "stored_events")
    return maintenance.migrate_text_table(stored_events, output or new_folder(spark))
