"""Readers for the archive, which stores each table as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from clicksieve import schemas
from clicksieve.functions import all_not_null
from clicksieve.functions.addresses import id_to_ip
from clicksieve.functions.times import MICROS_PER_SECOND, floor_time
from clicksieve.functions.wire import (
    END_MARKER,
    STRICT_JSON_OPTIONS,
    cast_variant_if_type,
    add_end_marker,
)
from clicksieve.operators.skew import spread
from clicksieve.sources.topic import FolderTopic
from clicksieve.storage.files import streamable_path

TABLES = {
    "ad_events": schemas.RECEIVED_EVENT,
    "unsynced_events": schemas.RECEIVED_EVENT,
    "topic_messages": schemas.MESSAGE,
    "log_lines": schemas.LOG_LINE,
    "event_writes": f"batch_id bigint, {schemas.LABELLED_EVENT}",
    "stored_events": schemas.TEXT_EVENT,
    "blocklist_entries": schemas.BLOCKLIST_ENTRY,
    "ip_labels": schemas.IP_LABEL,
}


def table_path(archive_path: str, name: str) -> str:
    return f"{archive_path}/{name}.parquet"


def read(spark: SparkSession, archive_path: str, name: str) -> DataFrame:
    """Read a table unmodified, skipping schema inference for those in :data:`TABLES`."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(archive_path, name))


def read_stream(spark: SparkSession, archive_path: str, name: str) -> DataFrame:
    """Stream a table from :data:`TABLES`. The first micro-batch contains the entire backlog."""
    return spark.readStream.schema(TABLES[name]).parquet(
        streamable_path(table_path(archive_path, name))
    )


def complete_events(events: DataFrame) -> DataFrame:
    """Drop events with a null in any of the four key columns."""
    return events.filter(all_not_null(schemas.EVENT_KEY))


def read_events(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read ``ad_events``, dropping events with null key columns."""
    return complete_events(read(spark, archive_path, "ad_events"))


def stream_events(spark: SparkSession, archive_path: str) -> DataFrame:
    """Stream ``ad_events``, dropping events with null key columns."""
    return complete_events(read_stream(spark, archive_path, "ad_events"))


def read_labels(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the manually reviewed IP labels."""
    return read(spark, archive_path, "ip_labels")


def read_lines(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived log lines with enough partitions to parse them on every core."""
    return spread(read(spark, archive_path, "log_lines"), ["file_name", "line_no"])


def topic(archive_path: str, max_batch_bytes: int | None = None) -> FolderTopic:
    """Return a topic backed by the exported messages, for use in place of Kafka."""
    return FolderTopic(
        table_path(archive_path, "topic_messages"), max_batch_bytes=max_batch_bytes
    )


def read_product_events(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the product analytics table ``events`` and apply :func:`adapt_product_events`."""
    return adapt_product_events(read(spark, archive_path, "events"))


def adapt_product_events(
    df: DataFrame, first_category: int = 1000, num_categories: int = 8
) -> DataFrame:
    """Convert ``(ts, user_id, event_type, props)`` rows to the detector's event schema.

    The user ID is mapped to an IP, and the integer ``k`` in the JSON object ``props`` is bucketed
    into ``num_categories`` categories. Rows where either is missing or negative are dropped.
    """
    event_time = F.col("ts")
    if isinstance(df.schema["ts"].dataType, TimestampNTZType):
        since_epoch = event_time - F.lit("1970-01-01").cast("timestamp_ntz")
        event_time = F.timestamp_micros(
            (since_epoch.cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("long")
        )
    # The ``inline`` generator blocks predicate pushdown, so filters do not re-parse ``props``.
    props_schema = f"k variant, `{END_MARKER}` boolean"
    properties = F.inline(
        F.array(F.from_json(add_end_marker("props"), props_schema, STRICT_JSON_OPTIONS))
    )
    k = cast_variant_if_type(F.col("k"), "BIGINT", "long")
    return (
        df.filter(
            (F.col("user_id") >= 0) & F.isnotnull("ts") & F.isnotnull("event_type")
        )
        .select("user_id", "ts", "event_type", properties)
        .filter(F.col(f"`{END_MARKER}`") & (k >= 0))
        .select(
            id_to_ip("user_id").alias("ip"),
            floor_time(event_time, 1).alias("event_time"),
            (first_category + k % num_categories).cast("int").alias("category_id"),
            "event_type",
        )
    )
