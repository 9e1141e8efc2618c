"""Ingestion and export queries for log files, the topic and the typed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.jobs import loading
from clicksieve.operators.parsing import is_accepted, parse_lenient
from clicksieve.reports import delivery
from clicksieve.sources import archive
from clicksieve.sources.topic import FolderTopic
from clicksieve.storage.files import make_folder
from clicksieve.storage.tables import publish
from clicksieve.storage.workspace import new_folder


def topic_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the archived events to a new topic as quoted messages for a detector to consume."""
    topic = FolderTopic(f"{output or new_folder(spark)}/topic")
    loading.backfill_topic(archive.read_events(spark, tables), topic)
    return topic.published(spark).select("topic", F.col("msg_value").cast("string"))


def archive_topic_events(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the topic in lenient mode into a typed event archive partitioned by date."""
    return loading.archive_messages(
        archive.topic(tables).read(spark), output or new_folder(spark)
    )


def quarantine_bad_messages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages rejected by the lenient parser, with the reason and original bytes."""
    messages = archive.topic(tables).read(spark)
    return loading.quarantine_messages(messages, output or new_folder(spark))


def quarantine_bad_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine log lines rejected by the lenient parser, with file, line number and reason."""
    rejected = parse_lenient(archive.read_lines(spark, tables), "line_text").filter(
        ~is_accepted()
    )
    lines = rejected.select("file_name", "line_no", "line_text", "reason")
    return publish(lines, f"{output or new_folder(spark)}/quarantine")


def validate_log_files_strict(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load only the log files in which every record is valid; return a summary of each file."""
    return loading.load_valid_files(
        archive.read_lines(spark, tables), output or new_folder(spark)
    )


def export_json_logs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the archived events as log files in the JSON wire format and return the lines."""
    return loading.export_json_logs(
        archive.read_events(spark, tables), output or new_folder(spark)
    )


def export_product_logs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the product analytics events as click logs that the ingest job accepts."""
    events = archive.read_product_events(spark, tables)
    return loading.export_json_logs(events, output or new_folder(spark))


def topic_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the missing offset ranges that a consumer tolerating data loss silently skips."""
    return delivery.offset_gaps(archive.read(spark, tables, "topic_messages"))


def ingest_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of each log file has reached the topic after an interrupted ingest."""
    lines = archive.read(spark, tables, "log_lines")
    messages = archive.topic(tables).read(spark)
    return delivery.reconcile_files(lines, messages)
