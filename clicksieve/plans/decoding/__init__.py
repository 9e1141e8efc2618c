"""Individual decoding steps from raw bytes to typed events, for tracing a record through parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions import addresses, times, wire
from clicksieve.operators.parsing import is_accepted, parse_lenient, parse_strict
from clicksieve.schemas import EVENT_KEY, TEXT_KEY
from clicksieve.sources import archive
from clicksieve.sources.topic import POSITION


def decode_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each message's value as text."""
    messages = archive.topic(tables).read(spark)
    return messages.select(*POSITION, wire.decode_payload("msg_value").alias("text"))


def strip_backslashes(spark: SparkSession, tables: str) -> DataFrame:
    """Strip the backslashes added by transport escaping from each message's text."""
    return decode_payload(spark, tables).withColumn(
        "text", wire.strip_backslashes("text")
    )


def extract_json_object(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the substring of each message that is parsed as JSON, or null if there is none."""
    json_text = F.nullif(wire.object_span("text"), F.lit(""))
    return strip_backslashes(spark, tables).select(*POSITION, json_text.alias("span"))


def parse_json_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each message in lenient mode and return its event or rejection reason."""
    return _event_or_reason(parse_lenient(decode_payload(spark, tables), "text"))


def parse_json_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each message in strict mode and return its event or rejection reason."""
    return _event_or_reason(parse_strict(decode_payload(spark, tables), "text"))


def drop_unparsed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the messages that the main detector accepts, with their original bytes."""
    parsed = parse_lenient(
        archive.topic(tables).read(spark), wire.decode_payload("msg_value")
    )
    return parsed.filter(is_accepted()).select(*POSITION, "msg_value")


def flatten_event(spark: SparkSession, tables: str) -> DataFrame:
    """Return each accepted log line as typed columns, with its source file and line number."""
    parsed = parse_lenient(archive.read_lines(spark, tables), "line_text")
    return parsed.filter(is_accepted()).select("file_name", "line_no", *EVENT_KEY)


def epoch_to_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Parse stored rows with numeric times; ``event_time`` is null for invalid epoch seconds."""
    numeric_rows = archive.read(spark, tables, "stored_events").filter(
        F.col("unix_time").rlike(r"^[0-9]+\z")
    )
    event_time = times.from_epoch_seconds(F.col("unix_time").try_cast("long"))
    return numeric_rows.select(*TEXT_KEY, event_time.alias("event_time"))


def timestamp_to_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Convert event times to epoch seconds and arrival times to epoch milliseconds."""
    return archive.read_events(spark, tables).select(
        "ip",
        F.unix_seconds("event_time").alias("unix_time"),
        F.unix_millis("arrival_time").alias("arrival_millis"),
    )


def timestamp_text_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Format each event time as the main detector stores it, then parse it back."""
    return (
        archive.read_events(spark, tables)
        .select("ip", "event_time", times.plain_text("event_time").alias("stored_text"))
        .withColumn("read_back", times.parse_stored_timestamp("stored_text"))
    )


def timestamp_to_iso(spark: SparkSession, tables: str) -> DataFrame:
    """Format event times as short ISO strings and arrival times as zoned ISO strings."""
    return archive.read_events(spark, tables).select(
        "ip",
        times.iso_text("event_time").alias("event_iso"),
        times.zoned_iso_text("arrival_time").alias("arrival_iso"),
    )


def id_to_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Map each product user id to its synthetic IP, to trace a flag back to the account."""
    users = (
        archive.read(spark, tables, "events")
        .filter(F.col("user_id") >= 0)
        .select("user_id")
    )
    return users.distinct().withColumn("ip", addresses.id_to_ip("user_id"))


def _event_or_reason(parsed: DataFrame) -> DataFrame:
    fields = (F.when(is_accepted(), F.col(name)).alias(name) for name in EVENT_KEY)
    return parsed.select(*POSITION, *fields, "reason")
