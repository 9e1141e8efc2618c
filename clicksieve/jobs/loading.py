"""Batch jobs that convert events between raw text and typed tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.times import utc_date
from clicksieve.functions.wire import decode_payload, event_to_json, quote_json
from clicksieve.operators import parsing
from clicksieve.operators.skew import lookup_join
from clicksieve.schemas import EVENT_KEY
from clicksieve.sources.topic import POSITION, Topic
from clicksieve.storage import tables
from clicksieve.storage.workspace import checkpoint

_ARCHIVE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, arrival_time timestamp, event_time timestamp, "
    "category_id int, ip string, event_type string, event_date date"
)
_OFFSETS_FILE = "_offsets.json"


def archive_messages(messages: DataFrame, output: str) -> DataFrame:
    """Append accepted messages to the archive at ``output/events``, partitioned by event date.

    Messages whose partition and offset are already archived are skipped, so loads may overlap.
    Each load records its offset ranges, so deduplication only reads the overlapping loads.
    """
    archive = tables.Journal(messages.sparkSession, f"{output}/events", _ARCHIVE_SCHEMA)
    batch_id = archive.next_batch_id()
    offset_bounds = messages.groupBy("msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    offset_ranges = {
        str(partition): (first, last)
        for partition, first, last in offset_bounds.collect()
    }
    archived_offsets = archive.read(
        _find_overlapping_loads(archive, batch_id, offset_ranges)
    ).select(*POSITION)
    new_messages = messages.join(archived_offsets, list(POSITION), "left_anti")
    parsed = parsing.parse_lenient(new_messages, decode_payload("msg_value"))
    events = parsed.filter(parsing.is_accepted()).withColumn(
        "event_date", utc_date("event_time")
    )

    staging_path = tables.stage(events.to(archive.schema), archive.path, ["event_date"])
    max_offsets = archive.note(batch_id - 1, _OFFSETS_FILE)["reach"] if batch_id else {}
    max_offsets |= {
        partition: max(last, max_offsets.get(partition, last))
        for partition, (_, last) in offset_ranges.items()
    }
    archive.write_note(
        staging_path, _OFFSETS_FILE, {"ranges": offset_ranges, "reach": max_offsets}
    )
    archive.adopt(staging_path, batch_id)
    return archive.read().drop("event_date", "batch_id")


def _find_overlapping_loads(
    archive: tables.Journal,
    before_batch_id: int,
    offset_ranges: Mapping[str, tuple[int, int]],
) -> Iterator[int]:
    """Yield the batch IDs of earlier loads that overlap ``offset_ranges``, newest first.

    Stops once ``reach``, the cumulative maximum offset per partition, is below every given range.
    """
    for batch_id in reversed(range(before_batch_id)):
        metadata = archive.note(batch_id, _OFFSETS_FILE)
        if all(
            metadata["reach"].get(partition, first - 1) < first
            for partition, (first, _) in offset_ranges.items()
        ):
            return
        range_pairs = (
            (offset_ranges[partition], metadata["ranges"][partition])
            for partition in offset_ranges.keys() & metadata["ranges"]
        )
        if any(new[0] <= old[1] and old[0] <= new[1] for new, old in range_pairs):
            yield batch_id


def quarantine_messages(messages: DataFrame, output: str) -> DataFrame:
    """Write every message that :func:`archive_messages` rejects, with its reason and payload."""
    parsed = parsing.parse_lenient(messages, decode_payload("msg_value"))
    rejected = parsed.filter(~parsing.is_accepted()).select(
        *POSITION, "msg_value", "reason"
    )
    return tables.publish(rejected, f"{output}/quarantine")


def load_valid_files(
    lines: DataFrame, output: str, fail_fast: bool = False
) -> DataFrame:
    """Strictly validate every line, load valid files and reject any file with an invalid line.

    Writes typed events from accepted files to ``events`` and all lines from rejected files to
    ``refused``. With ``fail_fast``, an invalid line fails the job instead. Returns one summary
    row per file.
    """
    parsed = parsing.parse_strict(
        lines.select("file_name", "line_no", "line_text"), "line_text"
    )
    if fail_fast:
        position = F.format_string("%s, line %d", "file_name", "line_no")
        parsed = parsing.fail_on_invalid(parsed, position)
    parsed = checkpoint(parsed)

    summary = parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("reason") == parsing.NO_OBJECT).alias("skipped"),
        F.count_if(parsing.is_accepted()).alias("valid"),
        F.count_if(parsing.is_invalid()).alias("invalid"),
        F.min(F.when(parsing.is_invalid(), F.col("line_no"))).alias(
            "first_invalid_line"
        ),
    )
    summary = summary.withColumn("accepted", F.col("invalid") == 0)
    summary = tables.publish(summary, f"{output}/files")

    lines_with_status = lookup_join(
        parsed, summary.select("file_name", "accepted"), ["file_name"]
    )
    tables.publish_routed(
        lines_with_status.filter(parsing.is_accepted() | ~F.col("accepted")),
        F.when(F.col("accepted"), "events").otherwise("refused"),
        output,
        {
            "events": ["file_name", "line_no", *EVENT_KEY],
            "refused": ["file_name", "line_no", "line_text", "reason"],
        },
    )
    return summary


def backfill_topic(events: DataFrame, topic: Topic) -> None:
    """Publish typed events to the topic in the same message format as the ingest job."""
    topic.open_for_publishing(events.sparkSession, resuming=False)
    messages = events.select(
        quote_json(event_to_json()).alias("msg_value"),
        F.lit(None).cast("string").alias("file_name"),
    )
    topic.publish(messages, batch_id=0)


def export_json_logs(events: DataFrame, output: str) -> DataFrame:
    """Write events to ``output/logs`` as JSON Lines in the wire format and read them back."""
    spark = events.sparkSession
    path = f"{output}/logs"
    staging_path = tables.staging_folder(path)
    events.select(event_to_json()).write.text(staging_path)
    return spark.read.text(tables.commit_version(spark, staging_path, path)).toDF(
        "line"
    )
