"""Tests for batch job outputs and idempotency. Malformed input is synthetic."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from clicksieve import schemas
from clicksieve.jobs import detection, loading, maintenance
from clicksieve.operators.event_table import current_events
from clicksieve.operators.parsing import parse_strict
from clicksieve.sources.archive import TABLES
from clicksieve.storage.tables import Journal, read_table
from tests.builders import (
    FakeBroker,
    at,
    event,
    create_events_df,
    create_df,
    record,
    rows_of,
)


@pytest.fixture
def logs(tmp_path: Path) -> str:
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    (logs_dir / "sound 1.json").write_text(
        "[" + ",\n".join(map(record, range(11))) + "\n]\n"
    )
    (logs_dir / "faulty.json").write_text(f"{record(0, ip='b')},\n\n{{oops}}\n")
    return str(logs_dir)


def create_writes_df(spark, writes):
    rows = [
        (
            batch_id,
            at(batch_id),
            "a",
            at(event_time),
            1000,
            "view",
            at(window_end),
            is_bot,
        )
        for batch_id, event_time, window_end, is_bot in writes
    ]
    return create_df(spark, rows, TABLES["event_writes"])


def test_overlapping_loads_archive_each_message_once(spark, tmp_path, output):
    broker = FakeBroker(spark, tmp_path / "topic")
    broker.send(record(0), record(0), "noise")
    loading.archive_messages(broker.topic.read(spark), output)
    broker.send(record(86_400))
    archived_df = loading.archive_messages(broker.topic.read(spark), output)
    quarantined_df = loading.quarantine_messages(broker.topic.read(spark), output)

    assert rows_of(archived_df, "msg_offset") == [(0,), (1,), (3,)]
    assert rows_of(quarantined_df) == [(0, 2, b"noise", "no_object")]
    partitions = {
        path.name for path in Path(output).glob("events/batch_id=*/event_date=*")
    }
    assert partitions == {"event_date=2024-01-01", "event_date=2024-01-02"}


def test_load_deduplicates_only_against_overlapping_batches(
    spark, tmp_path, output, monkeypatch
):
    broker = FakeBroker(spark, tmp_path / "topic")
    original_read = Journal.read
    read_calls = []

    def spy_read(journal, batch_ids=None):
        if batch_ids is not None:
            read_calls.append(batch_ids := list(batch_ids))
        return original_read(journal, batch_ids)

    monkeypatch.setattr(Journal, "read", spy_read)
    broker.send(*map(record, range(8)))
    for start_offset, end_offset in [(0, 1), (5, 6), (2, 3), (3, 7)]:
        messages_df = broker.topic.read(spark).filter(
            f"msg_offset BETWEEN {start_offset} AND {end_offset}"
        )
        archived_df = loading.archive_messages(messages_df, output)
    assert read_calls == [[], [], [], [2, 1]]
    assert rows_of(archived_df, "msg_offset") == list(zip(range(8)))


def test_json_log_export_round_trip(spark, output):
    events_df = create_events_df(
        spark, [event(0), event(0), event(-5, "表示 ", "a/b", -1)]
    )
    parsed_df = parse_strict(loading.export_json_logs(events_df, output), "line")
    assert rows_of(parsed_df, *schemas.EVENT_KEY) == rows_of(
        events_df, *schemas.EVENT_KEY
    )


def test_clean_export_accounts_for_every_row(spark, output):
    duplicates = [event(5000, arrival=5002), event(5000, arrival=5001)]
    rows = [event(0)] * 11 + duplicates + [event(0, ip=None)]
    for _ in range(2):
        detection.export_clean_traffic(create_events_df(spark, rows), output)
    clean_df, bots_df, incomplete_df = (
        read_table(spark, f"{output}/{name}")
        for name in ("clean", "bot_events", "incomplete")
    )
    assert rows_of(clean_df) == [("a", 5000, 1000, "view", 5001, dt.date(2024, 1, 1))]
    assert (bots_df.count(), incomplete_df.count()) == (11, 1)


def test_late_event_updates_its_window_and_reload_is_idempotent(spark, output):
    rows = [event(0, "click")] * 4 + [event(1), event(2, arrival=2 * 86_400)]
    events_df = create_events_df(spark, rows)
    verdicts = detection.DailyVerdicts(spark, output)
    first_date, skipped_date, last_date = (dt.date(2024, 1, day) for day in (1, 2, 3))
    verdicts.load(events_df, first_date)
    assert rows_of(verdicts.read(), "amount", "is_bot") == [(5, True)] * 2

    for date in (last_date, last_date, first_date):
        verdicts.load(events_df, date)
    expected = [
        ("a", window_end, 6, False, first_date, last_date, True)
        for window_end in (300, 600)
    ]
    assert rows_of(verdicts.read()) == expected
    with pytest.raises(ValueError, match="earlier"):
        verdicts.load(events_df, skipped_date)


def test_merge_labels_is_idempotent(spark, output):
    existing = [
        ("a", "1000", f"2024-01-01 00:00:0{second}", "view", None) for second in (0, 9)
    ]
    existing = create_df(spark, existing, schemas.TEXT_EVENT)
    writes_df = create_writes_df(
        spark, [(1, 0, 300, True), (2, 0, 300, False), (1, 1, 300, True)]
    )
    merged_df = maintenance.merge_labels(writes_df, existing, output)
    assert [row[-2:] for row in rows_of(merged_df)] == [
        ("false", "updated"),
        ("true", "inserted"),
        (None, "unchanged"),
    ]
    stored_rows = rows_of(read_table(spark, f"{output}/event_table"))

    rerun_df = maintenance.merge_labels(writes_df, existing, output)
    assert rows_of(rerun_df, "outcome") == [("unchanged",)] * 3
    assert rows_of(maintenance.create_event_table(existing, output)) == stored_rows
    assert maintenance.create_event_table(
        existing.limit(0), output, reset=True
    ).isEmpty()


def test_merge_rewrites_only_affected_date_partitions(spark, output):
    times = [f"2024-01-0{day} 00:00:00" for day in (1, 2, 3)] + ["no time"]
    existing_df = create_df(
        spark, [("a", "1000", time, "view", None) for time in times], schemas.TEXT_EVENT
    )
    maintenance.create_event_table(existing_df, output)
    maintenance.merge_labels(
        create_writes_df(spark, [(1, 0, 300, True)]), existing_df, output
    )
    rewritten_df = spark.read.parquet(f"{output}/event_table/version=1")
    assert rows_of(rewritten_df, "unix_time") == [(times[0],)]
    stored_rows = rows_of(
        read_table(spark, f"{output}/event_table"), "unix_time", "is_bot"
    )
    assert stored_rows == list(zip(times, ["true", None, None, None]))


def test_compaction_preserves_current_events(spark, output):
    versions = [
        (1, 0, 300, True),
        (2, 0, 300, None),
        (1, 0, 600, False),
        (1, 0, 600, True),
    ]
    writes_df = create_writes_df(spark, versions * 2)
    assert rows_of(maintenance.compact_labels(writes_df, output), "dropped") == [
        (3,),
        (3,),
    ]
    compacted_df = read_table(spark, f"{output}/compacted")
    assert rows_of(current_events(compacted_df)) == rows_of(current_events(writes_df))
    assert rows_of(maintenance.compact_labels(compacted_df, output), "dropped") == [
        (0,),
        (0,),
    ]


def test_migration_records_reason_for_each_quarantined_row(spark, output):
    keys = [("1", "2024-02-30 00:00:00"), ("null", "0"), ("1", "0")]
    existing_df = create_df(
        spark, [("a", *key, "view", "true") for key in keys], schemas.TEXT_EVENT
    )
    assert maintenance.migrate_text_table(existing_df, output).count() == 1
    reasons = rows_of(
        read_table(spark, f"{output}/quarantine"), "category_id", "reason"
    )
    assert reasons == [("1", "unreadable_time"), ("null", "unreadable_category")]
