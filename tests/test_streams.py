"""Tests for streaming jobs other than the detector. Each batch restarts from the checkpoint."""

from __future__ import annotations

from dataclasses import replace

import pytest

from clicksieve import DEFAULTS
from clicksieve.schemas import BLOCKLIST_ENTRY, LABELLED_EVENT
from clicksieve.streaming.clicks import ClickMatching
from clicksieve.streaming.events import ClosedWindowAlerts, Deduplication, WindowCounts
from clicksieve.streaming.sessions import Sessions
from clicksieve.streaming.shared_blocklist import SharedBlocklist, SharedBlocklistJob
from tests.builders import ParquetStreamSource, at, event, rows_of

HIGH_LATENESS_CONFIG = replace(DEFAULTS, lateness=3600)


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a function that adds events and runs the given job until they are processed."""
    source = ParquetStreamSource(spark, tmp_path / "events")

    def run_job(job_class, *events, settings=DEFAULTS, **options):
        source.add(*events)
        return job_class(spark, output, settings).start(source.stream(), **options)

    return run_job


def test_late_event_is_counted_only_in_open_windows(feed):
    feed(WindowCounts, event(10))
    feed(WindowCounts, event(720, ip="b"))
    feed(WindowCounts, event(721, ip="b"))
    job = feed(WindowCounts, event(20), event(310, ip="c"))
    assert rows_of(job.read()) == [
        ("a", 300, 1, 0),
        ("a", 600, 1, 0),
        ("b", 900, 2, 2),
        ("b", 1200, 2, 2),
        ("c", 900, 1, 3),
    ]
    assert rows_of(job.progress(), "batch_id", "late_rows") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
    ]


def test_alert_is_emitted_once_when_window_closes(feed):
    feed(ClosedWindowAlerts, *[event(0)] * 6)
    assert (
        feed(ClosedWindowAlerts, *[event(1)] * 5, event(359, ip="b")).read().isEmpty()
    )
    for second in (360, 361):
        alerts = feed(ClosedWindowAlerts, event(second, ip="b")).read()
        assert rows_of(alerts) == [("a", 300, 11, 0, 11, 1)]


def test_deduplication_state_survives_restart_and_expires(feed):
    feed(Deduplication, event(0, arrival=2), event(0, arrival=1), event(0, "View"))
    feed(Deduplication, event(0, arrival=0), event(5000))
    job = feed(Deduplication, event(5000, arrival=5001))
    deduplicated = rows_of(job.read(), "event_type", "arrival_time")
    assert deduplicated == [("View", 0), ("view", 1), ("view", 5000)]
    assert rows_of(job.progress(), "batch_id", "state_rows") == [(0, 2), (1, 3), (2, 1)]


def test_out_of_order_event_merges_two_open_sessions(spark, feed, output):
    def sessionise(*events):
        job = feed(Sessions, *events)
        return rows_of(
            job.read(), "session_start", "last_event_time", "amount", "categories"
        )

    assert sessionise(event(0), event(650)) == [(0, 0, 1, 1), (650, 650, 1, 1)]
    assert sessionise(event(300, category=5)) == [(0, 650, 3, 2)]
    assert sessionise(event(9000)) == [(0, 650, 3, 2), (9000, 9000, 1, 1)]
    late_events = event(700), event(8399), event(8900, ip="b")
    assert sessionise(*late_events, event(8400)) == [(0, 650, 3, 2), (8400, 9000, 2, 1)]
    assert rows_of(Sessions(spark, output).late.read(), "event_time") == [
        (700,),
        (8399,),
        (8900,),
    ]


def test_shared_blocklist_has_no_duplicate_or_overlapping_entries(spark, feed, output):
    def run_and_read_entries(*events):
        feed(
            SharedBlocklistJob,
            *events,
            blocklist=SharedBlocklist(spark, f"{output}-store"),
        )
        return rows_of(reader.entries(), "ip", "listed_at", "expires_at", "detector")

    reader = SharedBlocklist(spark, f"{output}-store")
    delayed_events = [event(301, ip="b", arrival=301 + 20 * step) for step in range(11)]
    expected = [("a", 5, 605, "arrival"), ("b", 600, 1200, "event_time")]
    assert run_and_read_entries(*[event(1)] * 11, *delayed_events) == expected
    earlier_events = [event(299, ip="b", arrival=600 + 20 * step) for step in range(11)]
    assert run_and_read_entries(*earlier_events) == expected
    assert [reader.look_up("a", at(second)).count() for second in (4, 5, 604, 605)] == [
        0,
        1,
        1,
        0,
    ]


def test_concurrent_detectors_blocklist_an_ip_only_once(spark, tmp_path, output):
    source = ParquetStreamSource(spark, tmp_path / "events")
    blocklist = SharedBlocklist(spark, f"{output}-store")
    source.add(*[event(15, arrival=1)] * 11)
    with SharedBlocklistJob(spark, output, trigger_seconds=0) as job:
        job.start(source.stream(), blocklist).catch_up()
    assert blocklist.entries().count() == blocklist.look_up("a").count() == 1


def test_click_matches_late_arriving_view(feed):
    def match_clicks(*events):
        job = feed(ClickMatching, *events, settings=HIGH_LATENESS_CONFIG)
        return rows_of(job.read(), "click_time", "view_time")

    assert match_clicks(event(7300, "click"), event(6699), event(7300, category=5)) == [
        (7300, None)
    ]
    assert match_clicks(event(6700), event(6700)) == [(7300, 6700)]
    more_clicks = event(7300, "click"), event(7301, "click")
    assert match_clicks(*more_clicks) == [(7300, 6700)] * 2 + [(7301, None)]
    assert match_clicks(event(7301)) == [(7300, 6700)] * 2 + [(7301, 7301)]


def test_existing_output_without_checkpoint_raises(spark, feed, output):
    counts = WindowCounts(spark, output).counts
    counts.append(counts.read(), 0)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        feed(WindowCounts, event(0))
