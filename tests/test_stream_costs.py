"""Check that each detector step shuffles only the affected events, and each of them only once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clicksieve import Windows
from clicksieve.operators.event_table import current_labels, current_windows
from clicksieve.operators.labelling import label_events
from clicksieve.schemas import EVENT
from clicksieve.streaming.labeller import Labeller
from clicksieve.streaming.recovery import (
    backfill_report,
    stop_and_resume,
    stored_windows,
)
from tests.builders import at, event, create_events_df, create_df, rows_of
from tests.work import logged_work

# Distinct events from ten high-volume IPs, all in the same two windows.
BACKLOG = [event(second, ip=f"bot {i}") for second in range(300) for i in range(10)]


def take(spark, output: str, rows: list[tuple], **options) -> Labeller:
    labeller = Labeller(spark, output, **options)
    labeller.events.append(
        create_events_df(spark, rows).coalesce(1), labeller.events.next_batch_id()
    )
    return labeller.follow_events()


def test_relabelling_does_not_shuffle_unaffected_windows(spark, tmp_path, output):
    take(spark, output, BACKLOG + [event(0, "click")] * 4, relabel_all=True)
    with logged_work(spark, tmp_path) as metrics:
        labeller = take(spark, output, [event(1)], relabel_all=True)
    changes = labeller.verdict_turns().filter("batch_no = 1")
    assert (
        rows_of(changes, "ip", "is_bot", "amount", "relabelled")
        == [("a", True, 5, 4)] * 2
    )
    assert rows_of(labeller.labelled.read([1]), "ip", "is_bot") == [("a", True)] * 10
    assert 0 < metrics.shuffled_rows < len(BACKLOG) / 10


def test_new_event_is_shuffled_once_for_all_its_windows(spark, tmp_path, output):
    rows = BACKLOG + [event(0)] * 6 + [event(300)] * 6
    with logged_work(spark, tmp_path) as metrics:
        labelled = take(spark, output, rows, relabel_all=True).labelled.read()
    expected = label_events(create_events_df(spark, rows))
    assert rows_of(labelled, *expected.columns) == rows_of(expected)
    assert labelled.filter("batch_time = window_end").count() == 2 * len(rows)
    assert 0 < metrics.shuffled_rows < 1.5 * len(rows)


def test_backfill_shuffles_only_missed_windows_and_reports_in_one_pass(
    spark, tmp_path, output
):
    for rows in (
        BACKLOG + [event(0)] * 6 + [event(9000)],
        [event(9001)],
        [event(1)] * 5,
    ):
        labeller = take(spark, output, rows)
    assert backfill_report(labeller).filter("late_copies > 0").isEmpty()
    with logged_work(spark, tmp_path) as metrics:
        labeller.backfill()
    assert 0 < metrics.shuffled_rows < len(BACKLOG) / 10

    with logged_work(spark, tmp_path) as metrics:
        report = rows_of(backfill_report(labeller).drop("category_id", "event_type"))
    assert report[:3] == [
        ("a", 0, 0, False, True),
        ("a", 1, 5, None, True),
        ("a", 9000, 0, False, False),
    ]
    assert len(report) == len(BACKLOG) + 4
    assert 0 < metrics.shuffled_rows < 1.5 * len(BACKLOG)


def test_stored_windows_shuffle_each_event_once(spark, tmp_path, output):
    detector = stop_and_resume(create_events_df(spark, BACKLOG), F.lit(at(120)), output)
    with logged_work(spark, tmp_path) as metrics:
        stored = rows_of(
            stored_windows(detector), "amount", "distinct_events", "is_bot"
        )
    assert stored == [(300, 300, True)] * 20
    assert 0 < metrics.shuffled_rows < 1.5 * len(BACKLOG)


def test_current_windows_use_latest_labels_for_out_of_window_events(spark):
    rng = random.Random(0)
    rows = [
        (
            *event(rng.randrange(40))[:4],
            at(5 * rng.randrange(-20, 20)),
            rng.random() < 0.1,
            n,
        )
        for n in range(1500)
    ]
    labelled = create_df(
        spark, rows, f"{EVENT}, window_end timestamp, is_bot boolean, batch_id long"
    )
    by_window = current_labels(labelled).groupBy("ip", "window_end")
    expected = rows_of(by_window.agg(F.count("*"), F.bool_or("is_bot")))
    assert rows_of(current_windows(labelled, Windows(15, 5))) == expected
