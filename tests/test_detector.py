"""Detector tests. Unless noted otherwise, each run simulates a restart from on-disk state only."""

from __future__ import annotations

import datetime as dt
import random
import shutil
import time
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from clicksieve import DEFAULTS
from clicksieve.operators.blocklist import blocklist_history
from clicksieve.operators.event_table import to_text_rows
from clicksieve.operators.labelling import mark_bot_events
from clicksieve.storage.tables import Journal
from clicksieve.streaming.labeller import Labeller
from clicksieve.streaming.recovery import stop_and_resume
from tests.builders import FakeBroker, at, event, create_events_df, rows_of


@pytest.fixture
def broker(spark, tmp_path) -> FakeBroker:
    return FakeBroker(spark, tmp_path / "topic")


def verdicts(detector) -> list[str]:
    return [is_bot for _, is_bot in rows_of(detector.read(), "unix_time", "is_bot")]


def test_restart_during_temporarily_flagged_window_adds_no_blocklist_entries(
    spark, output
):
    events_df = create_events_df(
        spark, [event(1, "click")] * 4 + [event(2), event(200)]
    )
    assert (
        stop_and_resume(events_df, F.lit(at(120)), output).blocklist.entries().isEmpty()
    )


def test_backfill_reads_only_batches_for_affected_windows(spark, output, monkeypatch):
    labeller = Labeller(spark, output)
    original_read = Journal.read
    read_batch_ids = []

    def spy_read(journal, batch_ids=None):
        if journal.path == labeller.events.path:
            read_batch_ids.extend(batch_ids)
        return original_read(journal, batch_ids)

    def ingest_batch(*event_times: int) -> None:
        batch_df = create_events_df(spark, list(map(event, event_times)))
        labeller.events.append(batch_df, labeller.events.next_batch_id())
        Labeller(spark, output).follow_events()

    def run_backfill() -> set[tuple]:
        read_batch_ids.clear()
        return set(rows_of(Labeller(spark, output).backfill(), "event_time", "is_bot"))

    monkeypatch.setattr(Journal, "read", spy_read)
    ingest_batch(10)
    ingest_batch(*[3010] * 6)
    ingest_batch(9010)
    ingest_batch(9011)
    labeller.compact()
    ingest_batch(3011, 3011)
    assert run_backfill() == {(3011, False)}
    assert read_batch_ids == [1, 4]
    # Simulate a retention job by deleting the compacted batches whose windows have closed.
    for batch_id in labeller.labelled.batch_ids():
        if labeller.labelled.horizon(batch_id) <= 1:
            shutil.rmtree(f"{labeller.labelled.path}/batch_id={batch_id}")
    ingest_batch(3012, 3012, 3012)
    assert run_backfill() == {(3010, True), (3011, True), (3012, True)}
    assert read_batch_ids == [1, 4, 5]


def test_micro_batch_results_match_batch_job(spark, output):
    rng = random.Random(0)
    rows = [
        event(
            rng.randrange(3000),
            rng.choice(["click"] * 3 + ["view"]),
            str(rng.randrange(12)),
        )
        for _ in range(450)
    ]
    with Labeller(
        spark, output, replace(DEFAULTS, lateness=None), trigger_seconds=0
    ) as labeller:
        labeller.follow_events()
        for batch_id, batch_rows in enumerate(
            [rows[:250], [], rows[250:350], rows[350:]]
        ):
            labeller.compact()
            labeller.events.append(create_events_df(spark, batch_rows), batch_id)
            labeller.catch_up()
    expected_df = to_text_rows(
        mark_bot_events(create_events_df(spark, rows))
    ).distinct()
    assert rows_of(labeller.read()) == rows_of(expected_df)
    assert not labeller.verdict_turns().filter("NOT is_bot").isEmpty()
