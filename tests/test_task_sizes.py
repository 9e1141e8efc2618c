"""Check that fan-out steps scale their task count with input size without changing results."""

from __future__ import annotations

import random

import pytest

from clicksieve import Windows
from clicksieve.operators import labelling, skew
from clicksieve.reports import blind_spots, blocklist_tuning, rule_tuning
from tests.builders import event, create_events_df
from tests.work import logged_work


@pytest.fixture
def assert_tasks_follow_input(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    min_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    rows = [
        event(
            rng.randrange(6300, 8100),
            rng.choice(["click", "view"]),
            str(i % (8 * min_tasks)),
        )
        for i in range(150 * min_tasks)
    ]
    events = create_events_df(spark, rows + rows[::5])

    def check_scaling(transform, fanout: int) -> None:
        expected = sorted(transform(events).collect())
        monkeypatch.setattr(skew, "_ROWS_PER_TASK", len(rows) * fanout // min_tasks)
        with logged_work(spark, tmp_path) as metrics:
            assert sorted(transform(events).collect()) == expected
        assert expected and metrics.widest_shuffle >= min_tasks

    return check_scaling


def test_window_sweep_scales_tasks(assert_tasks_follow_input):
    assert_tasks_follow_input(rule_tuning.window_sweep, fanout=17)


def test_trailing_window_misses_scales_tasks(assert_tasks_follow_input):
    assert_tasks_follow_input(blind_spots.trailing_window_misses, fanout=2)


def test_enforcement_backtest_scales_tasks(assert_tasks_follow_input):
    assert_tasks_follow_input(blocklist_tuning.enforcement_backtest, fanout=3)


def test_duplicate_driven_verdicts_scales_tasks(assert_tasks_follow_input):
    assert_tasks_follow_input(blind_spots.duplicate_driven_verdicts, fanout=2)


def test_collect_window_members_scales_tasks(assert_tasks_follow_input):
    assert_tasks_follow_input(
        lambda events: labelling.collect_window_members(events, Windows()), fanout=2
    )
