from __future__ import annotations

from dataclasses import replace

import pytest

from clicksieve import DEFAULTS, Rules
from clicksieve.operators.windows import flagged_windows
from clicksieve.sources.synthetic import TrafficConfig, generate, generate_stream
from tests.builders import START, rows_of, to_pandas

# Generated users never visit more than 10 categories, so this config flags only bots.
CATEGORY_RULE_ONLY_CONFIG = replace(
    DEFAULTS, rules=Rules(max_events=10**6, max_ratio=10**6, max_categories=10)
)


def test_default_traffic(spark):
    events = to_pandas(generate(spark, TrafficConfig(), START))
    users, bots = (
        events[events.ip.str.startswith(prefix)] for prefix in ("172.10.", "172.20.")
    )
    assert (len(users), len(bots), users.ip.nunique()) == (30_000, 150, 1000)
    assert set(users.groupby("event_time").ip.nunique()) == {100}
    assert set(bots.event_time.dt.second % 2) == {0}
    assert set(users.category_id) == set(range(1000, 1010))
    assert set(bots.category_id) == set(range(1000, 1020))
    assert (users.event_type == "click").mean() == pytest.approx(0.25, abs=0.01)
    assert (bots.event_type == "click").mean() == pytest.approx(0.75, abs=0.11)


def test_category_rule_flags_exactly_the_generated_bots(spark):
    flagged = flagged_windows(
        generate(spark, TrafficConfig(bots=2), START), CATEGORY_RULE_ONLY_CONFIG
    )
    assert rows_of(flagged.select("ip").distinct()) == [
        ("172.20.0.0",),
        ("172.20.0.1",),
    ]
