from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clicksieve import Settings, Windows
from clicksieve.jobs import maintenance
from clicksieve.operators import blocklist
from clicksieve.reports.blocklist_tuning import enforcement_backtest
from clicksieve.schemas import BLOCKLIST_ENTRY, LABELLED_EVENT
from clicksieve.session import overridden
from clicksieve.storage.tables import read_table
from tests.builders import at, event, create_events_df, create_df, rows_of

TTL = 600


def create_candidates_df(spark, candidates):
    return create_df(
        spark, [(ip, at(time)) for ip, time in candidates], "ip string, time timestamp"
    )


def create_entries_df(spark, entries):
    return create_df(
        spark, [(ip, at(0), at(time)) for ip, time in entries], BLOCKLIST_ENTRY
    )


def test_later_candidates_do_not_extend_entry_ttl(spark):
    candidates_df = create_candidates_df(
        spark, [("a", time) for time in (0, 300, 599, 600, 900, 1300)]
    )
    assert rows_of(blocklist.accept_candidates(candidates_df, TTL)) == [
        ("a", 0),
        ("a", 600),
        ("a", 1300),
    ]


def test_per_ip_state_persists_across_arrow_batches(spark):
    rng = random.Random(0)
    candidates = sorted(
        {(str(rng.randrange(9)), rng.randrange(40_000) / 2) for _ in range(2000)}
    )
    expected = []
    for ip, time in candidates:
        if not expected or expected[-1][0] != ip or time >= expected[-1][1] + TTL:
            expected.append((ip, time))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            rows_of(
                blocklist.accept_candidates(
                    create_candidates_df(spark, candidates), TTL
                )
            )
            == expected
        )


def test_overlapping_entries_return_one_row_with_latest_expiry(spark):
    entries_df = create_entries_df(spark, [("a", 0), ("a", 0), ("a", 30), ("b", 5000)])
    lookups = [("a", time) for time in (-1, 0, 29, 30, 629.5, 630)]
    lookups = create_candidates_df(spark, [*lookups, (None, 0)])
    result_df = blocklist.with_blocked_until(lookups, entries_df, "time", TTL)
    assert [expiry for *_, expiry in rows_of(result_df)] == [
        None,
        600,
        600,
        630,
        630,
        None,
        None,
    ]


def test_many_entries_for_one_ip_match_brute_force_lookup(spark):
    rng = random.Random(2)
    listing_times = [rng.randrange(2400) / 8 for _ in range(400)] + [1000, 2000]
    lookup_times = sorted(rng.randrange(-80, 24_000) / 8 for _ in range(3000))
    expected = [
        max(
            (start + TTL for start in listing_times if start <= time < start + TTL),
            default=None,
        )
        for time in lookup_times
    ]
    entries_df = create_entries_df(spark, [("a", time) for time in listing_times])
    lookups_df = create_candidates_df(spark, [("a", time) for time in lookup_times])
    result_df = blocklist.with_blocked_until(lookups_df, entries_df, "time", TTL)
    assert [expiry for *_, expiry in rows_of(result_df)] == expected


def test_merge_blocklist_is_idempotent(spark, output):
    rows = [
        (at(time), "a", at(1), 1000, "view", at(300), True)
        for time in (0, 500, 700, 1200)
    ]
    writes_df = create_df(spark, rows, LABELLED_EVENT)
    entries_df = create_entries_df(spark, [("a", -10)])
    merged_df = maintenance.merge_blocklist(writes_df, entries_df, output, TTL)
    assert rows_of(merged_df, "listed_at", "is_new") == [(-10, False), (700, True)]
    stored_rows = rows_of(read_table(spark, f"{output}/blocklist"))

    assert (
        maintenance.merge_blocklist(writes_df, entries_df, output, TTL)
        .filter("is_new")
        .isEmpty()
    )
    assert rows_of(read_table(spark, f"{output}/blocklist")) == stored_rows


def test_sweep_publishes_one_active_entry_per_ip(spark, output):
    entries_df = create_entries_df(
        spark, [("a", 0), ("a", 500), ("a", 550), ("b", 0), ("c", 601)]
    )
    maintenance.sweep_blocklist(entries_df, output, TTL, now=F.lit(at(600)))
    assert rows_of(read_table(spark, f"{output}/blocklist")) == [("a", 0, 500, 1100)]


@pytest.mark.parametrize(
    "windows, ttl", [(Windows(300, 100), 400), (Windows(200, 200), 200)]
)
def test_backtest_matches_sequential_simulation(spark, windows, ttl):
    rng = random.Random(1)
    event_times = [int(rng.triangular(0, 9000)) for _ in range(420)]
    listing_times = []

    def is_blocked(time: int) -> bool:
        return any(listed_at <= time < listed_at + ttl for listed_at in listing_times)

    for window_end in range(0, 10_000, windows.slide):
        window_times = (
            time
            for time in event_times
            if window_end - windows.length <= time < window_end
        )
        allowed_times = [time for time in window_times if not is_blocked(time)]
        if len(allowed_times) > 10 and not is_blocked(window_end):
            listing_times.append(window_end)
    blocked_count = sum(map(is_blocked, event_times))

    settings = Settings(windows=windows, blocklist_ttl=ttl)
    assert rows_of(
        enforcement_backtest(create_events_df(spark, map(event, event_times)), settings)
    ) == [
        (
            "a",
            len(listing_times),
            listing_times[0],
            listing_times[-1],
            blocked_count,
            len(event_times) - blocked_count,
        )
    ]
