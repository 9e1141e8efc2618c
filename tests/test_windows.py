from __future__ import annotations

from dataclasses import replace

from clicksieve import DEFAULTS, Gate, Rules, Windows
from clicksieve.operators import arrivals, labelling, windows
from tests.builders import event, create_events_df, rows_of

# One window per case: (clicks, views, other events, categories, expected rate, expected is_bot).
RULE_BOUNDARIES = {
    "ordinary": (1, 3, 0, 2, 1 / 3, False),
    "volume at the limit": (2, 8, 0, 1, 0.25, False),
    "volume alone": (2, 9, 0, 1, 2 / 9, True),
    "ratio at the limit": (3, 1, 0, 1, 3.0, False),
    "ratio alone": (4, 1, 0, 1, 4.0, True),
    "fractional ratio": (7, 2, 0, 1, 3.5, True),
    "categories at the limit": (0, 5, 0, 5, 0.0, False),
    "categories alone": (0, 6, 0, 6, 0.0, True),
    "no views": (10, 0, 0, 1, None, False),
    "no views but volume": (11, 0, 0, 1, None, True),
    "other types count": (0, 0, 11, 1, None, True),
    "all rules": (10, 2, 0, 6, 5.0, True),
}


def test_rule_boundaries(spark):
    rows = [
        event(0, event_type, name, 32 * (i % categories))
        for name, (clicks, views, others, categories, *_) in RULE_BOUNDARIES.items()
        for i, event_type in enumerate(
            ["click"] * clicks + ["view"] * views + ["Click"] * others
        )
    ]
    verdicts = windows.window_verdicts(create_events_df(spark, rows))
    assert set(rows_of(verdicts, "ip", "categories", "rate", "is_bot")) == {
        (name, *case[3:]) for name, case in RULE_BOUNDARIES.items()
    }


def test_windows_are_half_open(spark):
    labelled = labelling.label_events(
        create_events_df(spark, map(event, (0, 299, 300, 600)))
    )
    assert rows_of(labelled, "event_time", "window_end") == [
        (second, end)
        for second, first_end in ((0, 300), (299, 300), (300, 600), (600, 900))
        for end in (first_end, first_end + 300)
    ]


def test_custom_windows_and_thresholds(spark):
    settings = replace(DEFAULTS, rules=Rules(max_events=1), windows=Windows(30, 10))
    verdicts = windows.window_verdicts(
        create_events_df(spark, [event(0), event(25)]), settings
    )
    expected = [(end, end == 30) for end in range(10, 60, 10)]
    assert rows_of(verdicts, "window_end", "is_bot") == expected


def test_overlapping_windows_can_label_an_event_differently(spark):
    events = create_events_df(spark, map(event, [*range(6), *range(300, 305), 600]))
    labels = [is_bot for (is_bot,) in rows_of(labelling.label_events(events), "is_bot")]
    assert (len(labels), sum(labels)) == (24, 11)
    assert rows_of(
        labelling.mark_bot_events(events).filter("NOT is_bot"), "event_time"
    ) == [(600,)]


def test_admission_range_is_forward_looking_and_inclusive(spark):
    events = create_events_df(
        spark, [event(second, arrival=90) for second in (98, 99, 100, 110, 111)]
    )
    assert rows_of(arrivals.filter_admitted_events(events, Gate()), "event_time") == [
        (100,),
        (110,),
    ]
    assert arrivals.filter_admitted_events(events, Gate(lookback=1)).count() == 3


def test_early_events_carry_over_to_first_eligible_batch(spark):
    event_times = 99, 110, 111, 120, 121
    events = create_events_df(
        spark, [event(second, arrival=99.9) for second in event_times]
    )
    admitted = arrivals.filter_admitted_events_with_carry_over(events, Gate())
    assert rows_of(admitted, "event_time", "batch_time", "carried") == [
        (110, 100, False),
        (111, 110, True),
        (120, 110, True),
        (121, 120, True),
    ]


def test_arrival_windows_ignore_event_time(spark):
    rows = [event(86_400 * day, arrival=min(day, 9)) for day in range(11)]
    verdicts = arrivals.arrival_verdicts(create_events_df(spark, rows))
    assert rows_of(verdicts) == [
        ("a", 5, 5, False),
        ("a", 10, 11, True),
        ("a", 15, 6, False),
    ]
