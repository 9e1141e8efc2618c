from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicksieve.functions import times
from tests.builders import START, at, create_df, rows_of

# 2024-09-29 03:00 UTC: read as local time, this falls in the test session time zone's DST gap.
DST_GAP_OFFSET = 23_511_600


def test_timestamp_formats(spark):
    timestamps = create_df(
        spark, [(at(7.25),), (at(DST_GAP_OFFSET),)], "time timestamp"
    )
    formatters = (
        times.plain_text,
        times.iso_text,
        times.zoned_iso_text,
        times.epoch_text,
    )
    assert rows_of(
        timestamps.select(*(fn("time").alias(fn.__name__) for fn in formatters))
    ) == [
        (
            "2024-01-01 00:00:07",
            "2024-01-01T00:00:07",
            "2024-01-01T00:00:07.250+0000",
            "1704067207",
        ),
        (
            "2024-09-29 03:00:00",
            "2024-09-29T03:00",
            "2024-09-29T03:00:00.000+0000",
            "1727578800",
        ),
    ]


@pytest.mark.parametrize("style", [times.plain_text, times.iso_text, times.epoch_text])
def test_stored_timestamp_formats_round_trip(spark, style):
    timestamp = F.timestamp_seconds("id")
    round_trips = times.parse_stored_timestamp(style(timestamp)).eqNullSafe(timestamp)
    assert spark.range(0, 9_999_999_999, 999_983).filter(~round_trips).isEmpty()


def test_timestamp_rounding_is_consistent_before_epoch(spark):
    timestamps = create_df(
        spark, [(at(-START - 0.5),), (at(0),), (at(0.001),)], "time timestamp"
    )
    round_fns = (times.floor_time, times.ceil_time, times.next_tick)
    assert rows_of(
        timestamps.select(*(fn("time", 10).alias(fn.__name__) for fn in round_fns))
    ) == [
        (-START - 10, -START, -START),
        (0, 0, 10),
        (0, 10, 10),
    ]
