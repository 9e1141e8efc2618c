"""Measure the impact of the streaming detectors' time handling using archived events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import DAY, DEFAULTS, HOUR, MINUTE, Settings
from clicksieve.functions.rules import by_volume, is_bot, sum_where, sum_columns
from clicksieve.functions.times import (
    floor_divide,
    floor_time,
    seconds_between,
    utc_date,
)
from clicksieve.operators.arrivals import arrival_batch_time, is_admitted
from clicksieve.operators.windows import (
    finalize_measures,
    pane_start,
    partial_aggregate,
    window_ends,
)
from clicksieve.reports.grid import ParameterGrid


def lateness_sweep(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    watermark_delays: Sequence[int] = (0, MINUTE, 10 * MINUTE, HOUR, DAY),
) -> DataFrame:
    """Count events dropped from none, some or all of their windows, per delay and arrival date.

    An event is dropped from any window already closed by the watermark: the maximum event time
    in earlier batches minus the delay. That running maximum is computed within each hour and
    then across the hourly maxima, so the only global sort is over one row per hour.
    """
    windows = settings.windows
    pane_counts = (
        events.groupBy(
            F.unix_seconds(arrival_batch_time(settings.gate)).alias("batch"),
            utc_date("arrival_time").alias("arrival_date"),
            F.unix_seconds(pane_start("event_time", windows)).alias("pane"),
        )
        .agg(
            F.count("*").alias("amount"),
            F.max(F.unix_seconds("event_time")).alias("newest"),
        )
        .withColumn("hour", floor_divide("batch", HOUR))
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_max = F.max(F.max("newest")).over(
        Window.orderBy("hour").rowsBetween(*preceding_frame)
    )
    prior_max_by_hour = pane_counts.groupBy("hour").agg(prior_max.alias("carry"))
    prior_batches_window = (
        Window.partitionBy("hour").orderBy("batch").rangeBetween(*preceding_frame)
    )
    with_max_event_time = pane_counts.join(prior_max_by_hour, "hour").withColumn(
        "mark", F.greatest("carry", F.max("newest").over(prior_batches_window))
    )

    lateness = F.coalesce(
        F.col("mark") - F.col("allowance_seconds") - F.col("pane"), F.lit(0)
    )
    first_window_closed = lateness >= windows.slide
    last_window_closed = lateness >= windows.length
    return (
        ParameterGrid(["allowance_seconds"], zip(watermark_delays))
        .expand(with_max_event_time)
        .groupBy("allowance_seconds", "arrival_date")
        .agg(
            sum_where(~first_window_closed, "amount").alias("kept_both"),
            sum_where(first_window_closed & ~last_window_closed, "amount").alias(
                "lost_one"
            ),
            sum_where(last_window_closed, "amount").alias("lost_both"),
        )
    )


def gate_losses(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    lookbacks: Sequence[int] = (0, 10, MINUTE),
) -> DataFrame:
    """Count events before, within and after the gate's time range, per lookback and arrival hour.

    ``unseen_ips`` counts the IPs whose events were all filtered out.
    """
    gate = settings.gate
    offset_seconds = seconds_between(arrival_batch_time(gate), "event_time")
    outcomes = [
        F.struct(
            F.lit(lookback).alias("lookback_seconds"),
            F.count_if(offset_seconds < -lookback).alias("behind"),
            F.count_if(offset_seconds.between(-lookback, gate.horizon)).alias("passed"),
            F.count_if(offset_seconds > gate.horizon).alias("ahead"),
        )
        for lookback in lookbacks
    ]
    return (
        events.groupBy(floor_time("arrival_time", HOUR).alias("arrival_hour"), "ip")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("arrival_hour", F.inline("outcomes"))
        .groupBy("lookback_seconds", "arrival_hour")
        .agg(
            *sum_columns("behind", "passed", "ahead"),
            F.count_if(F.col("passed") == 0).alias("unseen_ips"),
        )
    )


def detector_agreement(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """For each flagged IP, count the flags from each detector and the detectors that flag it.

    A single scan assigns each event to its windows for all three detectors.
    """
    batch_time = arrival_batch_time(settings.gate)
    ends_by_detector = {
        "event_time_flags": window_ends("event_time", settings.windows),
        "gated_flags": [F.when(is_admitted(settings.gate, batch_time), batch_time)],
        "arrival_flags": window_ends("arrival_time", settings.arrival_windows),
    }
    window_assignments = [
        F.struct(F.lit(detector).alias("detector"), end.alias("window_end"))
        for detector, name in enumerate(ends_by_detector)
        for end in ends_by_detector[name]
    ]
    uses_all_rules = F.col("detector") == 0
    keys = ["ip", "detector", "window_end"]
    windowed_events = (
        events.select("*", F.inline(F.array(*window_assignments)))
        .filter(F.isnotnull("window_end"))
        .withColumn(
            "category_id", F.when(uses_all_rules, F.col("category_id")).otherwise(0)
        )
    )
    flag_counts = (
        F.count_if(F.col("detector") == i).alias(name)
        for i, name in enumerate(ends_by_detector)
    )
    return (
        finalize_measures(partial_aggregate(windowed_events, keys), keys)
        .filter(
            F.when(uses_all_rules, is_bot(settings.rules)).otherwise(
                by_volume(settings.rules)
            )
        )
        .groupBy("ip")
        .agg(*flag_counts)
        .withColumn(
            "detectors", sum((F.col(name) > 0).cast("int") for name in ends_by_detector)
        )
    )
