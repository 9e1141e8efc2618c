"""Reports on incorrect, delayed and missed detections under fixed window boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.addresses import is_ipv4, subnet_24
from clicksieve.functions.rules import (
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    event_counts,
    event_weights,
    is_bot,
    sum_columns,
)
from clicksieve.functions.times import millis_between, plus_seconds, seconds_between
from clicksieve.operators.labelling import deduplicate_with_counts, mark_panes
from clicksieve.operators.skew import (
    in_own_block,
    estimate_task_count,
    with_time_blocks,
)
from clicksieve.operators.windows import (
    WINDOW_KEY,
    distinct_window_measures,
    explode_window_ends,
    flagged_panes,
    merge_and_finalize,
    pane_start,
    window_partials,
)

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def duplicate_driven_verdicts(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows whose verdict changes when events are deduplicated."""
    raw_weights = {
        f"raw_{name}": weight for name, weight in event_weights(F.col("copies")).items()
    }
    weights = event_weights() | raw_weights
    num_tasks = estimate_task_count(events, copies=settings.windows.panes)
    return (
        distinct_window_measures(
            deduplicate_with_counts(events), settings.windows, weights, num_tasks
        )
        .withColumn("raw_is_bot", is_bot(settings.rules, *raw_weights))
        .filter(F.col("raw_is_bot") != is_bot(settings.rules))
        .select(
            *WINDOW_KEY,
            "raw_amount",
            F.col("amount").alias("distinct_amount"),
            "raw_is_bot",
        )
    )


def time_to_detect(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the detection time and counts for each window flagged at any point as events arrive.

    After ``max_events + 1`` distinct arrival times the volume rule always fires, so later arrivals
    cannot change the result. Spark filters them out before shuffling rows by window.
    """
    by_arrival = Window.partitionBy(*WINDOW_KEY).orderBy("arrival_time")
    category_row_number = F.row_number().over(
        Window.partitionBy(*WINDOW_KEY, "category_id").orderBy("arrival_time")
    )
    running_metrics = (
        events.withColumn("pane", pane_start("event_time", settings.windows))
        .groupBy("ip", "pane", "arrival_time", "category_id")
        .agg(*event_counts())
        .withColumn("window_end", explode_window_ends("pane", settings.windows))
        .withColumn("instant", F.dense_rank().over(by_arrival))
        .filter(F.col("instant") <= settings.rules.max_events + 1)
        .withColumn("categories", (category_row_number == 1).cast("int"))
        .select(
            *WINDOW_KEY,
            "arrival_time",
            *(F.sum(name).over(by_arrival).alias(name) for name in METRIC_COLUMNS),
        )
    )
    is_flagged = is_bot(settings.rules)

    def value_at_detection(name: str) -> Column:
        return F.min(F.when(is_flagged, F.col(name)))

    detected_at = value_at_detection("arrival_time")
    return (
        running_metrics.groupBy(*WINDOW_KEY)
        .agg(
            detected_at.alias("detected_at"),
            millis_between(F.min("arrival_time"), detected_at).alias("wait_millis"),
            value_at_detection("amount").alias("events_until"),
            value_at_detection("clicks").alias("clicks_until"),
            F.max_by(is_flagged, "arrival_time").alias("still_flagged"),
        )
        .filter(F.isnotnull("detected_at"))
    )


def trailing_measures(events: DataFrame, length: int) -> DataFrame:
    """Compute metrics over the trailing ``length`` seconds for each ``ip`` and ``event_time``.

    Each event increments the running sums when it enters the window and decrements them when it
    leaves. A category does the same when its first event enters and its last event leaves. The
    cost is linear regardless of how many events the window contains.
    """
    by_category = Window.partitionBy("ip", "block", "category_id").orderBy("event_time")
    since_previous = seconds_between(
        F.lag("event_time").over(by_category), "event_time"
    )
    until_next = seconds_between("event_time", F.lead("event_time").over(by_category))

    def build_delta(sign: int, delay: int, gap_column: str) -> Column:
        changes_category_count = F.coalesce(F.col(gap_column) >= length, F.lit(True))
        return F.struct(
            plus_seconds("event_time", delay).alias("event_time"),
            F.lit(sign > 0).alias("has_event"),
            *((sign * F.col(name)).alias(name) for name in COUNT_COLUMNS),
            (sign * changes_category_count.cast("int")).alias("categories"),
        )

    running_window = (
        Window.partitionBy("ip", "block")
        .orderBy("event_time")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    counts = events.groupBy("ip", "event_time", "category_id").agg(*event_counts())
    return (
        with_time_blocks(counts, "event_time", length)
        .repartition(estimate_task_count(events, copies=2), "ip", "block")
        .withColumns({"since_previous": since_previous, "until_next": until_next})
        .select(
            "ip",
            "block",
            F.inline(
                F.array(
                    build_delta(1, 0, "since_previous"),
                    build_delta(-1, length, "until_next"),
                )
            ),
        )
        .groupBy("ip", "block", "event_time")
        .agg(F.bool_or("has_event").alias("has_event"), *sum_columns(*METRIC_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in METRIC_COLUMNS}
        )
        .filter(F.col("has_event") & in_own_block("event_time", length))
        .select("ip", "event_time", *COUNT_COLUMNS, F.col("categories").cast("int"))
    )


def trailing_window_misses(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find event times whose trailing window triggers a rule but whose fixed windows do not."""
    bursts = trailing_measures(events, settings.windows.length).filter(
        is_bot(settings.rules)
    )
    labelled = mark_panes(bursts, flagged_panes(events, settings), settings.windows)
    return labelled.filter(~F.col("is_bot")).drop("is_bot")


def subnet_bot_windows(
    events: DataFrame, settings: Settings = DEFAULTS, min_ips: int = 5
) -> DataFrame:
    """Return the windows in which the unflagged IPs of a /24 subnet trigger a rule in aggregate."""
    partials = window_partials(events.filter(is_ipv4("ip")), settings.windows)
    ip_window = Window.partitionBy(*WINDOW_KEY)
    ip_metrics = [
        F.sum(value).over(ip_window)
        for value in (*COUNT_COLUMNS, F.bit_count("category_bits"))
    ]
    # An IP has one row per category bitmap word, so count the IP only on its first row.
    is_first_word = F.col("category_word") == F.min("category_word").over(ip_window)
    unflagged = partials.withColumns(
        {
            "is_bot": is_bot(settings.rules, *ip_metrics),
            "ips": is_first_word.cast("int"),
            "subnet": subnet_24("ip"),
        }
    ).filter(~F.col("is_bot"))
    return (
        merge_and_finalize(unflagged, ["subnet", "window_end"], ["ips", *COUNT_COLUMNS])
        .filter((F.col("ips") >= min_ips) & is_bot(settings.rules))
        .select("subnet", "window_end", "ips", *METRIC_COLUMNS)
    )
