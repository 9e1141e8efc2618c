"""Reports on how rule thresholds and window settings affect bot detection."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import DAY, DEFAULTS, HOUR, Settings, Windows
from clicksieve.functions.rules import (
    COUNT_COLUMNS,
    RULE_FLAGS,
    click_view_ratio,
    event_counts,
    is_bot,
    sum_columns,
)
from clicksieve.functions.times import floor_divide, floor_time, floor_to, utc_date
from clicksieve.operators.skew import (
    in_own_block,
    estimate_task_count,
    with_time_blocks,
)
from clicksieve.operators.windows import window_measures, window_verdicts
from clicksieve.reports.grid import ParameterGrid

WINDOW_CHOICES = (
    Windows(60, 30),
    Windows(600, 60),
    Windows(600, 300),
    Windows(600, 600),
    Windows(3600, 1800),
)


def rule_attribution(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report windows, IPs, events and window share per day and combination of triggered rules."""
    daily_total = F.sum("ip_windows").over(Window.partitionBy("window_date"))
    return (
        window_verdicts(events, settings)
        .fillna(False, ["by_ratio"])
        .groupBy(utc_date("window_end").alias("window_date"), *RULE_FLAGS)
        .agg(
            F.count("*").alias("ip_windows"),
            F.count_distinct("ip").alias("ips"),
            *sum_columns("amount"),
        )
        .withColumn("window_share", F.col("ip_windows") / daily_total)
    )


def address_peaks(events: DataFrame, windows: Windows) -> DataFrame:
    """Return each IP's maximum ``amount``, ``rate`` and ``categories`` across all windows.

    An IP is flagged if and only if one of these exceeds its threshold.
    """
    return (
        window_measures(events, windows)
        .groupBy("ip")
        .agg(
            F.max("amount").alias("amount"),
            F.coalesce(F.max(click_view_ratio()), F.lit(0.0)).alias("rate"),
            F.max("categories").alias("categories"),
        )
    )


def threshold_sweep(
    events: DataFrame,
    labels: DataFrame,
    settings: Settings = DEFAULTS,
    max_events: Sequence[int] = (5, 10, 20, 50, 1000),
    max_ratio: Sequence[int] = (2, 3, 5),
    max_categories: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Compute precision and recall on the labelled IPs for every combination of thresholds."""
    grid = ParameterGrid(
        ["max_events", "max_ratio", "max_categories"],
        itertools.product(max_events, max_ratio, max_categories),
    )
    ground_truth = labels.where(F.isnotnull("is_bot")).select("ip", "is_bot")
    labelled_peaks = address_peaks(events, settings.windows).join(ground_truth, "ip")
    predicted_bot = (
        (F.col("amount") > F.col("max_events"))
        | (F.col("rate") > F.col("max_ratio"))
        | (F.col("categories") > F.col("max_categories"))
    )
    actual_bot, tp = F.col("is_bot"), F.col("tp")
    confusion_matrix = (
        grid.expand(labelled_peaks)
        .groupBy(*grid.names)
        .agg(
            F.count_if(predicted_bot & actual_bot).alias("tp"),
            F.count_if(predicted_bot & ~actual_bot).alias("fp"),
            F.count_if(~predicted_bot & actual_bot).alias("fn"),
            F.count_if(~predicted_bot & ~actual_bot).alias("tn"),
        )
    )
    return grid.complete(confusion_matrix).withColumns(
        {
            "bot_precision": F.try_divide(tp, tp + F.col("fp")),
            "bot_recall": F.try_divide(tp, tp + F.col("fn")),
        }
    )


def window_sweep(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    choices: Sequence[Windows] = WINDOW_CHOICES,
) -> DataFrame:
    """Count flagged windows, IPs and events for each window length and slide.

    Events are pre-aggregated once at the smallest pane size. One more shuffle partitions them by
    IP and time block, and all choices are evaluated within partitions sized to avoid spilling.
    """
    grid = ParameterGrid(
        ["length_seconds", "slide_seconds"], ((w.length, w.slide) for w in choices)
    )
    length = F.col("length_seconds")
    slide = F.col("slide_seconds")
    pane_seconds = math.gcd(*(windows.slide for windows in choices))
    overlap_seconds = 2 * max(windows.length for windows in choices)
    group_keys = ["ip", "block", *grid.names]
    num_partitions = estimate_task_count(
        events, copies=sum(windows.panes for windows in choices)
    )

    block_window = Window.partitionBy("ip", "block").orderBy("pane")
    category_window = Window.partitionBy("ip", "block", "category_id").orderBy("pane")
    pane_counts = (
        events.groupBy(
            "ip", floor_time("event_time", pane_seconds).alias("pane"), "category_id"
        )
        .agg(*event_counts())
        .transform(with_time_blocks, "pane", overlap_seconds)
        .repartition(num_partitions, "ip", "block")
        .withColumn(
            "category_last_seen", F.unix_seconds(F.lag("pane").over(category_window))
        )
        .withColumn("events_so_far", F.sum("amount").over(block_window))
    )
    first_end = floor_to(F.unix_seconds("pane"), slide) + slide
    seen_in_window = F.col("category_last_seen") >= F.col("end") - length
    measures = (
        grid.expand(pane_counts)
        .withColumn(
            "end", F.explode(F.sequence(first_end, first_end + length - slide, slide))
        )
        .groupBy(*group_keys, "end")
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            (F.count("*") - F.count_if(seen_in_window)).alias("categories"),
            F.max("events_so_far").alias("events_so_far"),
        )
    )

    # Unflagged windows are only counted. To avoid double counting, each flagged window adds only
    # its events since the previous flagged window.
    flagged_columns = (
        F.when(is_bot(settings.rules), F.col(name)).alias(name)
        for name in ("end", "amount", "events_so_far")
    )
    is_own_block = in_own_block(F.timestamp_seconds("end"), overlap_seconds).alias(
        "is_own"
    )
    previous_total = F.lag("events_so_far").over(
        Window.partitionBy(*group_keys).orderBy("end")
    )
    totals = (
        measures.groupBy(*group_keys, is_own_block, *flagged_columns)
        .count()
        .withColumn("added", F.least("amount", F.col("events_so_far") - previous_total))
        .where("is_own")
        .groupBy(*grid.names)
        .agg(
            F.sum("count").alias("ip_windows"),
            F.count("end").alias("flagged_windows"),
            F.count_distinct(F.when(F.isnotnull("end"), F.col("ip"))).alias(
                "flagged_ips"
            ),
            F.sum("added").alias("flagged_events"),
        )
    )
    return grid.complete(totals)


def measure_quantiles(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    permilles: Sequence[int] = (500, 900, 990, 999),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate quantiles of each rule's measure over all windows, to compare with its threshold."""
    features = {"amount": F.col("amount"), "categories": F.col("categories")}
    features["rate"] = click_view_ratio()
    quantiles = [permille / 1000 for permille in permilles]
    accuracy = round(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n"),
            F.percentile_approx(value.cast("double"), quantiles, accuracy).alias(
                "estimates"
            ),
        )
        for name, value in features.items()
    ]
    return (
        window_measures(events, settings.windows)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("feature", "n", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("permille", F.get(F.lit(list(permilles)), "index"))
        .select("feature", "permille", "n", "estimate")
    )


def clipped_volume_thresholds(
    events: DataFrame, settings: Settings = DEFAULTS, sigmas: int = 3
) -> DataFrame:
    """Compute a volume threshold for each hour of day using iterative sigma clipping.

    Windows more than ``sigmas`` standard deviations above the mean are removed until no outliers
    remain. Iterations run over a histogram of event counts, which has at most about
    ``2 * sqrt(events)`` rows, and use exact integers, so a count equal to the threshold is kept.
    """

    def sigma_clip(histogram: pd.DataFrame) -> pd.DataFrame:
        bins = list(zip(histogram["amount"].tolist(), histogram["windows"].tolist()))
        for iteration in itertools.count(1):
            n, total, sum_sq = (
                sum(w * value**power for value, w in bins) for power in (0, 1, 2)
            )
            # n * threshold = total + sqrt(scaled_variance)
            scaled_variance = sigmas**2 * (n * sum_sq - total**2)
            inliers = [
                (value, w)
                for value, w in bins
                if n * value - total <= math.isqrt(scaled_variance)
            ]
            if len(inliers) == len(bins):
                break
            bins = inliers
        threshold = (total + math.sqrt(scaled_variance)) / n
        n_removed = int(histogram["windows"].sum()) - n
        return pd.DataFrame(
            [(histogram["hour_of_day"].iloc[0], threshold, iteration, n, n_removed)]
        )

    hour_of_day = floor_divide(F.pmod(F.unix_seconds("window_end"), DAY), HOUR).cast(
        "int"
    )
    return (
        window_measures(events, settings.windows)
        .groupBy(hour_of_day.alias("hour_of_day"), "amount")
        .agg(F.count("*").alias("windows"))
        .groupBy("hour_of_day")
        .applyInPandas(
            sigma_clip,
            "hour_of_day int, threshold double, rounds int, kept bigint, removed bigint",
        )
    )
