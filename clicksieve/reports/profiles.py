"""Per-IP behavior profiles that help explain why an IP was flagged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import MINUTE
from clicksieve.functions import ColumnOrName, to_column
from clicksieve.functions.rules import COUNT_COLUMNS, event_counts
from clicksieve.functions.times import floor_divide, seconds_between, utc_date
from clicksieve.operators.skew import in_own_block, with_time_blocks


def daily_profiles(events: DataFrame) -> DataFrame:
    """Compute volume, category diversity, burstiness and arrival lag per IP and day.

    A single pass builds histograms by category, minute and lag. All metrics are derived from
    these histograms, which avoids shuffling a hot IP's raw events into one partition.
    """
    axes = {
        "category": F.col("category_id").cast("long"),
        "minute": floor_divide(F.unix_seconds("event_time"), MINUTE),
        "lag": seconds_between("event_time", "arrival_time"),
    }
    amount = F.col("amount")
    total = F.col("total")
    value = F.col("value")
    entropy_term = amount / total * F.log2(total / amount)

    def when_axis(axis: str, column: ColumnOrName) -> Column:
        return F.when(F.col("axis") == list(axes).index(axis), to_column(column))

    return (
        events.select(
            "ip",
            utc_date("event_time").alias("event_date"),
            "event_type",
            F.posexplode(F.array(*axes.values())).alias("axis", "value"),
        )
        .groupBy("ip", "event_date", "axis", "value")
        .agg(*event_counts())
        .repartition("ip", "event_date")
        .transform(
            _with_histogram_stats, ["ip", "event_date", "axis"], "value", "amount"
        )
        .groupBy("ip", "event_date")
        .agg(
            *(F.sum(when_axis("category", name)).alias(name) for name in COUNT_COLUMNS),
            F.count(when_axis("category", value)).cast("int").alias("categories"),
            F.min(when_axis("category", "mode")).cast("int").alias("top_category"),
            F.sum(when_axis("category", entropy_term)).alias("category_entropy"),
            F.count(when_axis("minute", value)).alias("active_minutes"),
            F.max(when_axis("minute", amount)).alias("peak_minute_events"),
            F.min(when_axis("lag", "median")).alias("median_lag_seconds"),
        )
    )


def cadence(
    events: DataFrame, max_gap: int = 10 * MINUTE, min_gaps: int = 10
) -> DataFrame:
    """Measure the regularity of the gaps between each IP's distinct event times.

    Timer-driven senders have a constant gap. Gaps longer than ``max_gap`` seconds are excluded
    and end a run of equal gaps.
    """
    return (
        _with_histogram_stats(gap_histogram(events, max_gap), ["ip"], "gap", "gaps")
        .filter(F.col("total") >= min_gaps)
        .groupBy("ip")
        .agg(
            F.sum("gaps").alias("gaps"),
            (F.sum(F.col("gap") * F.col("gaps")) / F.sum("gaps")).alias("mean_gap"),
            F.min("median").alias("median_gap"),
            F.min("mode").alias("modal_gap"),
            (F.max("gaps") / F.sum("gaps")).alias("modal_share"),
            F.max("longest_run").alias("longest_run"),
        )
    )


def gap_histogram(events: DataFrame, max_gap: int) -> DataFrame:
    """Return the count (``gaps``) and longest run for each IP and ``gap`` up to ``max_gap``.

    Runs are detected within time blocks. Only runs that touch a block boundary are kept as
    separate rows, so they can be merged across blocks.
    """
    epoch_seconds = F.unix_seconds("event_time")
    gap = F.col("gap")
    gaps = F.col("gaps")
    start = F.col("start")
    active_seconds = events.select("ip", "event_time").distinct()
    block_window = Window.partitionBy("ip", "block").orderBy("event_time")
    gap_window = Window.partitionBy("ip", "block", "gap").orderBy("event_time")
    # Gaps and islands: epoch_seconds - gap * row_number is constant within a run of equal gaps.
    runs = (
        with_time_blocks(active_seconds, "event_time", max_gap)
        .withColumn("gap", epoch_seconds - F.lag(epoch_seconds).over(block_window))
        .filter((gap <= max_gap) & in_own_block("event_time", max_gap))
        .withColumn("run", epoch_seconds - gap * F.row_number().over(gap_window))
        .groupBy("ip", "block", "gap", "run")
        .agg(F.count("*").alias("gaps"), F.min(epoch_seconds - gap).alias("start"))
    )
    is_interior_run = in_own_block(F.timestamp_seconds(start), max_gap) & in_own_block(
        F.timestamp_seconds(start + gap * (gaps + 1)), max_gap
    )
    preceding_gaps = (
        F.sum(gaps).over(Window.partitionBy("ip", "gap").orderBy("start")) - gaps
    )
    return (
        runs.groupBy("ip", "gap", F.when(~is_interior_run, start).alias("start"))
        .agg(F.sum(gaps).alias("gaps"), F.max(gaps).alias("longest_run"))
        .repartition("ip")
        .withColumn("run", start - gap * preceding_gaps)
        .groupBy("ip", "gap", "run")
        .agg(F.sum(gaps).alias("gaps"), F.sum("longest_run").alias("longest_run"))
        .groupBy("ip", "gap")
        .agg(F.sum(gaps).alias("gaps"), F.max("longest_run").alias("longest_run"))
    )


def _with_histogram_stats(
    bars: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add each histogram's ``total`` and its ``mode`` and ``median`` candidates.

    Aggregate a candidate column with ``min`` to get the final statistic.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(count).over(full_window)
    return bars.withColumns(
        {
            "total": total,
            "mode": F.when(
                F.col(count) == F.max(count).over(full_window), F.col(value)
            ),
            "median": F.when(
                2 * F.sum(count).over(cumulative_window) >= total, F.col(value)
            ),
        }
    )
