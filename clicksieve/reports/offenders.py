"""Reports on bot IPs, the categories they target and repeat activity.

A *bot event* is an event that falls in at least one flagged window for its IP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.rules import (
    COUNT_COLUMNS,
    event_counts,
    is_bot,
    sum_where,
    sum_columns,
)
from clicksieve.functions.times import plus_seconds, seconds_between, utc_date
from clicksieve.operators.labelling import mark_bot_events, mark_panes
from clicksieve.operators.skew import lookup_join, top_per_group
from clicksieve.operators.windows import (
    explode_panes,
    flagged_panes,
    flagged_windows,
    merge_and_finalize,
    pane_start,
    pane_partials,
    window_measures,
)


def category_invalid_traffic(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total traffic, bot traffic and the click rate excluding bots per day and category."""
    clean_clicks, clean_views = (
        F.col(name) - F.col(f"bot_{name}") for name in ("clicks", "views")
    )
    return (
        mark_bot_events(events, settings)
        .groupBy(
            utc_date("event_time").alias("event_date"),
            "category_id",
            F.when(F.col("is_bot"), F.col("ip")).alias("bot_ip"),
        )
        .agg(*event_counts())
        .groupBy("event_date", "category_id")
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            *(
                sum_where(F.isnotnull("bot_ip"), name).alias(f"bot_{name}")
                for name in COUNT_COLUMNS
            ),
            F.count("bot_ip").alias("bot_ips"),
        )
        .withColumn("clean_rate", F.try_divide(clean_clicks, clean_views))
    )


def daily_bot_traffic(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count ``bot_events`` and ``bot_clicks`` per IP and active day. Both may be 0."""
    panes = events.groupBy(
        "ip",
        utc_date("event_time").alias("event_date"),
        pane_start("event_time", settings.windows).alias("event_time"),
    ).agg(*event_counts())
    return (
        mark_panes(panes, flagged_panes(events, settings), settings.windows)
        .groupBy("ip", "event_date")
        .agg(
            sum_where("is_bot", "amount").alias("bot_events"),
            sum_where("is_bot", "clicks").alias("bot_clicks"),
        )
    )


def top_offenders(
    events: DataFrame, settings: Settings = DEFAULTS, top_n: int = 100
) -> DataFrame:
    """Return each day's top IPs by bot event count, with their share of that day's bot events."""
    offenders = daily_bot_traffic(events, settings).filter(F.col("bot_events") > 0)
    top_ips = top_per_group(
        offenders,
        "event_date",
        [F.desc("bot_events"), "ip"],
        top_n,
        total_of="bot_events",
    )
    share = F.col("bot_events") / F.col("total")
    return top_ips.select(
        "event_date",
        "place",
        "ip",
        "bot_events",
        "bot_clicks",
        share.alias("bot_share"),
    )


def repeat_offenders(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Group IPs into cohorts by first flagged date and count active and flagged IPs per day."""
    is_flagged = F.col("bot_events") > 0
    cohort_date = F.min(F.when(is_flagged, F.col("event_date"))).over(
        Window.partitionBy("ip")
    )
    # Every member is active on the cohort date, so the maximum daily count is the cohort size.
    cohort_ips = F.max("active_ips").over(Window.partitionBy("cohort_date"))
    return (
        daily_bot_traffic(events, settings)
        .withColumn("cohort_date", cohort_date)
        .filter(F.col("event_date") >= F.col("cohort_date"))
        .groupBy("cohort_date", "event_date")
        .agg(
            F.count("*").alias("active_ips"),
            F.count_if(is_flagged).alias("flagged_ips"),
        )
        .select(
            "cohort_date",
            "event_date",
            cohort_ips.alias("cohort_ips"),
            "active_ips",
            "flagged_ips",
        )
    )


def bot_episodes(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge each IP's overlapping or adjacent flagged windows into episodes with traffic totals.

    Only flagged windows are sorted, so each IP contributes at most one row per slide interval.
    """
    windows = settings.windows
    by_ip = Window.partitionBy("ip").orderBy("window_end")
    is_new_episode = (
        seconds_between(F.lag("window_end").over(by_ip), "window_end") > windows.length
    )
    by_episode = Window.partitionBy("ip", "episode")
    summary = {
        "episode_start": plus_seconds(
            F.min("window_end").over(by_episode), -windows.length
        ),
        "episode_end": F.max("window_end").over(by_episode),
        "flagged_windows": F.count("*").over(by_episode),
        "peak_amount": F.max("amount").over(by_episode),
    }
    episode_panes = (
        flagged_windows(events, settings)
        .withColumn("after_break", is_new_episode)
        .withColumn("episode", F.count_if("after_break").over(by_ip))
        .withColumns(summary)
        .select("ip", *summary, explode_panes("window_end", windows).alias("pane"))
        .distinct()
    )
    traffic = lookup_join(pane_partials(events, windows), episode_panes, ["ip", "pane"])
    return merge_and_finalize(traffic, ["ip", *summary]).select(
        "ip",
        "episode_start",
        "episode_end",
        "flagged_windows",
        "amount",
        "clicks",
        "categories",
        "peak_amount",
    )


def review_sample(
    events: DataFrame,
    labels: DataFrame,
    settings: Settings = DEFAULTS,
    per_stratum: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified random sample of unreviewed IPs that are never, rarely or often flagged.

    ``weight`` is the number of IPs in the stratum that each sampled IP represents. Sampling uses a
    seeded hash of the IP, so it is deterministic regardless of row order or retries.
    """
    flag_count = F.col("flagged_windows")
    stratum = (
        F.when(flag_count == 0, "never")
        .when(flag_count < 5, "rarely")
        .otherwise("often")
    )
    reviewed = labels.filter(F.isnotnull("is_bot")).select(
        "ip", F.lit(True).alias("reviewed")
    )
    candidates = (
        window_measures(events, settings.windows)
        .groupBy("ip")
        .agg(F.count_if(is_bot(settings.rules)).alias("flagged_windows"))
        .join(reviewed, "ip", "left")
        .filter(F.isnull("reviewed"))
        .select("ip", stratum.alias("stratum"), "flagged_windows")
    )
    sample = top_per_group(
        candidates, "stratum", [F.xxhash64(F.lit(seed), "ip"), "ip"], per_stratum
    )
    return sample.select(
        *candidates.columns,
        F.col("total").alias("stratum_size"),
        (F.col("total") / F.least("total", F.lit(per_stratum))).alias("weight"),
    )
