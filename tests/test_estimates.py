"""Test sketches and samples against exact results computed in pandas."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicksieve.operators.bloom import build_filter, probe_filter
from clicksieve.operators.labelling import mark_bot_events
from clicksieve.plans import blocklist, investigation, measures, streams, tuning
from clicksieve.reports.offenders import review_sample
from clicksieve.sources import archive
from clicksieve.storage.tables import publish, read_table
from clicksieve.streaming.events import HeavyHitters
from tests.awkward_archive import write_archive
from tests.builders import ParquetStreamSource, event, rows_of, to_pandas


@pytest.fixture(scope="module")
def events(spark, tables) -> pd.DataFrame:
    labelled_pdf = to_pandas(mark_bot_events(archive.read_events(spark, tables)))
    return labelled_pdf.assign(event_date=labelled_pdf.event_time.dt.date)


def assert_rank_near(
    values, estimate: float, quantile: float, tolerance: float
) -> None:
    sorted_values = np.sort(values)
    min_rank = sorted_values.searchsorted(estimate) + 1
    max_rank = sorted_values.searchsorted(estimate, "right")
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def assert_heavy_hitter_bounds(estimates: dict[str, int], counts: pd.Series) -> None:
    total = counts.sum()
    assert set(counts[counts >= 0.002 * total].index) <= set(estimates)
    for ip, estimate in estimates.items():
        assert counts[ip] >= 0.001 * total
        assert abs(estimate - counts[ip]) <= 0.001 * total


def get_directory_size(directory: str) -> int:
    return sum(
        path.stat().st_size for path in Path(directory).rglob("*") if path.is_file()
    )


@pytest.mark.slow
def test_approx_category_reach_is_within_tolerance(spark, tables, events):
    daily_pdf = events.assign(label=events.event_date.astype(str))
    combined_pdf = pd.concat([daily_pdf, events.assign(label="all")])
    exact_pdf = (
        combined_pdf.assign(bot_ip=combined_pdf.ip.where(combined_pdf.is_bot))
        .groupby(["category_id", "label"])
        .agg(
            amount=("ip", "size"), ips=("ip", "nunique"), bot_ips=("bot_ip", "nunique")
        )
    )
    actual_pdf = to_pandas(investigation.approx_category_reach(spark, tables))
    actual_pdf = actual_pdf.set_index(["category_id", "date_label"]).sort_index()
    assert list(actual_pdf.amount.items()) == list(exact_pdf.amount.items())
    for column in ("ips", "bot_ips"):
        exact = exact_pdf[column].to_numpy()
        error = abs(actual_pdf[column].to_numpy() - exact_pdf[column].to_numpy())
        assert (error <= np.where(exact == 0, 0, np.maximum(0.05 * exact, 2))).all()


def test_stored_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path, output):
    tables = write_archive(
        tmp_path, {"ad_events": [event(0, ip=str(n)) for n in range(60_000)]}
    )
    reach_df = investigation.approx_category_reach(spark, tables, output=output)
    [summary] = read_table(spark, f"{output}/daily_reach").collect()
    assert len(summary.ips) + len(summary.bot_ips) < 9000
    assert reach_df.first().ips == pytest.approx(60_000, rel=0.05)


@pytest.mark.slow
def test_heavy_hitters_are_within_error_bounds(spark, tables, events):
    actual_pdf = to_pandas(streams.approx_heavy_ips(spark, tables))
    for date, daily_events_pdf in events.groupby("event_date"):
        heavy_hitters_pdf = actual_pdf[actual_pdf.event_date == date]
        assert set(heavy_hitters_pdf.day_events) == {len(daily_events_pdf)}
        estimates = dict(zip(heavy_hitters_pdf.ip, heavy_hitters_pdf.estimated_events))
        assert_heavy_hitter_bounds(estimates, daily_events_pdf.ip.value_counts())


def test_heavy_hitter_bounds_hold_beyond_sketch_capacity(spark, tmp_path, output):
    source = ParquetStreamSource(spark, tmp_path / "events")
    sent_ips = []
    for batch_id in range(2):
        ips = (
            [""] * 41
            + ["表示"] * 900
            + ["light"] * 19
            + [f"{batch_id}/{n}" for n in range(19_040)]
        )
        source.add(*(event(0, ip=ip) for ip in ips))
        sent_ips += ips
        actual_df = HeavyHitters(spark, output).start(source.stream()).read()
    estimates = dict(rows_of(actual_df, "ip", "estimated_events"))
    assert_heavy_hitter_bounds(estimates, pd.Series(sent_ips).value_counts())


@pytest.mark.slow
def test_approx_feature_quantiles_are_within_tolerance(spark, tables):
    windows_pdf = to_pandas(measures.window_verdicts(spark, tables))
    actual = rows_of(tuning.approx_feature_quantiles(spark, tables))
    assert len(actual) == 12
    for feature, permille, n, estimate in actual:
        assert n == windows_pdf[feature].count()
        assert_rank_near(
            windows_pdf[feature].dropna(), estimate, permille / 1000, 0.0005
        )


@pytest.mark.slow
def test_arrival_delay_percentiles_are_within_tolerance(spark, tables, events):
    delays_ms = (events.arrival_time - events.event_time) // pd.Timedelta(
        milliseconds=1
    )
    delays_by_hour = delays_ms.groupby(events.arrival_time.dt.floor("h"))
    actual_pdf = to_pandas(streams.approx_arrival_delay(spark, tables)).set_index(
        "arrival_hour"
    )
    assert len(actual_pdf) == delays_by_hour.ngroups
    for hour, values in delays_by_hour:
        assert (actual_pdf.amount[hour], actual_pdf.max_millis[hour]) == (
            len(values),
            values.max(),
        )
        for percentile in (50, 90, 99):
            assert_rank_near(
                values,
                actual_pdf[f"p{percentile}_millis"][hour],
                percentile / 100,
                0.002,
            )


@pytest.mark.parametrize("known", [0, 3, 700, 100_000])
def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark, output, known):
    ips_df = spark.range(known + 20_000).select(
        "id", F.col("id").cast("string").alias("ip")
    )
    bloom_filter_df = publish(
        build_filter(ips_df.where(F.col("id") < known), "ip"), output
    )
    membership_pdf = to_pandas(probe_filter(ips_df, bloom_filter_df, "ip", "maybe"))
    assert membership_pdf.maybe[membership_pdf.id < known].all()
    assert membership_pdf.maybe[membership_pdf.id >= known].mean() < 0.015
    assert get_directory_size(output) <= 4 * known + 4000


@pytest.mark.slow
def test_blocklist_screen_flags_all_listed_ips_with_few_false_positives(
    spark, tables, events
):
    listed_ips = set(to_pandas(archive.read(spark, tables, "blocklist_entries")).ip)
    actual_pdf = to_pandas(blocklist.approx_blocklist_screen(spark, tables))
    assert (
        dict(zip(actual_pdf.ip, actual_pdf.amount))
        == events.ip.value_counts().to_dict()
    )
    assert actual_pdf.maybe_listed[actual_pdf.ip.isin(listed_ips)].all()
    assert actual_pdf.maybe_listed[~actual_pdf.ip.isin(listed_ips)].mean() < 0.02


@pytest.mark.slow
def test_review_sample_is_stratified_and_deterministic(spark, tables):
    events_df = archive.read_events(spark, tables)
    labels_df = archive.read_labels(spark, tables)
    flag_counts = (
        to_pandas(measures.window_verdicts(spark, tables)).groupby("ip").is_bot.sum()
    )
    flag_counts = flag_counts.drop(to_pandas(labels_df).dropna().ip, errors="ignore")
    strata = pd.cut(
        flag_counts, [-1, 0, 4, np.inf], labels=["never", "rarely", "often"]
    )
    stratum_sizes = strata.value_counts()

    sample = rows_of(investigation.review_sample(spark, tables))
    assert (
        len({ip for ip, *_ in sample})
        == len(sample)
        == stratum_sizes.clip(upper=200).sum()
    )
    for ip, *values in sample:
        stratum_size = stratum_sizes[strata[ip]]
        assert values == [
            strata[ip],
            flag_counts[ip],
            stratum_size,
            stratum_size / min(stratum_size, 200),
        ]
    assert rows_of(review_sample(events_df.repartition(5), labels_df)) == sample
    assert rows_of(review_sample(events_df, labels_df, seed=1)) != sample
