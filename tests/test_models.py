from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from clicksieve import Rules, Settings
from clicksieve.config import UNBOUNDED_LATENESS_SETTINGS
from clicksieve.models import anomaly, classifier, clusters
from clicksieve.models.labels import HELD_OUT, split_labels
from clicksieve.models.window_model import score_windows
from clicksieve.operators.windows import window_verdicts
from clicksieve.plans import learning, measures
from clicksieve.schemas import IP_LABEL
from clicksieve.sources import archive
from clicksieve.storage.tables import read_table, require_version
from clicksieve.streaming.scoring import WindowScoring, is_holdout
from tests.awkward_archive import write_archive
from tests.builders import (
    ParquetStreamSource,
    at,
    event,
    create_events_df,
    create_df,
    rows_of,
    to_pandas,
)

WINDOW_COLUMNS = ("ip", "window_end", "amount", "clicks", "views", "categories")


@pytest.fixture(scope="module")
def labels(spark, tables):
    return split_labels(archive.read_labels(spark, tables), learning.HELD_OUT_FROM)


def compute_holdout_auc(scores: pd.DataFrame, labels) -> float:
    """Compute ROC AUC on the holdout labels, using the maximum bot score per IP."""
    holdout = to_pandas(labels.where(F.col("label_use") == HELD_OUT))
    scored = holdout.merge(scores.groupby("ip").bot_score.max().reset_index())
    bot_scores = scored.bot_score[scored.is_bot]
    human_scores = scored.bot_score[~scored.is_bot]
    margins = np.subtract.outer(bot_scores.to_numpy(), human_scores.to_numpy())
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.slow
def test_classifier(spark, tables, labels, output):
    scores = learning.bot_classifier(spark, tables, output=output)
    event_counts = archive.read_events(spark, tables).groupBy("ip").count()
    assert rows_of(scores, "ip", "amount") == rows_of(event_counts)

    auc = compute_holdout_auc(to_pandas(scores), labels)
    reported_auc = dict(
        rows_of(read_table(spark, f"{output}/quality"), "scorer", "auc")
    )
    assert reported_auc["model"] == pytest.approx(auc, abs=0.01)
    assert auc >= max(0.8, reported_auc["rules"])

    features = read_table(spark, f"{output}/features")
    saved_model = classifier.load_classifier(spark, f"{output}/model")
    assert rows_of(
        classifier.score_addresses(features, labels, saved_model)
    ) == rows_of(scores)

    flipped_labels = labels.withColumn(
        "is_bot", F.col("is_bot") != (F.col("label_use") == HELD_OUT)
    )
    refit_model = classifier.fit_classifier(features.repartition(3), flipped_labels)
    assert rows_of(
        classifier.score_addresses(features, flipped_labels, refit_model)
    ) == rows_of(scores)


@pytest.mark.slow
def test_learned_thresholds_are_saved_as_settings(spark, tables, output):
    learned = learning.learn_rule_thresholds(spark, tables, output=output).first()
    settings_json = Path(
        require_version(spark, f"{output}/settings"), "settings.json"
    ).read_text()
    thresholds = learned.max_events, learned.max_ratio, learned.max_categories
    assert Settings.from_json(settings_json) == Settings(Rules(*thresholds))


@pytest.mark.slow
def test_within_cluster_variance_is_low(spark, tables, output):
    clustered = learning.behaviour_clusters(spark, tables, output)
    actual = to_pandas(clustered).set_index("ip").sort_index()
    by_ip = to_pandas(archive.read_events(spark, tables)).groupby("ip")
    features = by_ip.agg(
        amount=("event_type", "size"),
        click_share=("event_type", lambda event_types: (event_types == "click").mean()),
        categories=("category_id", "nunique"),
        peak_minute_events=(
            "event_time",
            lambda times: times.dt.floor("min").value_counts().max(),
        ),
    )
    pd.testing.assert_frame_equal(actual[features.columns], features, check_dtype=False)

    points = np.log(features.drop(columns="click_share")).assign(
        click_share=features.click_share
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(actual.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), actual.cluster_id]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.4 * (points.to_numpy() ** 2).sum()
    cluster_sizes = dict(
        rows_of(read_table(spark, f"{output}/centres"), "cluster_id", "ips")
    )
    assert cluster_sizes == actual.cluster_id.value_counts().to_dict()


def test_ips_with_identical_features_share_a_cluster(spark):
    features = clusters.compute_cluster_features(
        create_events_df(spark, [event(0, ip=ip) for ip in "abc"] * 3)
    )
    assert rows_of(clusters.cluster_addresses(features), "cluster_id") == [(0,)] * 3


@pytest.mark.slow
def test_anomaly_scores_are_mahalanobis_distances(spark, tables, output):
    windows = to_pandas(measures.window_verdicts(spark, tables))
    scores = learning.window_anomaly_scores(spark, tables, output=output)
    scored = windows.merge(to_pandas(scores), how="outer")
    points = np.log(
        np.column_stack([scored.clicks + 1, scored.views + 1, scored.categories])
    )
    baseline = points[~scored.is_bot]
    centred = points - baseline.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(baseline.T, bias=True)) * centred).sum(
        axis=1
    )
    assert len(scored) == len(windows)
    np.testing.assert_allclose(scored.anomaly_score, expected, rtol=1e-8)

    [distribution] = read_table(spark, f"{output}/shape").collect()
    np.testing.assert_allclose(distribution.mean, baseline.mean(axis=0))
    np.testing.assert_allclose(distribution.covariance, np.cov(baseline.T, bias=True))


@pytest.mark.parametrize(
    "rows",
    [[event(0)] * 11, [event(0), event(0, "click", "b"), event(0, "click", "b", 5)]],
    ids=["all flagged", "points on a line"],
)
def test_degenerate_baseline_yields_null_scores(spark, rows):
    verdicts = window_verdicts(create_events_df(spark, rows))
    scored = anomaly.score_anomalies(
        verdicts, anomaly.fit_baseline_distribution(verdicts)
    )
    assert set(rows_of(scored, "anomaly_score")) == {(None,)}


@pytest.mark.slow
def test_streaming_scores_match_batch_scores(spark, tables, labels, output):
    stream_scores = learning.stream_model_scoring(spark, tables, output=output)
    model = LogisticRegressionModel.load(require_version(spark, f"{output}/model"))
    windows = measures.window_verdicts(spark, tables).select(*WINDOW_COLUMNS)
    assert rows_of(stream_scores) == rows_of(score_windows(windows, model))
    assert compute_holdout_auc(to_pandas(stream_scores), labels) >= 0.75


@pytest.mark.slow
def test_model_refresh_preserves_window_counts(spark, tables, labels):
    scores = learning.stream_model_refresh(spark, tables, UNBOUNDED_LATENESS_SETTINGS)
    windows = measures.window_verdicts(spark, tables)
    expected = rows_of(windows, *WINDOW_COLUMNS, "is_bot")
    assert rows_of(scores, *WINDOW_COLUMNS, "by_rules") == expected
    scored = to_pandas(scores)
    assert list(scored.bot_score.isna()) == list(scored.model_version.isna())
    assert scored.model_version.nunique(dropna=False) >= 2

    holdout_labels = labels.where(is_holdout()).withColumn("label_use", F.lit(HELD_OUT))
    assert compute_holdout_auc(scored.dropna(), holdout_labels) >= 0.75


def test_model_with_worse_holdout_performance_is_not_published(spark, output):
    rows = [(1, 0, 1, 1, False, 1.0), (50, 40, 10, 9, True, 1.0)]
    schema = "amount long, clicks long, views long, categories int, is_bot boolean, weight double"
    clean_examples = create_df(spark, rows, schema)
    scoring = WindowScoring(spark, output)
    for examples in (
        clean_examples,
        clean_examples.withColumn("is_bot", ~F.col("is_bot")),
    ):
        scoring.train(examples, control=clean_examples)
        assert require_version(spark, scoring.model_path).endswith("version=0")


def test_retraining_merges_closed_windows_in_running_counts(spark, tmp_path, output):
    event_source = ParquetStreamSource(spark, tmp_path / "events")
    label_source = ParquetStreamSource(spark, tmp_path / "reviews", IP_LABEL)
    for seconds in ([0, 3000, 6000], [6001]):
        event_source.add(*map(event, seconds))
        label_source.add(("a", True, at(0)))
        scoring = (
            WindowScoring(spark, output)
            .start(event_source.stream())
            .learn_from(label_source.stream())
        )
    counts = rows_of(scoring.counted.read([1]), "window_end", "amount", "windows")
    assert counts == [(6300, 2, 1), (6600, 2, 1), (None, 1, 4)]


def test_non_convergence_is_logged_at_max_iterations(spark, monkeypatch, caplog):
    rows = [event(0, ip=str(n)) for n in range(30) for _ in range(n)]
    monkeypatch.setattr(clusters, "MOST_ITERATIONS", 1)
    clusters.cluster_addresses(
        clusters.compute_cluster_features(create_events_df(spark, rows))
    )
    assert "has not converged" in caplog.text


def test_saved_transition_counts_exclude_bots(spark, tmp_path, output):
    visits = {"person": [1, 2, 1, 2], "bot": [7, 8]}
    events = [
        event(n, ip=ip, category=c) for ip in visits for n, c in enumerate(visits[ip])
    ]
    ip_labels = [(ip, ip == "bot", at(0)) for ip in visits]
    tables = write_archive(tmp_path, {"ad_events": events, "ip_labels": ip_labels})
    learning.category_transition_model(spark, tables, output)
    assert rows_of(read_table(spark, f"{output}/move_counts")) == [(1, 2, 2), (2, 1, 1)]
