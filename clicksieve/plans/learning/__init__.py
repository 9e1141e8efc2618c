"""Queries that train models, save them and use them to score traffic."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.config import DAY, DEFAULTS, Settings
from clicksieve.models import anomaly, classifier, clusters, thresholds, transitions
from clicksieve.models.labels import split_labels, training_labels
from clicksieve.models.window_model import count_windows, build_weighted_examples
from clicksieve.operators.windows import window_measures, window_verdicts
from clicksieve.reports.rule_tuning import address_peaks
from clicksieve.sources.archive import read_events, read_labels, stream_events
from clicksieve.storage.tables import publish, publish_model, publish_text
from clicksieve.storage.workspace import checkpoint, new_folder
from clicksieve.streaming.replay import ReplayFeed, replay
from clicksieve.streaming.scoring import WindowScoring

# Reviews made on or after this UTC date are held out for testing.
HELD_OUT_FROM = dt.date(2024, 3, 9)

# Replaying one day of events per batch requires windows to stay open for a day.
DAILY_REPLAY_SETTINGS = replace(DEFAULTS, lateness=DAY)


def bot_classifier(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    held_out_from: dt.date = HELD_OUT_FROM,
) -> DataFrame:
    """Train a bot classifier on the review labels and score every IP.

    Saves the ``model`` and its held-out ``quality`` metrics, alongside those of the three rules.
    """
    output = output or new_folder(spark)
    labels = split_labels(read_labels(spark, tables), held_out_from)
    features = classifier.address_features(read_events(spark, tables), settings)
    features = publish(features, f"{output}/features")
    model = classifier.fit_classifier(features, labels)
    if model is not None:
        publish_model(spark, model, f"{output}/model")
    scores = publish(
        classifier.score_addresses(features, labels, model), f"{output}/scores"
    )
    publish(classifier.held_out_quality(scores, features, labels), f"{output}/quality")
    return scores


def learn_rule_thresholds(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    held_out_from: dt.date = HELD_OUT_FROM,
) -> DataFrame:
    """Fit the three rule thresholds to the review labels and evaluate them on the held-out set.

    Saves them as a ``settings.json`` that every detector accepts.
    """
    labels = split_labels(read_labels(spark, tables), held_out_from)
    peaks = address_peaks(read_events(spark, tables), settings.windows)
    labelled_peaks = checkpoint(peaks.join(labels, "ip"))
    rules = thresholds.fit_rules(labelled_peaks)
    settings_json = replace(settings, rules=rules).to_json()
    publish_text(
        spark, settings_json, f"{output or new_folder(spark)}/settings", "settings.json"
    )
    return thresholds.evaluate_rules(labelled_peaks, rules)


def category_transition_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a model of human category transitions and score each IP's transitions by surprisal.

    Saves the fitted transition counts as ``move_counts``.
    """
    events = read_events(spark, tables)
    ip_transitions = checkpoint(transitions.count_address_transitions(events))
    fitted_counts = transitions.fit_transition_counts(
        ip_transitions, read_labels(spark, tables)
    )
    fitted_counts = publish(fitted_counts, f"{output or new_folder(spark)}/move_counts")
    return transitions.score_transitions(
        ip_transitions, fitted_counts, events.select("category_id").distinct().count()
    )


def behaviour_clusters(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster all IPs by behaviour to identify bot and human segments.

    Saves the clusters' ``centres`` and sizes.
    """
    features = checkpoint(clusters.compute_cluster_features(read_events(spark, tables)))
    clustered = clusters.cluster_addresses(features)
    publish(
        clusters.cluster_centres(clustered), f"{output or new_folder(spark)}/centres"
    )
    return clustered


def window_anomaly_scores(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Compute a continuous anomaly score for each window from its distance to the baseline.

    Saves the fitted mean and covariance as ``shape``.
    """
    verdicts = window_verdicts(read_events(spark, tables), settings)
    verdicts = checkpoint(
        verdicts.select("ip", "window_end", "is_bot", *anomaly.INPUT_COLUMNS)
    )
    baseline = publish(
        anomaly.fit_baseline_distribution(verdicts),
        f"{output or new_folder(spark)}/shape",
    )
    return anomaly.score_anomalies(verdicts, baseline)


def stream_model_scoring(
    spark: SparkSession,
    tables: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    held_out_from: dt.date = HELD_OUT_FROM,
) -> DataFrame:
    """Train a window model in batch, then score the stream with it in place of the rules."""
    scoring_job = WindowScoring(spark, output or new_folder(spark), settings)
    measures = window_measures(read_events(spark, tables), settings.windows)
    train_labels = training_labels(read_labels(spark, tables), held_out_from)
    scoring_job.train(build_weighted_examples(count_windows(measures), train_labels))
    scored = scoring_job.start(stream_events(spark, tables)).read()
    # Fall back to the rule verdicts if there are too few labels to train a model.
    bot_score = F.coalesce("bot_score", F.col("by_rules").cast("double"))
    return scored.withColumn("bot_score", bot_score).drop("by_rules", "model_version")


def stream_model_refresh(
    spark: SparkSession,
    tables: str,
    settings: Settings = DAILY_REPLAY_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Score the stream with a model that is retrained and hot-swapped as reviews arrive.

    The replay alternates a day of events with a week of reviews, so future labels can leak into
    training: evaluate scores only on the control IPs, which no model is trained on. A new model is
    promoted only if it performs no worse on those. ``model_version`` identifies the model behind each
    window's latest score; before the first model, only the ``by_rules`` verdict is available.
    """
    with WindowScoring(
        spark, output or new_folder(spark), settings, trigger_seconds=0
    ) as scoring_job:
        event_feed = ReplayFeed.beside(
            scoring_job, read_events(spark, tables), "arrival_time", DAY
        )
        review_feed = ReplayFeed.beside(
            scoring_job, read_labels(spark, tables), "reviewed_at", 7 * DAY
        )
        scoring_job.start(event_feed.journal.read_stream()).learn_from(
            review_feed.journal.read_stream()
        )
        replay(scoring_job, event_feed, review_feed)
    return scoring_job.read()
