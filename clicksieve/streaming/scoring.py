"""Streaming detector that uses a trained model in place of the three rules."""

from __future__ import annotations

import logging
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.rules import METRIC_COLUMNS, is_bot
from clicksieve.functions.times import instant, plus_seconds
from clicksieve.models.window_model import (
    fit_window_model,
    log_loss,
    score_windows,
    build_weighted_examples,
)
from clicksieve.operators.windows import WINDOW_KEY
from clicksieve.schemas import IP_LABEL, WINDOW_MEASURES
from clicksieve.storage.tables import current_version, latest_rows, publish_model
from clicksieve.storage.workspace import checkpoint
from clicksieve.streaming.events import stream_window_measures
from clicksieve.streaming.job import StreamJob, record_batch

logger = logging.getLogger(__name__)

_SCORE_SCHEMA = (
    f"{WINDOW_MEASURES}, by_rules boolean, bot_score double, model_version int"
)

# One in this many reviewed IP addresses is held out from training.
_HOLDOUT_MODULUS = 5


def is_holdout(ip: str = "ip") -> Column:
    """Return whether an IP address is in the holdout set used to validate retrained models."""
    return F.pmod(F.xxhash64(ip), _HOLDOUT_MODULUS) == 0


class WindowScoring(StreamJob):
    """Upserts a score for each updated window, using the latest model under ``output/model``.

    The model is resolved for each micro-batch, so a newly published one takes effect without a
    restart. Until a model exists, windows only have a ``by_rules`` verdict and a null ``bot_score``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: Settings = DEFAULTS,
        trigger_seconds: int | None = None,
    ) -> None:
        super().__init__(spark, output, settings, trigger_seconds)
        self.model_path = f"{output}/model"
        self.scores = self._journal("scores", _SCORE_SCHEMA)
        self.reviews = self._journal("reviews", IP_LABEL)
        self.counted = self._journal("counted", f"{WINDOW_MEASURES}, windows bigint")
        self._loaded: tuple[str, LogisticRegressionModel] | None = None

    def start(self, events: DataFrame) -> Self:
        watermarked = self._watermarked(events, "event_time")
        measures = stream_window_measures(watermarked, self.settings.windows)
        self._each_batch("scores", measures, self._score, mode="update")
        return self

    def train(self, examples: DataFrame, control: DataFrame | None = None) -> None:
        """Fit and publish a model, unless the current one has a lower log loss on ``control``."""
        candidate, (_, current) = fit_window_model(examples), self._current_model()
        if candidate is None:
            return
        can_compare = current is not None and control is not None
        if can_compare and log_loss(control, candidate) > log_loss(control, current):
            logger.warning(
                "keeping the current model: the new one is worse on held-out reviews"
            )
            return
        publish_model(self.spark, candidate, self.model_path)

    def learn_from(self, reviews: DataFrame) -> Self:
        """Start a second streaming query that retrains the model whenever reviews arrive."""
        self._each_batch("reviews", reviews, self._refit)
        return self

    def read(self) -> DataFrame:
        """Return each window's latest score and the model version that produced it."""
        return self.scores.read_latest(WINDOW_KEY).drop("batch_id")

    def _current_model(self) -> tuple[int, LogisticRegressionModel] | tuple[None, None]:
        version_path = current_version(self.spark, self.model_path)
        if version_path is None:
            return None, None
        cached = self._loaded
        if cached is None or cached[0] != version_path:
            cached = self._loaded = version_path, LogisticRegressionModel.load(
                version_path
            )
        return int(version_path.rpartition("=")[2]), cached[1]

    def _score(self, windows: DataFrame, batch_id: int) -> None:
        version, model = self._current_model()
        unscored = windows.withColumn("bot_score", F.lit(None).cast("double"))
        scored = (score_windows(windows, model) if model else unscored).withColumns(
            {
                "by_rules": is_bot(self.settings.rules),
                "model_version": F.lit(version).cast("int"),
            }
        )
        record_batch(self.scores, scored, batch_id)

    def _refit(self, reviews: DataFrame, batch_id: int) -> None:
        self.reviews.append(reviews, batch_id)
        latest_label = F.max_by("is_bot", "reviewed_at").alias("is_bot")
        labels = self.reviews.read().groupBy("ip").agg(latest_label)
        window_counts = self._count_windows(batch_id)
        holdout = checkpoint(
            build_weighted_examples(window_counts, labels.filter(is_holdout()))
        )
        self.train(
            build_weighted_examples(window_counts, labels.filter(~is_holdout())),
            holdout,
        )

    def _count_windows(self, batch_id: int) -> DataFrame:
        """Incrementally update the window counts from the scores written since the last refit.

        Open windows keep their ``window_end`` so that later updates can replace them. Closed
        windows are aggregated into counts.
        """
        last_read_id = self.counted.horizon(batch_id - 1)
        unread = range(
            0 if last_read_id is None else last_read_id + 1, self.scores.newest() + 1
        )
        prior_counts = self.counted.read([batch_id - 1] if batch_id else [])
        updates = latest_rows(self.scores.read(unread), WINDOW_KEY).withColumn(
            "windows", F.lit(1)
        )
        window_end = F.col("window_end")
        lateness = self.settings.lateness
        if unread and lateness is not None:
            (max_end,) = prior_counts.agg(F.max(F.unix_micros(window_end))).first()
            watermark = plus_seconds(
                instant(max_end), -self.settings.windows.length - lateness
            )
            window_end = F.when(
                watermark.isNull() | (window_end > watermark), window_end
            )
        window_counts = (
            prior_counts.join(updates, list(WINDOW_KEY), "left_anti")
            .unionByName(updates.select(*prior_counts.columns))
            .groupBy("ip", window_end.alias("window_end"), *METRIC_COLUMNS)
            .agg(F.sum("windows").alias("windows"))
        )
        self.counted.append(window_counts, batch_id, horizon=unread.stop - 1)
        return self.counted.read([batch_id])
