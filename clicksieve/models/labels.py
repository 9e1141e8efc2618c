"""Training and held-out labels derived from manual reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.times import utc_date

TRAIN = "train"
HELD_OUT = "held_out"
UNLABELLED = "unlabelled"


def split_labels(labels: DataFrame, held_out_from: dt.date) -> DataFrame:
    """Drop null labels and add ``label_use``, holding out later reviews for out-of-time testing."""
    split = F.when(utc_date("reviewed_at") < F.lit(held_out_from), TRAIN).otherwise(
        HELD_OUT
    )
    return labels.filter(F.isnotnull("is_bot")).select(
        "ip", "is_bot", split.alias("label_use")
    )


def training_labels(labels: DataFrame, held_out_from: dt.date) -> DataFrame:
    return split_labels(labels, held_out_from).filter(F.col("label_use") == TRAIN)
