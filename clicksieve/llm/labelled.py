"""Size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import ColumnOrName, to_column
from clicksieve.llm.frames import materialize, text_of


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total bytes of a training sample. Texts are never truncated."""

    documents: int = 20_000
    text_bytes: int = 96 << 20


def is_held_out(doc_id: ColumnOrName = "doc_id", folds: int = 5) -> Column:
    """Return whether an id is in the deterministic holdout set. Null ids are never held out."""
    return (F.crc32(to_column(doc_id).cast("string")) % folds).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return ``text`` and binary ``label`` for the labelled documents with the lowest id hashes.

    Null labels and ids are ignored. Multiple labels resolve by majority vote, with ties going to 1.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select(
            F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy(*sample_order)
        .limit(limits.documents)
    )
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    labelled_docs = materialize(texts.join(F.broadcast(sampled_labels), "doc_id"))
    # The running totals have one row per sampled id, even if the documents contain duplicate ids.
    running_window = Window.orderBy(*sample_order)
    within_limits = (F.sum("rows").over(running_window) <= limits.documents) & (
        F.sum("bytes").over(running_window) <= limits.text_bytes
    )
    selected_ids = (
        labelled_docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"))
        .filter(
            (F.col("rows") <= limits.documents) & (F.col("bytes") <= limits.text_bytes)
        )
        .select("doc_id", within_limits.alias("fits"))
        .filter("fits")
    )
    return labelled_docs.join(F.broadcast(selected_ids), "doc_id", "left_semi").select(
        "text", "label"
    )


def collect_examples(sample: DataFrame, *columns: Column) -> pa.RecordBatch:
    """Collect ``columns`` and ``label`` to the driver, in an order independent of partitioning."""
    examples = sample.select(
        *columns, "label", F.xxhash64("text", "label").alias("order")
    )
    table = examples.toArrow().sort_by("order")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )
