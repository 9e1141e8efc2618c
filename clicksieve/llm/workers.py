"""Helpers for running vectorized text functions on Spark's Python workers in bounded slices."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm.arrays import lengths_to_offsets
from clicksieve.storage import files
from clicksieve.storage.workspace import new_folder

# Vectorized code needs a few dozen bytes of working memory per byte of text.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    # A package that runs from an archive was submitted with the job, so the workers have it.
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = f"{new_folder(spark)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _prepared_contexts.add(spark.sparkContext)


def text_udf(
    spark: SparkSession, compute: Callable[[pa.StringArray], pa.Array], result: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``compute`` to non-null texts, one slice at a time."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [compute(texts[rows]) for rows in iter_text_slices(texts)]
            )
        release_memory()

    return F.arrow_udf(process_batches, result)


def release_memory() -> None:
    """Release unused Arrow memory. Call at the end of a task, or idle workers will retain it."""
    pa.default_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of whole texts that start in the same ``SLICE_BYTES`` block."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1), len(texts)]
    return map(slice, boundaries, boundaries[1:])
