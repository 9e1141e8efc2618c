"""Shared support for streaming jobs: triggers, checkpoints, progress metrics and shutdown."""

from __future__ import annotations

import itertools
import json
import logging
import time
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksieve.config import DEFAULTS, Settings, Windows
from clicksieve.functions.times import plus_seconds
from clicksieve.session import overridden
from clicksieve.storage import files
from clicksieve.storage.tables import Journal

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

_PROGRESS_SCHEMA = (
    "stream string, batch_id bigint, input_rows bigint, late_rows bigint, state_rows bigint, "
    "millis bigint"
)
_PROGRESS_INTERVAL_SECONDS = 30

# On a local file system, Spark's default checkpoint file manager spawns a process per rename.
_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class StreamJob:
    """Runs streaming queries that write under ``output`` and resume from checkpoints there.

    Without ``trigger_seconds``, starting a job processes all available input and then returns.
    With it, starting returns immediately and the job keeps running; call :meth:`wait`, and use
    the job as a context manager to ensure it is stopped. Outputs can be read at any time, even
    from another process, through a job instance that has not been started.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: Settings = DEFAULTS,
        trigger_seconds: int | None = None,
    ) -> None:
        self.spark = spark
        self.output = output
        self.settings = settings
        self.trigger_seconds = trigger_seconds
        self._streams: dict[str, StreamingQuery] = {}
        self._last_noted: dict[str, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def wait(self, *other_jobs: StreamJob) -> None:
        """Block until this job and ``other_jobs`` terminate; raise as soon as any of them fails."""
        jobs = self, *other_jobs
        queries = [query for job in jobs for query in job._streams.values()]
        for elapsed_seconds in itertools.count(1):
            terminated = [query.awaitTermination(0.001) for query in queries]
            if all(terminated) or elapsed_seconds % _PROGRESS_INTERVAL_SECONDS == 0:
                for job in jobs:
                    job._note_progress()
            if all(terminated):
                return
            time.sleep(1)

    def catch_up(self) -> None:
        """Block until a running job has processed all currently available input."""
        for query in self._streams.values():
            # Call twice: the first call may return on a trigger that listed its input before the
            # latest files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        self._note_progress()

    def stop(self) -> None:
        for query in self._streams.values():
            query.stop()
        self._note_progress()

    def progress(self) -> DataFrame:
        """Return metrics per micro-batch. ``late_rows > 0`` means the watermark dropped rows."""
        progress_dir = f"{self.output}/progress"
        files.make_folder(self.spark, progress_dir)
        return self.spark.read.schema(_PROGRESS_SCHEMA).json(progress_dir)

    def _journal(self, name: str, schema: str) -> Journal:
        return Journal(self.spark, f"{self.output}/{name}", schema)

    def _watermarked(self, rows: DataFrame, time_column: str) -> DataFrame:
        if self.settings.lateness is None:
            return rows
        return rows.withWatermark(time_column, f"{self.settings.lateness} seconds")

    def _by_second(self, events: DataFrame, keys: Sequence[str]) -> GroupedData:
        """Group by ``keys``, which must include ``event_time``.

        Like a window, each one-second group closes when the watermark reaches its end.
        """
        with_end_df = events.withColumn("second_end", plus_seconds("event_time", 1))
        return self._watermarked(with_end_df, "second_end").groupBy(*keys, "second_end")

    def _is_resuming(self, name: str) -> bool:
        return files.exists(self.spark, self._checkpoint(name))

    def _each_batch(
        self, name: str, rows: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Start a ``foreachBatch`` query, named after the first output it writes."""
        if not self._is_resuming(name) and files.numbered_folders(
            self.spark, f"{self.output}/{name}", "batch_id"
        ):
            # Batch IDs would restart at 0, so new batches would be skipped as retries.
            raise FileNotFoundError(
                f"{self.output}/{name} holds batches but has no checkpoint"
            )
        writer = (
            rows.writeStream.outputMode(mode)
            .option("checkpointLocation", self._checkpoint(name))
            .foreachBatch(handler)
        )
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        with overridden(self.spark, self._stream_config(mode)):
            self._streams[name] = writer.start()
        if self.trigger_seconds is None:
            self._streams[name].awaitTermination()
            self._note_progress()

    def _stream_config(self, mode: str) -> dict[str, str]:
        """Return config overrides for one query, which copies the session config at startup."""
        # Only append mode emits output from no-data micro-batches. In other modes, they would make
        # which events count as late depend on the input rate.
        config = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(mode == "append")
        }
        if files.is_local(self.spark, self.output):
            config[_FILE_MANAGER_KEY] = self.spark.conf.get(
                _FILE_MANAGER_KEY, _LOCAL_FILE_MANAGER
            )
        return config

    def _checkpoint(self, name: str) -> str:
        return f"{self.output}/checkpoints/{name}"

    def _note_progress(self) -> None:
        for name, query in self._streams.items():
            for batch in query.recentProgress:
                was_executed = "addBatch" in batch.durationMs
                if not was_executed or batch.batchId <= self._last_noted.get(name, -1):
                    continue
                metrics = {
                    "stream": name,
                    "batch_id": batch.batchId,
                    "input_rows": batch.numInputRows,
                    "late_rows": sum(
                        op.numRowsDroppedByWatermark for op in batch.stateOperators
                    ),
                    "state_rows": sum(op.numRowsTotal for op in batch.stateOperators),
                    "millis": batch.batchDuration,
                }
                logger.info("micro-batch finished: %s", metrics)
                path = f"{self.output}/progress/{name}-{batch.batchId}.json"
                files.write_text_if_absent(self.spark, path, json.dumps(metrics))
                self._last_noted[name] = batch.batchId


def time_window(time_column: str, windows: Windows) -> Column:
    """Return a grouping column for time windows that a watermark can close."""
    return F.window(
        time_column, f"{windows.length} seconds", f"{windows.slide} seconds"
    )


def distinct_categories() -> Column:
    """Count distinct categories in a streaming query, where ``count_distinct`` is unsupported.

    The aggregation state stores one ID per category.
    """
    return F.size(F.collect_set("category_id")).alias("categories")


def record_batch(journal: Journal, rows: DataFrame, batch_id: int) -> None:
    """Append a stateful query's micro-batch to ``journal`` idempotently.

    An already written batch still runs against the noop sink, or its state updates would be lost.
    """
    if journal.holds(batch_id):
        rows.write.format("noop").mode("append").save()
    else:
        journal.append(rows, batch_id)
