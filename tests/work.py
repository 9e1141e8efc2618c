"""Collect task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from clicksieve.session import overridden


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    reading_tasks: Counter[int] = field(default_factory=Counter)

    @property
    def widest_shuffle(self) -> int:
        """Maximum number of tasks that read shuffle records in any single stage."""
        return max(self.reading_tasks.values())


@contextmanager
def logged_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Capture shuffle metrics for the enclosed block.

    Automatic broadcast joins are disabled so that joins behave as they would on large tables.
    The yielded metrics are populated only when the context exits.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    metrics = ExecutionMetrics()
    config = context.getConf().set("spark.eventLog.compress", "false")
    config.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), config
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for entry in map(json.loads, (folder / log_name).read_text().splitlines()):
        if task_metrics := entry.get("Task Metrics"):
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            if task_metrics["Shuffle Read Metrics"]["Total Records Read"]:
                metrics.reading_tasks[entry["Stage ID"]] += 1
