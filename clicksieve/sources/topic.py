"""Message topics backed by Kafka or by a Parquet folder.

Both read from the earliest offset and use the :data:`clicksieve.schemas.MESSAGE` schema.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators.skew import spread
from clicksieve.schemas import MESSAGE
from clicksieve.storage import files
from clicksieve.storage.tables import Journal, stage

DEFAULT_TOPIC = "ad-events"

POSITION = ("msg_partition", "msg_offset")

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33
_NEXT_OFFSETS_FILE = "_next_offsets.json"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka-0-10`` package must be on the classpath.

    ``options`` are passed through to Spark's connector, e.g. ``maxOffsetsPerTrigger``.
    """

    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def source_options(self, cores: int) -> dict[str, str]:
        """Return reader options that skip missing offsets and split large Kafka partitions."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(cores),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **client_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.source_options(spark.sparkContext.defaultParallelism)
        return from_kafka_columns(
            spark.read.format(self.connector).options(**options).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = self.source_options(spark.sparkContext.defaultParallelism)
        return from_kafka_columns(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def open_for_publishing(self, spark: SparkSession, resuming: bool) -> None:
        """No-op: the broker manages the topic and supports multiple producers."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish each ``msg_value`` at least once, without a key to keep partitions balanced."""
        values = messages.select(F.col("msg_value").cast("binary").alias("value"))
        values.write.format(self.connector).options(**self.sink_options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that holds exported messages or the output of a single producer.

    If ``max_batch_bytes`` is set, streams read the backlog in micro-batches of about that size,
    without splitting files across batches.
    """

    path: str
    name: str = DEFAULT_TOPIC
    max_batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spread(self._scan(spark), POSITION)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages. Files deleted by retention are skipped, like missing Kafka offsets."""
        reader = spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        if self.max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        messages = reader.schema(MESSAGE).parquet(files.streamable_path(self.path))
        return spread(messages, POSITION, like=self._scan(spark))

    def open_for_publishing(self, spark: SparkSession, resuming: bool) -> None:
        """Create the folder, rejecting a second producer because its batch IDs would collide."""
        if not resuming and self._journal(spark).batch_ids():
            raise FileExistsError(
                f"{self.path} already holds another publisher's messages"
            )
        files.make_folder(spark, self.path)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Write each ``msg_value`` and its ``file_name`` exactly once.

        Offsets are contiguous within each partition, so a gap indicates data loss.
        """
        spark = messages.sparkSession
        journal = self._journal(spark)
        if journal.holds(batch_id):
            return
        saved_offsets = (
            journal.note(prev_id, _NEXT_OFFSETS_FILE)
            for prev_id in reversed(range(batch_id))
        )
        start_offsets = next(filter(None, saved_offsets), [0])
        offsets_array = F.from_json(F.lit(json.dumps(start_offsets)), "array<long>")
        start_offset = F.zeroifnull(F.get(offsets_array, F.spark_partition_id()))
        envelope = {
            "msg_offset": start_offset
            + F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
            "msg_partition": F.spark_partition_id().cast("long"),
            "topic": F.lit(self.name),
            "msg_key": F.lit(None).cast("binary"),
            "msg_value": F.col("msg_value").cast("binary"),
            "arrival_time": F.current_timestamp(),
            "timestamp_type": F.lit(1),
        }
        staging_path = stage(
            messages.withColumns(envelope).to(journal.schema), self.path
        )
        row_counts = (
            spark.read.schema(journal.schema)
            .parquet(staging_path)
            .groupBy("msg_partition")
            .count()
        )
        next_offsets = Counter(dict(enumerate(start_offsets))) + Counter(
            dict(row_counts.collect())
        )
        partitions = range(max(next_offsets, default=0) + 1)
        journal.write_note(
            staging_path,
            _NEXT_OFFSETS_FILE,
            [next_offsets[partition] for partition in partitions],
        )
        journal.adopt(staging_path, batch_id)

    def published(self, spark: SparkSession) -> DataFrame:
        """Return the messages written by :meth:`publish`, including their ``file_name``."""
        return self._journal(spark).read().drop("batch_id")

    def _journal(self, spark: SparkSession) -> Journal:
        return Journal(spark, self.path, f"{MESSAGE}, file_name string")

    def _scan(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGE)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )


Topic = KafkaTopic | FolderTopic


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("arrival_time"),
        F.col("timestampType").alias("timestamp_type"),
    )


def describe_position() -> Column:
    """Format a message's partition and offset for error messages."""
    return F.format_string("partition %d, offset %d", *POSITION)
