"""Test Kafka I/O without a broker, using a fake source with the connector's schema and options."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from clicksieve.schemas import MESSAGE
from clicksieve.sources.topic import KafkaTopic
from tests.builders import rows_of


@pytest.fixture
def topic(spark, tmp_path) -> KafkaTopic:
    """Create a one-partition topic with a file per message and a directory as bootstrap server."""

    class TopicLog:
        def __init__(self, options) -> None:
            topic_name = options.get("subscribe") or options["topic"]
            self.folder = Path(options["kafka.bootstrap.servers"], topic_name)

        def records(self) -> list[tuple]:
            files = sorted(
                self.folder.iterdir(), key=lambda path: (path.stat().st_mtime, path)
            )
            now = dt.datetime.now(dt.UTC)
            return [
                (None, path.read_bytes(), self.folder.name, 0, offset, now, 1)
                for offset, path in enumerate(files)
            ]

    class TopicWriter(TopicLog, DataSourceWriter):
        def write(self, rows):
            for row in rows:
                (self.folder / uuid.uuid4().hex).write_bytes(row.value)
            return WriterCommitMessage()

    class TopicBatchReader(TopicLog, DataSourceReader):
        def read(self, partition):
            yield from self.records()

    class TopicStreamReader(TopicLog, DataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": len(self.records())}

        def partitions(self, start, end):
            return [InputPartition(slice(start["offset"], end["offset"]))]

        def read(self, partition):
            yield from self.records()[partition.value]

    class FileBroker(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return TopicBatchReader(self.options)

        def streamReader(self, schema):
            return TopicStreamReader(self.options)

        def writer(self, schema, overwrite):
            return TopicWriter(self.options)

    spark.dataSource.register(FileBroker)
    (tmp_path / "ad-events").mkdir()
    return KafkaTopic(str(tmp_path), connector=FileBroker.name())


def test_kafka_options_start_at_earliest_offset_and_tolerate_data_loss():
    topic = KafkaTopic("broker.invalid:9092", options={"maxOffsetsPerTrigger": "5"})
    assert topic.source_options(cores=64) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "ad-events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "ad-events",
    }
