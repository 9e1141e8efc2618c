"""Builders for small synthetic test inputs. Times are given as seconds after ``START``."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve import schemas
from clicksieve.sources.topic import FolderTopic

START = 1_704_067_200


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(START + seconds, dt.UTC)


def event(
    second: int,
    kind: str = "view",
    ip: str | None = "a",
    category: int = 1000,
    arrival: float | None = None,
) -> tuple:
    """Build a ``schemas.RECEIVED_EVENT`` row. The arrival time defaults to the event time."""
    return ip, at(second), category, kind, at(second if arrival is None else arrival)


def record(second: int, kind: str = "view", ip: str = "a", category: int = 1000) -> str:
    """Serialize an event in the JSON format that producers write."""
    fields = {
        "unix_time": START + second,
        "category_id": category,
        "ip": ip,
        "type": kind,
    }
    return json.dumps(fields, ensure_ascii=False)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, schemas.RECEIVED_EVENT)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to seconds after ``START``."""

    def normalize_value(value: object) -> object:
        return value.timestamp() - START if isinstance(value, dt.datetime) else value

    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas with UTC timestamps, regardless of the session time zone."""
    return df.toArrow().to_pandas()


class ParquetStreamSource:
    """A Parquet directory that tests add files to between runs of a streaming query."""

    def __init__(
        self, spark: SparkSession, path: Path, schema: str = schemas.RECEIVED_EVENT
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.files = 0
        path.mkdir(parents=True)

    def add(self, *rows: tuple) -> None:
        self.files += 1
        staging_path = self.path / f"_{self.files}"
        pq.write_table(create_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.path / f"{self.files}.parquet")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(str(self.path))


class FakeBroker(ParquetStreamSource):
    """A directory-backed topic that tests publish text messages to."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        super().__init__(spark, path, schemas.MESSAGE)
        self.topic = FolderTopic(str(path))
        self.offset = 0

    def send(self, *messages: str | tuple[str, float]) -> None:
        """Publish messages, each given as a string or a (text, arrival time) pair."""
        rows = []
        for message in messages:
            text, arrival = (message, 0) if isinstance(message, str) else message
            rows.append(
                (self.offset, 0, "ad-events", None, text.encode(), at(arrival), 1)
            )
            self.offset += 1
        self.add(*rows)
