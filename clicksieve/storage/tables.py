"""Atomic Parquet writes that are safe across retries and restarts.

Spark writes to a hidden staging directory, which is committed with a single rename. Readers never
see a partial write, and nothing is overwritten or deleted. Like Spark's streaming checkpoints,
this requires a file system with atomic renames and a single writer per output.

* A *table* is a versioned snapshot: ``path/version=N``, where the highest version is current. With
  partition-level updates, a version stores only the changed partitions, and a manifest points to
  the versions that contain the rest.
* A *journal* is append-only: ``path/batch_id=N``. Batch writes are idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicksieve.storage import files

_SCHEMA_FILE = "_schema.json"
_PARTITION_MANIFEST_FILE = "_parts.json"
_HORIZON_FILE = "_horizon"
_HORIZON_CACHE_SIZE = 10_000


def staging_folder(path: str) -> str:
    """Return a unique staging path under ``path`` that Spark readers ignore."""
    return f"{path}/_staging/{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new staging directory under ``path`` and return that directory."""
    staging_dir = staging_folder(path)
    df.write.partitionBy(*partition_by).parquet(staging_dir)
    return staging_dir


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the table's current version, or ``None`` before the first write."""
    versions = files.numbered_folders(spark, path, "version")
    return f"{path}/version={versions[-1]}" if versions else None


def require_version(spark: SparkSession, path: str) -> str:
    """Like :func:`current_version`, but raise ``FileNotFoundError`` if no version exists."""
    version_dir = current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return version_dir


def commit_version(spark: SparkSession, staging_dir: str, path: str) -> str:
    """Commit a staging directory as the table's current version and return its new path."""
    version_dir = f"{path}/version={_next_version(spark, path)}"
    files.rename(spark, staging_dir, version_dir)
    return version_dir


def read_table(
    spark: SparkSession,
    path: str,
    part_filter: Callable[[int], bool] = lambda part: True,
) -> DataFrame:
    """Read the current version. If it has a manifest, prune partitions with ``part_filter``."""
    version_dir = require_version(spark, path)
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{version_dir}/{_SCHEMA_FILE}"))
    )
    paths = [version_dir]
    if files.exists(spark, f"{version_dir}/{_PARTITION_MANIFEST_FILE}"):
        manifest = _read_partition_versions(spark, version_dir).items()
        paths = [
            f"{path}/version={version}/part={part}"
            for part, version in manifest
            if part_filter(part)
        ]
    if not paths:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    remarks: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new table version and return a DataFrame over the written files.

    ``remarks`` lists per-write metadata columns, which are returned but excluded from the table
    schema.
    """
    return _commit_table(df, stage(df, path, partition_by), path, remarks)


def publish_partitions(
    df: DataFrame,
    part_expr: Column,
    path: str,
    remarks: Sequence[str] = (),
    keep_others: bool = True,
) -> DataFrame:
    """Like :func:`publish`, but replace only the partitions present in ``df``.

    ``part_expr`` must evaluate to a non-null integer with bounded cardinality.
    """
    spark = df.sparkSession
    rebalanced_df = df.withColumn("part", part_expr).hint("rebalance", "part")
    staging_dir = stage(rebalanced_df, path, ["part"])
    previous_dir = current_version(spark, path)
    manifest = (
        _read_partition_versions(spark, previous_dir)
        if previous_dir and keep_others
        else {}
    )
    written_partitions = files.numbered_folders(spark, staging_dir, "part")
    manifest |= dict.fromkeys(written_partitions, _next_version(spark, path))
    files.write_text(
        spark,
        f"{staging_dir}/{_PARTITION_MANIFEST_FILE}",
        json.dumps(sorted(manifest.items())),
    )
    return _commit_table(df, staging_dir, path, remarks)


def publish_routed(
    df: DataFrame, route: Column, path: str, route_columns: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Publish multiple tables under ``path`` in a single pass over ``df``.

    ``route`` gives each row's target table, and ``route_columns`` maps each table to its columns.
    """
    staging_dir = stage(_with_route(df, route, route_columns), path, ["route"])
    return {
        name: _commit_table(
            df.select(*columns), f"{staging_dir}/route={name}", f"{path}/{name}"
        )
        for name, columns in route_columns.items()
    }


def publish_model(spark: SparkSession, model: MLWritable, path: str) -> str:
    """Save a fitted model as the next version under ``path`` and return its directory."""
    staging_dir = staging_folder(path)
    model.save(staging_dir)
    return commit_version(spark, staging_dir, path)


def publish_text(spark: SparkSession, text: str, path: str, filename: str) -> str:
    """Save a small text file as the next version under ``path`` and return the file path."""
    staging_dir = staging_folder(path)
    files.write_text(spark, f"{staging_dir}/{filename}", text)
    return f"{commit_version(spark, staging_dir, path)}/{filename}"


class Journal:
    """An append-only log of numbered batches. Reads include a ``batch_id`` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._read_schema = StructType(
            [*self.schema, StructField("batch_id", LongType())]
        )
        self._newest: int | None = None
        self._horizons: dict[int, int] = {}

    def batch_ids(self) -> list[int]:
        return files.numbered_folders(self.spark, self.path, "batch_id")

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def newest(self) -> int:
        """Return the latest batch ID, or -1 if the journal is empty.

        Assumes consecutive IDs. Only the first call lists the directory.
        """
        if self._newest is None:
            self._newest = self.next_batch_id() - 1
        while self.holds(self._newest + 1):
            self._newest += 1
        return self._newest

    def holds(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._folder(batch_id))

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        horizon: int | None = None,
    ) -> None:
        """Append a batch unless it already exists.

        ``horizon`` is the batch's high-water mark, such as its latest expiry; see :meth:`recent`.
        """
        if self.holds(batch_id):
            return
        staging_dir = stage(df.to(self.schema), self.path, partition_by)
        self.note_horizon(staging_dir, batch_id, horizon)
        self.adopt(staging_dir, batch_id)

    def note_horizon(
        self, staging_dir: str, batch_id: int, horizon: int | None
    ) -> None:
        """Set a staged batch's horizon to the maximum of ``horizon`` and the previous batch's."""
        horizons = [
            value
            for value in (horizon, self.horizon(batch_id - 1))
            if value is not None
        ]
        if horizons:
            self.write_note(staging_dir, _HORIZON_FILE, max(horizons))

    def write_note(self, staging_dir: str, filename: str, value: object) -> None:
        """Write a small JSON metadata file to a staged batch. Its name must start with ``_``."""
        files.write_text(self.spark, f"{staging_dir}/{filename}", json.dumps(value))

    def note(self, batch_id: int, filename: str) -> Any:
        """Read a batch's JSON metadata file, or return ``None`` if it does not exist."""
        metadata_path = f"{self._folder(batch_id)}/{filename}"
        exists = files.exists(self.spark, metadata_path)
        return (
            json.loads(files.read_text(self.spark, metadata_path)) if exists else None
        )

    def adopt(self, staging_dir: str, batch_id: int) -> None:
        """Commit a staging directory as a batch unless that batch already exists."""
        if not self.holds(batch_id):
            files.make_folder(self.spark, staging_dir)
            files.rename(self.spark, staging_dir, self._folder(batch_id))

    def horizon(self, batch_id: int) -> int | None:
        """Return the maximum horizon up to and including this batch."""
        if len(self._horizons) > _HORIZON_CACHE_SIZE:
            self._horizons = {}
        horizon = self._horizons.get(batch_id)
        if (
            horizon is None
            and (horizon := self.note(batch_id, _HORIZON_FILE)) is not None
        ):
            self._horizons[batch_id] = horizon
        return horizon

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default) without listing the files of other batches."""
        batch_ids = self.batch_ids() if batch_ids is None else list(batch_ids)
        if not batch_ids:
            return empty_frame(self.spark, self._read_schema)
        reader = self.spark.read.schema(self._read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(
            *self._read_schema.names
        )

    def recent(self, end_id: int, reaching: int) -> range:
        """Return the batch IDs just before ``end_id`` whose horizon is at least ``reaching``.

        This lets a long-running stream read only the history that is still relevant.
        """
        start_id = end_id
        while (
            horizon := self.horizon(start_id - 1)
        ) is not None and horizon >= reaching:
            start_id -= 1
        return range(start_id, end_id)

    def read_latest(self, keys: Sequence[str]) -> DataFrame:
        """Read the latest row per key (upsert semantics). Keys must be unique within a batch."""
        batch_ids = self.batch_ids()
        df = self.read(batch_ids)
        # Repartition first: with few rows per key, ranking before the shuffle is a wasted sort.
        return latest_rows(df.repartition(*keys), keys) if len(batch_ids) > 1 else df

    def read_stream(self) -> DataFrame:
        """Read the journal as a stream. Each micro-batch contains complete batches, in order."""
        files.make_folder(self.spark, self.path)
        return self.spark.readStream.schema(self._read_schema).parquet(self.path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class QueuedJournal(Journal):
    """A journal that queues new batches in ``waiting`` for a single streaming consumer.

    A file source lists its entire directory on every trigger. The queue keeps that listing small
    as the journal grows. Other streams read the main journal and see batches after :meth:`settle`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self.waiting = Journal(spark, f"{path}_waiting", schema)

    def batch_ids(self) -> list[int]:
        return sorted({*self.waiting.batch_ids(), *super().batch_ids()})

    def holds(self, batch_id: int) -> bool:
        return self.waiting.holds(batch_id) or super().holds(batch_id)

    def adopt(self, staging_dir: str, batch_id: int) -> None:
        if not self.holds(batch_id):
            self.waiting.adopt(staging_dir, batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        requested = set(self.batch_ids() if batch_ids is None else batch_ids)
        queued = requested.intersection(self.waiting.batch_ids())
        return (
            super()
            .read(sorted(requested - queued))
            .union(self.waiting.read(sorted(queued)))
        )

    def settle(self, max_batch_id: int) -> None:
        """Move queued batches up to and including ``max_batch_id`` to the main journal.

        The consuming stream must already have committed them.
        """
        for batch_id in self.waiting.batch_ids():
            if batch_id <= max_batch_id:
                files.rename(
                    self.spark, self.waiting._folder(batch_id), self._folder(batch_id)
                )


def append_routed(
    df: DataFrame,
    route: Column,
    journals: Mapping[str, Journal],
    batch_id: int,
    horizon: int | None = None,
) -> None:
    """Append a batch to multiple journals in one pass; ``route`` gives each row's journal."""
    pending = [journal for journal in journals.values() if not journal.holds(batch_id)]
    if not pending:
        return
    route_columns = {name: journal.schema.names for name, journal in journals.items()}
    staging_dir = stage(
        _with_route(df, route, route_columns), pending[0].path, ["route"]
    )
    for name, journal in journals.items():
        if horizon is not None:
            journal.note_horizon(f"{staging_dir}/route={name}", batch_id, horizon)
        journal.adopt(f"{staging_dir}/route={name}", batch_id)


def latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``batch_id``."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    ranked_df = df.withColumn("_age", F.row_number().over(newest_first))
    return ranked_df.filter(F.col("_age") == 1).drop("_age")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _next_version(spark: SparkSession, path: str) -> int:
    return max(files.numbered_folders(spark, path, "version"), default=-1) + 1


def _read_partition_versions(spark: SparkSession, version_dir: str) -> dict[int, int]:
    return dict(
        json.loads(files.read_text(spark, f"{version_dir}/{_PARTITION_MANIFEST_FILE}"))
    )


def _with_route(
    df: DataFrame, route: Column, route_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the ``route`` column and null out columns that are not in each row's target schema."""
    projection = []
    for name in df.columns:
        destinations = [
            target for target, columns in route_columns.items() if name in columns
        ]
        if destinations:
            projection.append(
                F.when(F.col("route").isin(destinations), F.col(name)).alias(name)
            )
    return df.withColumn("route", route).select(*projection, "route")


def _commit_table(
    df: DataFrame, staging_dir: str, path: str, remarks: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    # Store the schema, since an empty partitioned write leaves no files to infer it from.
    files.write_text(
        spark, f"{staging_dir}/{_SCHEMA_FILE}", df.drop(*remarks).schema.json()
    )
    version_dir = commit_version(spark, staging_dir, path)
    return spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)
