from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from clicksieve.storage import workspace
from clicksieve.storage.tables import (
    Journal,
    append_routed,
    publish,
    publish_routed,
    read_table,
)
from tests.builders import rows_of


def create_failing_df(spark):
    id_or_error = F.when(
        F.col("id") == 70, F.raise_error("stopped on purpose")
    ).otherwise(F.col("id"))
    return spark.range(0, 100, numPartitions=4).select(id_or_error.alias("id"))


def test_failed_write_preserves_previous_table_version(spark, output):
    publish(spark.range(2), output)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(create_failing_df(spark), output)
    assert rows_of(read_table(spark, output)) == [(0,), (1,)]

    publish(read_table(spark, output).filter("id > 0"), output)
    assert rows_of(read_table(spark, output)) == [(1,)]


def test_empty_tables_preserve_columns(spark, output):
    df = spark.range(2).withColumn("note", F.lit("x"))
    publish_routed(df, F.lit("all"), output, {"all": ["id"], "none": ["note", "id"]})
    assert rows_of(read_table(spark, f"{output}/all")) == [(0,), (1,)]
    assert read_table(spark, f"{output}/none").columns == ["note", "id"]
    assert read_table(spark, f"{output}/none").isEmpty()


def test_journal_append_is_atomic_and_idempotent(spark, output):
    journal = Journal(spark, output, "id bigint")
    with pytest.raises(Exception, match="stopped on purpose"):
        journal.append(create_failing_df(spark), 0)
    assert journal.read().isEmpty()

    for _ in range(2):
        journal.append(spark.range(2), 0)
    journal.append(spark.range(1), 1)
    assert rows_of(journal.read()) == [(0, 0), (0, 1), (1, 0)]
    assert rows_of(journal.read_latest(["id"])) == [(0, 1), (1, 0)]


def test_append_routed_retry_completes_partially_committed_batch(spark, output):
    journals = {
        name: Journal(spark, f"{output}/{name}", "id bigint")
        for name in ("even", "odd")
    }
    journals["even"].append(spark.range(0, 4, 2), 0)
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    append_routed(spark.range(4), parity, journals, 0)
    assert [rows_of(journal.read(), "id") for journal in journals.values()] == [
        [(0,), (2,)],
        [(1,), (3,)],
    ]


def test_recent_batches_are_pruned_by_horizon(spark, output):
    journal = Journal(spark, output, "id bigint")
    for batch_id, horizon in enumerate([None, 10, 30, None, 20]):
        journal.append(spark.range(0), batch_id, horizon=horizon)
    assert journal.recent(5, reaching=11) == range(2, 5)
    assert journal.recent(5, reaching=0) == range(1, 5)
    assert not journal.recent(5, reaching=31)


def test_checkpoint_uses_shared_storage_instead_of_executors(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("before")
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.rglob("part-*"))

    checkpointed = workspace.checkpoint(spark.read.text(str(source)))
    source.write_text("after")
    assert rows_of(checkpointed) == [("before",)]
    assert set(checkpoint_dir.rglob("part-*")) > files_before
    assert checkpoint_dir.is_relative_to(urlsplit(workspace.shared_folder(spark)).path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(SimpleNamespace(sparkContext=context, conf={}))
