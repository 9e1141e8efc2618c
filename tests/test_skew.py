from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicksieve import DEFAULTS, Windows
from clicksieve.operators import skew, windows
from clicksieve.operators.labelling import collect_window_members
from clicksieve.session import overridden
from clicksieve.sources import archive
from tests.builders import event, create_events_df, rows_of


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_partition_sizes(df) -> list[int]:
    counts = (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    return [count for _, count in rows_of(counts)]


def test_lookup_join_splits_hot_key_when_joining_an_aggregate(spark, capsys):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(0, 300_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, skew_join_conf):
        joined = skew.lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        assert joined.toArrow().num_rows == 300_000
        assert "skew=true" in get_query_plan(joined, capsys)


def test_tiled_join_distributes_hot_key_and_matches_plain_join(spark):
    left = spark.range(400).select(
        (F.col("id") < 390).alias("key"), F.col("id").alias("a")
    )
    right = left.withColumnRenamed("a", "b")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = skew.tiled_join(
            left, right, "key", F.col("a") < F.col("b"), tile_rows=10
        )
        assert rows_of(pairs) == rows_of(left.join(right, "key").filter("a < b"))
        sizes = get_partition_sizes(pairs)
    assert max(sizes) < sum(sizes) / 3


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = spark.range(3).withColumn("copies", F.col("id") * 2501)
    repeated = skew.repeat_rows(df, "copies", chunk=100)
    assert rows_of(repeated.groupBy("id").count()) == [(1, 2501), (2, 5002)]
    assert max(get_partition_sizes(repeated)) < 2501


def test_top_per_group_computes_ranks_and_totals_over_entire_group(spark):
    df = spark.range(1000).withColumn("group", F.col("id") < 998)
    top_rows = skew.top_per_group(df, "group", [F.desc("id")], places=3, total_of="id")
    assert rows_of(top_rows, "id", "place", "total") == [
        (995, 3, 497_503),
        (996, 2, 497_503),
        (997, 1, 497_503),
        (998, 2, 1997),
        (999, 1, 1997),
    ]


def test_hot_window_is_chunked_without_losing_events(spark):
    rows = (
        [event(0, category=n) for n in range(2000)]
        + [event(1)] * 5000
        + [event(0, ip="b")]
    )
    parts = collect_window_members(
        create_events_df(spark, rows), Windows(60, 60), part_size=100
    ).collect()
    assert sorted((part.ip, part.part, part.parts) for part in parts) == [
        *(("a", part_index, 21) for part_index in range(21)),
        ("b", 0, 1),
    ]
    assert max(len(part.members) for part in parts) < 150
    assert sum(member.copies for part in parts for member in part.members) == len(rows)


def test_hot_ip_reduces_to_few_partial_aggregates(spark):
    events = spark.range(200_000).select(
        F.lit("hot").alias("ip"),
        F.timestamp_seconds(F.col("id") % 299).alias("event_time"),
        (1000 + F.col("id") % 400).cast("int").alias("category_id"),
        F.lit("view").alias("event_type"),
    )
    assert windows.window_partials(events, DEFAULTS.windows).count() == 2 * 7
    assert (
        rows_of(windows.window_verdicts(events), "amount", "categories")
        == [(200_000, 400)] * 2
    )


@pytest.mark.slow
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, capsys):
    plan = get_query_plan(
        windows.window_verdicts(archive.read_events(spark, tables)), capsys
    )
    assert "PushedFilters: [IsNotNull(ip), IsNotNull(event_time)" in plan
    assert "arrival_time" not in plan
