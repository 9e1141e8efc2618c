"""Delivery checks that reconcile log files with the topic and detect missing offsets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.wire import unquote_json
from clicksieve.operators.skew import lookup_join
from clicksieve.storage.workspace import checkpoint

# Offsets are compared within blocks of 2**12, then those blocks within blocks of 2**24. The last
# level covers the whole partition.
_BLOCK_BITS = (12, 24, None)


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each partition's first and last message.

    Topic partitions are few and skewed, so this avoids sorting a whole partition. Each level finds
    the gaps within its blocks and passes only the block boundaries to the next level.
    """
    offset_ranges = messages.select(
        "msg_partition",
        *(F.col("msg_offset").alias(bound) for bound in ("first", "last")),
        *(F.col("arrival_time").alias(f"{bound}_time") for bound in ("first", "last")),
    )
    gaps = []
    for bits in _BLOCK_BITS:
        by_block = Window.partitionBy("msg_partition", "block").orderBy("first")
        prev_offset = F.col("before")
        next_offset = F.col("after")
        gap_size = F.col("first") - prev_offset - 1
        blocks = checkpoint(
            offset_ranges.withColumn(
                "block", F.shiftright("first", bits) if bits else F.lit(0)
            )
            .withColumns(
                {
                    "before": F.lag("last").over(by_block),
                    "before_time": F.lag("last_time").over(by_block),
                    "after": F.lead("first").over(by_block),
                }
            )
            .filter(prev_offset.isNull() | next_offset.isNull() | (gap_size > 0))
        )
        gaps.append(
            blocks.filter(gap_size > 0).select(
                "msg_partition",
                (prev_offset + 1).alias("first_missing"),
                (F.col("first") - 1).alias("last_missing"),
                gap_size.alias("missing"),
                "before_time",
                F.col("first_time").alias("after_time"),
            )
        )
        offset_ranges = blocks.groupBy("msg_partition", "block").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min_by("first_time", "first").alias("first_time"),
            F.max_by("last_time", "last").alias("last_time"),
        )
    return reduce(DataFrame.unionByName, gaps)


def reconcile_files(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each log file's records with an exact match in the topic and find the first unmatched.

    ``status`` is ``none``, ``some`` or ``all``. Only lines with a closing brace count as records.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    topic_records = messages.select(
        F.explode(F.array(unquote_json(text))).alias("record")
    ).distinct()
    record = F.when(F.col("line_text").contains("}"), F.col("line_text"))
    joined = lookup_join(
        lines.select("file_name", "line_no", record.alias("record")),
        topic_records.withColumn("in_topic", F.lit(True)),
        ["record"],
        "left",
    )
    is_unpublished = F.isnotnull("record") & F.isnull("in_topic")
    status = (
        F.when(F.col("published") == 0, "none")
        .when(F.col("published") == F.col("records"), "all")
        .otherwise("some")
    )
    return (
        joined.groupBy("file_name")
        .agg(
            F.count("record").alias("records"),
            F.count("in_topic").alias("published"),
            F.min(F.when(is_unpublished, F.col("line_no"))).alias(
                "first_unpublished_line"
            ),
        )
        .withColumn("status", status)
    )


def audit_log_files(
    published: DataFrame, retained: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each log file's ``published`` messages and its lines in the ``retained`` folders.

    ``location`` is the folder containing the file, or ``deleted`` if there is none.
    """
    sources = [(None, published), *retained.items()]
    tagged_dfs = (
        df.select("file_name", F.lit(folder).alias("folder")) for folder, df in sources
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("file_name")
        .agg(
            F.coalesce(F.max("folder"), F.lit("deleted")).alias("location"),
            F.count_if(F.isnull("folder")).alias("published"),
            F.count("folder").alias("kept_lines"),
        )
    )
