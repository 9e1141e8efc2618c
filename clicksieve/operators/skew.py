"""Skew-handling utilities that keep a hot key from being processed by a single task.

Bots are the hot keys of a click log: a single IP, or the duplicates of a single event, may account
for a third of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import ColumnOrName, bit_mask
from clicksieve.functions.times import floor_divide

# Ratio of a time block's length to the lookback range it copies from the previous block.
_BLOCK_TO_RANGE_RATIO = 12

# Sorting or grouping this many rows takes tens of megabytes.
_ROWS_PER_TASK = 500_000

# At 16 bytes per key, the broadcast list of hot keys stays below 2 MB.
_MAX_HOT_KEYS = 100_000

# The prefilter bitset has at most this many rows of two longs, regardless of the number of keys.
_PREFILTER_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup table of any size.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions of ``rows`` across tasks. It can only split a join that reads both
    sides directly from a shuffle, which is not the case if one was just aggregated on the join keys.
    Also joining on a hash of the keys forces those shuffles, and hashes sort faster than strings.

    ``where`` is an extra join condition. Non-key column names must differ between the two sides.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())]
    conditions += [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    cast_keys = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    lookup = lookup.withColumns(cast_keys).withColumnsRenamed(key_aliases)
    return rows.join(lookup, conditions, how).drop(*key_aliases.values())


def sparse_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a selective inner :func:`lookup_join`, dropping most unmatched rows before the shuffle."""
    cast_keys = (F.col(key).cast(rows.schema[key].dataType) for key in keys)
    candidates, _ = prefilter_by_keys(
        rows, F.xxhash64(*keys), lookup.select(F.xxhash64(*cast_keys).alias("key"))
    )
    return lookup_join(candidates, lookup, keys)


def prefilter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose key may be in ``keys`` and the rest.

    ``keys`` has one column and is broadcast as a fixed-size bitset, which keeps most rows out of a
    downstream join. Beyond roughly ten million keys the false positive rate keeps rising, which
    affects performance but not results.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(_PREFILTER_WORDS))

    def hash_mask(value: Column) -> Column:
        return bit_mask(F.shiftright(F.xxhash64(value), 32).cast("int"))

    index_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    lookup_key = F.col(keys.columns[0])
    bitset = keys.groupBy(word_index(lookup_key).alias(index_col)).agg(
        F.bit_or(hash_mask(lookup_key)).alias(bits_col)
    )
    probed = rows.join(F.broadcast(bitset), word_index(key) == F.col(index_col), "left")
    may_match = F.coalesce(
        F.col(bits_col).bitwiseAND(hash_mask(key)) != 0, F.lit(False)
    )
    return probed.filter(may_match).drop(index_col, bits_col), probed.filter(
        ~may_match
    ).drop(index_col, bits_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no column name in ``rows`` ends with it."""
    while any(column.lower().endswith(name) for column in rows.columns):
        name += "_"
    return name


def with_parts(
    rows: DataFrame, counted: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Add ``parts``, the number of salt buckets per key, based on its row count in ``counted``.

    Only a bounded list of the hottest keys is broadcast. All other keys get a single bucket,
    which only affects load balancing.
    """
    hot_keys = (
        counted.groupBy(F.xxhash64(*keys).alias("_busy"))
        .agg(F.ceil(F.count("*") / rows_per_part).alias("parts"))
        .filter(F.col("parts") > 1)
        .orderBy(F.desc("parts"), "_busy")
        .limit(_MAX_HOT_KEYS)
    )
    joined = rows.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_busy"), "left"
    )
    return joined.select(*rows.columns, F.coalesce("parts", F.lit(1)).alias("parts"))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, where: Column, tile_rows: int = 500
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Such a key's input is small in bytes, so AQE detects no skew, yet a single task would produce
    all its matches. Its right rows are salted into tiles and its left rows are replicated to every
    tile, so the tiles can be joined in separate tasks.
    """

    def repartition_by_tile(rows: DataFrame, tile: Column) -> DataFrame:
        tiled = with_parts(rows, right, [key], tile_rows).select(
            *rows.columns, tile.alias("_tile")
        )
        return tiled.repartition(_shuffle_partitions(rows), key, "_tile")

    replicated_left = repartition_by_tile(
        left, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )
    salted_right = repartition_by_tile(
        right, F.pmod(F.xxhash64(*right.columns), "parts")
    )
    return (
        replicated_left.join(salted_right, [key, "_tile"]).filter(where).drop("_tile")
    )


def with_time_blocks(rows: DataFrame, time: str, reach: int) -> DataFrame:
    """Assign rows to independent time blocks, each with a lookback of ``reach`` seconds.

    Adds ``block``. Rows in the last ``reach`` seconds of a block are copied into the next one,
    so a window partitioned by key and ``block`` includes everything up to ``reach`` seconds before
    a row. Filter with :func:`in_own_block` afterwards to drop the copies.
    """
    seconds = F.unix_seconds(time)
    block_length = _block_length(reach)
    blocks = F.sequence(
        floor_divide(seconds, block_length), floor_divide(seconds + reach, block_length)
    )
    return rows.withColumn("block", F.explode(blocks))


def in_own_block(time: ColumnOrName, reach: int) -> Column:
    """Return a predicate that excludes the lookback copies added by :func:`with_time_blocks`."""
    return F.col("block") == floor_divide(F.unix_seconds(time), _block_length(reach))


def top_per_group(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnOrName],
    places: int,
    total_of: str | None = None,
) -> DataFrame:
    """Return the top ``places`` rows per group, with their rank (``place``) and group ``total``.

    The total is the sum of ``total_of`` if given, otherwise the row count. Rows are first ranked
    within salt buckets, and only each bucket's top rows are then ranked across the whole group.
    """
    salted_window = Window.partitionBy(group_col, "_heat")
    group_window = Window.partitionBy(group_col)
    partial_total = F.sum(F.lit(1) if total_of is None else total_of).over(
        salted_window
    )
    group_total = F.sum(F.when(F.col("place") == 1, F.col("total"))).over(group_window)
    return (
        rows.withColumn("_heat", _salt(rows, *rows.columns))
        .withColumns(
            {
                "place": F.row_number().over(salted_window.orderBy(*order_by)),
                "total": partial_total,
            }
        )
        .filter(F.col("place") <= places)
        .withColumns(
            {
                "place": F.row_number().over(group_window.orderBy(*order_by)),
                "total": group_total,
            }
        )
        .filter(F.col("place") <= places)
        .drop("_heat")
    )


def repeat_rows(rows: DataFrame, copies: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row by the count in column ``copies``, splitting large counts across tasks."""
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col(copies) - 1, F.lit(chunk).cast("long")
    )
    chunk_size = F.least(F.col(copies) - F.col("_start"), F.lit(chunk)).cast("int")
    return (
        rows.filter(F.col(copies) > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(_shuffle_partitions(rows), *rows.columns, "_start")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(copies, "_start", "_copy")
    )


def spread(
    scan: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelise expensive per-row work.

    A stream has no partitions yet, so pass ``like``, a batch scan of the same files, to use instead.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    num_partitions = (scan if like is None else like).rdd.getNumPartitions()
    return (
        scan if num_partitions >= parallelism else scan.repartition(parallelism, *keys)
    )


def estimate_task_count(rows: DataFrame, copies: int = 1) -> int:
    """Estimate the tasks needed to sort or group ``copies`` of each row. Triggers a count.

    AQE sizes tasks by their compressed input, regardless of how much it expands within the task.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() * copies / _ROWS_PER_TASK))


def _salt(rows: DataFrame, *columns: str) -> Column:
    """Return a salt with as many values as shuffle partitions, deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), _shuffle_partitions(rows))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _block_length(reach: int) -> int:
    return _BLOCK_TO_RANGE_RATIO * max(reach, 1)
