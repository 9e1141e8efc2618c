"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import ColumnOrName, to_column
from clicksieve.operators.skew import lookup_join, unique_column_name
from clicksieve.storage.workspace import new_folder

# ``monotonically_increasing_id`` puts the row number in these low bits and the partition id above.
_ROW_BITS = 33


def text_of(text: ColumnOrName) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(to_column(text).cast("string"), F.lit("")))


def content_hash(value: Column) -> Column:
    """Return the first 128 bits of a string or binary value's SHA-256, for use as a join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct passes through a generator so that filter pushdown cannot evaluate it twice.
    """
    struct_col = unique_column_name(df, "fields")
    return _flatten_struct(
        df.withColumn(struct_col, F.explode(F.array(fields))), struct_col
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``key`` to the first column of ``lookup_df`` and add the remaining lookup columns.

    Existing columns with the same names are replaced. The join key may be skewed in ``df``.
    """
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "fields")
    lookup_key, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined_df = lookup_join(df.withColumn(key_col, key), packed_df, [key_col], how)
    return _flatten_struct(joined_df.drop(key_col), struct_col)


def filter_by_score(
    docs: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    condition: Column,
    text: str = "text",
) -> DataFrame:
    """Filter on columns that ``score_fn`` derives from the text, returning the rows unchanged."""
    scored_df = score_fn(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    )
    return scored_df.filter(condition).select("row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared workspace and read it back.

    Unlike a checkpoint, this supports column pruning and gives size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    # Each writer and reader task buffers one row group in memory.
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique long id to each row, and materialize so the ids are stable across retries."""
    return materialize(df.withColumn(output_col, F.monotonically_increasing_id()))


def with_positions(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number ordered by ``order_by``, without a single-partition sort.

    Range partitions are sorted independently, and only their row counts go through a global window.
    """
    sorted_df = with_row_ids(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), output_col
    )
    partitioned_df = sorted_df.withColumn("_range", F.shiftright(output_col, _ROW_BITS))
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_start"))
    )
    position = F.col("_start") + F.col(output_col) % (1 << _ROW_BITS)
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, position.alias(output_col)
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)
