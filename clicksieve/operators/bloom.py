"""A Bloom filter stored as a table of 64-bit words, so no single node has to build or hold it.

Each value sets a few bits of one word, which makes a probe a single equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions import bit_mask
from clicksieve.operators.skew import lookup_join

# Five values per word and five bits per value give a false positive rate of about 1%.
_VALUES_PER_WORD = 5
_BITS_PER_VALUE = 5
_MIN_WORDS = 128
_WORDS_PER_FILE = 4_000_000


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of a column's values, as rows of ``word``, ``bits`` and ``words``."""
    distinct_count = df.select(column).distinct().count()
    num_words = max(-(-distinct_count // _VALUES_PER_WORD), _MIN_WORDS)
    return (
        df.groupBy(_word_index(column, num_words).alias("word"))
        .agg(F.bit_or(_bit_mask(column)).alias("bits"))
        .withColumn("words", F.lit(num_words).cast("long"))
        .repartition(num_words // _WORDS_PER_FILE + 1, "word")
        .sortWithinPartitions("word")
    )


def probe_filter(
    df: DataFrame, bloom: DataFrame, column: str, answer: str
) -> DataFrame:
    """Add a membership column named by ``answer``, with rare false positives but no misses."""
    first_row = bloom.select("words").first()
    num_words = first_row.words if first_row else _MIN_WORDS
    indexed = df.withColumn("word", _word_index(column, num_words))
    mask = _bit_mask(column)
    might_contain = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = lookup_join(indexed, bloom.select("word", "bits"), ["word"], "left")
    return joined.select(*df.columns, might_contain.alias(answer))


def _word_index(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), column), F.lit(num_words))


def _bit_mask(column: str) -> Column:
    digest = F.xxhash64(F.lit("bits"), column)
    positions = (
        F.pmod(F.shiftright(digest, 6 * index), 64) for index in range(_BITS_PER_VALUE)
    )
    bits = (bit_mask(position.cast("int")) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
