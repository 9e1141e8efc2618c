"""Exact set similarity join that finds IPs whose item sets have high Jaccard similarity.

A self-join on item would be quadratic in the frequency of the most common item. Instead:

1. IPs with identical sets are deduplicated to a single representative.
2. Items are ranked by ascending frequency for prefix filtering. Two similar sets must share some
   of their rarest items, so frequent ones are left out of candidate generation (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008).
3. Where even the prefix items are frequent, sets are joined on item pairs (Wang et al., "Local
   similarity search for unstructured text", 2016). Items are hashed into small buckets (*cells*);
   sets that share more items than there are cells must share two in one cell.
4. Large sets are partitioned into *segments* of a few hundred items. Sets that are similar overall
   are at least as similar in one segment, so no task has to hold a whole set.
5. Every candidate pair is verified against the full sets.

IPs, items and candidates are never capped. With few distinct items, however, none is rare and the
candidate count grows faster than the input. Use :func:`likely_similar_sets` in that case.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions import all_not_null, bit_mask
from clicksieve.functions.times import floor_divide
from clicksieve.operators.skew import lookup_join, tiled_join
from clicksieve.storage.workspace import checkpoint

_ITEMS_PER_CELL = 8
_CELLS_PER_SEGMENT = 32
_HASHES_PER_BAND = 5


@dataclass(frozen=True)
class SimilarSets:
    """Similarity join results, with each group of identical sets keyed by its smallest ``ip``.

    * ``membership``: ``ip``, its ``group``, and the number of IPs in that group (``twins``);
    * ``links``: one row per pair of similar groups ``a`` and ``b``, with ``shared``, ``size_a``
      and ``size_b``. A group with multiple IPs is linked to itself.
    """

    membership: DataFrame
    links: DataFrame

    def pairs(self) -> DataFrame:
        """Return every pair of similar IPs, with ``ip_a < ip_b``."""
        left = self.membership.select(
            F.col("group").alias("a"), F.col("ip").alias("left")
        )
        right = self.membership.select(
            F.col("group").alias("b"), F.col("ip").alias("right")
        )
        is_ordered = F.col("left") < F.col("right")
        dedup_condition = is_ordered | (F.col("a") != F.col("b"))
        linked = lookup_join(left, self.links, ["a"])
        return tiled_join(linked, right, "b", where=dedup_condition).select(
            F.least("left", "right").alias("ip_a"),
            F.greatest("left", "right").alias("ip_b"),
            "shared",
            F.when(is_ordered, F.col("size_a"))
            .otherwise(F.col("size_b"))
            .alias("size_a"),
            F.when(is_ordered, F.col("size_b"))
            .otherwise(F.col("size_a"))
            .alias("size_b"),
            (F.col("shared") / _union_size()).alias("similarity"),
        )


def similar_sets(
    rows: DataFrame,
    item: Sequence[str],
    threshold: Fraction,
    min_shared: int = 2,
    min_size: int = 2,
    crowded_above: int = 32,
) -> SimilarSets:
    """Find IPs with similar sets of distinct ``item`` values.

    Two sets are similar if both have at least ``min_size`` items, they share at least
    ``min_shared``, and their Jaccard similarity is at least ``threshold``. Items seen with more
    than ``crowded_above`` IPs count as frequent; this affects performance, never the result.
    """

    def build_prefix_signatures(set_items: DataFrame) -> DataFrame:
        ranked = _rank_in_segments(set_items, item, threshold, crowded_above)
        return _signatures(ranked, threshold, min_shared)

    return _search(rows, item, threshold, min_shared, min_size, build_prefix_signatures)


def likely_similar_sets(
    rows: DataFrame,
    item: Sequence[str],
    threshold: Fraction,
    min_size: int = 2,
    miss_chance: float = 0.001,
) -> SimilarSets:
    """Approximate :func:`similar_sets` with MinHash LSH, where unrelated sets rarely collide.

    Every reported pair is verified. The false negative rate is about ``miss_chance`` at the
    threshold, and much lower above it.
    """
    band_match_prob = min(float(threshold) ** _HASHES_PER_BAND, 1 - miss_chance)
    bands = math.ceil(math.log(miss_chance) / math.log1p(-band_match_prob))

    def build_band_signatures(set_items: DataFrame) -> DataFrame:
        minhashes = [
            F.min(F.xxhash64("token", F.lit(n)))
            for n in range(bands * _HASHES_PER_BAND)
        ]
        signatures = (F.xxhash64(*minhashes[band::bands]) for band in range(bands))
        return (
            set_items.withColumn("token", F.xxhash64(*item))
            .groupBy("ip", "size")
            .agg(F.array(*signatures).alias("bands"))
            .select("ip", "size", F.explode("bands").alias("signature"))
            .withColumns({"segment_size": F.col("size"), "indexed": F.lit(True)})
        )

    return _search(rows, item, threshold, 2, min_size, build_band_signatures)


def _search(
    rows: DataFrame,
    item: Sequence[str],
    threshold: Fraction,
    min_shared: int,
    min_size: int,
    build_signatures: Callable[[DataFrame], DataFrame],
) -> SimilarSets:
    if not 0 < threshold <= 1 or min_shared < 2:
        raise ValueError("threshold must lie in (0, 1] and min_shared be at least 2")
    members = rows.select("ip", *item).filter(all_not_null(["ip", *item])).distinct()
    item_counts = members.groupBy(*item).agg(F.count("*").alias("holders"))
    members = lookup_join(
        members, item_counts.filter(F.col("holders") > 1), item, "left"
    )
    members = checkpoint(members)

    membership = checkpoint(
        _group_identical_sets(members, item, threshold, min_shared, min_size)
    )
    groups = membership.filter(F.col("ip") == F.col("group"))
    # Items unique to one IP only contribute to set sizes. As the rarest items, they rank first.
    representative_items = lookup_join(members, groups.select("ip", "size"), ["ip"])
    signatures = checkpoint(build_signatures(representative_items))

    shared_items = members.filter(F.isnotnull("holders")).select("ip", *item)
    overlaps = _count_shared(
        _candidate_pairs(signatures, threshold), shared_items, item
    )
    similar = overlaps.filter(
        F.col("shared")
        >= F.greatest(_ceil_fraction(_union_size(), threshold), F.lit(min_shared))
    )
    self_links = groups.filter(F.col("twins") > 1).select(
        *(F.col("group").alias(side) for side in ("a", "b")),
        *(F.col("size").alias(name) for name in ("size_a", "size_b", "shared")),
    )
    return SimilarSets(
        membership.select("ip", "group", "twins"), similar.unionByName(self_links)
    )


def _group_identical_sets(
    members: DataFrame,
    item: Sequence[str],
    threshold: Fraction,
    min_shared: int,
    min_size: int,
) -> DataFrame:
    """Prune sets that cannot match, then group the rest by size and a 128-bit fingerprint."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(half), *item)).alias(half)
        for half in ("high", "low")
    ]
    set_key = ["size", "high", "low"]
    min_overlap = F.greatest(
        _ceil_fraction(F.col("size"), threshold), F.lit(min_shared)
    )
    sets = (
        members.groupBy("ip")
        .agg(F.count("*").alias("size"), F.count("holders").alias("shareable"), *hashes)
        .filter((F.col("size") >= min_size) & (F.col("shareable") >= min_overlap))
    )
    groups = sets.groupBy(*set_key).agg(
        F.min("ip").alias("group"), F.count("*").alias("twins")
    )
    return lookup_join(sets, groups, set_key).select("ip", "size", "group", "twins")


def _rank_in_segments(
    members: DataFrame, item: Sequence[str], threshold: Fraction, crowded_above: int
) -> DataFrame:
    """Hash each set's items into cells and segments, and rank each segment's items rarest first.

    A set at ``level`` has ``2 ** level`` cells. It is partitioned at its own level and at the
    levels of all smaller sets that it could match.
    """
    size = F.col("size")
    levels = F.sequence(
        _level(_ceil_fraction(size, threshold), threshold), _level(size, threshold)
    )
    window = Window.partitionBy("ip", "level", "segment")
    return (
        members.withColumn("token", F.xxhash64(*item))
        .withColumn("crowded", F.col("holders") > crowded_above)
        .withColumn("level", F.explode(levels))
        .withColumn("cell", F.pmod("token", bit_mask("level")))
        .withColumn("segment", floor_divide("cell", _CELLS_PER_SEGMENT))
        .withColumns(
            {
                "rank": F.row_number().over(
                    window.orderBy(F.asc_nulls_first("holders"), "token")
                ),
                "segment_size": F.count("*").over(window),
                "crowded_items": F.count_if("crowded").over(window),
            }
        )
    )


def _in_prefix(min_overlap_ratio: Fraction, min_shared: int) -> Column:
    """Return whether an item is in its segment's prefix for the given minimum overlap.

    The first shared item always falls in the base prefix. Only if that item could be frequent is
    the prefix extended, by one item per cell, so that two shared items fall into the same cell.
    """
    num_cells = bit_mask("level")
    size = F.col("segment_size")
    is_whole_set = num_cells <= _CELLS_PER_SEGMENT
    base_length = (
        size
        - F.greatest(
            _ceil_fraction(size, min_overlap_ratio), F.when(is_whole_set, min_shared)
        )
        + 1
    )
    needs_extension = F.col("crowded") & (size - F.col("crowded_items") < base_length)
    extension = F.when(
        needs_extension, F.least(num_cells, F.lit(_CELLS_PER_SEGMENT))
    ).otherwise(0)
    return F.col("rank") <= base_length + extension


def _signatures(ranked: DataFrame, threshold: Fraction, min_shared: int) -> DataFrame:
    """Hash single or paired prefix items so that similar sets share at least one signature.

    ``indexed`` marks the subset of signatures that is sufficient when matching a larger set.
    """
    indexed = _in_prefix(2 * threshold / (1 + threshold), min_shared).alias("indexed")
    entries = F.sort_array(
        F.collect_list(F.struct("rank", "token", "crowded", indexed))
    )
    # Hash a rare item on its own; pair a frequent item with each later item in its cell.
    paired_items = F.when(
        F.col("first.crowded"),
        F.slice("entries", F.col("position") + 2, F.size("entries")),
    ).otherwise(F.array("first"))
    signature = F.xxhash64("level", "first.token", "second.token").alias("signature")
    return (
        ranked.filter(F.isnotnull("holders") & _in_prefix(threshold, min_shared))
        .groupBy("ip", "level", "segment", "cell", "size", "segment_size")
        .agg(entries.alias("entries"))
        .select("*", F.posexplode("entries").alias("position", "first"))
        .withColumn("second", F.explode(paired_items))
        .select(signature, "ip", "size", "segment_size", "second.indexed")
    )


def _candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct pairs of sets that share a signature, with the smaller set as ``a``."""

    def join_side(rows: DataFrame, name: str) -> DataFrame:
        segment = F.struct("segment_size", "ip").alias(f"{name}_segment")
        return rows.select("signature", F.struct("size", "ip").alias(name), segment)

    a = F.least("probe", "index")
    b = F.greatest("probe", "index")
    join_condition = (F.col("index_segment") < F.col("probe_segment")) & (
        a["size"] >= _ceil_fraction(b["size"], threshold)
    )
    probes = join_side(signatures, "probe")
    index = join_side(signatures.filter("indexed"), "index")
    matches = tiled_join(probes, index, "signature", where=join_condition)
    pairs = matches.select(a["ip"], b["ip"], a["size"], b["size"])
    return pairs.toDF("a", "b", "size_a", "size_b").distinct()


def _count_shared(
    candidates: DataFrame, members: DataFrame, item: Sequence[str]
) -> DataFrame:
    items_of_a = lookup_join(members.withColumnRenamed("ip", "a"), candidates, ["a"])
    intersection = lookup_join(
        items_of_a, members.withColumnRenamed("ip", "b"), ["b", *item]
    )
    return intersection.groupBy(*candidates.columns).agg(F.count("*").alias("shared"))


def _level(size: Column, threshold: Fraction) -> Column:
    """Return a level with fewer cells than the number of items a similar set must share."""
    items_per_cell = max(_ITEMS_PER_CELL, int(2 / threshold))
    return F.length(F.bin(floor_divide(size, items_per_cell))) - 1


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)`` using exact integer arithmetic."""
    return -floor_divide(-count * fraction.numerator, fraction.denominator)


def _union_size() -> Column:
    return F.col("size_a") + F.col("size_b") - F.col("shared")
