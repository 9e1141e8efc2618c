"""Exact near-duplicate search over embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted *node*. Nodes are sorted by locality and
partitioned into bounded-size *cells*, with one cover tree per cell. Spark joins traverse the levels
above the cells and prune pairs of bounding balls. The remaining cell pairs are processed in
bounded-size *tiles*, so each tree is shuffled once per tile instead of once per pair.

Pruning is effective when vectors are clustered or have low intrinsic dimensionality. For uniformly
distributed high-dimensional vectors little can be pruned, and the cost is quadratic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.arrays import lengths_to_offsets, expand_run_lengths
from clicksieve.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from clicksieve.llm.frames import (
    materialize,
    unique_column_name,
    with_struct_fields,
    join_lookup,
    with_positions,
)
from clicksieve.llm.workers import prepare_workers
from clicksieve.operators.graph import connected_components
from clicksieve.operators.skew import lookup_join, prefilter_by_keys
from clicksieve.storage.workspace import checkpoint

# Each ball above the cell level has up to 2 ** 4 children.
_LEVEL_BITS = 4
# A tile pairs two blocks of up to 2 ** 3 adjacent cells each.
_TILE_BITS = 3
_TILE_KEYS = ("length", "a_run", "b_run")
# Any two balls of radius 1 centred on the unit sphere intersect, so tree levels start below 1.
_WIDEST_LEVEL = 0.5
_HYPERPLANES = 62
_PAIR_BATCH_SIZE = 1 << 20

_TraversalFn = Callable[[CoverTree, CoverTree, float], Iterator[dict[str, np.ndarray]]]


def mark_similar_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    cell_size: int = 4096,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other, and are all ``kept``
    if their id is the component id. A component id is null only if all its rows have null ids.

    Tasks emit counts and spanning edges, so a large component is never expanded into all its
    pairs. Only rows that may have a link are shuffled when the results are joined back.
    """
    nodes = _build_nodes(df, vec_id, vector)
    link_summaries = materialize(
        _traverse_cell_pairs(
            nodes,
            threshold,
            cell_size,
            _summarize_links,
            "node long, near long, root long",
        )
    )
    roots = connected_components(
        link_summaries.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("near").alias("n_links"))
    candidate_nodes, _ = prefilter_by_keys(
        nodes, F.col("node"), link_summaries.select("node")
    )
    linked_nodes = materialize(
        candidate_nodes.join(link_counts, "node")
        .join(roots, "node", "left")
        .select(
            "vector", "first_id", "n_links", F.coalesce("root", "node").alias("root")
        )
    )
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    group_col = unique_column_name(df, "group")
    lookup_df = lookup_join(linked_nodes, component_ids, ["root"]).select(
        "vector", F.struct("n_links", "component_id").alias(group_col)
    )
    component_id = F.coalesce(f"{group_col}.component_id", vec_id)
    result_fields = F.struct(
        F.coalesce(f"{group_col}.n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col(vec_id)).alias("kept"),
    )
    join_key = _as_float_vectors(df, vector)
    candidate_df, unmatched_df = prefilter_by_keys(
        df, join_key, linked_nodes.select("vector")
    )
    singleton_df = unmatched_df.withColumn(
        group_col, F.lit(None).cast(lookup_df.schema[group_col].dataType)
    )
    return with_struct_fields(
        join_lookup(candidate_df, join_key, lookup_df, "left").union(singleton_df),
        result_fields,
    ).drop(group_col)


def find_similar_pairs(
    df: DataFrame,
    threshold: float = 0.95,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    cell_size: int = 4096,
) -> DataFrame:
    """Return the pairs of distinct vectors that :func:`mark_similar_vectors` would link.

    Each pair has ``a_id <= b_id``. Identical vectors are represented by their minimum id.
    """
    nodes = _build_nodes(df, vec_id, vector)
    pairs = _traverse_cell_pairs(
        nodes, threshold, cell_size, _iter_point_pairs, "a long, b long"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, nodes.select("node", "first_id").toDF(side, f"{side}_id"), [side]
        )
    ids = F.sort_array(F.array("a_id", "b_id"))
    return pairs.select(ids[0].alias("a_id"), ids[1].alias("b_id"))


def _as_float_vectors(df: DataFrame, vector: str) -> Column:
    """Cast vectors to doubles, except single-precision input, which is upcast at compute time."""
    is_float32 = df.select(vector).dtypes[0][1] == "array<float>"
    return F.col(vector).cast("array<float>" if is_float32 else "array<double>")


def _build_nodes(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Deduplicate the valid vectors and assign node ids that tend to preserve locality."""
    prepare_workers(df.sparkSession)
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    distinct_df = (
        df.select(
            F.col(vec_id).alias("first_id"),
            _as_float_vectors(df, vector).alias("vector"),
        )
        .filter(is_finite & F.exists("vector", lambda value: value != 0))
        .groupBy("vector")
        .agg(F.min("first_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {
                "length": F.size("vector"),
                "region": F.arrow_udf(_hyperplane_hashes, "long")("vector"),
                "tie": F.xxhash64("vector"),
            }
        )
    )
    return with_positions(materialize(distinct_df), ["length", "region", "tie"], "node")


def _traverse_cell_pairs(
    nodes: DataFrame,
    threshold: float,
    cell_size: int,
    traversal_fn: _TraversalFn,
    schema: str,
) -> DataFrame:
    if not -1 <= threshold <= 1 - TOLERANCE:
        raise ValueError("the threshold must be a cosine below 1")
    cells = checkpoint(
        nodes.select("length", "node", "copies", "vector")
        .groupBy("length", F.floor(F.col("node") / cell_size).alias("cell"))
        .applyInArrow(
            _build_cell_tree,
            "length int, cell long, centre array<double>, radius double, tree binary",
        )
    )
    tile_assignments = _assign_cells_to_tiles(
        _find_candidate_cell_pairs(materialize(cells.drop("tree")), threshold)
    )
    trees = cells.select("length", "cell", "tree").hint("merge")
    tiles = lookup_join(tile_assignments, trees, ["length", "cell"]).repartition(
        *_TILE_KEYS
    )

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile_rows in groupby(rows, itemgetter(*_TILE_KEYS)):
            tile = {row["cell"]: row for row in tile_rows}
            for cell, row in tile.items():
                left = _deserialize_tree(row["tree"])
                for right_cell in row["partners"]:
                    right = (
                        left
                        if right_cell == cell
                        else _deserialize_tree(tile[right_cell]["tree"])
                    )
                    yield from map(
                        pa.record_batch, traversal_fn(left, right, threshold)
                    )

    return tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
        traverse_partition, schema
    )


def _assign_cells_to_tiles(pairs: DataFrame) -> DataFrame:
    """Return one row per tile and ``cell``, with the cells to compare it to in ``partners``."""
    block_cols = {f"{side}_run": F.shiftright(side, _TILE_BITS) for side in ("a", "b")}
    return (
        pairs.withColumns(block_cols)
        .withColumn("cell", F.explode(F.array("a", "b")))
        .groupBy(*_TILE_KEYS, "cell")
        .agg(
            F.collect_set(F.when(F.col("cell") == F.col("a"), F.col("b"))).alias(
                "partners"
            )
        )
    )


def _find_candidate_cell_pairs(balls: DataFrame, threshold: float) -> DataFrame:
    """Search top-down for cell pairs ``a <= b`` whose balls are within the threshold distance."""
    max_cell = balls.agg(F.max("cell")).first()[0] or 0
    levels = [balls]
    while max_cell >> (_LEVEL_BITS * len(levels)):
        levels.append(materialize(_build_parent_balls(levels[-1])))
    root = F.lit(0).cast("long")
    pairs = levels[-1].select("length", root.alias("a"), root.alias("b")).distinct()
    min_distance = _euclidean_distance("a_ball.centre", "b_ball.centre") - F.expr(
        "a_ball.radius + b_ball.radius"
    )
    for level in reversed(levels):
        for side in ("a", "b"):
            ball = F.struct("cell", "centre", "radius").alias(f"{side}_ball")
            children = level.select(
                "length", F.shiftright("cell", _LEVEL_BITS).alias(side), ball
            )
            pairs = pairs.join(children, ["length", side])
        pairs = (
            pairs.filter("a_ball.cell <= b_ball.cell")
            .filter(min_distance <= float(cosine_to_distance(threshold)) + TOLERANCE)
            .select(
                "length",
                F.col("a_ball.cell").alias("a"),
                F.col("b_ball.cell").alias("b"),
            )
        )
    return pairs


def _build_parent_balls(balls: DataFrame) -> DataFrame:
    """Build the parent level: each ball is centred on its first child and covers all children."""
    parent = F.shiftright("cell", _LEVEL_BITS)
    sibling_window = Window.partitionBy("length", parent).orderBy("cell")
    covering_radius = _euclidean_distance("eldest", "centre") + F.col("radius")
    return (
        balls.withColumn("eldest", F.first("centre").over(sibling_window))
        .groupBy("length", parent.alias("cell"))
        .agg(F.first("eldest").alias("centre"), F.max(covering_radius).alias("radius"))
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_vectors(points: np.ndarray) -> np.ndarray:
    # Scale first so that squaring extreme values does not overflow or underflow.
    points = points.astype(np.float64) / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _hyperplane_hashes(vectors: pa.Array) -> pa.Array:
    """Compute a locality-sensitive hash of each vector, one bit per fixed random hyperplane."""
    lengths = pc.list_value_length(vectors).to_numpy()
    hashes = np.zeros(len(vectors), np.int64)
    for length in np.unique(lengths):
        planes = np.random.default_rng(0).standard_normal((length, _HYPERPLANES))
        sign_bits = (
            _normalize_vectors(_to_matrix(vectors.filter(lengths == length))) @ planes
            > 0
        )
        hashes[lengths == length] = sign_bits @ (1 << np.arange(_HYPERPLANES))
    return pa.array(hashes)


def _build_cell_tree(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    vectors = _to_matrix(cell["vector"].combine_chunks())
    tree = CoverTree.build(
        _normalize_vectors(vectors), nodes, cell["copies"].to_numpy(), _WIDEST_LEVEL
    )
    # Serialize the original vectors: unlike normalized ones, they usually fit float32 losslessly.
    compact_tree = tree._replace(
        points=_downcast_if_lossless(vectors[nodes.searchsorted(tree.ids)])
    )
    ball = {
        "centre": [tree.points[0]],
        "radius": [tree.radius[0]],
        "tree": [compact_tree.to_bytes()],
    }
    return pa.table({"length": [key[0]], "cell": [key[1]], **ball})


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to float32 unless that would change any value."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _deserialize_tree(serialized: bytes) -> CoverTree:
    tree = CoverTree.from_bytes(serialized)
    return tree._replace(points=_normalize_vectors(tree.points))


def _summarize_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each linked node's ``root`` and count of similar rows in these cells (``near``)."""
    right_offset = 0 if right is left else len(left.ids)
    ids = np.concatenate([left.ids[:right_offset], right.ids])
    cum_weights = lengths_to_offsets(
        np.concatenate([left.weights[:right_offset], right.weights])
    )
    # Both are difference arrays, so updating a range of points only touches its endpoints.
    link_counts, links_to_prev = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for a, b in find_similar_node_pairs(left, right, threshold):
        left_range = left.begin[a], left.begin[a] + left.size[a]
        right_range = (
            right_offset + right.begin[b],
            right_offset + right.begin[b] + right.size[b],
        )
        # Traversing a tree against itself already yields each pair in both orders.
        for (begin, end), other_range in [
            (left_range, right_range),
            (right_range, left_range),
        ][: 2 if right_offset else 1]:
            weight = cum_weights[other_range[1]] - cum_weights[other_range[0]]
            np.add.at(link_counts, begin, weight)
            np.subtract.at(link_counts, end, weight)
            np.add.at(links_to_prev, begin + 1, 1)
            np.subtract.at(links_to_prev, end, 1)
        roots = _union_components(roots, left_range[0], right_range[0])
    chained_indices = np.flatnonzero(links_to_prev.cumsum())
    roots = _union_components(roots, chained_indices - 1, chained_indices)
    link_counts = link_counts.cumsum()[:-1] - (right is left)
    yield {
        "node": ids[link_counts > 0],
        "near": link_counts[link_counts > 0],
        "root": ids[roots[link_counts > 0]],
    }


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each point's union-find root after adding the edges between ``a`` and ``b``."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _iter_point_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[dict[str, np.ndarray]]:
    for a, b in find_similar_node_pairs(left, right, threshold):
        pair_indices, positions = expand_run_lengths(left.size[a])
        left_points = left.begin[a][pair_indices] + positions
        right_nodes = b[pair_indices]
        splits = (
            np.flatnonzero(
                np.diff(right.size[right_nodes].cumsum() // _PAIR_BATCH_SIZE)
            )
            + 1
        )
        for batch_points, batch_nodes in zip(
            np.split(left_points, splits), np.split(right_nodes, splits)
        ):
            point_indices, positions = expand_run_lengths(right.size[batch_nodes])
            left_ids = left.ids[batch_points[point_indices]]
            right_ids = right.ids[right.begin[batch_nodes][point_indices] + positions]
            yield {
                "a": left_ids[left_ids < right_ids],
                "b": right_ids[left_ids < right_ids],
            }
