from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksieve.llm import cover_tree
from clicksieve.llm.cover_tree import CoverTree, find_similar_node_pairs
from clicksieve.llm.embedding_dedup import mark_similar_vectors, find_similar_pairs
from tests.builders import create_df, rows_of
from tests.llm.corpus import sort_rows, find_connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points: np.ndarray) -> CoverTree:
    return CoverTree.build(
        normalize_vectors(points), np.arange(len(points)), np.ones(len(points), int)
    )


def generate_embeddings(dimensions: int) -> np.ndarray:
    """Generate noise, tight and loose clusters, and a chain of vectors along an arc.

    Duplicates of a single vector make up a third of all rows.
    """
    rng = np.random.default_rng(dimensions)
    centres = normalize_vectors(rng.normal(size=(4, dimensions)))
    clusters = [
        centre + rng.normal(size=(60, dimensions)) * spread / dimensions**0.5
        for centre, spread in zip(centres, (1e-9, 0.02, 0.22, 0.3))
    ]
    angles = np.arange(0, 3, 0.25)[:, None]
    arc = (
        np.cos(angles) * np.eye(dimensions)[0] + np.sin(angles) * np.eye(dimensions)[1]
    )
    points = np.vstack(
        [rng.normal(size=(100, dimensions)), *clusters, arc, 7 * arc[:2]]
    )
    return rng.permutation(np.vstack([points, np.tile(points[150], (180, 1))]))


@pytest.mark.parametrize(("dimensions", "cell_size"), [(4, 12), (64, 200)])
def test_similar_pairs_and_components_match_brute_force(spark, dimensions, cell_size):
    points = generate_embeddings(dimensions)
    adjacency = normalize_vectors(points) @ normalize_vectors(points).T >= 0.95
    component_ids = find_connected_components(len(points), np.argwhere(adjacency))
    vectors = create_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)

    marked = mark_similar_vectors(vectors, cell_size=cell_size)
    expected = [
        (row, adjacency[row].sum() - 1, root, root == row)
        for row, root in enumerate(component_ids)
    ]
    assert rows_of(marked, "vec_id", "n_links", "component_id", "kept") == expected

    first_indices = set(np.unique(points, axis=0, return_index=True)[1])
    pairs = [
        (a, b) for a, b in np.argwhere(adjacency) if a < b and {a, b} <= first_indices
    ]
    assert rows_of(find_similar_pairs(vectors, cell_size=cell_size)) == pairs


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_cosine_similarity_uses_double_precision_regardless_of_storage(
    spark, precision
):
    angles = np.arccos(0.95) + np.linspace(-1e-7, 1e-7, 40)
    boundary_points = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * np.linspace(1, 2, 40)[:, None]
    )
    points = np.vstack([[3, 0], boundary_points]).astype(precision).astype(np.float64)
    adjacency = normalize_vectors(points) @ normalize_vectors(points).T >= 0.95
    assert 10 < adjacency[0].sum() < 30
    actual = find_similar_pairs(
        create_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA), cell_size=5
    )
    assert rows_of(actual) == [(a, b) for a, b in np.argwhere(adjacency) if a < b]


def test_float_column_is_compared_in_double_precision(spark):
    angles = np.arccos(0.95) + np.linspace(-1e-7, 1e-7, 40)
    boundary_points = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * np.linspace(1, 2, 40)[:, None]
    )
    points = (
        np.vstack([[3, 0], [3, -0.0], boundary_points, [0, -1]])
        .astype(np.float32)
        .astype(np.float64)
    )
    counts = (normalize_vectors(points) @ normalize_vectors(points).T >= 0.95).sum(
        axis=1
    ) - 1
    vectors = create_df(
        spark, enumerate(points.tolist()), "vec_id long, embedding array<float>"
    )
    assert rows_of(mark_similar_vectors(vectors), "vec_id", "n_links") == list(
        enumerate(counts)
    )


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (5, [1e300, 0.0]),
        (5, [1e300, -0.0]),
        (6, [1e-300, 0.0]),
        (None, [2.0, 0.0]),
    ]
    expected += [(5, 3, 5, True)] * 2 + [(6, 3, 5, False), (None, 3, 5, False)]
    rows += [(6, [0.0, 1.0]), (1, [1.0, 0.0, 0.0]), (None, [-1.0, 0.0])]
    expected += [(6, 0, 6, True), (1, 0, 1, True), (None, 0, None, True)]

    conflicting_columns = {
        name: F.lit("mine") for name in ("group", "key", "vector", "n_links")
    }
    marked = mark_similar_vectors(
        create_df(spark, rows, VECTOR_SCHEMA).withColumns(conflicting_columns)
    )
    actual = rows_of(
        marked, "vec_id", "n_links", "component_id", "kept", "group", "key", "vector"
    )
    assert actual == sort_rows((*row, "mine", "mine", "mine") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert mark_similar_vectors(create_df(spark, [], VECTOR_SCHEMA)).collect() == []


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(np.random.default_rng(0).normal(size=(2000, 3)))
    for node in np.flatnonzero(tree.size > 8):
        children = tree.first_child[node] + np.arange(tree.children[node])
        cover_radius = 2 ** (np.ceil(np.log2(tree.radius[node])) - 1)
        centres = tree.centres(children)
        distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
            len(centres)
        )
        assert tree.begin[children[0]] == tree.begin[node]
        assert tree.size[children].sum() == tree.size[node]
        assert tree.radius[children].max() <= cover_radius < distances.min()


def test_bounds_prune_most_pairs_in_low_dimensions(monkeypatch):
    tree = build_cover_tree(np.random.default_rng(0).normal(size=(3000, 3)))
    visited_counts = []
    original_child_pairs = cover_tree._child_pairs

    def spy_child_pairs(*args):
        for pairs in original_child_pairs(*args):
            visited_counts.append(len(pairs[0]))
            yield pairs

    monkeypatch.setattr(cover_tree, "_child_pairs", spy_child_pairs)
    num_pairs = sum(
        (tree.size[a] * tree.size[b]).sum()
        for a, b in find_similar_node_pairs(tree, tree, 0.99)
    )
    assert num_pairs == (tree.points @ tree.points.T >= 0.99).sum()
    assert sum(visited_counts) < 0.05 * 3000**2


@pytest.mark.parametrize("used", [slice(0, 8), slice(40, 48), slice(0, 48)])
def test_pruning_keeps_similar_pairs_at_threshold(used):
    rng = np.random.default_rng(0)
    points = np.zeros((2, 300, 48))
    points[:, :, used] = rng.normal(size=points[:, :, used].shape)
    anchors = normalize_vectors(points[0])
    orthogonal = normalize_vectors(
        points[1] - anchors * (anchors * points[1]).sum(axis=1, keepdims=True)
    )
    cosines = 0.95 + np.resize([1e-12, -1e-12], 300)[:, None]
    neighbours = cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal
    left, right = (
        CoverTree.build(vectors, np.arange(300), np.ones(300, int), widest=0.25)
        for vectors in (anchors, neighbours)
    )
    num_pairs = sum(
        (left.size[a] * right.size[b]).sum()
        for a, b in find_similar_node_pairs(left, right, 0.95)
    )
    assert num_pairs == (anchors @ neighbours.T >= 0.95).sum() >= 150
