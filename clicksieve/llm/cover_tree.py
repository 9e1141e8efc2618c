"""A cover tree over a single task's unit vectors, with dual-tree traversal for similarity search.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", 2006.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clicksieve.llm.arrays import expand_run_lengths

# Distance bounds are relaxed by this amount so that rounding error cannot affect the result.
TOLERANCE = 1e-6

_LEAF_SIZE = 8
_ROW_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 8192
# Node pairs with at least this many child pairs justify a dedicated matrix multiplication.
_WIDE_PAIR_THRESHOLD = 512
# Rounding tolerance per term of a float32 dot product.
_FLOAT32_TOLERANCE = 1e-5

NodePairs = tuple[np.ndarray, np.ndarray]


class CoverTree(NamedTuple):
    """Nested levels of centres, each covering the points at half the radius of the level above.

    A node contains ``size`` points starting at index ``begin``, and the first is its centre.
    ``radius`` is the distance from the centre to the farthest point. Node 0 is the root, and a
    single-point node is its own child.
    """

    points: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        ids: np.ndarray,
        weights: np.ndarray,
        widest: float = 1.0,
    ) -> CoverTree:
        """Build a tree. ``widest``, a power of two, is the maximum cover radius below the root."""
        order = np.arange(len(points))
        spans, node_info = [(0, len(points))], []
        for node, (begin, size) in enumerate(spans):
            if size == 1:
                node_info.append((0.0, node, 1))
                continue
            indices = order[begin : begin + size]
            radius = np.linalg.norm(points[indices] - points[indices[0]], axis=1).max()
            if size <= _LEAF_SIZE or radius <= TOLERANCE:
                centres = np.arange(size)
            else:
                # Skip levels where the node would be its own only child.
                cover_radius = 2 ** (np.ceil(np.log2(radius - TOLERANCE)) - 1)
                centres = _assign_centres(points[indices], min(cover_radius, widest))
            indices[:] = indices[centres.argsort(kind="stable")]
            sizes = np.unique(centres, return_counts=True)[1]
            node_info.append((radius, len(spans), len(sizes)))
            spans += zip((begin + sizes.cumsum() - sizes).tolist(), sizes.tolist())
        columns = map(np.array, (*zip(*spans), *zip(*node_info)))
        return cls(points[order], ids[order], weights[order], *columns)

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for values in self:
            np.save(stream, values)
        return stream.getvalue()

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.begin[nodes]]


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[NodePairs]:
    """Yield node pairs whose point pairs all meet the cosine similarity threshold.

    Each matching point pair appears in exactly one node pair. A node pair is pruned if its distance
    bounds rule out any match, and accepted if they guarantee that all points match. The remaining
    pairs are expanded depth-first in bounded batches.
    """
    reach = cosine_to_distance(threshold)

    def traverse(parents: NodePairs) -> Iterator[NodePairs]:
        for a, b, cosine in _child_pairs(left, right, parents, reach + TOLERANCE):
            distance = cosine_to_distance(cosine)
            radii = left.radius[a] + right.radius[b]
            are_leaves = (left.size[a] == 1) & (right.size[b] == 1)
            accepted = np.where(
                are_leaves, cosine >= threshold, distance + radii <= reach - TOLERANCE
            )
            undecided = (
                ~are_leaves & ~accepted & (distance - radii <= reach + TOLERANCE)
            )
            if accepted.any():
                yield a[accepted], b[accepted]
            if undecided.any():
                yield from traverse((a[undecided], b[undecided]))

    return traverse((np.zeros(1, int), np.zeros(1, int)))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre. Centres are chosen in order, more than ``radius`` apart."""
    centres = np.full(len(points), -1)
    while len(candidates := np.flatnonzero(centres < 0)[:_ROW_BATCH_SIZE]):
        remaining = centres[candidates[0] :]
        within_radius = (
            points[candidates] @ points[candidates[0] :].T >= 1 - radius**2 / 2
        )
        for candidate, covered in zip(candidates, within_radius):
            if centres[candidate] < 0:
                remaining[covered & (remaining < 0)] = centres[candidate] = candidate
    return centres


def _child_pairs(
    left: CoverTree, right: CoverTree, parents: NodePairs, reach: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of the parents' child pairs with the cosine similarity of their centres."""
    counts = left.children[parents[0]] * right.children[parents[1]]
    is_wide = counts >= _WIDE_PAIR_THRESHOLD
    for a, b in zip(parents[0][is_wide], parents[1][is_wide]):
        yield from _wide_child_pairs(left, right, a, b, reach)
    narrow = np.flatnonzero(~is_wide)
    split_indices = (
        np.flatnonzero(np.diff(counts[narrow].cumsum() // _PAIR_BATCH_SIZE)) + 1
    )
    for batch in np.split(narrow, split_indices):
        parent_idx, pair_idx = expand_run_lengths(counts[batch])
        a = parents[0][batch][parent_idx]
        b = parents[1][batch][parent_idx]
        left_offset, right_offset = np.divmod(pair_idx, right.children[b])
        a = left.first_child[a] + left_offset
        b = right.first_child[b] + right_offset
        yield a, b, np.einsum("ij,ij->i", left.centres(a), right.centres(b))


def _wide_child_pairs(
    left: CoverTree, right: CoverTree, a: int, b: int, reach: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield child pairs like :func:`_child_pairs`, pruning as part of the matrix multiplication.

    Balls of radii ``r`` and ``s`` intersect if ``cosine + (r + s)**2 / 2 >= 1``, which can be
    computed as a dot product by adding three dimensions. An upper bound from reduced-dimension
    vectors prunes most columns, and the full product is computed only for the rest.
    """
    rows = left.first_child[a] + np.arange(left.children[a])
    columns = right.first_child[b] + np.arange(right.children[b])
    r = left.radius[rows] + reach
    s = right.radius[columns]
    left_vecs = np.column_stack([r, r**2 / 2, np.ones_like(r), left.centres(rows)])
    right_vecs = np.column_stack([s, np.ones_like(s), s**2 / 2, right.centres(columns)])
    n_dims = 3 + left.points.shape[1] // 3
    left_reduced = _reduce_dimensions(left_vecs, n_dims)
    right_reduced = _reduce_dimensions(right_vecs, n_dims).T.copy()
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        upper_bounds = (left_reduced[batch] @ right_reduced).max(axis=0)
        if len(
            candidates := np.flatnonzero(
                upper_bounds >= 1 - n_dims * _FLOAT32_TOLERANCE
            )
        ):
            products = left_vecs[batch] @ right_vecs[candidates].T
            overlaps = np.nonzero(products >= 1)
            i = start + overlaps[0]
            j = candidates[overlaps[1]]
            yield rows[i], columns[j], products[overlaps] - (r[i] + s[j]) ** 2 / 2


def _reduce_dimensions(vectors: np.ndarray, n_dims: int) -> np.ndarray:
    """Return the first ``n_dims`` coordinates and the norm of the rest, as float32.

    By the Cauchy-Schwarz inequality, the dot product of two reduced vectors is an upper bound on
    that of the originals.
    """
    tail_norm = np.linalg.norm(vectors[:, n_dims:], axis=1)
    return np.column_stack([vectors[:, :n_dims], tail_norm]).astype(np.float32)
