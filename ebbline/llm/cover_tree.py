"""Dual-tree maximum inner product search over cover trees of integer vectors.

The traversal follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
# Scores saturate at this magnitude, which is exact in float64 and just within the int64 range.
MAX_SCORE = 2**63 - 2**32
LEAF_SIZE = 128
MAX_CHILDREN = 16
# Children are added until they cover the parent's points within parent radius / SCALE_STEP.
SCALE_STEP = 2.0
_ROUNDING_TOLERANCE = 1e-9


class Balls(NamedTuple):
    """Bounding balls, each with a centre, a covering radius and the maximum norm of its vectors."""

    centres: np.ndarray
    radii: np.ndarray
    norms: np.ndarray

    def take(self, indices: slice | np.ndarray) -> "Balls":
        """Select the balls at ``indices``."""
        return Balls(*[array[indices] for array in self])

    def score_bounds(self, other: "Balls") -> np.ndarray:
        """Return an upper bound on the inner product of vectors from each pair of balls."""
        radii = self.radii[:, None]
        norms = self.norms[:, None]
        products = self.centres @ other.centres.T
        sq_norms = (self.centres**2).sum(1)[:, None]
        other_sq_norms = (other.centres**2).sum(1)
        tolerance = _ROUNDING_TOLERANCE * (
            sq_norms + other_sq_norms + norms**2 + other.norms**2
        )
        margin = radii * np.sqrt(other_sq_norms) + other.radii * (
            np.sqrt(sq_norms) + radii
        )
        distances = np.sqrt(
            np.maximum(sq_norms + other_sq_norms - 2 * products - tolerance, 0)
        )
        gaps = np.maximum(distances - radii - other.radii, 0)
        distance_bound = np.minimum(
            (norms**2 + other.norms**2 - gaps**2) / 2, norms * other.norms
        )
        return np.maximum(
            np.minimum(products + margin, distance_bound) + tolerance, -MAX_SCORE
        )


def farthest_first_traversal(
    points: np.ndarray, max_centres: int, radius: float = 0.0
) -> tuple[list[int], np.ndarray]:
    """Pick centres more than ``radius`` apart and assign each point to its nearest centre.

    The first point is the first centre. The centres cover all points within ``radius``, unless
    that would take more than ``max_centres``.
    """
    centres = [0]
    assignments = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < max_centres and distances.max() > radius:
        centres.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments


class CoverTree:
    """A hierarchy of bounding balls centred on data points. A first child has its parent's centre.

    Node ``i`` holds the rows ``order[spans[i]]``, and its children are the nodes ``children[i]``;
    a leaf lists itself as its only child. Radii are computed from the actual points, so they are
    valid for any split.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> None:
        points = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        self.spans = [slice(0, len(vectors))]
        self.children = []
        balls = []
        norms = np.linalg.norm(points, axis=1)
        for node, span in enumerate(self.spans):
            rows = self.order[span].copy()
            radius = np.linalg.norm(points[rows] - points[rows[0]], axis=1).max()
            balls.append((points[rows[0]], radius, norms[rows].max()))
            if len(rows) <= leaf_size:
                self.children.append(slice(node, node + 1))
                continue
            groups = _split_node(points[rows], radius, leaf_size)
            self.order[span] = rows[np.concatenate(groups)]
            self.children.append(slice(len(self.spans), len(self.spans) + len(groups)))
            ends = span.start + np.cumsum(list(map(len, groups)))
            self.spans += [
                slice(end - len(group), end) for group, end in zip(groups, ends)
            ]
        self.balls = Balls(*map(np.array, zip(*balls)))

    def is_leaf(self, node: int) -> bool:
        """Return whether the node is a leaf."""
        return self.children[node].start == node


def _split_node(points: np.ndarray, radius: float, leaf_size: int) -> list[np.ndarray]:
    """Return the point indices of each child, with the child's centre first."""
    max_centres = min(MAX_CHILDREN, len(points) // leaf_size + 1)
    centres, assignments = farthest_first_traversal(
        points, max_centres, radius / SCALE_STEP
    )
    sizes = np.bincount(assignments)
    # Duplicate or equidistant points would degenerate the tree into a list, so split them in half.
    if sizes.max() > 0.99 * len(points):
        return np.array_split(np.arange(len(points)), 2)
    is_non_centre = np.ones(len(points), bool)
    is_non_centre[centres] = False
    return np.split(np.lexsort((is_non_centre, assignments)), np.cumsum(sizes)[:-1])


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using float64 to detect and saturate integer overflow."""
    products = (queries @ data.T).astype(np.int64)
    if queries.dtype == np.float64:
        return products
    approx = (queries.astype(np.float64) @ data.T.astype(np.float64)).clip(
        -MAX_SCORE, MAX_SCORE
    )
    return np.where(np.abs(approx) < MAX_SCORE, products, approx.astype(np.int64))


class DualTreeSearch:
    """Find each query's top ``k`` data rows among those that reach its ``min_scores`` entry.

    A node pair is pruned if its upper bound is below the lowest k-th score of the node's queries.
    ``scores`` and ``ids`` have one row per query, sorted by descending score with ties broken by
    lower id. Scores are padded with ``NO_SCORE``. ``n_products`` counts the inner products
    computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        data: np.ndarray,
        data_ids: np.ndarray,
        k: int,
        leaf_size: int = LEAF_SIZE,
    ) -> None:
        query_tree = CoverTree(queries, leaf_size)
        data_tree = CoverTree(data, leaf_size)
        # float64 multiplication is faster, and exact as long as no sum can reach 2^53.
        fits_float64 = query_tree.balls.norms[0] * data_tree.balls.norms[0] < 2**52
        dtype = np.float64 if fits_float64 else np.int64
        self._queries = queries[query_tree.order].astype(dtype)
        self._data = data[data_tree.order].astype(dtype)
        self._data_ids = data_ids[data_tree.order]
        self._floors = min_scores[query_tree.order]
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_products = 0
        self._traverse(query_tree, data_tree)
        inverse_order = np.argsort(query_tree.order)
        self.scores, self.ids = self.scores[inverse_order], self.ids[inverse_order]

    def _traverse(self, query_tree: CoverTree, data_tree: CoverTree) -> None:
        stack = [(np.inf, 0, 0)]
        while stack:
            bound, query_node, data_node = stack.pop()
            if bound < self._floors[query_tree.spans[query_node]].min():
                continue
            if query_tree.is_leaf(query_node) and data_tree.is_leaf(data_node):
                self._compare(query_tree.spans[query_node], data_tree.spans[data_node])
                continue
            query_nodes, data_nodes = (
                query_tree.children[query_node],
                data_tree.children[data_node],
            )
            bounds = query_tree.balls.take(query_nodes).score_bounds(
                data_tree.balls.take(data_nodes)
            )
            # Visit the pair with the highest bound first, so the pruning thresholds rise early.
            stack += sorted(
                (bound, query_nodes.start + row, data_nodes.start + column)
                for (row, column), bound in np.ndenumerate(bounds)
            )

    def _compare(self, query_span: slice, data_span: slice) -> None:
        scores = _inner_products(self._queries[query_span], self._data[data_span])
        self.n_products += scores.size
        rows_to_update = np.flatnonzero(scores.max(axis=1) >= self._floors[query_span])
        if not len(rows_to_update):
            return
        rows = query_span.start + rows_to_update
        scores = scores[rows_to_update]
        scores[scores < self._floors[rows, None]] = NO_SCORE
        ids = np.hstack(
            [self.ids[rows], np.broadcast_to(self._data_ids[data_span], scores.shape)]
        )
        scores = np.hstack([self.scores[rows], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[rows] = np.take_along_axis(ids, top_k, axis=1)
        self._floors[rows] = np.maximum(self._floors[rows], self.scores[rows, -1])
