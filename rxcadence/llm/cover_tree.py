"""Cover trees over blocks of integer vectors, and exact top-k inner product search between trees.

The traversal follows the dual-tree max-kernel search of Curtin and Ram (2014).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rxcadence.llm.arrays import lengths_to_offsets, concat_ranges, resize_columns

LEAF_SIZE = 64

_MAX_CHILDREN = 16
_FIRST_SCAN, _LONGEST_SCAN = 256, 8192
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max

# Bounds are doubles, so pad them by this fraction of the maximum possible score to cover rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree rooted at node 0.

    A node covers `size` consecutive `points` from `start`, all within `radius` of its `center`,
    which is one of those points. Its first child has the same center (nesting), and its children's
    centers are further apart than any child's radius (separation).
    """

    ids: np.ndarray
    points: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    max_norm: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> CoverTree:
        """Build the tree top-down. A leaf has at most `leaf_size` points unless all are equal."""
        float_points = points.astype(np.float64)
        norms = _lengths(float_points)
        order = np.argsort(ids)
        nodes, node_stats = [(order[0], 0, len(ids))], []
        for center, start, size in nodes:
            members = order[start : start + size]
            distances = _lengths(float_points[members] - float_points[center])
            radius, first_child = distances.max(), len(nodes)
            if size > leaf_size and radius > 0:
                limit = min(_MAX_CHILDREN, size // leaf_size + 1)
                new_centers, nearest = _select_centers(
                    float_points[members], distances, radius / 2, limit
                )
                sizes = np.bincount(nearest)
                nodes += zip(
                    [center, *members[new_centers]],
                    start + lengths_to_offsets(sizes),
                    sizes,
                )
                members[:] = members[np.argsort(nearest, kind="stable")]
            node_stats.append(
                (radius, norms[members].max(), first_child, len(nodes) - first_child)
            )
        center, start, size = map(np.array, zip(*nodes))
        radius, max_norm, *children = map(np.array, zip(*node_stats))
        compact = points[order].astype(np.min_scalar_type(-1 - np.abs(points).max()))
        positions = np.argsort(order)
        return cls(
            ids[order],
            compact,
            positions[center],
            radius,
            max_norm,
            start,
            size,
            *children,
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


class BestMatches:
    """The running top-`k` `scores` for each query, in descending order, and their data `ids`."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, data id and score of every match."""
        is_found = self.scores > _NO_SCORE
        return (
            self.queries.ids[np.nonzero(is_found)[0]],
            self.ids[is_found],
            self.scores[is_found],
        )


class DualTreeSearch:
    """Updates each query's top-k inner product matches from `data`, excluding the query's own id.

    Ties are broken by the smaller id. A node pair is pruned when its upper bound, derived from the
    covering radii, is below the query node's lowest kth score. Matches from earlier data trees
    therefore prune this one from the root. `n_scored` counts the point pairs that were not pruned.
    """

    def __init__(self, best_matches: BestMatches, data: CoverTree):
        queries = best_matches.queries
        self._queries = queries
        self._data = data
        self._k = best_matches.k
        n_dims = max(queries.points.shape[1], data.points.shape[1])
        self._query_points = resize_columns(queries.points, n_dims).astype(np.float64)
        self._data_points = resize_columns(data.points, n_dims).astype(np.float64)
        self._data_centers = self._data_points[data.center]
        self._center_norms = _lengths(self._data_centers)
        largest_score = queries.max_norm[0] * data.max_norm[0]
        self._slack = _ROUNDING_TOLERANCE * largest_score
        self._doubles_are_exact = largest_score < 2**52
        self._scores = best_matches.scores
        self._matches = best_matches.ids
        self.n_scored = 0

    def run(self) -> None:
        stack = [(0, np.array([0]), -np.inf)]
        while stack:
            query_node, data_nodes, lower_bound = stack.pop()
            data_nodes, upper_bounds, lower_bound = self._descend(
                query_node, data_nodes, lower_bound
            )
            if not len(data_nodes):
                continue
            if self._queries.n_children[query_node]:
                stack += [
                    (child, data_nodes, lower_bound)
                    for child in self._queries.children([query_node])
                ]
            else:
                self._scan_leaves(query_node, data_nodes, upper_bounds)

    def _descend(
        self, query_node: int, data_nodes: np.ndarray, lower_bound: float
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Prune the data nodes and expand those whose radius is at least the query node's.

        `lower_bound` bounds the kth best score of every query in `query_node`.
        """
        queries, data = self._queries, self._data
        center = self._query_points[queries.center[query_node]]
        radius = queries.radius[query_node]
        rows = slice(
            queries.start[query_node],
            queries.start[query_node] + queries.size[query_node],
        )
        lower_bound = max(lower_bound, float(self._scores[rows, -1].min()))
        while True:
            center_scores = self._data_centers[data_nodes] @ center
            margin = radius * self._center_norms[data_nodes]
            if len(data_nodes) > self._k:
                # Use k + 1 centers, since one of them may be the query itself.
                lower_bound = max(
                    lower_bound,
                    np.partition(center_scores - margin, -self._k - 1)[-self._k - 1],
                )
            max_norm = queries.max_norm[query_node]
            upper_bounds = np.minimum(
                center_scores + margin + max_norm * data.radius[data_nodes],
                max_norm * data.max_norm[data_nodes],
            ).clip(min=-_MAX_SCORE)
            # Scores outside the int64 range saturate, so they tie at either limit.
            is_candidate = upper_bounds + self._slack >= min(lower_bound, _MAX_SCORE)
            data_nodes = data_nodes[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
            is_wider = (data.radius[data_nodes] >= radius) | (
                queries.n_children[query_node] == 0
            )
            should_expand = is_wider & (data.n_children[data_nodes] > 0)
            if not should_expand.any():
                return data_nodes, upper_bounds, lower_bound
            data_nodes = np.concatenate(
                [data_nodes[~should_expand], data.children(data_nodes[should_expand])]
            )

    def _scan_leaves(
        self, query_node: int, leaves: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Score leaves by descending upper bound until the rest cannot change the result."""
        best_first = np.argsort(-upper_bounds)
        leaves = leaves[best_first]
        upper_bounds = upper_bounds[best_first] + self._slack
        points = concat_ranges(self._data.start[leaves], self._data.size[leaves])
        point_bounds = np.repeat(upper_bounds, self._data.size[leaves])
        first_row = self._queries.start[query_node]
        size = self._queries.size[query_node]
        for start in range(first_row, first_row + size, LEAF_SIZE):
            rows = slice(start, min(start + LEAF_SIZE, first_row + size))
            offset = 0
            batch_size = _FIRST_SCAN
            end = len(points)
            while offset < end:
                self._score(rows, points[offset : min(offset + batch_size, end)])
                offset = offset + batch_size
                batch_size = min(4 * batch_size, _LONGEST_SCAN)
                end = np.count_nonzero(point_bounds >= self._scores[rows, -1].min())

    def _score(self, rows: slice, points: np.ndarray) -> None:
        left = self._query_points[rows]
        right = self._data_points[points]
        scores = (
            left @ right.T
            if self._doubles_are_exact
            else _int64_inner_products(left, right)
        )
        self.n_scored += scores.size
        cutoffs, k = self._scores[rows, -1], self._k
        if len(points) > k and cutoffs.min() == _NO_SCORE:
            cutoffs = np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        row, column = np.nonzero(scores >= cutoffs[:, None])
        ids = self._data.ids[points[column]]
        is_not_self = ids != self._queries.ids[rows][row]
        row = row[is_not_self]
        column = column[is_not_self]
        ids = ids[is_not_self]

        query_indices = np.concatenate([np.repeat(np.arange(len(left)), k), row])
        scores = np.concatenate(
            [self._scores[rows].ravel(), scores[row, column].astype(np.int64)]
        )
        ids = np.concatenate([self._matches[rows].ravel(), ids])
        ranked = np.lexsort([ids, ~scores, query_indices])
        top_k = ranked[
            lengths_to_offsets(np.bincount(query_indices))[:-1, None] + np.arange(k)
        ]
        self._scores[rows], self._matches[rows] = scores[top_k], ids[top_k]


def _select_centers(
    points: np.ndarray, distances: np.ndarray, target_radius: float, max_centers: int
) -> tuple[list[int], np.ndarray]:
    """Select centers farthest-first, up to `max_centers`, until `target_radius` covers all points.

    `distances` are measured from the first center. Returns the new centers and each point's
    nearest center.
    """
    new_centers = []
    nearest = np.zeros(len(points), np.int64)
    while len(new_centers) + 1 < max_centers and distances.max() > target_radius:
        new_centers.append(distances.argmax())
        new_distances = _lengths(points - points[new_centers[-1]])
        nearest[new_distances < distances] = len(new_centers)
        distances = np.minimum(distances, new_distances)
    return new_centers, nearest


def _int64_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute saturating int64 inner products, using doubles to detect overflow."""
    exact = left.astype(np.int64) @ right.astype(np.int64).T
    approx = left @ right.T
    in_range = np.abs(approx - exact) < _MAX_SCORE
    return np.where(
        in_range, exact, np.where(approx > 0, _MAX_SCORE, -_MAX_SCORE)
    ).clip(min=-_MAX_SCORE)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
