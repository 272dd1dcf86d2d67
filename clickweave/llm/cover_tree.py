"""Cover trees over integer vectors, and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

import numpy as np

from clickweave.llm.arrays import concat_ranges

LOWEST_SCORE = np.iinfo(np.int64).min + 1

# Factor by which the covering radius shrinks from a node to its children.
_BASE = 1.3
# Maximum fan-out. Any further splitting is deferred to the next level.
_MAX_CHILDREN = 16
# Bounds are widened by this fraction of the maximum possible score, so rounding error never prunes a tie.
_ROUNDING_MARGIN = 1e-9


def select_centres(
    points: np.ndarray, max_centres: int, shrink_factor: float
) -> tuple[list[int], np.ndarray]:
    """Select up to ``max_centres`` by farthest-first traversal, and return them with each point's nearest centre.

    Starting from the first point, centres are added until the covering radius has shrunk by ``shrink_factor``, so they
    are separated by more than that target radius.
    """
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    dists = _distances(points, points[0])
    target_radius = dists.max() / shrink_factor
    while len(centres) < max_centres and dists.max() > target_radius:
        centres.append(int(dists.argmax()))
        new_dists = _distances(points, points[centres[-1]])
        # Spread ties across centres; otherwise tree depth would be linear in the number of equidistant points.
        reassigned = (new_dists < dists) | (new_dists == dists) & (
            np.arange(len(points)) % len(centres) == 0
        )
        nearest[reassigned], dists = len(centres) - 1, np.minimum(dists, new_dists)
    return centres, nearest


def score_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return, for each pair of balls, an upper bound on the inner product between their points."""
    norms = np.linalg.norm(centres, axis=1)
    other_norms = np.linalg.norm(other_centres, axis=1)
    max_scores = np.outer(norms + radii, other_norms + other_radii)
    return (
        centres @ other_centres.T
        + max_scores * (1 + _ROUNDING_MARGIN)
        - np.outer(norms, other_norms)
    )


class CoverTree:
    """An array-backed cover tree whose root is node 0.

    ``order`` permutes the input rows so that each node's points are contiguous, centre first. A node's children are
    also contiguous, and the first child shares its parent's centre. Nodes with at most ``leaf_size`` points are leaves.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int = 128):
        coordinates = vectors.astype(float)
        self.order = np.arange(len(vectors))
        spans = [(0, len(vectors))]
        radii = []
        first_children = []
        child_counts = []
        for start, size in spans:
            members = self.order[start : start + size]
            points = coordinates[members]
            radii.append(_distances(points, points[0]).max())
            first_children.append(len(spans))
            if size > leaf_size and radii[-1] > 0:
                centres, nearest = select_centres(points, _MAX_CHILDREN, _BASE)
                members[:] = members[
                    np.lexsort((~np.isin(np.arange(size), centres), nearest))
                ]
                sizes = np.bincount(nearest)
                spans.extend(zip(start + np.cumsum(sizes) - sizes, sizes))
            child_counts.append(len(spans) - first_children[-1])
        self.starts, self.sizes = np.array(spans).T
        self.radii, self.first_children, self.child_counts = map(
            np.array, (radii, first_children, child_counts)
        )
        self.points = coordinates[self.order]
        self.centres = self.points[self.starts]
        self.longest = np.linalg.norm(self.points, axis=1).max()

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


class DualTreeSearch:
    """Top-``k`` inner product search that skips data rows with the query's id and breaks ties by lowest id.

    Scores below a query's entry in ``min_scores`` are ignored. ``scored`` counts the inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        data: np.ndarray,
        data_ids: np.ndarray,
        k: int,
    ):
        self._queries = CoverTree(queries)
        self._data = CoverTree(data)
        self._k = k
        self._query_ids, self._data_ids = (
            query_ids[self._queries.order],
            data_ids[self._data.order],
        )
        self._floors = min_scores[self._queries.order]
        self._scores = np.full((len(queries), k), LOWEST_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, data ids and scores of the matches."""
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes, bounds = self._descend_data(query_node, data_nodes)
            if not len(data_nodes):
                continue
            if self._queries.child_counts[query_node[0]]:
                stack.extend(
                    (child, data_nodes)
                    for child in self._queries.children(query_node)[:, None]
                )
            else:
                self._scan(self._queries.members(query_node), data_nodes, bounds)
        is_match = self._scores > LOWEST_SCORE
        return (
            np.repeat(self._query_ids, is_match.sum(axis=1)),
            self._ids[is_match],
            self._scores[is_match],
        )

    def _descend_data(
        self, node: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data nodes bounded below the query ``node``'s lowest kth score, and expand those at least as wide."""
        queries, data = self._queries, self._data
        ball = (queries.centres[node], queries.radii[node])
        min_score = self._floors[queries.members(node)].min()
        query_radius = queries.radii[node[0]] if queries.child_counts[node[0]] else 0
        while True:
            (bounds,) = score_bounds(
                *ball, data.centres[data_nodes], data.radii[data_nodes]
            )
            data_nodes = data_nodes[bounds >= min_score]
            bounds = bounds[bounds >= min_score]
            should_expand = (data.child_counts[data_nodes] > 0) & (
                data.radii[data_nodes] >= query_radius
            )
            if not should_expand.any():
                return data_nodes, bounds
            data_nodes = np.concatenate(
                (data_nodes[~should_expand], data.children(data_nodes[should_expand]))
            )

    def _scan(
        self, query_rows: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score leaves in growing batches, highest bound first, since each batch tightens the pruning threshold."""
        order, batch_size = np.argsort(-bounds), 1
        while len(order):
            self._offer(query_rows, self._data.members(leaves[order[:batch_size]]))
            order = order[batch_size:]
            batch_size = min(4 * batch_size, 64)
            order = order[bounds[order] >= self._floors[query_rows].min()]

    def _offer(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        # Doubles are exact, and much faster than integers, as long as no sum can reach 2**53.
        dtype = (
            float if self._queries.longest * self._data.longest < 2**52 else np.int64
        )
        data = self._data.points[data_rows].astype(dtype, copy=False).T
        data_ids = self._data_ids[data_rows]
        for chunk in np.array_split(
            query_rows,
            min(len(query_rows), len(query_rows) * len(data_rows) // 2**20 + 1),
        ):
            scores = (
                self._queries.points[chunk].astype(dtype, copy=False) @ data
            ).astype(np.int64)
            query, row = np.nonzero(
                (scores >= self._floors[chunk, None])
                & (data_ids != self._query_ids[chunk, None])
            )
            query_idx = np.concatenate(
                (query, np.repeat(np.arange(len(chunk)), self._k))
            )
            candidate_scores = np.concatenate(
                (scores[query, row], self._scores[chunk].ravel())
            )
            candidate_ids = np.concatenate((data_ids[row], self._ids[chunk].ravel()))
            order = np.lexsort((candidate_ids, -candidate_scores, query_idx))
            top_k = order[
                np.searchsorted(query_idx[order], np.arange(len(chunk)))[:, None]
                + np.arange(self._k)
            ]
            self._scores[chunk], self._ids[chunk] = (
                candidate_scores[top_k],
                candidate_ids[top_k],
            )
            self._floors[chunk] = np.maximum(
                self._floors[chunk], self._scores[chunk, -1]
            )
            self.scored += scores.size


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
