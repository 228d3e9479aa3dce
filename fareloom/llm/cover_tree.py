"""Cover tree construction for a block of vectors, and dual-tree search over two such trees.

These are simplified cover trees, in which every point is exactly one node (Izbicki and Shelton,
2015). Node pairs are pruned with the bound from dual-tree max-kernel search (Curtin and Ram, 2014).
"""

from __future__ import annotations

import numpy as np

from fareloom.llm.batches import lengths_to_offsets
from fareloom.llm.vectors import TopKScores

# A child's covering radius is bounded by its parent's radius divided by this base.
_BASE = 1.3
# Query subtrees with at most this many points are searched as a batch.
_BUNDLE_SIZE = 128
# Bounds are widened by this fraction of the maximum possible score, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def build_cover_tree(points: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Build a cover tree and return its point indices and node columns, both in pre-order.

    The columns are `node` (pre-order position), `parent` (-1 for the root), `size` (number of
    nodes in the subtree) and `radius` (distance to the farthest descendant).
    """
    order, parents, sizes, radii = [], [], [], []
    stack = [(-1, np.arange(len(points)))]
    while stack:
        parent, indices = stack.pop()
        centre, remaining = indices[0], indices[1:]
        radius = _distances(points, remaining, centre).max() if len(remaining) else 0.0
        while len(remaining):
            is_covered = _distances(points, remaining, remaining[0]) < radius / _BASE
            is_covered[0] = True
            stack.append((len(order), remaining[is_covered]))
            remaining = remaining[~is_covered]
        order.append(centre)
        parents.append(parent)
        sizes.append(len(indices))
        radii.append(radius)
    columns = {
        "node": range(len(order)),
        "parent": parents,
        "size": sizes,
        "radius": radii,
    }
    return np.array(order), {name: np.array(values) for name, values in columns.items()}


class CoverTree:
    """A cover tree stored in pre-order, so every subtree is a contiguous range of nodes."""

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        parents: np.ndarray,
        sizes: np.ndarray,
        radii: np.ndarray,
    ) -> None:
        self.ids = ids
        self.points = points
        self.sizes = sizes
        self.radii = radii
        self.norms = np.linalg.norm(points.astype(np.float64), axis=1)
        self._by_parent = np.argsort(parents, kind="stable")[1:]
        self._first_child = lengths_to_offsets(
            np.bincount(parents[1:], minlength=len(ids))
        )

    def subtree(self, node: int) -> np.ndarray:
        return np.arange(node, node + self.sizes[node])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        starts = self._first_child[nodes]
        counts = self._first_child[nodes + 1] - starts
        offsets = lengths_to_offsets(counts)
        return self._by_parent[
            np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        ]


class DualTreeSearch:
    """Exact top-k maximum inner product search between a query tree and a data tree."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self.queries, self.data = queries, data
        self.best = TopKScores(queries.ids, k, queries.points.dtype)
        self.scored_pairs = 0
        self._slack = _ROUNDING_TOLERANCE * queries.norms.max() * data.norms.max()

    def run(self) -> TopKScores:
        self._descend_greedily()
        root = np.array([0])
        stack = [(0, root[:0], root)]
        while stack:
            node, points, subtrees = stack.pop()
            points, subtrees = self._narrow(node, points, subtrees)
            query_groups = [np.array([node])]
            for child in self.queries.children(np.array([node])):
                if self.queries.sizes[child] > _BUNDLE_SIZE:
                    stack.append((child, points, subtrees))
                else:
                    query_groups.append(self.queries.subtree(child))
            query_idx = np.concatenate(query_groups)
            for start in range(0, len(query_idx), _BUNDLE_SIZE):
                self._finish(query_idx[start : start + _BUNDLE_SIZE], points, subtrees)
        return self.best

    def _descend_greedily(self) -> None:
        """Initialize each query's kth-best score by greedy descent of the data tree."""
        stack = [(self.queries.subtree(0), np.array([0]))]
        while stack:
            query_idx, nodes = stack.pop()
            scores = self._score(query_idx, nodes)
            is_large = self.data.sizes[nodes] > _BUNDLE_SIZE
            if is_large.any():
                best_nodes = nodes[is_large][scores[:, is_large].argmax(axis=1)]
                for node in np.unique(best_nodes):
                    stack.append(
                        (
                            query_idx[best_nodes == node],
                            self.data.children(np.array([node])),
                        )
                    )

    def _narrow(
        self, node: int, points: np.ndarray, subtrees: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data points and subtrees that can't reach a query subtree's lowest kth-best score.

        Returns the remaining points and subtrees. A data subtree with a larger radius than the
        query node is expanded into its root point and its children.
        """
        radius = self.queries.radii[node]
        min_kth = self.best.kth[self.queries.subtree(node)].min()

        def is_candidate(nodes: np.ndarray, radii: np.ndarray | float) -> np.ndarray:
            centre_scores = self.data.points[nodes] @ self.queries.points[node]
            margin = radius * self.data.norms[nodes] + radii * (
                self.queries.norms[node] + radius
            )
            return centre_scores + margin + self._slack >= min_kth

        candidate_subtrees = [subtrees[:0]]
        while len(subtrees):
            subtrees = subtrees[is_candidate(subtrees, self.data.radii[subtrees])]
            should_expand = self.data.radii[subtrees] > radius
            candidate_subtrees.append(subtrees[~should_expand])
            points = np.concatenate([points, subtrees[should_expand]])
            subtrees = self.data.children(subtrees[should_expand])
        return points[is_candidate(points, 0.0)], np.concatenate(candidate_subtrees)

    def _finish(
        self, query_idx: np.ndarray, points: np.ndarray, subtrees: np.ndarray
    ) -> None:
        """Traverse the data tree for a batch of queries, pruning by each one's kth-best score."""
        self._score(query_idx, points)
        while len(subtrees):
            scores = self._score(query_idx, subtrees)
            is_internal = self.data.sizes[subtrees] > 1
            margin = np.outer(
                self.queries.norms[query_idx], self.data.radii[subtrees[is_internal]]
            )
            is_candidate = (
                scores[:, is_internal] + margin + self._slack
                >= self.best.kth[query_idx, None]
            )
            subtrees = self.data.children(
                subtrees[is_internal][is_candidate.any(axis=0)]
            )
            query_idx = query_idx[is_candidate.any(axis=1)]

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> np.ndarray:
        scores = self.queries.points[query_idx] @ self.data.points[data_idx].T
        self.best.offer(query_idx, self.data.ids[data_idx], scores)
        self.scored_pairs += scores.size
        return scores


def _distances(points: np.ndarray, indices: np.ndarray, centre: int) -> np.ndarray:
    differences = points[indices] - points[centre]
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
