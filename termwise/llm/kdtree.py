"""A balanced kd-tree and an incremental nearest-neighbour search over its leaves."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from termwise.llm.batches import ranges

_LEAF_SIZE = 64

# Initial number of leaves scanned per step, initial number of points per batch, and the growth factor for both.
_FIRST_LEAVES, _FIRST_POINTS, _GROWTH = 8, 128, 4


@dataclass(frozen=True)
class KdTree:
    """Median splits stored in heap order: node ``i`` has children ``2i`` and ``2i + 1``, and the root is 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Split ``points`` along the axis of highest variance until there are at least ``min_leaves`` leaves."""
        num_leaves = 1 << max(min_leaves - 1, 0).bit_length()
        axes = np.zeros(num_leaves, int)
        cuts = np.zeros(num_leaves)
        points_by_node = {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(axes, cuts)

    @property
    def leaves(self) -> int:
        return len(self.axes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.leaves

    def leaves_within(self, point: np.ndarray, sq_radius: float) -> np.ndarray:
        """Return the leaves whose cells are within squared distance ``sq_radius`` of ``point``."""
        nodes = np.ones(1, int)
        axis_dists = np.zeros((1, len(point)))
        for _ in range(self.leaves.bit_length() - 1):
            offsets = point[self.axes[nodes]] - self.cuts[nodes]
            far_dists = axis_dists.copy()
            far_dists[np.arange(len(nodes)), self.axes[nodes]] = offsets**2
            near = 2 * nodes + (offsets > 0)
            visit_far = far_dists.sum(axis=1) <= sq_radius
            nodes = np.append(near, near[visit_far] ^ 1)
            axis_dists = np.vstack([axis_dists, far_dists[visit_far]])
        return nodes - self.leaves


class PointIndex:
    """An index of points grouped by kd-tree leaf, with a bounding box for each leaf."""

    def __init__(self, points: np.ndarray):
        leaf_ids = KdTree.fit(points, len(points) // _LEAF_SIZE).leaf_of(points)
        self.order = np.argsort(leaf_ids, kind="stable")
        self.points = points[self.order]
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        _, self.starts, self.sizes = np.unique(
            leaf_ids[self.order], return_index=True, return_counts=True
        )
        self.low = np.minimum.reduceat(self.points, self.starts)
        self.high = np.maximum.reduceat(self.points, self.starts)

    def nearest_first(
        self, point: np.ndarray, sq_radius: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield batches of point indices by ascending distance, up to squared distance ``sq_radius()``.

        The caller may shrink the radius after each batch. A point is yielded once no unvisited leaf is nearer.
        """
        leaf_dists = (
            np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2
        ).sum(axis=1)
        unvisited = np.argsort(leaf_dists)
        pending, distances = np.empty(0, int), np.empty(0)
        num_leaves = _FIRST_LEAVES
        batch_size = _FIRST_POINTS
        while len(unvisited) or len(pending):
            unvisited = unvisited[leaf_dists[unvisited] <= sq_radius()]
            rows = ranges(
                self.starts[unvisited[:num_leaves]], self.sizes[unvisited[:num_leaves]]
            )
            unvisited = unvisited[num_leaves:]
            pending = np.append(pending, rows)
            dot_products = self.points.take(rows, 0) @ point
            distances = np.append(
                distances, self.squares[rows] - 2 * dot_products + point @ point
            )
            next_leaf_dist = leaf_dists[unvisited[0]] if len(unvisited) else np.inf
            ready = np.flatnonzero(distances <= min(next_leaf_dist, sq_radius()))
            ready = ready[np.argsort(distances[ready])]
            while len(
                batch := ready[:batch_size][
                    distances[ready[:batch_size]] <= sq_radius()
                ]
            ):
                yield self.order[pending[batch]]
                ready = ready[len(batch) :]
                batch_size = min(batch_size * _GROWTH, len(self.points))
            is_deferred = (distances > next_leaf_dist) & (distances <= sq_radius())
            pending = pending[is_deferred]
            distances = distances[is_deferred]
            num_leaves = num_leaves * _GROWTH
