"""A balanced in-memory kd-tree for the points within a single task."""

import sys
from collections.abc import Callable, Iterator

import numpy as np

INITIAL_BATCH_SIZE = 128
BATCH_GROWTH_FACTOR = 8


def squared_box_distances(
    lows: np.ndarray, highs: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each bounding box to a query box, which may be a point."""
    return (np.maximum(np.maximum(lows - high, low - highs), 0) ** 2).sum(axis=-1)


class KdTree:
    """A kd-tree that splits each node at the median of its highest-variance axis.

    Splitting continues until there are at least `min_leaves` leaves, but never produces more
    leaves than points. Nodes are numbered from 1, and node n has children 2n and 2n + 1.
    """

    def __init__(self, points: np.ndarray, min_leaves: int):
        self.depth = min((min_leaves - 1).bit_length(), len(points).bit_length() - 1)
        self.axes, self.cuts = np.zeros(1 << self.depth, np.intp), np.zeros(
            1 << self.depth
        )
        node_members = {1: np.arange(len(points))}
        for node in range(1, 1 << self.depth):
            members = node_members.pop(node)
            axis = points[members].var(axis=0).argmax()
            members = members[np.argsort(points[members, axis], kind="stable")]
            node_members[2 * node], node_members[2 * node + 1] = np.split(
                members, [len(members) // 2]
            )
            self.axes[node], self.cuts[node] = (
                axis,
                points[node_members[2 * node + 1][0], axis],
            )
        # From here on, `min_leaves` holds the leaves themselves rather than the requested count.
        self.leaves = min_leaves = list(node_members.values())
        self._lows = np.array([points[leaf].min(axis=0) for leaf in min_leaves])
        self._highs = np.array([points[leaf].max(axis=0) for leaf in min_leaves])
        # Leaf sizes differ by at most one. Padding slots are treated as infinitely distant points.
        self._members = np.full((len(min_leaves), max(map(len, min_leaves))), -1)
        for row, leaf in zip(self._members, min_leaves):
            row[: len(leaf)] = leaf
        self._points = points[self._members]
        self._squares = np.where(
            self._members < 0, np.inf, (self._points**2).sum(axis=2)
        )

    def nearest_first(
        self, point: np.ndarray, get_sq_radius: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of indices, each batch closer to `point` than the next.

        The search stops at squared distance `get_sq_radius()`, which may shrink between batches.
        Leaves are visited in order of bounding-box distance, and a point is yielded only once no
        unvisited leaf can contain a closer one.
        """
        box_distances = squared_box_distances(self._lows, self._highs, point, point)
        unvisited = np.argsort(box_distances)
        num_to_visit = 1
        batch_size = INITIAL_BATCH_SIZE
        candidates = np.zeros(0, np.intp)
        distances = np.zeros(0)
        while len(unvisited):
            leaf_ids = unvisited[:num_to_visit]
            unvisited = unvisited[num_to_visit:]
            num_to_visit = BATCH_GROWTH_FACTOR * num_to_visit
            query_terms = (
                self._points[leaf_ids].reshape(-1, len(point)) @ (-2 * point)
                + point @ point
            )
            candidates = np.concatenate([candidates, self._members[leaf_ids].ravel()])
            distances = np.concatenate(
                [distances, self._squares[leaf_ids].ravel() + query_terms]
            )
            while True:
                unvisited = unvisited[box_distances[unvisited] <= get_sq_radius()]
                cutoff = (
                    box_distances[unvisited[0]]
                    if len(unvisited)
                    else min(get_sq_radius(), sys.float_info.max)
                )
                is_ready = distances <= cutoff
                if np.count_nonzero(is_ready) > batch_size:
                    is_ready = (
                        distances <= np.partition(distances, batch_size)[batch_size]
                    )
                if not is_ready.any():
                    break
                positions = np.flatnonzero(is_ready)
                yield candidates[positions]
                distances[positions], batch_size = np.inf, min(
                    BATCH_GROWTH_FACTOR * batch_size, len(self._members.flat)
                )
