"""A kd-tree for incremental nearest-neighbour search over low-dimensional points."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

INITIAL_BATCH_SIZE = 64


@dataclass(frozen=True)
class Splits:
    """Internal kd-tree nodes in heap order. Each is a median split on its highest-variance axis."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: float) -> tuple[Self, list[np.ndarray]]:
        """Split until no leaf exceeds `leaf_size`. Return the splits and each leaf's indices."""
        axes = []
        values = []
        leaves = [np.arange(len(points))]
        while max(map(len, leaves)) > max(leaf_size, 2):
            children = []
            for leaf in leaves:
                axis = points[leaf].var(axis=0).argmax()
                sorted_indices = leaf[np.argsort(points[leaf, axis], kind="stable")]
                children += np.split(sorted_indices, [len(leaf) // 2])
                axes.append(axis)
                values.append(points[children[-1][0], axis])
            leaves = children
        return cls(np.array(axes, np.int64), np.array(values)), leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            go_right = (
                points[np.arange(len(points)), self.axes[node]] >= self.values[node]
            )
            node = 2 * node + 1 + go_right
        return node - len(self.axes)

    def leaves_near(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the leaves whose region is within squared distance `squared_radius` of `point`."""
        nodes = np.zeros(1, np.int64)
        dists = np.zeros((1, len(point)))
        for _ in range(len(self.axes).bit_length()):
            offsets = point[self.axes[nodes]] - self.values[nodes]
            far_dists = dists.copy()
            far_dists[np.arange(len(nodes)), self.axes[nodes]] = offsets**2
            in_range = far_dists.sum(axis=1) <= squared_radius
            near = 2 * nodes + 1 + (offsets >= 0)
            far = 2 * nodes + 1 + (offsets < 0)
            nodes = np.append(near, far[in_range])
            dists = np.vstack([dists, far_dists[in_range]])
        return nodes - len(self.axes)


class KdTree:
    """An in-memory index of one task's points, grouped into leaves with bounding boxes."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self.points = points
        _, self.leaves = Splits.fit(points, leaf_size)
        self.lows = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self.highs = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and squared distances of all points, nearest first, in growing batches.

        Leaves are visited lazily in order of bounding-box distance. A point is ready to be yielded
        once no unvisited bounding box is closer.
        """
        bounds = squared_norms(np.clip(point, self.lows, self.highs) - point)
        unvisited = np.argsort(bounds)
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        n_leaves, batch_size = 2, INITIAL_BATCH_SIZE
        while len(unvisited):
            new_indices = np.concatenate(
                [self.leaves[leaf] for leaf in unvisited[:n_leaves]]
            )
            unvisited, n_leaves = unvisited[n_leaves:], n_leaves * 4
            pending = np.append(pending, new_indices)
            distances = np.append(
                distances, squared_norms(self.points[new_indices] - point)
            )
            is_ready = distances <= (bounds[unvisited[0]] if len(unvisited) else np.inf)
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield pending[ready[:batch_size]], distances[ready[:batch_size]]
                ready, batch_size = ready[batch_size:], batch_size + min(
                    batch_size, len(ready)
                )
            pending = pending[~is_ready]
            distances = distances[~is_ready]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
