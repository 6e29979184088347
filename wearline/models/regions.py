"""A k-d tree for partitioning points across tasks and for nearest-neighbour search within a task."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from wearline.models.arrays import positions_by_value, squared_distances

_LEAF_POINTS = 128
_PAIRS_PER_BLOCK = 32_768
_QUERIES_PER_PASS = 65_536


@dataclass(frozen=True)
class RegionTree:
    """An array-backed k-d tree.

    Node ``i`` routes points above ``cut[i]`` on ``axis[i]`` to node ``child[i] + 1`` and the rest to ``child[i]``.
    A leaf, or region, is its own child. ``low`` and ``high`` are the corners of each node's bounding box.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf_size: int) -> RegionTree:
        """Build a tree by splitting at the median of the highest-variance axis.

        A node becomes a leaf when it has at most ``leaf_size`` points or all of its points are identical.
        """
        nodes = []
        points_by_node = [np.ascontiguousarray(points.T)]
        for node, node_points in enumerate(points_by_node):
            points_by_node[node] = None
            low = node_points.min(axis=1)
            high = node_points.max(axis=1)
            if node_points.shape[1] <= leaf_size or (low == high).all():
                nodes.append((0, np.inf, node, low, high))
                continue
            axis = np.where(low < high, node_points.var(axis=1), -1.0).argmax()
            values = node_points[axis]
            median_index = (node_points.shape[1] - 1) // 2
            threshold = min(
                np.partition(values, median_index)[median_index],
                np.nextafter(high[axis], -np.inf),
            )
            nodes.append((axis, threshold, len(points_by_node), low, high))
            points_by_node += [
                node_points.compress(values <= threshold, axis=1),
                node_points.compress(values > threshold, axis=1),
            ]
        return cls(*map(np.array, zip(*nodes)))

    def enclosing(
        self, regions: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> RegionTree:
        """Return a copy with the given leaf bounding boxes propagated to the root. Used for trees built on a sample."""
        low, high = self.low.copy(), self.high.copy()
        low[regions], high[regions] = lower_bounds, upper_bounds
        for node in np.flatnonzero(np.isfinite(self.cut))[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def region_of(self, points: np.ndarray) -> np.ndarray:
        """Return the region that contains each point."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        while True:
            next_node = self.child[node] + (
                points[rows, self.axis[node]] > self.cut[node]
            )
            if np.array_equal(next_node, node):
                return node
            node = next_node

    def regions_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, region) pairs where the region's bounding box comes within the point's radius."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        matched_rows = [rows[:0]]
        matched_regions = [node[:0]]
        while len(rows):
            squared_distance = np.zeros(len(rows))
            for values, low, high in zip(points.T, self.low.T, self.high.T):
                value = values[rows]
                squared_distance += np.square(
                    value - np.minimum(np.maximum(value, low[node]), high[node])
                )
            within_radius = squared_distance <= squared_radius[rows]
            rows = rows[within_radius]
            node = node[within_radius]
            is_leaf = self.child[node] == node
            matched_rows.append(rows[is_leaf])
            matched_regions.append(node[is_leaf])
            rows = np.tile(rows[~is_leaf], 2)
            left_child = self.child[node[~is_leaf]]
            node = np.concatenate([left_child, left_child + 1])
        return np.concatenate(matched_rows), np.concatenate(matched_regions)


def _update_nearest_neighbours(
    neighbours: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
    points: np.ndarray,
    point_indices: np.ndarray,
) -> None:
    """Merge one region's points into the top-k ``neighbours`` of the queries at ``query_indices``, in place."""
    k = neighbours.shape[1]
    batch_size = _PAIRS_PER_BLOCK // len(point_indices) + 1
    for start in range(0, len(query_indices), batch_size):
        batch = query_indices[start : start + batch_size]
        distances = squared_distances(queries[batch], points[point_indices])
        merged = np.empty((len(batch), k + min(k, len(point_indices))), complex)
        rows = np.arange(len(batch))
        merged[:, :k] = neighbours[batch]
        for column in range(k, merged.shape[1]):
            closest = distances.argmin(axis=1)
            merged.real[:, column], merged.imag[:, column] = (
                distances[rows, closest],
                point_indices[closest],
            )
            distances[rows, closest] = np.inf
        neighbours[batch] = np.sort(merged, axis=1)[:, :k]


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, k: int, tree: RegionTree | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each query's ``k`` nearest points, breaking ties by lowest index."""
    tree = tree or RegionTree.over(points, _LEAF_POINTS)
    indices_by_region = dict(positions_by_value(tree.region_of(points)))
    # NumPy sorts complex numbers by real then imaginary part, which here orders by distance then index.
    neighbours = np.full((len(queries), min(k, len(points))), complex(np.inf, np.inf))
    query_regions = tree.region_of(queries)
    for region, query_indices in positions_by_value(query_regions):
        _update_nearest_neighbours(
            neighbours, queries, query_indices, points, indices_by_region[region]
        )
    query_order = np.argsort(query_regions, kind="stable")
    for start in range(0, len(queries), _QUERIES_PER_PASS):
        batch = query_order[start : start + _QUERIES_PER_PASS]
        rows, regions = tree.regions_within(queries[batch], neighbours[batch, -1].real)
        query_indices, regions = (
            array[regions != query_regions[batch[rows]]]
            for array in (batch[rows], regions)
        )
        for region, positions in positions_by_value(regions):
            _update_nearest_neighbours(
                neighbours,
                queries,
                query_indices[positions],
                points,
                indices_by_region[region],
            )
    return neighbours.real, neighbours.imag.astype(np.intp)
