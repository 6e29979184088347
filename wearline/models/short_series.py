"""Vectorised tree fitting for batches of short series.

For a few hundred readings, a histogram is no smaller than the data and NumPy's per-call overhead dominates. Short
series are therefore concatenated and presorted once by each predictor. A single cumulative sum then finds the splits
for all of their nodes, with the same results as the histogram method.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from wearline.models.arrays import downcast_unsigned, take_wrapped, positions_by_value
from wearline.models.readings import LocalDataset, TargetProfile, TargetBlock
from wearline.models.splitting import (
    ROUNDING_TOLERANCE,
    TIE_TOLERANCE,
    Splits,
    expand_frontier,
    concat_nodes,
    roots,
)

# Approximate number of readings per batch, small enough for the working arrays to stay in the CPU cache.
BATCH_READINGS = 8_192

# A target with a wider range overflows when squared, which would corrupt the sums of other series in the batch.
_MAX_SPAN = 1e150
_LEFT, _RIGHT, _CLOSED = range(3)


def is_short_series(profile: TargetProfile) -> bool:
    """Return whether a series should be fitted in a batch rather than from its own histograms."""
    return profile.n_rows <= BATCH_READINGS // 2 and profile.span < _MAX_SPAN


def batch_series_indices(profiles: Sequence[TargetProfile]) -> Iterator[list[int]]:
    """Yield batches of series indices. Short series are grouped by predictor count; others get a batch each."""
    indices_by_n_predictors = defaultdict(list)
    for index, profile in enumerate(profiles):
        if is_short_series(profile):
            indices_by_n_predictors[len(profile.edges)].append(index)
        else:
            yield [index]
    for indices in indices_by_n_predictors.values():
        cumulative_rows = np.cumsum([profiles[index].n_rows for index in indices])
        n_batches = -(-cumulative_rows[-1] // BATCH_READINGS)
        for _, batch_positions in positions_by_value(
            (cumulative_rows - 1) * n_batches // cumulative_rows[-1]
        ):
            yield [indices[position] for position in batch_positions]


@dataclass(frozen=True)
class SeriesBatch:
    """Concatenated datasets with the same number of predictors.

    For each predictor, ``order`` holds the reading indices sorted by dataset (``owner``) and bin. Labels are divided
    by their dataset's ``scale``, a power of two, so that one dataset cannot cost another precision in a shared sum.
    """

    readings: TargetBlock
    owner: np.ndarray
    order: np.ndarray
    scale: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, datasets: Sequence[LocalDataset]) -> SeriesBatch:
        """Concatenate the datasets' readings and presort them by each predictor."""
        _, bins, labels, seeds = zip(*(dataset.readings for dataset in datasets))
        lengths = list(map(len, labels))
        scale = np.ldexp(1.0, np.frexp([dataset.grid.span for dataset in datasets])[1])
        dataset_ids = np.arange(len(datasets)).repeat(lengths)
        root_nodes = roots(range(len(datasets)), 0.0)
        root_nodes["weight"] = lengths
        order = np.hstack(
            [
                dataset_bins.argsort(kind="stable") + start
                for dataset_bins, start in zip(bins, np.cumsum([0, *lengths]))
            ]
        )
        readings = TargetBlock(
            None,
            np.hstack(bins),
            np.hstack(labels) / scale[dataset_ids],
            np.hstack(seeds),
        )
        return cls(readings, dataset_ids, order, scale, root_nodes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-reading values by dataset."""
        return np.bincount(self.owner, values, len(self.roots))

    def grow(
        self,
        weight: np.ndarray,
        label: np.ndarray,
        max_depth: int,
        min_leaf_weight: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit one tree per dataset and return the nodes and per-reading predictions. Tree IDs are dataset indices."""
        frontier = self.roots
        node_ids = self.owner
        nodes = []
        stats = weight + weight * label * 1j
        order = (
            self.order
            if weight.all()
            else _filter_sort_order(self.order, take_wrapped(weight > 0, self.order))
        )
        effective_min_weight = (
            min_leaf_weight if ((weight > 0) & (weight < min_leaf_weight)).any() else 0
        )
        while len(nodes) < max_depth and order.size:
            splits, counts = self._best_splits(
                order, node_ids, stats, effective_min_weight
            )
            internal_nodes, frontier, level = expand_frontier(frontier, splits)
            node_ids = level.looked_up(self.readings.bins, node_ids)
            nodes.append(internal_nodes)
            if len(nodes) < max_depth:
                node_sides = np.full(len(frontier), _CLOSED, np.uint8)
                child_sides = np.array([[_LEFT], [_RIGHT]])
                node_sides[level.successor.take(splits[0]) + child_sides] = np.where(
                    counts > 1, child_sides, _CLOSED
                )
                # A stable partition into left then right children keeps each node's readings contiguous and sorted.
                sides = take_wrapped(take_wrapped(node_sides, node_ids), order)
                order = np.concatenate(
                    [
                        _filter_sort_order(order, sides == _LEFT),
                        _filter_sort_order(order, sides == _RIGHT),
                    ],
                    axis=1,
                )
        return concat_nodes([*nodes, frontier]), take_wrapped(
            frontier["mean"], node_ids
        )

    def by_case(
        self, rounds: Sequence[np.ndarray], n_trees: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield the nodes of each dataset's first ``n_trees`` trees, rescaled to the original units.

        The batch may contain multiple copies of the datasets.
        """
        nodes = concat_nodes(rounds)
        tree_ids = nodes["tree"] + (len(self.roots) * np.arange(len(rounds))).repeat(
            list(map(len, rounds))
        )
        nodes["tree"], dataset_ids = np.divmod(
            downcast_unsigned(tree_ids), np.uint32(len(n_trees))
        )
        for dataset_id, positions in positions_by_value(downcast_unsigned(dataset_ids)):
            dataset_nodes = take_wrapped(
                nodes, positions[nodes["tree"][positions] < n_trees[dataset_id]]
            )
            dataset_nodes["mean"] *= self.scale[dataset_id]
            dataset_nodes["gain"] *= self.scale[dataset_id] ** 2
            yield dataset_nodes

    def _best_splits(
        self,
        order: np.ndarray,
        node_ids: np.ndarray,
        stats: np.ndarray,
        min_leaf_weight: float,
    ) -> tuple[Splits, np.ndarray]:
        """Return the best splits for the nodes whose readings are in ``order``, and each child's reading count."""
        sorted_node_ids = take_wrapped(node_ids, order[0])
        n_readings = order.shape[1]
        bounds = np.concatenate(
            [[True], sorted_node_ids[1:] != sorted_node_ids[:-1], [True]]
        ).nonzero()[0]
        starts, ends, lengths = bounds[:-1], bounds[1:] - 1, bounds[1:] - bounds[:-1]
        sorted_stats = take_wrapped(stats, order[0])
        centred_stats = np.empty_like(stats)
        node_totals = np.add.reduceat(sorted_stats, starts)
        weight, mean = node_totals.real, node_totals.imag / node_totals.real
        sorted_stats.imag -= mean.repeat(lengths) * sorted_stats.real
        centred_stats[order[0]] = sorted_stats

        # Both cumulative sums return to zero at the end of each node, which preserves precision for later nodes.
        left_sums = take_wrapped(centred_stats, order)
        left_sums.real[:, ends] -= weight
        left_sums.cumsum(axis=1, out=left_sums)
        drift = take_wrapped(left_sums, starts - 1, axis=1) * (starts > 0)
        left_residual = left_sums.imag - drift.imag.repeat(lengths, axis=1)
        left_weight = left_sums.real.copy()
        if drift.real.any():
            left_weight -= drift.real.repeat(lengths, axis=1)
        right_weight = weight.repeat(lengths) - left_weight

        bins = np.concatenate(
            [
                take_wrapped(*bins_and_order)
                for bins_and_order in zip(self.readings.bins, order)
            ]
        )
        is_valid = np.concatenate([bins[1:] != bins[:-1], [False]]).reshape(order.shape)
        is_valid[:, ends] = False
        if min_leaf_weight:
            is_valid &= np.minimum(left_weight, right_weight) >= min_leaf_weight
        gain = np.square(left_residual)
        gain *= is_valid
        gain /= left_weight * right_weight + np.finfo(float).tiny

        best_gain = np.maximum.reduceat(gain.max(axis=0), starts)
        is_split = best_gain > (ROUNDING_TOLERANCE * mean) ** 2
        tied_indices = (
            (
                gain
                >= np.where(is_split, best_gain * (1 - TIE_TOLERANCE), np.inf).repeat(
                    lengths
                )
            )
            .ravel()
            .nonzero()[0]
        )
        best_indices, split_nodes = (
            np.full(len(starts), gain.size),
            is_split.nonzero()[0],
        )
        np.minimum.at(
            best_indices,
            take_wrapped(np.arange(len(starts)).repeat(lengths), tied_indices),
            tied_indices,
        )
        best_indices, starts, ends, weight, mean = (
            array[split_nodes] for array in (best_indices, starts, ends, weight, mean)
        )
        predictor, position = np.divmod(best_indices, n_readings)
        threshold = (
            bins[best_indices].astype(np.int64) + bins[best_indices + 1] - 1
        ) // 2
        left_residual = take_wrapped(left_residual, best_indices)
        child_weights = np.array(
            [
                take_wrapped(left_weight, best_indices),
                take_wrapped(right_weight, best_indices),
            ]
        )
        child_means = mean + np.array([left_residual, -left_residual]) / child_weights
        counts = np.array([position + 1 - starts, ends - position])
        return (
            sorted_node_ids[starts],
            predictor,
            threshold,
            take_wrapped(gain, best_indices) * weight,
            child_weights,
            child_means,
        ), counts


def _filter_sort_order(order: np.ndarray, is_wanted: np.ndarray) -> np.ndarray:
    return take_wrapped(order, is_wanted.ravel().nonzero()[0]).reshape(len(order), -1)
