"""Level-wise training of least-squares trees from histograms that can be merged across blocks of readings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wearline.models.arrays import take_wrapped, iter_chunk_slices, lookup_values

LEAF = -1
# ``place`` is the heap index: the root is 1, and the children of p are 2p and 2p + 1. Bins <= ``cut`` go left.
NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("tree", "place", "predictor", "cut")]
    + [(name, np.float64) for name in ("gain", "weight", "mean")]
)

# Gains within this relative tolerance tie and the first is chosen, so summation order cannot affect the split.
TIE_TOLERANCE = 1e-9
# Relative tolerance below which a difference between means is treated as rounding error.
ROUNDING_TOLERANCE = 1e-12
# Sentinel ``cut`` value for a node that does not split.
_NO_SPLIT = 1 << 30
# At or above this many readings, the per-reading cost outweighs NumPy call overhead.
_CHUNKED_MIN_READINGS = 8_192
# Up to this many nodes, evaluating every split for every reading is faster than a per-reading lookup.
_CHUNKED_MAX_NODES = 32


class WeightedSample(NamedTuple):
    """Weighted readings, each assigned to a frontier ``node``. ``bins`` has one row per predictor."""

    bins: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    node: np.ndarray

    def take(self, indices: np.ndarray) -> WeightedSample:
        """Return the readings at ``indices``."""
        return WeightedSample(
            *(take_wrapped(field, indices, axis=-1) for field in self)
        )

    def among(self, is_wanted: np.ndarray) -> WeightedSample:
        """Return the readings in the frontier nodes selected by the ``is_wanted`` mask."""
        return self.take(lookup_values(self.node, is_wanted).nonzero()[0])


class TreeLevel(NamedTuple):
    """Each frontier node's split condition and the index of its left or only successor in the next frontier."""

    predictor: np.ndarray
    cut: np.ndarray
    successor: np.ndarray

    def route(self, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return each reading's node index in the next frontier."""
        n_readings = bins.shape[1]
        if n_readings < _CHUNKED_MIN_READINGS:
            return self.looked_up(bins, node)
        next_node = np.empty(node.shape, np.min_scalar_type(2 * len(self.cut)))
        if len(self.cut) > _CHUNKED_MAX_NODES:
            for chunk in iter_chunk_slices(n_readings):
                next_node[..., chunk] = self.looked_up(
                    bins, node[..., chunk].astype(np.intp), chunk.start
                )
            return next_node
        split_nodes = np.flatnonzero(self.cut != _NO_SPLIT)
        conditions = np.column_stack(
            [split_nodes, self.predictor[split_nodes], self.cut[split_nodes]]
        ).tolist()
        for chunk in iter_chunk_slices(n_readings, item_bytes=1):
            current = node[..., chunk].astype(np.uint8)
            updated = next_node[..., chunk]
            updated[:] = current
            # The node index increases by one for each earlier node that splits, plus one if the reading goes right.
            for node_index, predictor, cut in conditions:
                updated += (
                    current + (bins[predictor, chunk] > cut).view(np.uint8) > node_index
                ).view(np.uint8)
        return next_node

    def within(self, nodes: range) -> tuple[TreeLevel, range]:
        """Return this level sliced to ``nodes`` with successors reindexed from 0, and their original index range."""
        predictor, cut, successor = (field[nodes.start : nodes.stop] for field in self)
        successor_range = range(
            successor[0], successor[-1] + 1 + (cut[-1] != _NO_SPLIT)
        )
        return (
            TreeLevel(predictor, cut, successor - successor_range.start),
            successor_range,
        )

    def looked_up(
        self, bins: np.ndarray, node: np.ndarray, offset: int = 0
    ) -> np.ndarray:
        """Route the readings starting at ``offset`` by looking up each one's split condition. See ``route``."""
        bin_values = take_wrapped(
            bins,
            take_wrapped(self.predictor * bins.shape[1], node)
            + np.arange(offset, offset + node.shape[-1]),
        )
        return take_wrapped(self.successor, node) + (
            bin_values > take_wrapped(self.cut, node)
        )


# Sorted non-empty (node, predictor, bin) cells and their complex sums: weight (real) and weighted label (imaginary).
Histogram = tuple[np.ndarray, np.ndarray]
# The nodes to split, with each split's predictor, cut and gain, and the weights and means of both children.
Splits = tuple[np.ndarray, ...]


class Siblings(NamedTuple):
    """Split nodes and their lower- and higher-weight children in the next frontier, for histogram subtraction.

    Only the lighter child's readings are aggregated; the heavier child's histogram is the parent's minus its sibling's.
    Weights must be whole numbers so that empty cells cancel to exactly zero.
    """

    parent: np.ndarray
    lighter: np.ndarray
    heavier: np.ndarray

    @classmethod
    def of(cls, splits: Splits, level: TreeLevel) -> Siblings:
        """Build the sibling pairs for all splits in a level."""
        parent, *_, weights, _ = splits
        left = level.successor.take(parent)
        is_right_lighter = weights[1] < weights[0]
        return cls(parent, left + is_right_lighter, left + ~is_right_lighter)

    def completed(
        self, parent_hist: Histogram, lighter_hist: Histogram, cells_per_node: int
    ) -> Histogram:
        """Return the histogram of all children, deriving the heavier ones by subtraction."""

        def remap_to_heavier(
            hist: Histogram, nodes: np.ndarray, sign: int
        ) -> Histogram:
            starts, ends = hist[0].searchsorted(
                np.array([nodes, nodes + 1]) * cells_per_node
            )
            lengths = ends - starts
            indices = np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(
                lengths
            )
            shift = (self.heavier - nodes) * cells_per_node
            return take_wrapped(hist[0], indices) + shift.repeat(
                lengths
            ), sign * take_wrapped(hist[1], indices)

        return merge_histograms(
            lighter_hist,
            remap_to_heavier(parent_hist, self.parent, 1),
            remap_to_heavier(lighter_hist, self.lighter, -1),
        )


def build_node_mask(nodes: np.ndarray, frontier: np.ndarray) -> np.ndarray:
    """Return a boolean mask over ``frontier`` that is true at the indices in ``nodes``."""
    return np.bincount(nodes, minlength=len(frontier)) > 0


def histogram(sample: WeightedSample, n_bins: int) -> Histogram:
    """Sum a sample's weights and weighted labels by (node, predictor, bin)."""
    n_predictors, n_readings = sample.bins.shape
    if n_readings >= _CHUNKED_MIN_READINGS:
        nodes = range(int(sample.node.min()), int(sample.node.max()) + 1)
        if len(nodes) * n_bins <= 8 * n_readings:
            return _build_histogram_in_chunks(sample, n_bins, nodes)
    cells = (
        sample.node.astype(np.int64) * n_predictors + np.arange(n_predictors)[:, None]
    ) * n_bins + sample.bins
    stats = np.empty(cells.shape, complex)
    stats.real, stats.imag = sample.weight, sample.weight * sample.label
    return _sum_by_cell(cells.ravel(), stats.ravel())


def _build_histogram_in_chunks(
    sample: WeightedSample, n_bins: int, nodes: range
) -> Histogram:
    """Build the histogram for many readings in few ``nodes`` without allocating sample-sized temporary arrays."""
    n_predictors, n_readings = sample.bins.shape
    sums = np.zeros(len(nodes) * n_predictors * n_bins, complex)
    for chunk in iter_chunk_slices(n_readings):
        offsets = (sample.node[chunk].astype(np.intp) - nodes.start) * (
            n_predictors * n_bins
        )
        stats = np.empty(len(offsets), complex)
        stats.real, stats.imag = (
            sample.weight[chunk],
            sample.weight[chunk] * sample.label[chunk],
        )
        for predictor, bins in enumerate(sample.bins):
            np.add.at(sums[predictor * n_bins :], offsets + bins[chunk], stats)
    nonempty = (sums.real > 0).nonzero()[0]
    return nonempty + nodes.start * n_predictors * n_bins, sums.take(nonempty)


def merge_histograms(*histograms: Histogram) -> Histogram:
    """Merge histograms by summing their matching cells."""
    cells, stats = map(np.concatenate, zip(*histograms))
    offset = cells.min() if len(cells) else 0
    cells, stats = _sum_by_cell(cells - offset, stats)
    return cells + offset, stats


def _sum_by_cell(cells: np.ndarray, stats: np.ndarray) -> Histogram:
    """Sum ``stats`` by cell, using a dense array for small cell ranges and sorting for sparse ones deep in a tree."""
    dense_size = cells.max(initial=0) + 1
    unique_cells, indices = (
        (None, cells)
        if dense_size <= 8 * len(cells)
        else np.unique(cells, return_inverse=True)
    )
    sums = np.zeros(dense_size if unique_cells is None else len(unique_cells), complex)
    np.add.at(sums, indices, stats)
    nonempty = (sums.real > 0).nonzero()[0]
    return nonempty if unique_cells is None else unique_cells.take(nonempty), sums.take(
        nonempty
    )


def find_best_splits(
    hist: Histogram, n_predictors: int, n_bins: int, min_leaf_weight: float
) -> Splits | None:
    """Return the split that most reduces each node's squared error, or None if no node can be improved.

    Each cut is placed midway between two non-empty bins.
    """
    cells, stats = hist
    if not len(cells):
        return None
    group_ids = cells // n_bins
    bounds = np.concatenate(
        [[True], group_ids[1:] != group_ids[:-1], [True]]
    ).nonzero()[0]
    starts = bounds[:-1]
    lengths = bounds[1:] - bounds[:-1]
    totals = np.add.reduceat(stats, starts)
    weight = totals.real.repeat(lengths)
    mean = (totals.imag / totals.real).repeat(lengths)

    # Centred labels sum to zero in each (node, predictor) group, so one cumulative sum stays precise across groups.
    centred = stats.copy()
    centred.imag -= mean * stats.real
    left = centred.cumsum()
    left -= (left.take(starts) - centred.take(starts)).repeat(lengths)
    right_weight = weight - left.real
    is_valid = np.minimum(left.real, right_weight) >= min_leaf_weight
    gain = np.divide(
        left.imag**2 * weight,
        left.real * right_weight,
        out=np.zeros(len(cells)),
        where=is_valid,
    )

    node_starts = starts[::n_predictors]
    node_ends = bounds[n_predictors::n_predictors]
    best_gain = np.maximum.reduceat(gain, node_starts)
    tied = (
        gain >= (best_gain * (1 - TIE_TOLERANCE)).repeat(node_ends - node_starts)
    ).nonzero()[0]
    best_idx = tied.take(
        tied.searchsorted(
            node_starts[
                best_gain
                > weight.take(node_starts)
                * (ROUNDING_TOLERANCE * mean.take(node_starts)) ** 2
            ]
        )
    )
    if not len(best_idx):
        return None
    cut = (cells.take(best_idx) + cells.take(best_idx + 1) - 1) // 2 % n_bins
    residual_sum = left.imag.take(best_idx)
    weights = np.array([left.real.take(best_idx), right_weight.take(best_idx)])
    means = mean.take(best_idx) + np.array([residual_sum, -residual_sum]) / weights
    return (
        *np.divmod(group_ids.take(best_idx), n_predictors),
        cut,
        gain.take(best_idx),
        weights,
        means,
    )


def roots(tree_ids: Sequence[int], weight: float) -> np.ndarray:
    """Create the initial frontier, with one root node per tree."""
    return np.array(
        [(tree_id, 1, LEAF, 0, 0.0, weight, 0.0) for tree_id in tree_ids], NODE_DTYPE
    )


def expand_frontier(
    frontier: np.ndarray, splits: Splits
) -> tuple[np.ndarray, np.ndarray, TreeLevel]:
    """Return the split nodes, the next frontier with those nodes replaced by their children, and the routing level."""
    nodes, predictor, cut, gain, weights, means = splits
    n_successors = np.ones(len(frontier), np.int64)
    n_successors[nodes] = 2
    level = TreeLevel(
        np.zeros_like(n_successors),
        np.full(len(frontier), _NO_SPLIT),
        n_successors.cumsum() - n_successors,
    )
    level.predictor[nodes], level.cut[nodes] = predictor, cut

    parents = frontier.take(nodes)
    next_frontier = frontier.repeat(n_successors)
    parents["predictor"], parents["cut"], parents["gain"] = predictor, cut, gain
    child_offsets = np.array([[0], [1]])
    children = level.successor.take(nodes) + child_offsets
    next_frontier["place"][children] = 2 * parents["place"] + child_offsets
    next_frontier["weight"][children], next_frontier["mean"][children] = weights, means
    return parents, next_frontier, level


def concat_nodes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([np.frombuffer(array, np.uint8) for array in arrays]).view(
        NODE_DTYPE
    )


def sum_gains_by_tree(nodes: np.ndarray, n_predictors: int) -> np.ndarray:
    """Return the total reduction in squared error for each tree and predictor."""
    n_trees = nodes["tree"].max() + 1
    gains = np.bincount(
        nodes["tree"] * n_predictors + nodes["predictor"].clip(0),
        nodes["gain"],
        n_trees * n_predictors,
    )
    return gains.reshape(n_trees, n_predictors).astype(float)
