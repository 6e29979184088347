"""Serialization and inference for fitted trees. Thresholds and leaf values are stored as doubles."""

from __future__ import annotations

import numpy as np

from wearline.models.arrays import downcast_unsigned, take_wrapped, positions_by_value
from wearline.models.passes import Predictor
from wearline.models.splitting import LEAF

TREE_SUM = "tree_sum"
TREE_MEDIAN = "tree_median"

# ``value`` is a split's threshold or a leaf's prediction.
_STORED_NODE_DTYPE = np.dtype([("predictor", "<i2"), ("value", "<f8")])
# Levels scored by table lookup. Six levels have at most 64 exit nodes, one per bit of a 64-bit mask.
_TABLE_LEVELS = 6


def encode(nodes: np.ndarray, bin_edges: np.ndarray) -> bytes:
    """Serialize all trees' nodes in level order. The children of the n-th split are the n-th pair after the roots."""
    order = np.lexsort(
        [
            downcast_unsigned(key)
            for key in (nodes["place"], nodes["tree"], np.frexp(nodes["place"])[1])
        ]
    )
    thresholds = take_wrapped(
        bin_edges, nodes["predictor"] * bin_edges.shape[1] + nodes["cut"]
    )
    values = np.where(nodes["predictor"] == LEAF, nodes["mean"], thresholds)
    return np.rec.fromarrays(
        [take_wrapped(nodes["predictor"], order), take_wrapped(values, order)],
        dtype=_STORED_NODE_DTYPE,
    ).tobytes()


def _build_top_level_scorer(
    predictors: np.ndarray,
    thresholds: np.ndarray,
    successors: np.ndarray,
    n_trees: int,
    depth: int,
) -> Predictor:
    """Build a function that finds each input's node in each tree after ``depth`` levels, without traversal.

    As in QuickScorer (Lucchese et al. 2015), a value above a threshold masks the exit nodes in that split's left
    subtree, and the input reaches the first unmasked one. A lookup table per predictor maps each value to its bitmask
    for every tree.
    """
    mask_dtype = np.min_scalar_type((1 << (1 << depth)) - 1)
    exit_nodes, split_nodes, masks = (
        np.arange(n_trees)[:, None],
        np.empty((n_trees, 0), np.intp),
        [],
    )
    for level in range(depth):
        half_width = 1 << (depth - level - 1)
        masks += [
            ((1 << half_width) - 1) << (2 * half_width * position)
            for position in range(1 << level)
        ]
        split_nodes = np.hstack([split_nodes, exit_nodes])
        left = successors[exit_nodes]
        exit_nodes = np.stack([left, left + (left != exit_nodes)], axis=-1).reshape(
            n_trees, -1
        )
    tree, position = np.nonzero(thresholds[split_nodes] < np.inf)
    split_nodes = split_nodes[tree, position]
    masks = np.array(masks, mask_dtype)[position]
    tables = []
    for predictor, indices in positions_by_value(
        downcast_unsigned(predictors[split_nodes])
    ):
        cuts, ranks = np.unique(thresholds[split_nodes[indices]], return_inverse=True)
        excluded = np.zeros((len(cuts) + 1) * n_trees, mask_dtype)
        np.bitwise_or.at(
            excluded, (ranks + 1) * n_trees + tree[indices], masks[indices]
        )
        tables.append(
            (predictor, cuts, np.bitwise_or.accumulate(excluded.reshape(-1, n_trees)))
        )
    tree_offsets = np.arange(n_trees) * exit_nodes.shape[1] - 1

    def find_exit_nodes(inputs: np.ndarray) -> np.ndarray:
        excluded = np.zeros((len(inputs), n_trees), mask_dtype)
        for predictor, cuts, table in tables:
            excluded |= take_wrapped(
                table, cuts.searchsorted(np.fmax(inputs[:, predictor], -np.inf)), axis=0
            )
        return take_wrapped(
            exit_nodes, tree_offsets + np.bitwise_count(excluded ^ (excluded + 1))
        )

    return find_exit_nodes


def _decode_trees(encoded_trees: bytes, n_trees: int) -> Predictor:
    """Deserialize trees into a function that returns their predictions: one row per input, one column per tree."""
    nodes = np.frombuffer(encoded_trees, _STORED_NODE_DTYPE)
    is_split = nodes["predictor"] != LEAF
    values = nodes["value"].copy()
    child_ends = n_trees + 2 * is_split.cumsum()
    successors = np.where(is_split, child_ends - 2, np.arange(len(nodes)))
    predictors = nodes["predictor"].clip(0).astype(np.intp)
    thresholds = np.where(is_split, values, np.inf)
    depth, level_end = 0, n_trees
    while level_end < len(nodes):
        depth, level_end = depth + 1, child_ends[level_end - 1]
    find_exit_nodes = _build_top_level_scorer(
        predictors, thresholds, successors, n_trees, min(depth, _TABLE_LEVELS)
    )

    def predict_per_tree(inputs: np.ndarray) -> np.ndarray:
        node = find_exit_nodes(inputs)
        row_start = np.arange(len(inputs))[:, None] * inputs.shape[1]
        for _ in range(_TABLE_LEVELS, depth):
            node = take_wrapped(successors, node) + (
                take_wrapped(inputs, take_wrapped(predictors, node) + row_start)
                > take_wrapped(thresholds, node)
            )
        return take_wrapped(values, node)

    return predict_per_tree


def tree_sum(encoded_trees: bytes, weights: np.ndarray) -> Predictor:
    """Build a function that returns the weighted sum of the trees' predictions."""
    predict_per_tree = _decode_trees(encoded_trees, len(weights))
    return lambda inputs: (predict_per_tree(inputs) * weights).sum(axis=1)


def tree_median(encoded_trees: bytes, weights: np.ndarray) -> Predictor:
    """Build a function that returns the weighted median of the trees' predictions."""
    predict_per_tree = _decode_trees(encoded_trees, len(weights))

    def predict_median(inputs: np.ndarray) -> np.ndarray:
        predictions = predict_per_tree(inputs)
        row_indices = np.arange(len(inputs))
        order = predictions.argsort(axis=1)
        median_rank = (
            take_wrapped(weights, order).cumsum(axis=1) >= weights.sum() / 2
        ).argmax(axis=1)
        return predictions[row_indices, order[row_indices, median_rank]]

    return predict_median


def normalize_gains(gains: np.ndarray) -> np.ndarray:
    """Scale the last axis to sum to 1, unless it is all zero."""
    total = gains.sum(axis=-1, keepdims=True)
    return np.divide(gains, total, out=np.zeros_like(gains), where=total > 0)
