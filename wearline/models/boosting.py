"""Boosted trees. Each row stores its own residual or weight, and each tree level takes one pass over the data."""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from wearline.models.arrays import take_wrapped, iter_chunk_slices, lookup_values
from wearline.models.passes import (
    FitCoroutine,
    FitResult,
    Learner,
    AggregateRequest,
    UpdateRequest,
)
from wearline.models.readings import LocalDataset, TargetProfile, TargetBlock
from wearline.models.short_series import SeriesBatch
from wearline.models.splitting import (
    Histogram,
    TreeLevel,
    WeightedSample,
    Siblings,
    find_best_splits,
    sum_gains_by_tree,
    expand_frontier,
    histogram,
    build_node_mask,
    merge_histograms,
    roots,
)
from wearline.models.trees import TREE_MEDIAN, TREE_SUM, encode, normalize_gains

# Fraction of the rows held out for early stopping.
VALIDATION_FRACTION = 0.1

# Fractions of the total weight, and errors relative to the target's range, below this are floating-point noise.
_EPSILON = 1e-12
# Minimum relative decrease in validation error that counts as an improvement.
_MIN_IMPROVEMENT = 1e-3

# Per-row sample weight, label or residual, and node index in the current tree.
State = tuple[np.ndarray, np.ndarray, np.ndarray]
# A scalar for all rows, or an array with one value per row.
Factor = float | np.ndarray


def _init_state(
    readings: TargetBlock, state: None, weight: float, spare_share: float
) -> State:
    is_train = readings.draws(np.zeros(1))[0] >= spare_share
    return weight * is_train, readings.label, np.zeros(len(is_train), np.uint8)


def _compute_histogram(
    readings: TargetBlock,
    state: State,
    n_bins: int,
    is_wanted: np.ndarray | None = None,
) -> Histogram:
    sample = WeightedSample(readings.bins, *state)
    return histogram(sample if is_wanted is None else sample.among(is_wanted), n_bins)


def _request_histogram(
    profile: TargetProfile, is_wanted: np.ndarray | None = None
) -> AggregateRequest:
    """Build a histogram request for the frontier nodes, optionally filtered by the ``is_wanted`` mask."""
    return AggregateRequest(
        partial(_compute_histogram, n_bins=profile.edges.shape[1], is_wanted=is_wanted),
        merge_histograms,
    )


def _route_to_children(readings: TargetBlock, state: State, level: TreeLevel) -> State:
    return *state[:2], level.route(readings.bins, state[2])


def _grow_tree(
    tree_id: int,
    profile: TargetProfile,
    root: Histogram,
    depth: int,
    min_leaf_weight: float,
    whole_weights: bool,
) -> Generator:
    """Grow one tree, routing every row to its leaf, and return the nodes and leaf means."""
    frontier = roots([tree_id], profile.n_rows)
    nodes = []
    hist = root
    while len(nodes) < depth and (
        splits := find_best_splits(hist, *profile.edges.shape, min_leaf_weight)
    ):
        internal_nodes, frontier, level = expand_frontier(frontier, splits)
        nodes.append(internal_nodes)
        yield UpdateRequest(partial(_route_to_children, level=level))
        if len(nodes) < depth and whole_weights:
            children = Siblings.of(splits, level)
            hist = children.completed(
                hist,
                (
                    yield _request_histogram(
                        profile, build_node_mask(children.lighter, frontier)
                    )
                ),
                profile.edges.size,
            )
        elif len(nodes) < depth:
            hist = yield _request_histogram(profile)
    return np.concatenate([*nodes, frontier]), frontier["mean"].copy()


def _update_residuals(readings: TargetBlock, state: State, leaves: np.ndarray) -> State:
    weights, residuals, node_ids = state
    predictions = lookup_values(node_ids, leaves)
    return (
        weights,
        np.subtract(residuals, predictions, out=predictions),
        np.zeros_like(node_ids),
    )


def _compute_iteration_stats(
    readings: TargetBlock, state: State, n_bins: int
) -> np.ndarray:
    """Return the validation row count and squared error, followed by the training residual sums per histogram bin."""
    weights, residuals, _ = state
    val_residuals = take_wrapped(residuals, (weights == 0).nonzero()[0])
    sums = np.zeros((len(readings.bins), n_bins))
    for chunk in iter_chunk_slices(len(residuals)):
        train_residuals = (
            weights[chunk] * residuals[chunk]
            if len(val_residuals)
            else residuals[chunk]
        )
        for feature_sums, bins in zip(sums, readings.bins):
            feature_sums += np.bincount(bins[chunk], train_residuals, n_bins)
    return np.concatenate(
        [[len(val_residuals), val_residuals @ val_residuals], sums.ravel()]
    )


@dataclass(frozen=True)
class GradientBoosting(Learner):
    """Gradient-boosted trees with squared-error loss and learning rate ``rate``.

    Setting ``patience`` enables early stopping: 10% of the training rows are held out for validation, and the
    ensemble is truncated to the best iteration after that many iterations without improvement.
    """

    n_trees: int = 100
    depth: int = 3
    rate: float = 0.1
    min_leaf_rows: int = 1
    patience: int | None = None
    keeps_labels = True

    def learn(self, profile: TargetProfile, task_rows: int) -> FitCoroutine:
        """Fit the ensemble. Feature importances are fractions of the total gain across all trees."""
        yield UpdateRequest(
            partial(
                _init_state,
                weight=np.uint8(1),
                spare_share=VALIDATION_FRACTION if self.patience else 0.0,
            )
        )
        stats_request = AggregateRequest(
            partial(_compute_iteration_stats, n_bins=profile.edges.shape[1])
        )
        # Every root contains the same rows, so the bin counts are computed only once.
        bin_ids, bin_stats = root = yield _request_histogram(profile)
        trees, best_n_trees, best_error = [], 0, math.inf
        while len(trees) < min(self.n_trees, best_n_trees + (self.patience or 1)):
            nodes, leaves = yield from _grow_tree(
                len(trees),
                profile,
                root,
                self.depth,
                self.min_leaf_rows,
                whole_weights=True,
            )
            trees.append(nodes)
            yield UpdateRequest(partial(_update_residuals, leaves=self.rate * leaves))
            (n_val, val_error), residual_sums = np.split((yield stats_request), [2])
            root = bin_ids, bin_stats.real + residual_sums[bin_ids] * 1j
            if (
                not n_val
                or not best_n_trees
                or val_error < best_error * (1 - _MIN_IMPROVEMENT)
            ):
                best_n_trees, best_error = len(trees), val_error
        return self._model(profile, np.concatenate(trees[:best_n_trees]), best_n_trees)

    def learn_together(self, datasets: Sequence[LocalDataset]) -> list[FitResult]:
        """Fit all series in one batch. Once a series stops boosting, its rows get zero weight."""
        batch, rounds = SeriesBatch.of(datasets), []
        weights, residuals, _ = _init_state(
            batch.readings, None, 1.0, VALIDATION_FRACTION if self.patience else 0.0
        )
        best_n_trees = np.zeros(len(datasets), int)
        best_error = np.full(len(datasets), math.inf)
        n_val = batch.sums(1 - weights)
        while (
            is_active := len(rounds)
            < np.minimum(self.n_trees, best_n_trees + (self.patience or 1))
        ).any():
            nodes, predictions = batch.grow(
                weights * is_active[batch.owner],
                residuals,
                self.depth,
                self.min_leaf_rows,
            )
            rounds.append(nodes)
            residuals = residuals - self.rate * predictions
            val_error = batch.sums((1 - weights) * residuals**2)
            improved = is_active & (
                (n_val == 0) | (val_error < best_error * (1 - _MIN_IMPROVEMENT))
            )
            best_n_trees[improved], best_error[improved] = (
                len(rounds),
                val_error[improved],
            )
        return [
            self._model(dataset.grid, *model_args)
            for dataset, *model_args in zip(
                datasets, batch.by_case(rounds, best_n_trees), best_n_trees
            )
        ]

    def _model(
        self, profile: TargetProfile, nodes: np.ndarray, n_trees: int
    ) -> FitResult:
        importances = normalize_gains(
            sum_gains_by_tree(nodes, len(profile.edges)).sum(axis=0)
        )
        return FitResult(
            TREE_SUM,
            encode(nodes, profile.edges),
            np.full(n_trees, self.rate),
            importances,
            False,
        )


def _iter_abs_errors(
    state: State, leaves: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and the tree's absolute errors for each chunk of rows."""
    _, labels, node_ids = state
    return (
        (chunk, np.abs(labels[chunk] - take_wrapped(leaves, node_ids[chunk])))
        for chunk in iter_chunk_slices(len(labels))
    )


def _summarize_errors(
    readings: TargetBlock, state: State, leaves: np.ndarray
) -> np.ndarray:
    """Return the total weight, the weighted absolute error and the maximum error."""
    weights, summary = state[0], np.zeros(3)
    for chunk, abs_errors in _iter_abs_errors(state, leaves):
        chunk_summary = np.array(
            [
                weights[chunk].sum(),
                weights[chunk] @ abs_errors,
                (abs_errors * (weights[chunk] > 0)).max(),
            ]
        )
        summary = _merge_error_summaries(summary, chunk_summary)
    return summary


def _merge_error_summaries(summary: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.array(
        [summary[0] + other[0], summary[1] + other[1], max(summary[2], other[2])]
    )


def _compute_vote_and_beta(
    total: float, missed: float, worst: float, target_range: float, is_first_tree: bool
) -> tuple[float, float]:
    """Return the tree's weight (0 if discarded) and beta, the weight multiplier for correct rows (0 to stop boosting)."""
    loss = missed / (total * worst) if worst > _EPSILON * target_range else 0.0
    if not 0 < loss < 0.5:
        return 0.0 if loss >= 0.5 and not is_first_tree else 1.0, 0.0
    beta = loss / (1 - loss)
    return -math.log(beta), beta


def _compute_next_weight(
    weight: np.ndarray,
    abs_errors: np.ndarray,
    worst: Factor,
    beta: Factor,
    total: Factor,
) -> np.ndarray:
    return weight / total * np.exp(np.log(beta) * (1 - abs_errors / worst))


def _update_sample_weights(
    readings: TargetBlock,
    state: State,
    leaves: np.ndarray,
    worst: float,
    beta: float,
    total: float,
) -> State:
    weights, labels, node_ids = state
    next_weights = np.empty_like(weights)
    for chunk, abs_errors in _iter_abs_errors(state, leaves):
        next_weights[chunk] = _compute_next_weight(
            weights[chunk], abs_errors, worst, beta, total
        )
    return next_weights, labels, np.zeros_like(node_ids)


@dataclass(frozen=True)
class AdaBoost(Learner):
    """AdaBoost.R2 with linear loss (Drucker 1997). Upweights high-error rows and predicts the trees' weighted median."""

    n_trees: int = 50
    depth: int = 3
    keeps_labels = True

    def learn(self, profile: TargetProfile, task_rows: int) -> FitCoroutine:
        """Fit the ensemble, stopping early if a tree's loss is 0 or at least 0.5. Importances use the tree weights."""
        yield UpdateRequest(
            partial(_init_state, weight=1 / profile.n_rows, spare_share=0.0)
        )
        trees, tree_weights = [], []
        while len(trees) < self.n_trees:
            root = yield _request_histogram(profile)
            nodes, leaves = yield from _grow_tree(
                len(trees), profile, root, self.depth, _EPSILON, whole_weights=False
            )
            total_weight, weighted_error, max_error = yield AggregateRequest(
                partial(_summarize_errors, leaves=leaves), _merge_error_summaries
            )
            tree_weight, beta = _compute_vote_and_beta(
                total_weight, weighted_error, max_error, profile.span, not trees
            )
            if tree_weight:
                trees.append(nodes)
                tree_weights.append(tree_weight)
            if not beta:
                break
            yield UpdateRequest(
                partial(
                    _update_sample_weights,
                    leaves=leaves,
                    worst=max_error,
                    beta=beta,
                    total=total_weight,
                )
            )
        return self._model(profile, np.concatenate(trees), tree_weights)

    def learn_together(self, datasets: Sequence[LocalDataset]) -> list[FitResult]:
        """Fit all series in one batch. Once a series stops boosting, its rows get zero weight."""
        batch = SeriesBatch.of(datasets)
        rounds = []
        tree_weights = [[] for _ in datasets]
        series_ids = batch.owner
        labels = batch.readings.label
        target_ranges = [dataset.grid.span for dataset in datasets] / batch.scale
        weights = 1 / batch.roots["weight"][series_ids]
        while len(rounds) < self.n_trees and weights.any():
            nodes, predictions = batch.grow(weights, labels, self.depth, _EPSILON)
            rounds.append(nodes)
            abs_errors = np.abs(labels - predictions)
            max_error = np.zeros(len(datasets))
            beta = np.zeros(len(datasets))
            np.maximum.at(max_error, series_ids, abs_errors * (weights > 0))
            total_weight = batch.sums(weights)
            weighted_error = batch.sums(weights * abs_errors)
            for i in total_weight.nonzero()[0]:
                tree_weight, beta[i] = _compute_vote_and_beta(
                    total_weight[i],
                    weighted_error[i],
                    max_error[i],
                    target_ranges[i],
                    len(rounds) == 1,
                )
                tree_weights[i] += [tree_weight] if tree_weight else []
            active_rows = beta[series_ids].nonzero()[0]
            active_series = series_ids[active_rows]
            prev_weights = weights[active_rows]
            weights = np.zeros_like(weights)
            weights[active_rows] = _compute_next_weight(
                prev_weights,
                abs_errors[active_rows],
                max_error[active_series],
                beta[active_series],
                total_weight[active_series],
            )
        trees = batch.by_case(rounds, list(map(len, tree_weights)))
        return [
            self._model(dataset.grid, *model_args)
            for dataset, *model_args in zip(datasets, trees, tree_weights)
        ]

    def _model(
        self, profile: TargetProfile, nodes: np.ndarray, tree_weights: list[float]
    ) -> FitResult:
        weights = np.array(tree_weights)
        importances = normalize_gains(
            weights @ normalize_gains(sum_gains_by_tree(nodes, len(profile.edges)))
        )
        return FitResult(
            TREE_MEDIAN, encode(nodes, profile.edges), weights, importances, True
        )
