"""Tests for the per-row compute and memory cost of the learners."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from tests.test_many_machines import make_case
from wearline.models import boosting, catalog, kernel, trees
from wearline.models.passes import run_fit_locally


def fit_learner(learner, n_rows):
    profile, readings = make_case(n_rows)
    return run_fit_locally(learner.learn(profile, n_rows), readings)


def record_call_sizes(monkeypatch, target, name, size_fn):
    """Spy on a function and return a list that records ``size_fn(*args)`` for each call."""
    original_fn, sizes = getattr(target, name), []
    monkeypatch.setattr(
        target, name, lambda *args: sizes.append(size_fn(*args)) or original_fn(*args)
    )
    return sizes


def test_boosting_builds_histogram_only_for_smaller_child(monkeypatch):
    row_counts = record_call_sizes(
        monkeypatch, boosting, "histogram", lambda sample, _: len(sample.label)
    )
    fit_learner(replace(catalog.BOOST_DEPTHWISE, n_trees=1), 20_000)
    assert len(row_counts) == 6 and max(row_counts[1:]) <= 10_000


def test_svr_iterations_do_not_compute_per_predictor_distances(monkeypatch):
    row_counts = record_call_sizes(
        monkeypatch, kernel, "squared_distances", lambda points, _: len(points)
    )
    totals = []
    for iterations in (1, 5):
        row_counts.clear()
        assert (
            fit_learner(
                replace(catalog.SVR, max_iterations=iterations), 2_000
            ).diagnostics["iterations"]
            == iterations
        )
        totals.append(sum(row_counts))
    assert totals[0] == totals[1]


def test_kernel_projection_is_numerically_stable_far_from_origin():
    points = np.random.default_rng(0).normal(1e9, 1, (200, 3))
    projection = kernel._KernelProjection.onto(points[:20], 0.3)
    np.testing.assert_allclose(
        projection.columns_of(points.T)[:-1].T,
        projection.of(points),
        rtol=0,
        atol=1e-11,
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 4, 6, 9])
def test_tree_lookup_table_matches_traversal(depth, monkeypatch):
    model = fit_learner(replace(catalog.FOREST, n_trees=7, max_depth=depth), 400)
    rng = np.random.default_rng(0)
    inputs = rng.choice(
        [*make_case(1).grid.edges[0], *rng.random(50), -np.inf, np.nan], (3_000, 3)
    )
    lookup_predictions = trees.tree_sum(model.basis, model.weights)(inputs)
    monkeypatch.setattr(trees, "_TABLE_LEVELS", 0)
    np.testing.assert_array_equal(
        lookup_predictions, trees.tree_sum(model.basis, model.weights)(inputs)
    )


def test_boosting_computes_root_counts_only_for_first_tree(monkeypatch):
    row_counts = record_call_sizes(
        monkeypatch, boosting, "histogram", lambda sample, _: len(sample.label)
    )
    assert len(fit_learner(replace(catalog.GBT, n_trees=5), 20_000).weights) == 5
    assert row_counts.count(20_000) == 1


def test_reweighting_allocates_no_large_temporary_arrays():
    readings = make_case(500_000).readings
    leaves = np.array([-0.5, 0.5])
    state = np.full(500_000, 2e-6), readings.label, readings.bins[0] % 2
    tracemalloc.start()
    total_weight, weighted_error, max_error = boosting._summarize_errors(
        readings, state, leaves
    )
    weights, *_ = boosting._update_sample_weights(
        readings, state, leaves, max_error, 0.3, total_weight
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    abs_errors = np.abs(readings.label - leaves[state[2]])
    np.testing.assert_allclose(
        [total_weight, weighted_error, max_error],
        [1, abs_errors.mean(), abs_errors.max()],
    )
    np.testing.assert_allclose(weights, 2e-6 * 0.3 ** (1 - abs_errors / max_error))
    assert peak_bytes < 1.5 * weights.nbytes


def test_svr_uses_large_batches_with_few_landmarks(monkeypatch):
    batch_sizes = record_call_sizes(
        monkeypatch,
        kernel._KernelProjection,
        "columns_of",
        lambda _, points: points.shape[1],
    )
    fit_learner(replace(catalog.SVR, max_landmarks=8, max_iterations=1), 10_000)
    assert len(batch_sizes) == 2 and sum(batch_sizes) == 10_000
