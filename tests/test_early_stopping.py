"""Tests for gradient boosting with early stopping on a validation set."""

import numpy as np
import pytest

from wearline.models.boosting import GradientBoosting
from wearline.models.passes import FitResult, UpdateRequest, run_fit_locally
from wearline.models.readings import TargetProfile, TargetBlock, TargetView
from wearline.models.trees import tree_sum

N_ROWS = 2_000
EDGES = np.tile([*np.linspace(0.05, 0.95, 19), np.inf], (2, 1))
GRID = TargetProfile(TargetView([0, 1], 2, 0.0), N_ROWS, EDGES, 1 / 12, -5.0, 5.0)


@pytest.fixture
def readings() -> TargetBlock:
    rng = np.random.default_rng(0)
    values = rng.random((2, N_ROWS))
    label = np.sin(6 * values[0]) + values[1] + rng.normal(0, 0.3, N_ROWS)
    return TargetBlock(
        values,
        EDGES[0].searchsorted(values),
        label - label.mean(),
        np.arange(N_ROWS, dtype=np.uint64),
    )


def fit_in_halves(
    booster: GradientBoosting, readings: TargetBlock
) -> tuple[FitResult, int]:
    """Fit on the readings split into two blocks and return the model and the number of passes over the data."""
    blocks = [
        TargetBlock(*(field[..., offset::2].copy() for field in readings))
        for offset in (0, 1)
    ]
    fit = booster.learn(GRID, N_ROWS)
    states = [None, None]
    response = None
    n_passes = 0
    while True:
        try:
            request = fit.send(response)
        except StopIteration as stop:
            return stop.value, n_passes
        if isinstance(request, UpdateRequest):
            states = list(map(request.step, blocks, states))
            response = None
        else:
            response = request.combine(*map(request.measure, blocks, states))
            n_passes = n_passes + 1


def test_early_stopping_adds_only_one_pass(readings):
    model, n_passes = fit_in_halves(
        GradientBoosting("slow", n_trees=8, depth=3, patience=5), readings
    )
    assert (len(model.weights), n_passes) == (8, 8 * 3 + 1)


def test_boosting_stops_at_noise_floor_regardless_of_partitioning(readings):
    booster = GradientBoosting("slow", n_trees=1000, depth=3, patience=5)
    local_model = run_fit_locally(booster.learn(GRID, N_ROWS), readings)
    partitioned_model = fit_in_halves(booster, readings)[0]
    local_preds, partitioned_preds = (
        tree_sum(model.basis, model.weights)(readings.values.T.copy())
        for model in (local_model, partitioned_model)
    )
    assert len(local_model.weights) == len(partitioned_model.weights) < 200
    np.testing.assert_allclose(local_preds, partitioned_preds, atol=1e-9)
    assert 0.25 < np.std(readings.label - local_preds) < 0.35
