"""Reference implementations and holdout accuracy tests for tree, boosting and kernel regression models."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, load_valid_rows, r_squared
from wearline.models import Task, catalog
from wearline.models.tournament import run_model_selection
from wearline.operators.series import Series
from wearline.operators.splits import hash_split
from wearline.queries import regressors
from wearline.queries.common import split_history
from wearline.schema import RIG_SENSORS
from wearline.workflow import Target

TASK = Task((Target("y", ("a", "b")),))
ALL_LEARNERS = (
    *catalog.TREE_CANDIDATES,
    catalog.SVR,
    catalog.BOOST_HISTOGRAM,
    catalog.BOOST_SLOW,
)


def create_training_df(spark, x, y, equipment_id=1):
    columns = {
        "reading_id": np.arange(len(y)),
        "equipment_id": np.resize(equipment_id, len(y)),
        "a": x[:, 0],
        "b": x[:, 1],
    }
    return spark.createDataFrame(pa.table({**columns, "y": y}))


@pytest.fixture
def coarse_rows():
    """Return low-cardinality predictors, for which binning is lossless, and a continuous target."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (600, 2)).astype(float)
    return x, 4 * np.sin(x[:, 0]) + x[:, 0] * x[:, 1] / 3 + rng.normal(0, 2, len(x))


def fit_reference_tree(x, y, weight, depth, min_rows=1):
    """Fit a regression tree by exhaustive split search and return each row's fitted value."""

    def weighted_sse(mask):
        return weight[mask] @ (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2

    splits = (
        [values <= threshold for values in x.T for threshold in np.unique(values)]
        if depth
        else []
    )
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_rows]
    values = np.full(len(y), np.average(y, weights=weight))
    if splits:
        left = min(splits, key=lambda left: weighted_sse(left) + weighted_sse(~left))
        for mask in (left, ~left):
            values[mask] = fit_reference_tree(
                x[mask], y[mask], weight[mask], depth - 1, min_rows
            )
    return values


def fit_reference_svr(x, y, x_test, cost=1.0, epsilon=0.1):
    """Solve the SVR dual with the full kernel by sequential minimal optimisation (SMO) and predict on ``x_test``."""

    def rbf_kernel(x1, x2):
        return np.exp(-((x1[:, None] - x2) ** 2).sum(axis=2) / (x.shape[1] * x.var()))

    gram = rbf_kernel(x, x)
    dual = np.zeros(len(y))
    error = y.copy()
    while True:
        grad_up = np.where(
            dual < cost, error - np.where(dual >= 0, epsilon, -epsilon), -np.inf
        )
        grad_down = np.where(
            dual > -cost, error - np.where(dual > 0, epsilon, -epsilon), np.inf
        )
        i, j = grad_up.argmax(), grad_down.argmin()
        if grad_up[i] - grad_down[j] < 1e-3:
            return rbf_kernel(x_test, x) @ dual + (grad_up[i] + grad_down[j]) / 2
        max_step = min(
            cost - dual[i] if dual[i] >= 0 else -dual[i],
            dual[j] if dual[j] > 0 else cost + dual[j],
        )
        step = min(
            (grad_up[i] - grad_down[j]) / max(2 - 2 * gram[i, j], 1e-12), max_step
        )
        dual[[i, j]] += step, -step
        error -= step * (gram[i] - gram[j])


def test_svr_reports_convergence_diagnostics(spark, coarse_rows):
    limited_svr = replace(catalog.SVR, name="hasty", max_landmarks=4, max_iterations=2)
    report = run_model_selection(
        hash_split(create_training_df(spark, *coarse_rows)),
        TASK,
        [catalog.SVR, limited_svr],
    )
    diagnostics = {
        row.model: row.diagnostics for row in report.report_with_weights().collect()
    }
    assert (
        diagnostics["svr"]["converged"] == 1
        and diagnostics["svr"]["kernel_error"] <= catalog.SVR.kernel_tolerance
    )
    assert (diagnostics["hasty"]["converged"], diagnostics["hasty"]["landmarks"]) == (
        0,
        4,
    ) and diagnostics["hasty"]["kernel_error"] > 0.1


def test_held_out_labels_do_not_leak_into_training(spark, small_fleet):
    history_df = split_history(spark, small_fleet)
    perturbed_df = history_df.withColumn(
        "flow", expr("if(split = 'test', -flow, flow)")
    )
    candidates = [*ALL_LEARNERS, catalog.LINEAR, catalog.KNN]
    baseline_preds, perturbed_preds = (
        run_model_selection(df, regressors.FLOW_TASK, candidates).predictions
        for df in (history_df, perturbed_df)
    )
    for actual, expected in zip(perturbed_preds, baseline_preds, strict=True):
        assert_same_rows(actual.drop("actual"), expected.drop("actual"))


@pytest.mark.parametrize(
    ("name", "least_r2"),
    [
        ("tree", 0.9),
        ("forest", 0.93),
        ("gbt", 0.94),
        ("adaboost", 0.9),
        ("bagging", 0.93),
    ],
)
def test_flow_models_meet_min_r2_on_holdout(spark, fleet, name, least_r2):
    pdf = load_valid_rows(fleet, "rig_history")
    train, test = pdf[~pdf.is_test], pdf[pdf.is_test]
    result = (
        getattr(regressors, f"fit_{name}")(spark, fleet)
        .toPandas()
        .sort_values("reading_id")
    )
    assert result.actual.tolist() == test.flow.tolist()
    assert r_squared(result.actual, result.predicted) >= least_r2
    assert (
        name == "gbt"
        or result.predicted.between(train.flow.min(), train.flow.max()).all()
    )


@pytest.mark.parametrize("name", ["depthwise", "histogram", "slow"])
def test_motor_load_models_meet_min_r2_on_chronological_holdout(spark, fleet, name):
    pdf = (
        pd.read_parquet(f"{fleet}/rig_history.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
    )
    equipment_groups = (
        pdf[pdf.temperature != 0]
        .sort_values(["read_at", "reading_id"])
        .groupby("equipment_id")
    )
    test = pd.concat(
        series[4 * len(series) // 5 :] for _, series in equipment_groups
    ).sort_values("reading_id")
    result = (
        getattr(regressors, f"fit_boost_{name}")(spark, fleet)
        .toPandas()
        .sort_values("reading_id")
    )
    assert (
        result.actual.tolist()
        == (test.motor_current * test.voltage / test.temperature).tolist()
    )
    assert r_squared(result.actual, result.predicted) >= 0.75


def test_most_correlated_sensor_has_highest_feature_importance(spark, fleet):
    pdf = load_valid_rows(fleet, "rig_history")
    most_correlated = (
        pdf[~pdf.is_test][list(RIG_SENSORS)].corr().flow.drop("flow").abs().idxmax()
    )
    importances = (
        regressors.tree_importances(spark, fleet)
        .toPandas()
        .pivot(index="predictor", columns="model")
        .importance
    )
    assert importances.shape == (5, 5) and (importances >= 0).all(axis=None)
    np.testing.assert_allclose(importances.sum(), 1)
    assert set(importances.idxmax()) == {most_correlated}
