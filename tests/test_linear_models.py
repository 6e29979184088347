"""Check the linear model queries against NumPy reference solutions computed directly from the rows."""

import itertools
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    is_held_out,
    load_valid_rows,
    r_squared,
    run_sql,
)
from wearline.queries import features_sql, linear
from wearline.schema import RIG_SENSORS

PENALTIES = {
    "linear": (0, 0, 0),
    "ridge": (0, 0, 1),
    "lasso": (1, 0, 0),
    "elastic_net": (0.5, 0.5, 0),
}


def get_predictors(target, sensors=RIG_SENSORS):
    return [name for name in sensors if name != target]


def compute_objective(rows, target, weights, model):
    l1, l2, ridge = PENALTIES[model]
    coefs = weights.drop("intercept")
    residuals = rows[target] - predict(rows, weights)
    return (
        np.mean(residuals**2) / 2
        + l1 * coefs.abs().sum()
        + (l2 + ridge / len(rows)) * (coefs**2).sum() / 2
    )


def fit(rows, target, predictors, model):
    """Solve least squares by SVD or, with an L1 penalty, by exhaustive search over coefficient signs."""
    l1, l2, ridge = PENALTIES[model]
    values = rows[[*predictors, target]].to_numpy()
    centred = (values - values[0]) - (values - values[0]).mean(axis=0)
    x = centred[:, :-1]
    y = centred[:, -1]
    n_features = len(predictors)
    if l1:
        gram = x.T @ x / len(x) + l2 * np.eye(n_features)
        xty = x.T @ y / len(x)
        signs = np.array(list(itertools.product((0, -1, 1), repeat=n_features)))
        active = np.abs(signs)
        inverses = np.linalg.pinv(
            gram * active[:, :, None] * active[:, None, :], rcond=1e-12
        )
        betas = np.einsum("tij,tj->ti", inverses, xty - l1 * signs) * active
        losses = (
            np.einsum("ti,ij,tj->t", betas, gram, betas) / 2
            - betas @ xty
            + l1 * np.abs(betas).sum(axis=1)
        )
        coefs = betas[losses.argmin()]
    else:
        coefs = np.linalg.lstsq(
            np.vstack([x, ridge * np.eye(n_features)]),
            np.r_[y, np.zeros(n_features)],
            rcond=1e-11,
        )[0]
    means = values.mean(axis=0)
    return pd.Series(
        [*coefs, means[-1] - means[:-1] @ coefs], [*predictors, "intercept"]
    )


def predict(rows, weights):
    return rows.assign(intercept=1.0)[weights.index] @ weights


@cache
def fit_machine_models(data_dir, model):
    """Fit per-machine models and return a dict of (machine, target) to (training rows, test rows, weights)."""
    return {
        (machine, target): (
            train,
            rows[rows.is_test],
            fit(train, target, get_predictors(target), model),
        )
        for machine, rows in load_valid_rows(data_dir, "rig_history").groupby(
            "equipment_id"
        )
        if len(train := rows[~rows.is_test])
        for target in RIG_SENSORS
    }


@cache
def fit_fleet_models(data_dir):
    rows = load_valid_rows(data_dir, "rig_history")
    return {
        target: fit(rows[~rows.is_test], target, get_predictors(target), "linear")
        for target in RIG_SENSORS
    }


def score(actual, predicted):
    if len(actual) < 2:
        return np.nan
    return (
        r_squared(actual, predicted)
        if actual.nunique() > 1
        else float((actual - predicted).abs().max() < 1e-9)
    )


def assert_rows(result, expected, tolerance=1e-6):
    assert_same_rows(
        result,
        pd.DataFrame(expected, columns=result.columns),
        atol=tolerance,
        rtol=1e-6,
    )


@pytest.mark.parametrize("model", ["linear", "ridge", "elastic_net"])
def test_weights_per_machine(spark, data_dir, model):
    expected = [
        (*key, term, len(train), weight)
        for key, (train, _, weights) in fit_machine_models(data_dir, model).items()
        for term, weight in weights.items()
    ]
    assert_rows(getattr(linear, f"fit_{model}")(spark, data_dir), expected)


def test_lasso_minimizes_objective(spark, data_dir):
    fitted = (
        linear.fit_lasso(spark, data_dir)
        .toPandas()
        .set_index("term")
        .groupby(["equipment_id", "target"])
        .weight
    )
    expected = fit_machine_models(data_dir, "lasso")
    assert fitted.ngroups == len(expected)
    for key, (train, _, weights) in expected.items():
        min_objective = compute_objective(train, key[1], weights, "lasso")
        assert (
            compute_objective(train, key[1], fitted.get_group(key), "lasso")
            <= min_objective + 1e-9
        )


def test_fleet_wide_weights(spark, data_dir):
    n_train = (~load_valid_rows(data_dir, "rig_history").is_test).sum()
    models = fit_fleet_models(data_dir)
    expected = [
        (target, term, n_train, weight)
        for target in RIG_SENSORS
        for term, weight in models[target].items()
    ]
    assert_rows(linear.fit_linear_pooled(spark, data_dir), expected)


def test_training_report_and_best_models(spark, data_dir):
    report, best_models = [], []
    for (machine, target), (train, test, _) in fit_machine_models(
        data_dir, "linear"
    ).items():
        target_range, test_r2 = pd.concat([train, test])[target].agg(["min", "max"]), {}
        for model, (split, rows) in itertools.product(
            PENALTIES, {"train": train, "test": test}.items()
        ):
            predicted = predict(
                rows, fit_machine_models(data_dir, model)[machine, target][2]
            )
            residuals, test_r2[model] = rows[target] - predicted, score(
                rows[target], predicted
            )
            if len(rows):
                metrics = (
                    test_r2[model],
                    np.sqrt(np.mean(residuals**2)),
                    residuals.abs().mean(),
                )
                report.append(
                    (machine, target, model, split, len(rows), *metrics, *target_range)
                )
        best = next(
            (
                model
                for model, r2 in test_r2.items()
                if r2 >= max(test_r2.values()) - 1e-9
            ),
            None,
        )
        best_models.append(
            (machine, target, len(train), len(test), best, test_r2.get(best))
        )
    assert_rows(
        linear.training_report(spark, data_dir).drop("mape", "mse", "smape", "nrmse"),
        report,
    )
    assert_rows(linear.best_model_per_machine(spark, data_dir), best_models)


def test_holdout_export(spark, data_dir):
    expected_dfs = [
        test.assign(
            target=target, actual=test[target], predicted=predict(test, weights)
        )
        for (_, target), (_, test, weights) in fit_machine_models(
            data_dir, "ridge"
        ).items()
    ]
    export_df = linear.holdout_export(spark, data_dir)
    assert_rows(export_df, pd.concat(expected_dfs)[export_df.columns])


def test_pooled_versus_per_machine_models(spark, data_dir):
    expected = []
    models = fit_machine_models(data_dir, "linear")
    machines = load_valid_rows(data_dir, "rig_history").groupby("equipment_id")
    for (machine, rows), target in itertools.product(machines, RIG_SENSORS):
        if len(test := rows[rows.is_test]):
            pooled_resid = test[target] - predict(
                test, fit_fleet_models(data_dir)[target]
            )
            machine_resid = (
                test[target] - predict(test, models[machine, target][2])
                if (machine, target) in models
                else np.nan
            )
            metrics = (
                np.sqrt(np.mean(machine_resid**2)),
                np.sqrt(np.mean(pooled_resid**2)),
                pooled_resid.mean(),
            )
            expected.append(
                (machine, target, len(rows) - len(test), len(test), *metrics)
            )
    assert_rows(linear.pooled_versus_own_models(spark, data_dir), expected)


def test_custom_candidates(spark, data_dir):
    rows = load_valid_rows(data_dir, "rig_history")
    expected = []
    for target in RIG_SENSORS:
        centred = rows[get_predictors(target)] - rows[get_predictors(target)].median()
        pairs = itertools.combinations_with_replacement(centred, 2)
        quadratic_terms = {
            f"{first}:{second}": centred[first] * centred[second]
            for first, second in pairs
        }
        train, test = (
            rows.assign(**quadratic_terms)[rows.is_test == is_test]
            for is_test in (False, True)
        )
        means = train.groupby("equipment_id")[target].mean()
        predictions = {
            "linear": predict(test, fit_fleet_models(data_dir)[target]),
            "quadratic": predict(
                test, fit(train, target, [*centred, *quadratic_terms], "linear")
            ),
            "machine_mean": test.equipment_id.map(means).fillna(train[target].mean()),
        }
        scores = {
            model: score(test[target], predicted)
            for model, predicted in predictions.items()
        }
        for model, predicted in predictions.items():
            rmse = np.sqrt(np.mean((test[target] - predicted) ** 2))
            expected.append(
                (
                    target,
                    model,
                    len(test),
                    rmse,
                    scores[model],
                    model == max(scores, key=scores.get),
                )
            )
    assert_rows(linear.custom_candidate(spark, data_dir), expected)


def test_lagged_regression(spark, data_dir):
    features = (
        run_sql(features_sql.TIMESERIES_FEATURES, data_dir)
        .to_pandas()
        .sort_values(["read_at", "reading_id"])
    )
    lags = [name for name in features if name.endswith("_temperature")]
    expected = []
    for machine, rows in features[
        np.isfinite(features[list(RIG_SENSORS)]).all(axis=1)
    ].groupby("equipment_id"):
        train, test = rows[: 4 * len(rows) // 5], rows[4 * len(rows) // 5 :]
        if len(train):
            models = [
                fit(
                    train, "temperature", get_predictors("temperature") + extra, "ridge"
                )
                for extra in ([], lags)
            ]
            rmses = [
                np.sqrt(np.mean((test.temperature - predict(test, weights)) ** 2))
                for weights in models
            ]
            expected.append((machine, len(train), len(test), *rmses))
    assert_rows(linear.lagged_regression(spark, data_dir), expected)


def test_retraining_replaces_only_master_agent_for_machines_with_history(
    spark, data_dir
):
    sensors = get_predictors("thermocouple")
    expected = []
    machines = load_valid_rows(data_dir, "rig_history", sensors).groupby("equipment_id")
    for (machine, rows), target in itertools.product(machines, sensors):
        if len(train := rows[~rows.is_test]):
            intercept = fit(
                train, target, get_predictors(target, sensors), "ridge"
            ).intercept
            expected.append(
                (
                    machine,
                    "Master",
                    target,
                    "new",
                    4,
                    intercept,
                    rows[target].min(),
                    rows[target].max(),
                )
            )
    replaced_keys = {row[:2] for row in expected}
    for stored in pd.read_parquet(f"{data_dir}/stored_models.parquet").itertuples():
        if (stored.equipment_id, stored.agent) not in replaced_keys:
            values = (
                len(stored.terms),
                stored.intercept,
                stored.min_value,
                stored.max_value,
            )
            expected.append(
                (stored.equipment_id, stored.agent, stored.target, "kept", *values)
            )
    assert_rows(linear.retrain_agent(spark, data_dir).replace(np.nan, None), expected)


def test_train_and_diagnose(spark, data_dir):
    sensor_ranges = load_valid_rows(data_dir, "rig_history")[list(RIG_SENSORS)].agg(
        np.ptp
    )
    expected = []
    for machine, rows in load_valid_rows(data_dir, "rig_readings").groupby(
        "equipment_id"
    ):
        residuals = {
            target: rows[target] - predict(rows, weights)
            for target, weights in fit_fleet_models(data_dir).items()
        }
        deviations = (pd.DataFrame(residuals) / sensor_ranges) ** 2
        totals = deviations.sum()
        batch_scores = deviations.groupby(np.arange(len(rows)) // 20).sum().mean(axis=1)
        red_batches = batch_scores.index[(batch_scores > 9) & (len(rows) >= 10)]
        onset = (
            (red_batches[0], rows.read_at.iloc[20 * red_batches[0]])
            if len(red_batches)
            else (None, None)
        )
        diagnosis = (np.sqrt(totals.mean()), "red" if totals.mean() > 9 else "green")
        expected.append(
            (
                machine,
                len(rows),
                *diagnosis,
                totals.idxmax(),
                100 * totals.max() / totals.sum(),
                *onset,
            )
        )
    assert_rows(linear.train_and_diagnose(spark, data_dir), expected)


def test_pump_train_and_score(spark, data_dir):
    statements = [
        features_sql.PUMP_FLEET_FEATURES.replace("_readings", suffix)
        for suffix in ("_history", "_readings")
    ]
    statements.append("""SELECT agent, target, coalesce(predictors, []) AS predictors
           FROM agents JOIN agent_targets USING (agent_id) WHERE workflow = 'pump'""")
    history, readings, agent_config = (
        run_sql(statement, data_dir).to_pandas() for statement in statements
    )
    expected = []
    for (agent, targets), machine in itertools.product(
        agent_config.groupby("agent"), history.equipment_id.unique()
    ):
        columns = list({*targets.target, *itertools.chain(*targets.predictors)})
        if not set(columns) <= set(history):
            continue
        valid_history, valid_readings = (
            df[np.isfinite(df[columns]).all(axis=1) & (df.equipment_id == machine)]
            for df in (history, readings)
        )
        if len(train := valid_history[~is_held_out(valid_history.reading_id)]) and len(
            valid_readings
        ):
            totals = []
            for target, predictors in zip(targets.target, targets.predictors):
                residuals = valid_readings[target] - predict(
                    valid_readings, fit(train, target, list(predictors), "ridge")
                )
                totals.append(((residuals / np.ptp(valid_history[target])) ** 2).sum())
            diagnosis = (
                np.sqrt(np.mean(totals)),
                "red" if np.mean(totals) > 9 else "green",
            )
            expected.append(
                (machine, agent, len(train), len(valid_readings), *diagnosis)
            )
    assert_rows(linear.pump_train_and_score(spark, data_dir), expected)
