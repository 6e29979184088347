"""Linear models that predict each sensor from the others, per machine or fleet-wide."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, size, when

from wearline.functions.numeric import all_finite
from wearline.models import Task
from wearline.models.baselines import MachineMean, Quadratic
from wearline.models.catalog import ELASTIC_NET, LASSO, LINEAR, LINEAR_CANDIDATES, RIDGE
from wearline.models.linear import Linear, compute_moments, fit_from_moments
from wearline.models.tournament import (
    run_model_selection,
    build_leaderboard,
    summarize_best_models,
)
from wearline.operators.features import PUMP_STAGES
from wearline.operators.metrics import METRICS, NEGLIGIBLE_ERROR
from wearline.operators.scoring import predict_linear
from wearline.operators.series import Series
from wearline.operators.splits import (
    chronological_split,
    hash_split,
    get_test_rows,
    get_training_rows,
)
from wearline.plans.exports import export_holdout, export_report
from wearline.plans.screening import screen_fleet, screen_machines
from wearline.plans.training import refit_stored_agent, init_model_store, train_agent
from wearline.queries.common import split_history
from wearline.queries.features import timeseries_features
from wearline.schema import COLUMNS_BY_KIND, MACHINE, RIG_SENSORS
from wearline.session import materialize, create_scratch_dir, ensure_min_partitions
from wearline.sources.tables import read_table, read_workflow
from wearline.workflow import RIG_MASTER, Target, build_leave_one_out_targets

PER_MACHINE_TASK = Task(RIG_MASTER.targets, (MACHINE,))
FLEET_WIDE_TASK = Task(RIG_MASTER.targets)


def _fit_candidate(split_df: DataFrame, task: Task, candidate: Linear) -> DataFrame:
    return fit_from_moments(
        compute_moments(get_training_rows(split_df), task), task, [candidate]
    )


def _fit_weights(
    spark: SparkSession, data_dir: str, task: Task, candidate: Linear
) -> DataFrame:
    terms_expr = "array_append(terms, struct('intercept' AS predictor, intercept AS coefficient))"
    models = _fit_candidate(split_history(spark, data_dir), task, candidate)
    weights_df = models.selectExpr("*", f"inline({terms_expr}) AS (term, weight)")
    return weights_df.select(*task.keys, "target", "term", "n_train", "weight")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares weights per rig, using the minimum-norm solution when the fit is not unique."""
    return _fit_weights(spark, data_dir, PER_MACHINE_TASK, LINEAR)


def fit_linear_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fleet-wide least-squares weights, which also apply to rigs with no history."""
    return _fit_weights(spark, data_dir, FLEET_WIDE_TASK, LINEAR)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge weights per rig. They remain stable on short or collinear histories."""
    return _fit_weights(spark, data_dir, PER_MACHINE_TASK, RIDGE)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso weights per rig. Zero weights identify predictors that can be dropped."""
    return _fit_weights(spark, data_dir, PER_MACHINE_TASK, LASSO)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit elastic-net weights per rig, spreading weight across correlated predictors."""
    return _fit_weights(spark, data_dir, PER_MACHINE_TASK, ELASTIC_NET)


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export seven train and test metrics for each rig's four linear candidates, with weights and ranges."""
    split_df = split_history(spark, data_dir)
    output_dir = create_scratch_dir(spark, "report")
    report = export_report(
        split_df, PER_MACHINE_TASK, LINEAR_CANDIDATES, output_dir
    ).read("report")
    return report.select(
        *PER_MACHINE_TASK.model_key,
        "split",
        "n_rows",
        *METRICS,
        "min_value",
        "max_value",
    )


def best_model_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save the linear candidate with the best holdout score for each rig and sensor."""
    history = read_table(spark, data_dir, "rig_history")
    model_dir = create_scratch_dir(spark, "models")
    options = {"per_machine": True, "split": hash_split, "holdout": False}
    store = train_agent(history, RIG_MASTER, model_dir, LINEAR_CANDIDATES, **options)
    return summarize_best_models(store.read("report"), [MACHINE]).select(
        MACHINE, "target", "n_train", "n_test", "model", "test_r2"
    )


def holdout_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each rig's holdout dates, actual values and ridge predictions, one directory per target."""
    split_df = split_history(spark, data_dir)
    output_dir = create_scratch_dir(spark, "holdout")
    return export_holdout(split_df, PER_MACHINE_TASK, RIDGE, output_dir).read("holdout")


def custom_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two custom regressors with least squares and return the leaderboard."""
    candidates = [LINEAR, Quadratic("quadratic"), MachineMean("machine_mean")]
    report = run_model_selection(
        ensure_min_partitions(split_history(spark, data_dir)),
        FLEET_WIDE_TASK,
        candidates,
        NEGLIGIBLE_ERROR,
    ).report
    return build_leaderboard(report).select(
        "target", "model", "n_test", "test_rmse", "test_r2", "is_best"
    )


def _build_rmse_expr(model: str) -> str:
    return f"sqrt(avg(pow(actual - predicted, 2)) FILTER (WHERE model = '{model}')) AS {model}_rmse"


def pooled_versus_own_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of the fleet-wide and per-rig models for each rig and sensor."""
    split_df = split_history(spark, data_dir)
    test_df = get_test_rows(split_df)
    per_rig_predictions = predict_linear(
        test_df,
        _fit_candidate(split_df, PER_MACHINE_TASK, Linear("own")),
        Series.of(test_df),
    )
    pooled_predictions = predict_linear(
        test_df, _fit_candidate(split_df, FLEET_WIDE_TASK, Linear("pooled")), None
    )
    error_metrics = (
        per_rig_predictions.unionByName(pooled_predictions)
        .groupBy(MACHINE, "target")
        .agg(
            expr(_build_rmse_expr("own")),
            expr(_build_rmse_expr("pooled")),
            expr(
                "avg(actual - predicted) FILTER (WHERE model = 'pooled') AS pooled_bias"
            ),
        )
    )
    return (
        split_df.groupBy(MACHINE)
        .agg(
            expr("count_if(split = 'train') AS n_train"),
            expr("count_if(split = 'test') AS n_test"),
        )
        .filter("n_test > 0")
        .withColumn("target", explode(lit(FLEET_WIDE_TASK.target_names)))
        .join(error_metrics, [MACHINE, "target"], "left")
    )


def lagged_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE of each rig's ridge temperature model with and without lag features."""
    features = materialize(
        timeseries_features(spark, data_dir).filter(all_finite(RIG_SENSORS))
    )
    split_df = materialize(chronological_split(features))
    sensor_cols = tuple(name for name in RIG_SENSORS if name != "temperature")
    lag_cols = tuple(name for name in features.columns if name.endswith("_temperature"))
    comparison_task = Task(
        (
            Target("temperature", sensor_cols),
            Target("temperature", sensor_cols + lag_cols),
        ),
        (MACHINE,),
    )
    variant = when(size("terms") > len(sensor_cols), "lagged").otherwise("plain")
    models = _fit_candidate(split_df, comparison_task, RIDGE).withColumn(
        "model", variant
    )
    return (
        predict_linear(get_test_rows(split_df), models, Series.of(split_df))
        .groupBy(MACHINE, "n_train")
        .agg(
            expr("count_if(model = 'plain') AS n_test"),
            expr(_build_rmse_expr("plain")),
            expr(_build_rmse_expr("lagged")),
        )
    )


def retrain_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the Master agent without the retired thermocouple and merge it into the store, preserving other models."""
    active_sensors = [sensor for sensor in RIG_SENSORS if sensor != "thermocouple"]
    master = replace(RIG_MASTER, targets=build_leave_one_out_targets(active_sensors))
    store = init_model_store(
        read_table(spark, data_dir, "stored_models"),
        create_scratch_dir(spark, "models"),
    )
    refit_stored_agent(store, read_table(spark, data_dir, "rig_history"), master)
    return store.read("models").selectExpr(
        MACHINE,
        "agent",
        "target",
        "origin",
        "size(terms) AS n_terms",
        "intercept",
        "min_value",
        "max_value",
    )


def train_and_diagnose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score from raw logs to find unhealthy rigs, their top contributing sensor and the anomaly onset."""
    history, readings = (
        read_table(spark, data_dir, name) for name in ("rig_history", "rig_readings")
    )
    return screen_fleet(
        history, readings, RIG_MASTER, create_scratch_dir(spark, "screening")
    ).read("diagnosis")


def pump_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train subsystem models on each pump's history and use them to score its new readings."""
    configured_agents = read_workflow(spark, data_dir, "pump", rules=False).agents
    agents = [
        agent
        for agent in configured_agents
        if agent.targets and set(agent.columns) <= set(COLUMNS_BY_KIND["pump"])
    ]
    history, readings = (
        read_table(spark, data_dir, name) for name in ("pump_history", "pump_readings")
    )
    return screen_machines(
        history, readings, PUMP_STAGES, agents, create_scratch_dir(spark, "screening")
    ).read("status")
