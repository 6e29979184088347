"""Queries that fit individual fleet-wide regressors and return their holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from wearline.functions.numeric import all_finite
from wearline.models import Candidate, IterativeModels, NeighbourModels, Task, catalog
from wearline.models.neighbours import Neighbours
from wearline.models.registry import TrainedAgent, get_agent_store, save_winners
from wearline.models.tournament import run_model_selection
from wearline.operators.features import RIG_MOTOR_LOAD
from wearline.operators.filters import filter_usable_rows
from wearline.operators.scoring import with_deviation
from wearline.operators.series import Series
from wearline.operators.splits import get_test_rows, get_training_rows
from wearline.plans.exports import evaluate_candidate
from wearline.plans.training import prepare_training_data
from wearline.queries.common import FLOW_AGENT, split_history, read_rows_under_load
from wearline.schema import MACHINE, READ_AT, READING_ID, RIG_SENSORS
from wearline.session import create_scratch_dir, ensure_min_partitions
from wearline.sources.tables import read_table
from wearline.workflow import TIME_SERIES, Agent, Target

FLOW_TASK = Task(FLOW_AGENT.targets)
MOTOR_LOAD_AGENT = Agent(
    "Motors",
    (Target("rig_motor_load", ("pressure", "thermocouple", "flow")),),
    (),
    TIME_SERIES,
)


def _predict_holdout(
    split_df: DataFrame, task: Task, candidate: Candidate
) -> DataFrame:
    store = evaluate_candidate(
        split_df,
        task,
        candidate,
        create_scratch_dir(split_df.sparkSession, candidate.name),
    )
    return get_test_rows(store.read("predictions")).select(
        READING_ID, MACHINE, "actual", "predicted"
    )


def _predict_flow(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    return _predict_holdout(split_history(spark, data_dir), FLOW_TASK, candidate)


def _predict_motor_load(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    history = (
        read_table(spark, data_dir, "rig_history")
        .filter(all_finite(RIG_SENSORS))
        .dropna(subset=READ_AT)
    )
    split_df = prepare_training_data(
        history.withColumn(RIG_MOTOR_LOAD.name, RIG_MOTOR_LOAD.value()),
        MOTOR_LOAD_AGENT,
    )
    return _predict_holdout(split_df, Task(MOTOR_LOAD_AGENT.targets), candidate)


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normal flow from the other sensors with a single deep regression tree."""
    return _predict_flow(spark, data_dir, catalog.TREE)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normal flow with a random forest of 100 trees."""
    return _predict_flow(spark, data_dir, catalog.FOREST)


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normal flow with 100 gradient-boosted trees of depth 3."""
    return _predict_flow(spark, data_dir, catalog.GBT)


def fit_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normal flow with AdaBoost: up to 50 shallow trees, upweighting high-error readings each round."""
    return _predict_flow(spark, data_dir, catalog.ADABOOST)


def fit_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normal flow by averaging ten trees fitted on bootstrap samples."""
    return _predict_flow(spark, data_dir, catalog.BAGGING)


def fit_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normal flow with RBF-kernel support vector regression. Unscaled sensors require a long history."""
    return _predict_flow(spark, data_dir, catalog.SVR)


def fit_boost_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict motor load on a chronological holdout with 100 deep boosted trees and a high learning rate."""
    return _predict_motor_load(spark, data_dir, catalog.BOOST_DEPTHWISE)


def fit_boost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict motor load on a chronological holdout with 100 boosted trees and at least 20 readings per leaf."""
    return _predict_motor_load(spark, data_dir, catalog.BOOST_HISTOGRAM)


def fit_boost_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict motor load on a chronological holdout with up to 1,000 trees, a low learning rate and early stopping."""
    return _predict_motor_load(spark, data_dir, catalog.BOOST_SLOW)


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the five tree-based flow models."""
    models = IterativeModels.fit(
        get_training_rows(split_history(spark, data_dir)),
        FLOW_TASK,
        catalog.TREE_CANDIDATES,
    )
    return models.weights().selectExpr("model", "predictor", "weight AS importance")


def _find_holdout_neighbours(
    spark: SparkSession, data_dir: str, candidate: Neighbours
) -> DataFrame:
    split_df = split_history(spark, data_dir).drop(READ_AT)
    models = NeighbourModels.fit(get_training_rows(split_df), FLOW_TASK, [candidate])
    return models.search(get_test_rows(split_df), candidate.name, listed=True)


def fit_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout flow as the mean of the five exact nearest neighbours; ``radius`` is their maximum distance."""
    return _find_holdout_neighbours(spark, data_dir, catalog.KNN).selectExpr(
        READING_ID,
        MACHINE,
        "actual",
        "predicted",
        "sqrt(array_max(neighbours.squared_distance)) AS radius",
    )


def fit_knn_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours, searching other regions only within half the usual radius."""
    return (
        _find_holdout_neighbours(spark, data_dir, Neighbours("knn", reach=0.5))
        .selectExpr("*", "posexplode(neighbours)")
        .selectExpr(
            READING_ID,
            "pos + 1 AS neighbour_rank",
            "actual",
            "col.point_id AS neighbour_id",
            "sqrt(col.squared_distance) AS distance",
            "predicted",
        )
    )


def score_with_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flow of new readings against their five nearest neighbours in the same rig's healthy history."""
    history, readings = (
        read_rows_under_load(spark, data_dir, name).drop(READ_AT)
        for name in ("rig_history", "rig_readings")
    )
    models = NeighbourModels.fit(
        history, Task(FLOW_TASK.targets, (MACHINE,)), [catalog.KNN]
    )
    ranges = history.groupBy(MACHINE).agg(
        F.min("flow").alias("min_value"), F.max("flow").alias("max_value")
    )
    scored_df = with_deviation(
        Series.of(readings).join(models.search(readings, catalog.KNN.name), ranges)
    )
    return scored_df.select(READING_ID, MACHINE, "actual", "predicted", "deviation")


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a boosted flow model, reload it from the store alone, and score new readings with both copies."""
    model_dir = create_scratch_dir(spark, "models")
    selection_result = run_model_selection(
        split_history(spark, data_dir), FLOW_TASK, [catalog.GBT]
    )
    save_winners(
        get_agent_store(spark, model_dir, FLOW_AGENT.name),
        FLOW_AGENT,
        selection_result,
        holdout=False,
    )
    (fitted_models,) = selection_result.families

    readings = ensure_min_partitions(
        filter_usable_rows(read_table(spark, data_dir, "rig_readings"), FLOW_AGENT)
    )
    original_predictions = fitted_models.predict(
        readings.withColumn("sensors", struct(*RIG_SENSORS)), None
    )
    input_df = original_predictions.selectExpr(
        READING_ID, MACHINE, "sensors.*", "predicted AS predicted_before"
    )
    scored_df = TrainedAgent.load(spark, model_dir, FLOW_AGENT.name).score(input_df)
    return scored_df.select(
        READING_ID,
        MACHINE,
        "actual",
        "min_value",
        "max_value",
        "predicted",
        "predicted_before",
        "deviation",
    )
