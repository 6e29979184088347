"""Fleet health queries that score readings with the deployed linear models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, expr, lit, rank, when

from wearline.functions.numeric import all_finite
from wearline.operators import health
from wearline.operators.features import PUMP_STAGES, RIG_STAGES, derive_features
from wearline.operators.filters import is_usable
from wearline.operators.health import (
    DEFAULT_POLICY,
    evaluate_health,
    evaluate_health_with_onset,
    with_batch_numbers,
)
from wearline.operators.metrics import METRICS, compute_error_metrics
from wearline.operators.scoring import StoredAgents, compute_linear_residuals
from wearline.operators.series import Series
from wearline.plans.diagnosis import Check, diagnose_history, score_agents
from wearline.plans.exports import export_blame, export_residuals
from wearline.plans.snapshots import (
    SnapshotJudge,
    judge_latest_snapshots,
    merge_results,
    start_result_store,
)
from wearline.queries.common import (
    load_scoring_workflow,
    load_master_models,
    read_rows_under_load,
)
from wearline.schema import MACHINE
from wearline.session import (
    run_concurrently,
    reuse_join_partitioning,
    materialize,
    create_scratch_dir,
    ensure_min_partitions,
)
from wearline.sources.tables import read_table, read_workflow
from wearline.workflow import RIG_MASTER


def _compute_master_residuals(
    spark: SparkSession,
    data_dir: str,
    batch_rows: int | None = None,
    table_name: str = "rig_readings",
) -> DataFrame:
    readings = read_rows_under_load(spark, data_dir, table_name)
    series = Series.of(read_table(spark, data_dir, table_name))
    readings = (
        with_batch_numbers(readings, series, batch_rows)
        if batch_rows
        else ensure_min_partitions(readings)
    )
    return compute_linear_residuals(
        readings, load_master_models(spark, data_dir), series
    )


def residual_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the actual value, prediction and deviation of each Master target for every reading under load."""
    readings = read_table(spark, data_dir, "rig_readings")
    models = load_master_models(spark, data_dir)
    store = export_residuals(
        readings, models, RIG_MASTER, create_scratch_dir(spark, "residuals")
    )
    return store.read("residuals").drop("agent")


def stored_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven error metrics for each stored Master model on new readings."""
    metrics = compute_error_metrics(
        _compute_master_residuals(spark, data_dir), [MACHINE, "model_id", "target"]
    )
    return metrics.select(MACHINE, "target", "n_rows", *METRICS)


def deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's maximum deviation and approximate p50, p95 and p99 from a mergeable quantile sketch."""
    return (
        _compute_master_residuals(spark, data_dir)
        .filter(all_finite(["deviation"]))
        .groupBy("target")
        .agg(
            expr("count(*) AS n_values"),
            expr("max(deviation) AS max_deviation"),
            expr(
                "percentile_approx(deviation, array(0.5, 0.95, 0.99), 10000) AS points"
            ),
        )
        .selectExpr(
            "* EXCEPT (points)",
            "points[0] AS p50",
            "points[1] AS p95",
            "points[2] AS p99",
        )
    )


def machine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting rig's discrepancy and status; both are null without usable readings or Master models."""
    readings = read_table(spark, data_dir, "rig_readings")
    n_rows = count_if(is_usable(readings, RIG_MASTER))
    row_counts = readings.groupBy(MACHINE).agg(
        n_rows.alias("n_rows"), (count("*") - n_rows).alias("n_skipped")
    )
    target_counts = (
        load_master_models(spark, data_dir)
        .groupBy(MACHINE)
        .agg(count("*").alias("n_targets"))
    )
    statuses = evaluate_health(
        _compute_master_residuals(spark, data_dir), [MACHINE]
    ).select(MACHINE, "discrepancy", "status")
    return (
        row_counts.join(target_counts, MACHINE, "left")
        .fillna(0, ["n_targets"])
        .join(statuses, MACHINE, "left")
    )


def ranked_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each rig's sensors by their contribution to total deviation, from one JSON document per machine."""
    readings = read_table(spark, data_dir, "rig_readings")
    models = load_master_models(spark, data_dir)
    documents = export_blame(
        readings, models, RIG_MASTER, create_scratch_dir(spark, "blame")
    ).read("health")
    return documents.selectExpr(MACHINE, "posexplode(weights)").selectExpr(
        MACHINE, "col.*", "pos + 1 AS blame_rank"
    )


def batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rig's health over time, in consecutive batches of 20 readings under load."""
    statuses = evaluate_health(
        _compute_master_residuals(spark, data_dir, DEFAULT_POLICY.batch_rows),
        [MACHINE, "batch_no"],
    )
    return statuses.select(
        MACHINE,
        "batch_no",
        "n_rows",
        "first_read_at",
        "last_read_at",
        "discrepancy",
        "status",
    )


def anomaly_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rig's fault onset (its first red batch) and each sensor's total deviation in that batch."""
    residuals = _compute_master_residuals(spark, data_dir, DEFAULT_POLICY.batch_rows)
    return health.get_onset_totals(
        evaluate_health_with_onset(residuals, [MACHINE]), [MACHINE]
    )


def alarm_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms by batch size and threshold. Alarms on the healthy history are false positives."""
    batch_sizes = (10, 20, 50, 100)
    thresholds = (1, 2, 3, 4, 5)

    def run_sweep(table_name: str) -> DataFrame:
        residuals = _compute_master_residuals(
            spark, data_dir, health.common_batch_size(batch_sizes), table_name
        )
        return health.count_alarms(residuals, batch_sizes, thresholds).select(
            lit(table_name).alias("log_name"), "*"
        )

    healthy_counts, monitored_counts = run_concurrently(
        spark,
        [
            partial(run_sweep, table_name)
            for table_name in ("rig_history", "rig_readings")
        ],
    )
    return healthy_counts.union(monitored_counts).withColumn(
        "threshold", col("threshold").cast("int")
    )


def site_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count red, green and unscored rigs per site, and identify each site's rig with the highest discrepancy."""
    return health.summarize_by_site(
        machine_health(spark, data_dir), read_table(spark, data_dir, "equipment"), "rig"
    )


def diagnose_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rig's Master agent and, where it is red, each subsystem, including fault onset times."""
    store = diagnose_history(
        spark, load_scoring_workflow(spark, data_dir, "rig_readings")
    )
    return store.read("diagnosis").drop("top_weight", "run")


def _evaluate_all_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "rig_readings")
    rules = {
        agent.name: agent.rules
        for agent in read_workflow(spark, data_dir, "rig", targets=False).agents
    }
    agents = StoredAgents(read_table(spark, data_dir, "stored_models"), rules)
    series = Series.of(readings)
    features = materialize(derive_features(series.pinned(readings), RIG_STAGES, series))
    usable_df = agents.admit(series.gathered(features), series)
    residuals = agents.residuals(
        with_batch_numbers(usable_df, series, DEFAULT_POLICY.batch_rows, ["agent"]),
        series,
    )
    with reuse_join_partitioning(spark):
        return materialize(evaluate_health_with_onset(residuals, [MACHINE, "agent"]))


def subsystem_fault_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all agents on all rigs, regardless of Master status, and rank each rig's agents by fault onset."""
    onset = col("onset.first_reading_id")
    onset_rank = rank().over(
        Window.partitionBy(MACHINE).orderBy(onset.asc_nulls_last())
    )
    return _evaluate_all_agents(spark, data_dir).select(
        *(MACHINE, "agent", "n_rows", "discrepancy", "status", "n_red_batches"),
        onset.alias("onset_reading_id"),
        when(onset.isNotNull(), onset_rank).alias("fault_order"),
    )


def subsystem_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's contribution to total deviation for every red agent, overall and in the onset batch.

    A fault spreads to related signals over time, so the contribution at onset is the better root cause indicator.
    """
    onset_weight_expr = "get(filter(onset.weights, early -> early.target = col.target), 0).weight AS onset_weight"
    return (
        _evaluate_all_agents(spark, data_dir)
        .filter(health.is_red())
        .selectExpr(MACHINE, "agent", "onset", "posexplode(weights)")
        .selectExpr(
            MACHINE,
            "agent",
            "col.target",
            "pos + 1 AS blame_rank",
            "col.weight",
            onset_weight_expr,
        )
    )


def score_pump_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subsystem of every pump and report its top contributing feature. Pumps have no Master agent."""
    readings = read_table(spark, data_dir, "pump_readings")
    series = Series.of(readings)
    features = materialize(
        derive_features(series.pinned(readings), PUMP_STAGES, series)
    )
    check = Check(
        StoredAgents(read_table(spark, data_dir, "stored_models")), features, series
    )
    store = score_agents(
        readings.select(MACHINE).distinct(),
        [check],
        create_scratch_dir(spark, "pump-results"),
    )
    return (
        store.read("diagnosis")
        .join(features.groupBy(MACHINE).count(), MACHINE, "left")
        .withColumn("n_skipped", expr("coalesce(count, 0) - n_rows"))
        .select(
            MACHINE,
            "agent",
            "n_rows",
            "n_skipped",
            "discrepancy",
            "status",
            "top_target",
            "top_weight",
        )
    )


def refresh_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each rig's historical results with those of its latest snapshot, clearing stale alarms after repairs."""
    workflow = load_scoring_workflow(spark, data_dir, "rig_readings")
    snapshots = read_table(spark, data_dir, "rig_snapshots")
    evaluator = SnapshotJudge.of(spark, workflow)
    evaluations = [
        lambda: diagnose_history(spark, workflow).read("diagnosis"),
        lambda: judge_latest_snapshots(
            snapshots, evaluator, f"{workflow.folder}/latest_snapshots"
        ),
    ]
    historical, latest = run_concurrently(spark, evaluations)
    store = start_result_store(historical, f"{workflow.folder}/fleet")
    merge_results(store, latest)
    return store.read("results")
