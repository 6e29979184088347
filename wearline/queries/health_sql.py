"""DuckDB SQL equivalents of the scoring and diagnosis queries that use the stored models."""

from __future__ import annotations

from collections.abc import Sequence

from wearline.queries.common_sql import (
    SNAPSHOT_READINGS,
    SNAPSHOTS,
    nan_to_null,
    column_by_name,
    passes_threshold,
    filter_under_load,
)
from wearline.queries.features_sql import PUMP_FLEET_FEATURES, rig_features
from wearline.schema import COLUMNS_BY_KIND, RIG_SENSORS


def _add_predictions(relation: str, columns: Sequence[str]) -> str:
    """Add ``actual``, ``predicted`` and ``deviation`` to a relation of readings joined with models."""
    products = f"[term.coefficient * {column_by_name('term.predictor', columns)} FOR term IN terms]"
    predicted = f"list_reduce(list_prepend(intercept, {products}), lambda total, product: total + product)"
    return f"""(
        SELECT *, {nan_to_null("((actual - predicted) / (max_value - min_value)) ** 2")} AS deviation
        FROM (SELECT *, {column_by_name("target", columns)} AS actual, {nan_to_null(predicted)} AS predicted FROM {relation})
    )"""


def master_residuals(readings: str) -> str:
    """Score readings under load with the Master models. ``place`` is the zero-based row number per machine."""
    numbered_rows = f"""(
        SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY reading_id) - 1 AS place FROM {filter_under_load(readings)}
    )"""
    return _add_predictions(
        f"{numbered_rows} JOIN stored_models USING (equipment_id) WHERE agent = 'Master'",
        RIG_SENSORS,
    )


def agent_residuals(features: str, kind: str, key: str = "equipment_id") -> str:
    """Score each stored agent's usable feature rows. ``place`` is the zero-based row number per ``key`` and agent."""
    columns = COLUMNS_BY_KIND[kind]
    usable_rows = f"""(
        SELECT *, row_number() OVER (PARTITION BY {key}, agent ORDER BY reading_id) - 1 AS place
        FROM {features}
        JOIN (SELECT equipment_id, agent, flatten(list([target] || [term.predictor FOR term IN terms])) AS needed
              FROM stored_models GROUP BY ALL) USING (equipment_id)
        LEFT JOIN (SELECT agent, list(agent_filters) AS rules FROM agents JOIN agent_filters USING (agent_id)
                   WHERE workflow = 'rig' AND '{kind}' = 'rig' GROUP BY ALL) USING (agent)
        WHERE list_bool_and([coalesce(isfinite({column_by_name("item", columns)}), false) FOR item IN needed])
          AND coalesce(list_bool_and(
                  [{passes_threshold(column_by_name("item.sensor", columns), "item.op", "item.threshold")} FOR item IN rules]), true)
    )"""
    return _add_predictions(
        f"{usable_rows} JOIN stored_models USING (equipment_id, agent)", columns
    )


def aggregate_deviations(residuals: str, group_keys: str) -> str:
    """Sum each model's deviations, grouped by ``group_keys``."""
    return f"""(
        SELECT {group_keys}, model_id, target, count(*) AS n_rows, coalesce(sum(deviation), 0) AS total_deviation,
               min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
               first(read_at ORDER BY reading_id) AS first_read_at, last(read_at ORDER BY reading_id) AS last_read_at
        FROM {residuals} GROUP BY ALL
    )"""


def compute_health_status(residuals: str, group_keys: str) -> str:
    """Compute the discrepancy, status and top contributing target, grouped by ``group_keys``."""
    return f"""(
        SELECT *, if(discrepancy > 3, 'red', 'green') AS status
        FROM (SELECT * EXCLUDE (model_id, target, total_deviation),
                     sqrt(sum(total_deviation) / count(*)) AS discrepancy,
                     first(target ORDER BY total_deviation DESC, model_id) AS top_target,
                     {nan_to_null("100 * max(total_deviation) / sum(total_deviation)")} AS top_weight
              FROM {aggregate_deviations(residuals, group_keys)} GROUP BY ALL)
    )"""


def _with_onsets(residuals: str) -> str:
    """Compute health status per machine and agent, adding the first red batch for groups with at least ten rows."""
    return f"""(
        WITH residuals AS MATERIALIZED {residuals}
        SELECT whole.*, coalesce(n_red_batches, 0) AS n_red_batches, if(n_rows >= 10, onset, NULL) AS onset
        FROM {compute_health_status("residuals", "equipment_id, agent")} AS whole
        LEFT JOIN (SELECT equipment_id, agent, count(*) AS n_red_batches, arg_min(batch, batch_no) AS onset
                   FROM {compute_health_status("residuals", "equipment_id, agent, place // 20 AS batch_no")} AS batch
                   WHERE status = 'red' GROUP BY ALL) USING (equipment_id, agent)
    )"""


def _build_diagnosis_query(
    evaluations: str, key: str, statuses: str, columns: str
) -> str:
    """Select a Master row per evaluation and, where it is red, a row for each other agent with stored models."""
    return f"""
        WITH judged AS MATERIALIZED {statuses}, asked AS (
            SELECT *, 'Master' AS agent FROM {evaluations}
            UNION SELECT evaluation.*, agent FROM {evaluations} AS evaluation JOIN stored_models USING (equipment_id)
            WHERE {key} IN (SELECT {key} FROM judged WHERE agent = 'Master' AND status = 'red')
        )
        SELECT asked.*, coalesce(n_rows, 0) AS n_rows, discrepancy, status, {columns}
        FROM asked LEFT JOIN judged USING ({key}, agent)
    """


_RESIDUALS = master_residuals("rig_readings")
_BATCH_KEYS = "equipment_id, place // 20 AS batch_no"
_RIG_RESIDUALS = agent_residuals(rig_features("rig_readings"), "rig")
_RIG_VERDICTS = _with_onsets(_RIG_RESIDUALS)

RESIDUAL_EXPORT = f"SELECT reading_id, target, equipment_id, read_at, actual, predicted, deviation FROM {_RESIDUALS}"

STORED_MODEL_METRICS = f"""
    SELECT equipment_id, target, count(*) AS n_rows,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN min(actual) = max(actual) THEN if(sqrt(avg(e * e)) < 1e-9, 1, 0)
                ELSE 1 - avg(e * e) / var_pop(actual) END AS r2,
           sqrt(avg(e * e)) AS rmse,
           avg(abs(e)) AS mae,
           100 * avg({nan_to_null("abs(e / actual)")}) AS mape,
           avg(e * e) AS mse,
           200 * avg({nan_to_null("abs(e) / (abs(actual) + abs(predicted))")}) AS smape,
           {nan_to_null("sqrt(avg(e * e)) / (max(actual) - min(actual))")} AS nrmse
    FROM (SELECT *, actual - predicted AS e FROM {_RESIDUALS} WHERE isfinite(actual) AND isfinite(predicted))
    GROUP BY equipment_id, model_id, target
"""

MACHINE_HEALTH = f"""
    SELECT equipment_id, coalesce(n_used, 0) AS n_rows, n_all - coalesce(n_used, 0) AS n_skipped,
           coalesce(n_targets, 0) AS n_targets, discrepancy, status
    FROM (SELECT equipment_id, count(*) AS n_all FROM rig_readings GROUP BY ALL)
    LEFT JOIN (SELECT equipment_id, count(*) AS n_used FROM {filter_under_load("rig_readings")} GROUP BY ALL)
        USING (equipment_id)
    LEFT JOIN (SELECT equipment_id, count(*) AS n_targets FROM stored_models WHERE agent = 'Master' GROUP BY ALL)
        USING (equipment_id)
    LEFT JOIN {compute_health_status(_RESIDUALS, "equipment_id")} USING (equipment_id)
"""

RANKED_CONTRIBUTIONS = f"""
    SELECT equipment_id, target, total_deviation,
           {nan_to_null("100 * total_deviation / sum(total_deviation) OVER (PARTITION BY equipment_id)")} AS weight,
           row_number() OVER (PARTITION BY equipment_id ORDER BY total_deviation DESC, model_id)::int AS blame_rank
    FROM {aggregate_deviations(_RESIDUALS, "equipment_id")}
"""

BATCH_HEALTH = f"""
    SELECT equipment_id, batch_no, n_rows, first_read_at, last_read_at, discrepancy, status
    FROM {compute_health_status(_RESIDUALS, _BATCH_KEYS)}
"""

ANOMALY_ONSET = f"""
    SELECT equipment_id, target, batch_no, first_read_at AS onset_from, last_read_at AS onset_to, total_deviation
    FROM {aggregate_deviations(_RESIDUALS, _BATCH_KEYS)}
    JOIN (SELECT equipment_id, onset.batch_no FROM {_with_onsets(_RESIDUALS)}) USING (equipment_id, batch_no)
"""

_THRESHOLD_SWEEP_BATCHES = " UNION ALL ".join(
    f"""SELECT '{log}' AS log_name, {size} AS batch_size, equipment_id, discrepancy
        FROM {compute_health_status(master_residuals(log), f"equipment_id, place // {size} AS batch_no")}
        UNION ALL SELECT '{log}', {size}, NULL, NULL"""
    for log in ("rig_history", "rig_readings")
    for size in (10, 20, 50, 100)
)
ALARM_THRESHOLD_SWEEP = f"""
    SELECT log_name, batch_size, threshold, count(discrepancy) AS n_batches,
           count(*) FILTER (discrepancy > threshold) AS n_red_batches,
           count(DISTINCT equipment_id) FILTER (discrepancy > threshold) AS n_red_machines
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS threshold FROM ({_THRESHOLD_SWEEP_BATCHES}))
    GROUP BY ALL
"""

SITE_HEALTH_SUMMARY = f"""
    SELECT lower(trim(site, ' ')) AS site, count(*) AS n_machines,
           count(*) FILTER (status = 'red') AS n_red, count(*) FILTER (status = 'green') AS n_green,
           count(*) FILTER (status IS NULL) AS n_unknown,
           first(equipment_id ORDER BY discrepancy DESC, equipment_id) FILTER (discrepancy IS NOT NULL)
               AS worst_equipment_id,
           max(discrepancy) AS worst_discrepancy
    FROM (SELECT equipment_id FROM equipment WHERE kind = 'rig' UNION SELECT equipment_id FROM rig_readings)
    LEFT JOIN equipment USING (equipment_id)
    LEFT JOIN ({MACHINE_HEALTH}) USING (equipment_id)
    GROUP BY 1
"""

DIAGNOSE_HISTORICAL = _build_diagnosis_query(
    "(SELECT DISTINCT equipment_id FROM rig_readings)",
    "equipment_id",
    _RIG_VERDICTS,
    "top_target, onset.first_read_at AS onset_from, onset.last_read_at AS onset_to",
)

SUBSYSTEM_FAULT_ORDER = f"""
    SELECT *, if(onset_reading_id IS NULL, NULL,
                 rank() OVER (PARTITION BY equipment_id ORDER BY onset_reading_id NULLS LAST))::int AS fault_order
    FROM (SELECT equipment_id, agent, n_rows, discrepancy, status, n_red_batches,
                 onset.first_reading_id AS onset_reading_id
          FROM {_RIG_VERDICTS})
"""

_CONTRIBUTION_PCT = nan_to_null(
    "100 * total_deviation / sum(total_deviation) OVER (PARTITION BY equipment_id, agent)"
)
SUBSYSTEM_BLAME = f"""
    WITH red AS (SELECT equipment_id, agent, onset.batch_no FROM {_RIG_VERDICTS} WHERE status = 'red'), early AS (
        SELECT model_id, {_CONTRIBUTION_PCT} AS onset_weight
        FROM {aggregate_deviations(_RIG_RESIDUALS, f"agent, {_BATCH_KEYS}")} JOIN red USING (equipment_id, agent, batch_no)
    )
    SELECT equipment_id, agent, target,
           rank() OVER (PARTITION BY equipment_id, agent ORDER BY total_deviation DESC, model_id)::int AS blame_rank,
           {_CONTRIBUTION_PCT} AS weight, onset_weight
    FROM {aggregate_deviations(_RIG_RESIDUALS, "equipment_id, agent")}
    JOIN red USING (equipment_id, agent) LEFT JOIN early USING (model_id)
"""

SCORE_PUMP_AGENTS = f"""
    WITH features AS MATERIALIZED ({PUMP_FLEET_FEATURES})
    SELECT equipment_id, agent, coalesce(n_rows, 0) AS n_rows, coalesce(n_all, 0) - coalesce(n_rows, 0) AS n_skipped,
           discrepancy, status, top_target, top_weight
    FROM (SELECT DISTINCT equipment_id, agent FROM stored_models SEMI JOIN pump_readings USING (equipment_id))
    LEFT JOIN (SELECT equipment_id, count(*) AS n_all FROM features GROUP BY ALL) USING (equipment_id)
    LEFT JOIN {compute_health_status(agent_residuals("features", "pump"), "equipment_id, agent")} USING (equipment_id, agent)
"""

_SNAPSHOT_RESIDUALS = agent_residuals(
    rig_features(SNAPSHOT_READINGS, "snapshot_id"), "rig", "snapshot_id"
)
SNAPSHOT_DIAGNOSIS = _build_diagnosis_query(
    f"(SELECT snapshot_id, equipment_id, taken_at FROM {SNAPSHOTS})",
    "snapshot_id",
    compute_health_status(_SNAPSHOT_RESIDUALS, "snapshot_id, agent"),
    "top_target",
)

REFRESH_RESULT_STORE = f"""
    SELECT equipment_id, agent, snapshot_id, n_rows, discrepancy, status FROM ({SNAPSHOT_DIAGNOSIS})
    QUALIFY rank() OVER (PARTITION BY equipment_id ORDER BY taken_at DESC, snapshot_id DESC) = 1
    UNION ALL
    SELECT equipment_id, agent, NULL, n_rows, discrepancy, status FROM ({DIAGNOSE_HISTORICAL})
    WHERE equipment_id NOT IN (SELECT equipment_id FROM rig_snapshots)
"""
