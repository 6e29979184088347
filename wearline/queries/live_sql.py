"""DuckDB SQL for the expected output of the streaming jobs after all available input is processed."""

from wearline.queries.common_sql import SNAPSHOT_READINGS
from wearline.queries.features_sql import pump_features
from wearline.queries.health_sql import (
    SNAPSHOT_DIAGNOSIS,
    agent_residuals,
    master_residuals,
    compute_health_status,
)
from wearline.queries.preparation_sql import INGEST_PUMP_FILES, PREPROCESS_PUMP_FILES

DIAGNOSE_LIVE = f"SELECT snapshot_id, agent, * EXCLUDE (snapshot_id, agent) FROM ({SNAPSHOT_DIAGNOSIS})"

STREAM_PREPROCESS_PUMP_FILES = f"""
    SELECT files.*, count(line_no) AS n_lines, count(*) FILTER (verdict != 'ok') AS n_rejected,
           count(*) FILTER (verdict = 'ok' AND written IS NULL) AS n_dropped, count(written) AS n_written
    FROM (SELECT DISTINCT file_id, equipment_id, exported_at FROM pump_files) AS files
    LEFT JOIN (SELECT file_id, line_no, verdict FROM ({INGEST_PUMP_FILES})) USING (file_id)
    LEFT JOIN (SELECT file_id, line_no, true AS written FROM ({PREPROCESS_PUMP_FILES})) USING (file_id, line_no)
    GROUP BY ALL
"""

_EXPORT_FEATURES = (
    f"(SELECT *, line_no AS reading_id, NULL AS read_at FROM ({PREPROCESS_PUMP_FILES}))"
)

STREAM_SCORE_PUMP_FILES = f"""
    WITH features AS MATERIALIZED {_EXPORT_FEATURES}
    SELECT file_id, agent, equipment_id, exported_at, coalesce(n_rows, 0) AS n_rows,
           coalesce(n_features, 0) - coalesce(n_rows, 0) AS n_skipped, discrepancy, status, top_target, top_weight
    FROM (SELECT DISTINCT file_id, equipment_id, exported_at FROM pump_files)
    JOIN (SELECT DISTINCT equipment_id, agent FROM stored_models) USING (equipment_id)
    LEFT JOIN (SELECT file_id, count(*) AS n_features FROM features GROUP BY ALL) USING (file_id)
    LEFT JOIN {compute_health_status(agent_residuals("features", "pump", "file_id"), "file_id, agent")} USING (file_id, agent)
"""

STREAM_RESIDUALS = f"""
    SELECT snapshot_id, reading_id::int AS reading_no, target, equipment_id, read_at, actual, predicted, deviation
    FROM {master_residuals(SNAPSHOT_READINGS)}
"""

STREAM_LATEST_STATUS = f"""
    WITH judged AS (
        SELECT *, row_number() OVER newest_first AS age, bool_and(status = 'red') OVER newest_first AS in_red_run
        FROM {compute_health_status(master_residuals(SNAPSHOT_READINGS), "equipment_id, snapshot_id, taken_at")}
        WINDOW newest_first AS (PARTITION BY equipment_id ORDER BY taken_at DESC, snapshot_id DESC)
    )
    SELECT equipment_id, snapshot_id, taken_at, discrepancy, status, count(*) OVER machine AS n_snapshots,
           count(*) FILTER (status = 'red') OVER machine AS n_red,
           min(taken_at) FILTER (in_red_run) OVER machine AS red_since
    FROM judged
    WINDOW machine AS (PARTITION BY equipment_id)
    QUALIFY age = 1
"""

STREAM_DAILY_HEALTH = f"""
    SELECT equipment_id, read_day, n_rows, discrepancy, status
    FROM {compute_health_status(master_residuals("rig_readings"), "equipment_id, read_at::date AS read_day")}
    WHERE read_day IS NOT NULL
"""

STREAM_ANOMALY_ONSET = f"""
    SELECT equipment_id, batch_no, last_reading_id, first_read_at AS onset_from, last_read_at AS onset_to,
           discrepancy, top_target
    FROM {compute_health_status(master_residuals("rig_readings"), "equipment_id, place // 20 AS batch_no")}
    WHERE n_rows = 20 AND status = 'red'
    QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY batch_no) = 1
"""

STREAM_ROLLING_FEATURES = f"""
    SELECT reading_id, equipment_id, acceleration, flow_stability, power_stability
    FROM {pump_features("pump_readings")}
"""
