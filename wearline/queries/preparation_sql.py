"""DuckDB SQL for ingestion, row filtering and configuration validation."""

from wearline.queries.common_sql import (
    nan_to_null,
    all_finite,
    column_by_name,
    passes_threshold,
    all_present,
    filter_under_load,
)
from wearline.queries.features_sql import pump_features, rig_features
from wearline.schema import COLUMNS_BY_KIND, PUMP_FEATURES, PUMP_SENSORS, RIG_SENSORS

_FIELDS = {
    name: f"fields[list_position(headings, '{name}')]"
    for name in ("Date", *PUMP_SENSORS)
}
_NUMBER_PATTERN = r"|NaN|inf|-inf|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ALL_NUMERIC_PREDICATE = " AND ".join(
    f"regexp_full_match({_FIELDS[name]}, '{_NUMBER_PATTERN}')" for name in PUMP_SENSORS
)
_TYPED_SENSOR_COLUMNS = ", ".join(
    f"if(verdict = 'ok', {nan_to_null(f'try_cast({_FIELDS[name]} AS double)')}, NULL) AS {name}"
    for name in PUMP_SENSORS
)
_DATE_PATTERN = r"(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})[ T]\d\d:\d\d:\d\d"
_DATE_FORMATS = [
    f"{date_format}{sep}%H:%M:%S"
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y")
    for sep in " T"
]

INGEST_PUMP_FILES = f"""
    WITH files AS (
        SELECT file_id, equipment_id,
               [if(suffix(line, chr(13)), line[:-2], line) FOR line IN string_split(csv_text, chr(10))] AS lines
        FROM (SELECT DISTINCT * FROM pump_files)
    ), lines AS (
        SELECT file_id, equipment_id, string_split(lines[1], ';') AS headings,
               generate_subscripts(lines, 1)::int AS line_no, unnest(lines) AS line
        FROM files
    ), judged AS (
        SELECT *, string_split(line, ';') AS fields,
               CASE WHEN list_sort(headings) != {sorted(_FIELDS)} THEN 'bad_header'
                    WHEN len(fields) != 6 THEN 'bad_width'
                    WHEN NOT ({_ALL_NUMERIC_PREDICATE}) THEN 'bad_number'
                    ELSE 'ok' END AS verdict
        FROM lines WHERE line_no > 1 AND line != ''
    )
    SELECT file_id, line_no, equipment_id, verdict,
           if(verdict = 'ok', nullif({_FIELDS["Date"]}, ''), NULL) AS date_text,
           if(regexp_full_match(date_text, '{_DATE_PATTERN}'), try_strptime(date_text, {_DATE_FORMATS}), NULL) AS read_at,
           {_TYPED_SENSOR_COLUMNS}
    FROM judged
"""

_ACCEPTED_LINES = f"(SELECT * EXCLUDE (verdict, read_at) FROM ({INGEST_PUMP_FILES}) WHERE verdict = 'ok')"
PREPROCESS_PUMP_FILES = f"""
    SELECT * FROM {pump_features(_ACCEPTED_LINES, "file_id", "line_no")}
    WHERE date_text IS NOT NULL AND {all_present(PUMP_SENSORS + PUMP_FEATURES)}
"""

PREPROCESS_RIG_FLEET = f"SELECT * FROM {rig_features('rig_readings')}"

VALIDATE_WORKFLOWS = f"""
    WITH mentioned AS (
        SELECT agent_id, target AS item FROM agent_targets
        UNION SELECT agent_id, unnest(predictors) FROM agent_targets
        UNION SELECT agent_id, sensor FROM agent_filters
    )
    SELECT workflow, NULL::varchar AS agent, 'no_master' AS problem, NULL::varchar AS item FROM agents
    WHERE workflow NOT IN (SELECT workflow FROM agents WHERE agent = 'Master')
    UNION SELECT workflow, agent, 'training_type', training_type FROM agents
    WHERE training_type IS DISTINCT FROM 'Semi Supervised'
    UNION SELECT workflow, agent, 'model_type', model_type FROM agents
    WHERE coalesce(model_type, '') NOT IN ('Regression', 'Time Series')
    UNION SELECT workflow, agent, 'no_targets', NULL FROM agents
    WHERE agent_id NOT IN (SELECT agent_id FROM agent_targets)
    UNION SELECT workflow, agent, 'no_predictors', target FROM agents JOIN agent_targets USING (agent_id)
    WHERE coalesce(len(predictors), 0) = 0
    UNION SELECT workflow, agent, 'unknown_column', item FROM agents JOIN mentioned USING (agent_id)
    WHERE NOT coalesce(kind = 'rig' AND item IN {COLUMNS_BY_KIND["rig"]}
                       OR kind = 'pump' AND item IN {COLUMNS_BY_KIND["pump"]}, false)
"""

CHECK_MODEL_COVERAGE = """
    SELECT equipment_id, agent, target,
           CASE WHEN model_id IS NULL THEN 'missing_model'
                WHEN [term.predictor FOR term IN terms] IS DISTINCT FROM coalesce(predictors, [])
                    THEN 'other_predictors'
                WHEN NOT isfinite(max_value - min_value) OR max_value <= min_value THEN 'bad_range' END AS problem,
           n_readings
    FROM (SELECT equipment_id, 'rig' AS workflow, count(*) AS n_readings FROM rig_readings GROUP BY equipment_id)
    JOIN agents USING (workflow)
    JOIN agent_targets USING (agent_id)
    LEFT JOIN stored_models USING (equipment_id, agent, target)
    WHERE problem IS NOT NULL
"""

AGENT_FILTERING = f"""
    SELECT agent_id, reading_id, equipment_id
    FROM (SELECT *, 'rig' AS kind FROM rig_readings) JOIN agents USING (kind) LEFT JOIN agent_filters USING (agent_id)
    GROUP BY ALL
    HAVING bool_and(filter_id IS NULL OR {passes_threshold(column_by_name("sensor", RIG_SENSORS), "op", "threshold")})
"""

FILTER_REPLAY = f"""
    SELECT reading_id, equipment_id, read_at, {", ".join(f"{nan_to_null(name)} AS {name}" for name in RIG_SENSORS)}
    FROM rig_readings
    WHERE reading_id NOT IN (
        SELECT reading_id
        FROM rig_readings
        JOIN (SELECT equipment_id, unnest(saved_filters) AS saved FROM equipment) USING (equipment_id)
        WHERE NOT {passes_threshold(column_by_name("saved.sensor", RIG_SENSORS), "saved.op", "saved.threshold")}
    )
"""

INCOMPLETE_ROW_AUDIT = f"""
    SELECT equipment_id, count(*) AS n_readings,
           count(*) FILTER (NOT complete) AS n_incomplete,
           count(*) FILTER (complete AND NOT ordinary) AS n_infinite,
           count(*) FILTER (complete AND ordinary AND motor_current <= 2) AS n_unloaded,
           count(*) FILTER (complete AND ordinary AND motor_current > 2) AS n_usable
    FROM (SELECT *, coalesce(read_at IS NOT NULL AND {all_present(RIG_SENSORS)}, false) AS complete,
                 {all_finite(RIG_SENSORS)} AS ordinary
          FROM rig_readings)
    GROUP BY equipment_id
"""

CHRONOLOGICAL_SPLIT = """
    SELECT reading_id, equipment_id,
           row_number() OVER (PARTITION BY equipment_id ORDER BY read_at NULLS LAST, reading_id) AS row_no,
           if(row_no <= 4 * count(*) OVER (PARTITION BY equipment_id) // 5, 'train', 'test') AS split
    FROM rig_history
"""

TARGET_RANGES = f"""
    WITH healthy AS (
        SELECT equipment_id, target, count(*) AS n_history, min(actual) AS min_value, max(actual) AS max_value
        FROM {filter_under_load("rig_history")} UNPIVOT (actual FOR target IN ({", ".join(RIG_SENSORS)}))
        GROUP BY ALL
    ), monitored AS (
        SELECT * FROM {filter_under_load("rig_readings")} UNPIVOT (actual FOR target IN ({", ".join(RIG_SENSORS)}))
    )
    SELECT healthy.*, count(actual) AS n_rows,
           count(*) FILTER (actual < min_value) AS n_below, count(*) FILTER (actual > max_value) AS n_above
    FROM healthy LEFT JOIN monitored USING (equipment_id, target)
    GROUP BY ALL
"""
