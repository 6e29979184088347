"""Column names and schemas for the fleet tables."""

MACHINE = "equipment_id"
READING_ID = "reading_id"
READ_AT = "read_at"
READING_COLUMNS = (READING_ID, MACHINE, READ_AT)

# The agent that monitors a whole machine. Every other agent monitors a subsystem.
MASTER = "Master"

RIG_SENSORS = (
    "motor_current",
    "pressure",
    "temperature",
    "thermocouple",
    "voltage",
    "flow",
)
RIG_FEATURES = (
    "rig_motor_load",
    "rig_motor_efficiency",
    "temperature_drift",
    "flow_pressure",
    "rig_hydraulic_efficiency",
    "cavitation_index",
    "voltage_imbalance",
    "overcurrent",
    "thermal_anomaly",
)
PUMP_SENSORS = (
    "headloss",
    "instantaneous_flow",
    "integrated_flow",
    "raw_power",
    "speed",
)
PUMP_FEATURES = (
    "motor_load",
    "motor_efficiency",
    "acceleration",
    "flow_resistance",
    "hydraulic_efficiency",
    "flow_stability",
    "power_stability",
    "power_speed_ratio",
    "energy_loss",
)
SENSORS_BY_KIND = {"rig": RIG_SENSORS, "pump": PUMP_SENSORS}
COLUMNS_BY_KIND = {
    "rig": RIG_SENSORS + RIG_FEATURES,
    "pump": PUMP_SENSORS + PUMP_FEATURES,
}

_RIG_SENSORS_DDL = ", ".join(f"{sensor} double" for sensor in RIG_SENSORS)
_PUMP_SENSORS_DDL = ", ".join(f"{sensor} double" for sensor in PUMP_SENSORS)
_READING_DDL = "reading_id bigint, equipment_id bigint, read_at timestamp_ntz"
RULES_TYPE = "array<struct<sensor string, op string, threshold double>>"
TERMS_TYPE = "array<struct<predictor string, coefficient double>>"
SNAPSHOT_SCHEMA = "snapshot_id bigint, equipment_id bigint, taken_at timestamp_ntz, readings array<struct<{fields}>>"

TABLE_SCHEMAS = {
    "rig_readings": f"{_READING_DDL}, {_RIG_SENSORS_DDL}",
    "rig_history": f"{_READING_DDL}, {_RIG_SENSORS_DDL}",
    "pump_readings": f"{_READING_DDL}, {_PUMP_SENSORS_DDL}",
    "pump_history": f"{_READING_DDL}, {_PUMP_SENSORS_DDL}",
    "rig_snapshots": SNAPSHOT_SCHEMA.format(
        fields=f"read_at timestamp_ntz, {_RIG_SENSORS_DDL}"
    ),
    "pump_files": "file_id bigint, equipment_id bigint, exported_at timestamp_ntz, csv_text string",
    "equipment": f"equipment_id bigint, kind string, site string, saved_filters {RULES_TYPE}",
    "stored_models": (
        "model_id bigint, equipment_id bigint, agent string, target string, "
        f"intercept double, terms {TERMS_TYPE}, min_value double, max_value double"
    ),
    "agents": "agent_id bigint, workflow string, kind string, agent string, training_type string, model_type string",
    "agent_targets": "target_id bigint, agent_id bigint, target string, predictors array<string>",
    "agent_filters": "filter_id bigint, agent_id bigint, sensor string, op string, threshold double",
}
