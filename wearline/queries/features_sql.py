"""DuckDB SQL equivalents of the feature queries."""

from __future__ import annotations

from wearline.queries.common_sql import nan_to_null, trailing_window_values, all_present
from wearline.schema import PUMP_FEATURES, PUMP_SENSORS, RIG_SENSORS


def _add_features(relation: str, **features: str) -> str:
    """Add features in order, dropping rows where a feature is null or NaN before adding the next."""
    for name, expr in features.items():
        relation = f"(SELECT * FROM (SELECT *, {expr} AS {name} FROM {relation}) WHERE NOT isnan({name}))"
    return relation


def _complete(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE read_at IS NOT NULL AND {all_present(RIG_SENSORS)})"


def _add_motor_features(relation: str, key: str = "equipment_id") -> str:
    return _add_features(
        relation,
        rig_motor_load="motor_current * voltage / temperature",
        rig_motor_efficiency="motor_current * voltage / pressure",
        temperature_drift=f"temperature - list_median({trailing_window_values('temperature', 10, key=key)})",
    )


def _add_hydraulics_features(relation: str, key: str = "equipment_id") -> str:
    return _add_features(
        relation,
        flow_pressure="flow / pressure",
        rig_hydraulic_efficiency="flow * pressure / (motor_current * voltage)",
        cavitation_index=f"pressure - list_avg({trailing_window_values('pressure', 10, key=key)})",
    )


def _add_electrics_features(relation: str, key: str = "equipment_id") -> str:
    return _add_features(
        relation,
        voltage_imbalance=f"voltage - list_avg({trailing_window_values('voltage', 10, key=key)})",
        overcurrent=f"motor_current / avg(motor_current) OVER (PARTITION BY {key})",
        thermal_anomaly="temperature / motor_current",
    )


def rig_features(relation: str, key: str = "equipment_id") -> str:
    """Add all nine rig features to each series in ``relation``."""
    return _add_electrics_features(
        _add_hydraulics_features(_add_motor_features(_complete(relation), key), key),
        key,
    )


def pump_features(
    relation: str, key: str = "equipment_id", order: str = "reading_id"
) -> str:
    """Add the nine pump features to each series in ``relation``, without dropping incomplete rows."""
    speed_delta = f"speed - lag(speed) OVER (PARTITION BY {key} ORDER BY {order})"
    flow_window, power_window = (
        trailing_window_values(name, 5, key=key, order=order)
        for name in ("instantaneous_flow", "raw_power")
    )
    return f"""(
        SELECT *,
               raw_power / instantaneous_flow AS motor_load,
               instantaneous_flow / raw_power AS motor_efficiency,
               coalesce({nan_to_null(speed_delta)}, 0) AS acceleration,
               headloss / instantaneous_flow AS flow_resistance,
               instantaneous_flow / integrated_flow AS hydraulic_efficiency,
               coalesce(list_stddev_samp({flow_window}), 0) AS flow_stability,
               coalesce(list_stddev_samp({power_window}), 0) AS power_stability,
               raw_power / speed AS power_speed_ratio,
               headloss / raw_power AS energy_loss
        FROM {relation}
    )"""


def _add_window_statistics(relation: str, window_values: str) -> str:
    """Add the nine statistics of the list expression ``window_values`` as ``w_<statistic>`` columns."""
    moments = ", ".join(
        f"list_avg([(x - w_mean) ** {power} FOR x IN w]) AS m{power}"
        for power in (2, 3, 4)
    )
    return f"""(
        SELECT *,
               sqrt(m2 * 50 / 49) AS w_std,
               {nan_to_null("w_max / w_rms")} AS w_crest,
               {nan_to_null("w_rms / w_mean")} AS w_form,
               if(w_max = w_min, 0, sqrt(50 * 49) / 48 * m3 / m2 ** 1.5) AS w_skew,
               if(w_max = w_min, -3, 49 * (51 * m4 / m2 ** 2 - 147) / (48 * 47)) AS w_kurt
        FROM (SELECT *, {moments}
              FROM (SELECT *, list_max(w) AS w_max, list_min(w) AS w_min, list_sum(w) / 50 AS w_mean,
                           sqrt(list_avg([x * x FOR x IN w])) AS w_rms
                    FROM (SELECT *, {window_values} AS w FROM {relation})))
    )"""


def _build_rolling_query(sensor: str, columns: str) -> str:
    return f"SELECT reading_id, equipment_id, {columns} FROM {_add_window_statistics('rig_readings', trailing_window_values(sensor, 50))}"


PUMP_FLEET_FEATURES = f"""
    SELECT * FROM {pump_features("pump_readings")}
    WHERE read_at IS NOT NULL AND {all_present(PUMP_SENSORS + PUMP_FEATURES)}
"""
MOTOR_FEATURES = f"SELECT * FROM {_add_motor_features(_complete('rig_readings'))}"
HYDRAULICS_FEATURES = (
    f"SELECT * FROM {_add_hydraulics_features(_complete('rig_readings'))}"
)
ELECTRICS_FEATURES = (
    f"SELECT * FROM {_add_electrics_features(_complete('rig_readings'))}"
)

_EARLIER_TEMPERATURES = trailing_window_values(
    "temperature", 50, lagged=True, order="read_at NULLS LAST, reading_id"
)
TIMESERIES_FEATURES = f"""
    SELECT reading_id, equipment_id, read_at, {", ".join(RIG_SENSORS)}, w_mean AS mean_temperature,
           w_std AS std_temperature, w_max AS max_temperature, w_min AS min_temperature, w_rms AS rms_temperature
    FROM {_complete(_add_window_statistics("rig_history", _EARLIER_TEMPERATURES))}
    WHERE w IS NOT NULL
"""

CUSTOM_FEATURE_CHAIN = f"""
    SELECT *, list_max({trailing_window_values("cavitation_index", 5, lagged=True)}) AS max_cavitation_index
    FROM (SELECT reading_id, equipment_id, thermal_anomaly,
                 list_avg({trailing_window_values("thermal_anomaly", 20)}) AS mean_thermal_anomaly,
                 pressure - list_avg({trailing_window_values("pressure", 10)}) AS cavitation_index
          FROM {_add_features(_complete("rig_readings"), thermal_anomaly="temperature / motor_current")})
    WHERE mean_thermal_anomaly IS NOT NULL AND cavitation_index IS NOT NULL
"""

ROLLING_EXTREMES = _build_rolling_query("flow", "w_max AS max_flow, w_min AS min_flow")
ROLLING_MEAN_STD_RMS = _build_rolling_query(
    "motor_current",
    "w_mean AS mean_current, w_std AS std_current, w_rms AS rms_current",
)
ROLLING_KURTOSIS = _build_rolling_query("pressure", "w_kurt AS kurt_pressure")
ROLLING_SKEW = _build_rolling_query("voltage", "w_skew AS skew_voltage")
ROLLING_CREST = _build_rolling_query("flow", "w_crest AS crest_flow")
ROLLING_FORM = _build_rolling_query("flow", "w_form AS form_flow")

_SENSOR_VALUES = " UNION ALL ".join(
    f"SELECT reading_id, equipment_id, '{sensor}' AS sensor, {sensor} AS reading FROM rig_readings"
    for sensor in RIG_SENSORS
)
LAGGED_FEATURE_BANK = f"""
    SELECT reading_id, sensor, equipment_id, w_max AS lag_max, w_min AS lag_min, w_mean AS lag_mean, w_std AS lag_std,
           w_rms AS lag_rms, w_crest AS lag_crest, w_form AS lag_form, w_skew AS lag_skew, w_kurt AS lag_kurt
    FROM {_add_window_statistics(f"({_SENSOR_VALUES})", trailing_window_values("reading", 50, lagged=True, key="equipment_id, sensor"))}
"""
