"""Physical features and rolling statistics over each machine's full time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.features import (
    ELECTRIC_STAGES,
    HYDRAULIC_STAGES,
    MOTOR_STAGES,
    PUMP_STAGES,
    BaselineDeviation,
    DropIncomplete,
    Ratio,
    Rolling,
    derive_features,
    compute_lagged_features,
    build_lagged_stages,
)
from wearline.operators.series import Series, time_order
from wearline.schema import (
    MACHINE,
    PUMP_FEATURES,
    PUMP_SENSORS,
    READ_AT,
    READING_COLUMNS,
    READING_ID,
    RIG_SENSORS,
)
from wearline.sources.tables import read_table


def pump_fleet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine pump features for every complete reading. Windows are evaluated before rows are dropped."""
    features = derive_features(
        read_table(spark, data_dir, "pump_readings"), PUMP_STAGES
    )
    return features.select(*READING_COLUMNS, *PUMP_SENSORS, *PUMP_FEATURES)


def motor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute motor load, motor efficiency, and temperature drift from the rolling median."""
    return derive_features(read_table(spark, data_dir, "rig_readings"), MOTOR_STAGES)


def hydraulics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flow-to-pressure ratio, hydraulic efficiency, and pressure deviations that indicate cavitation."""
    return derive_features(
        read_table(spark, data_dir, "rig_readings"), HYDRAULIC_STAGES
    )


def electrics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute voltage imbalance, current relative to the machine's mean, and the temperature-to-current ratio."""
    return derive_features(read_table(spark, data_dir, "rig_readings"), ELECTRIC_STAGES)


def timeseries_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the 50 temperatures before each healthy reading by time, excluding the current row."""
    history = read_table(spark, data_dir, "rig_history")
    return derive_features(
        history,
        build_lagged_stages("temperature"),
        Series.of(history, order=time_order()),
    )


def custom_feature_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom pipeline whose later stages compute rolling statistics on the filtered output of earlier ones."""
    stages = [
        Ratio("thermal_anomaly", ["temperature"], ["motor_current"]),
        DropIncomplete(),
        Rolling("thermal_anomaly", ["mean"], window=20),
        BaselineDeviation("cavitation_index", "pressure"),
        DropIncomplete(),
        Rolling("cavitation_index", ["max"], window=5, lagged=True),
    ]
    return derive_features(read_table(spark, data_dir, "rig_readings"), stages).drop(
        READ_AT, *RIG_SENSORS
    )


def _compute_rolling_features(
    spark: SparkSession, data_dir: str, stage: Rolling
) -> DataFrame:
    readings = read_table(spark, data_dir, "rig_readings").select(
        READING_ID, MACHINE, stage.source
    )
    return derive_features(readings, [stage]).drop(stage.source)


def rolling_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and minimum flow over each rig's last 50 readings."""
    return _compute_rolling_features(spark, data_dir, Rolling("flow", ["max", "min"]))


def rolling_mean_std_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and RMS of motor current over each rig's last 50 readings."""
    output_names = {"mean": "mean_current", "std": "std_current", "rms": "rms_current"}
    return _compute_rolling_features(
        spark,
        data_dir,
        Rolling("motor_current", list(output_names), names=output_names),
    )


def rolling_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias-corrected excess kurtosis of pressure over the last 50 readings."""
    return _compute_rolling_features(spark, data_dir, Rolling("pressure", ["kurt"]))


def rolling_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of voltage over the last 50 readings. Voltage sags make it negative."""
    return _compute_rolling_features(spark, data_dir, Rolling("voltage", ["skew"]))


def rolling_crest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crest factor of flow (signed peak / RMS) over the last 50 readings."""
    return _compute_rolling_features(spark, data_dir, Rolling("flow", ["crest"]))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the form factor of flow (RMS / signed mean) over the last 50 readings."""
    return _compute_rolling_features(spark, data_dir, Rolling("flow", ["form"]))


def lagged_feature_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine statistics per rig sensor over the previous 50 rows, excluding the current row to avoid leakage."""
    statistics = ("max", "min", "mean", "std", "rms", "crest", "form", "skew", "kurt")
    features = compute_lagged_features(
        read_table(spark, data_dir, "rig_readings"), RIG_SENSORS, statistics
    )
    return features.select(
        READING_ID, "sensor", MACHINE, *(f"lag_{name}" for name in statistics)
    )
