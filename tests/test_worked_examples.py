"""Query tests on a tiny synthetic fleet, with every expected value calculated by hand."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.queries import features, health, preparation
from wearline.schema import TABLE_SCHEMAS

START = datetime(2025, 3, 1)
NORMAL_READING = dict(
    motor_current=4.0,
    pressure=2.0,
    temperature=50.0,
    thermocouple=20.0,
    voltage=200.0,
    flow=30.0,
)


def make_reading(index, equipment_id, **overrides):
    read_at = START + timedelta(minutes=index)
    return {
        "reading_id": 1000 * equipment_id + index,
        "equipment_id": equipment_id,
        "read_at": read_at,
        **NORMAL_READING,
        **overrides,
    }


def make_snapshot(snapshot_id, equipment_id, hour, flow):
    readings = [make_reading(index, equipment_id, flow=flow) for index in range(47)]
    return {
        "snapshot_id": snapshot_id,
        "equipment_id": equipment_id,
        "taken_at": START.replace(hour=hour),
        "readings": readings,
    }


def model(model_id, equipment_id, agent, target, width=10.0):
    """Build a model row that always predicts the normal value. An error of ``width`` gives a deviation of 1."""
    terms = [{"predictor": "thermocouple", "coefficient": 0.0}]
    params = {
        "intercept": NORMAL_READING[target],
        "terms": terms,
        "min_value": 0.0,
        "max_value": width,
    }
    return {
        "model_id": model_id,
        "equipment_id": equipment_id,
        "agent": agent,
        "target": target,
        **params,
    }


def make_faulty_reading(index):
    """Build a reading with flow +20 from batch 2 and temperature +10 from batch 3 (27 warm-up rows, batches of 20)."""
    return make_reading(
        index,
        1,
        flow=50.0 if index >= 47 else 30.0,
        temperature=60.0 if index >= 67 else 50.0,
    )


DIRTY_OVERRIDES = [
    {"flow": None},
    {"flow": float("nan")},
    {"flow": float("inf")},
    {"motor_current": 2.0},
    {},
]
PUMP_READING = {
    "headloss": 6.0,
    "instantaneous_flow": 3.0,
    "integrated_flow": 60.0,
    "raw_power": 12.0,
    "speed": 1200.0,
}
TABLES = {
    "rig_readings": [
        *map(make_faulty_reading, range(87)),
        *(
            make_reading(index, 2, **overrides)
            for index, overrides in enumerate(DIRTY_OVERRIDES)
        ),
        *(
            make_reading(index, 3, motor_current=12.0 if index == 28 else 4.0)
            for index in range(29)
        ),
    ],
    "rig_history": [
        make_reading(0, 1, flow=35.0),
        make_reading(1, 1, flow=45.0),
        make_reading(2, 1, flow=99.0, motor_current=1.0),
    ],
    "pump_readings": [
        {"reading_id": 1, "equipment_id": 9, "read_at": START, **PUMP_READING}
    ],
    "rig_snapshots": [make_snapshot(1, 1, 9, 30.0), make_snapshot(2, 1, 8, 50.0)],
    "stored_models": [
        model(1, 1, "Master", "temperature"),
        model(2, 1, "Master", "flow"),
        model(3, 1, "Motors", "temperature"),
        model(4, 1, "Electrics", "voltage"),
        model(5, 2, "Master", "flow", width=0.0),
    ],
    "agents": [{"agent_id": 1, "workflow": "rig", "kind": "rig", "agent": "Master"}],
    "agent_targets": [
        {
            "target_id": 1,
            "agent_id": 1,
            "target": "flow",
            "predictors": ["thermocouple"],
        },
        {
            "target_id": 2,
            "agent_id": 1,
            "target": "temperature",
            "predictors": ["voltage"],
        },
    ],
}


def write(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


@pytest.fixture(scope="module")
def tiny_fleet(spark, tmp_path_factory):
    fleet_dir = tmp_path_factory.mktemp("tiny_fleet")
    for table_name in TABLE_SCHEMAS:
        write(
            fleet_dir / f"{table_name}.parquet", table_name, TABLES.get(table_name, [])
        )
    return str(fleet_dir)


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_rig_features(spark, tiny_fleet):
    actual = (
        preparation.preprocess_rig_fleet(spark, tiny_fleet)
        .where("reading_id = 3028")
        .first()
        .asDict()
    )
    expected = {
        "rig_motor_load": 12 * 200 / 50,
        "rig_motor_efficiency": 12 * 200 / 2,
        "flow_pressure": 30 / 2,
        "rig_hydraulic_efficiency": 30 * 2 / (12 * 200),
        "thermal_anomaly": 50 / 12,
        "overcurrent": 12 / ((4 + 12) / 2),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_pump_features(spark, tiny_fleet):
    actual = features.pump_fleet_features(spark, tiny_fleet).first().asDict()
    expected = {
        "motor_load": 4,
        "motor_efficiency": 0.25,
        "flow_resistance": 2,
        "hydraulic_efficiency": 0.05,
    }
    expected |= {
        "power_speed_ratio": 0.01,
        "energy_loss": 0.5,
        "acceleration": 0,
        "flow_stability": 0,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_audits(spark, tiny_fleet):
    audit_df = preparation.incomplete_row_audit(spark, tiny_fleet).where(
        "equipment_id = 2"
    )
    assert collect_sorted_rows(
        audit_df, "n_readings", "n_incomplete", "n_infinite", "n_unloaded", "n_usable"
    ) == [(5, 2, 1, 1, 1)]
    ranges_df = preparation.target_ranges(spark, tiny_fleet).where("target = 'flow'")
    assert collect_sorted_rows(ranges_df, "*") == [
        (1, "flow", 2, 35.0, 45.0, 87, 47, 40)
    ]
    assert collect_sorted_rows(
        preparation.check_model_coverage(spark, tiny_fleet),
        "equipment_id",
        "target",
        "problem",
    ) == [
        (1, "temperature", "other_predictors"),
        (2, "flow", "bad_range"),
        (2, "temperature", "missing_model"),
        (3, "flow", "missing_model"),
        (3, "temperature", "missing_model"),
    ]


def test_fault_order_and_attribution(spark, tiny_fleet):
    fault_order_df = health.subsystem_fault_order(spark, tiny_fleet)
    assert collect_sorted_rows(
        fault_order_df,
        "agent",
        "status",
        "n_red_batches",
        "onset_reading_id",
        "fault_order",
    ) == [
        ("Electrics", "green", 0, None, None),
        ("Master", "red", 2, 1047, 1),
        ("Motors", "red", 1, 1067, 2),
    ]
    attribution_df = health.subsystem_blame(spark, tiny_fleet).where("agent = 'Master'")
    assert collect_sorted_rows(
        attribution_df, "target", "blame_rank", "weight", "onset_weight"
    ) == [
        ("flow", 1, pytest.approx(100 * 160 / 180), 100),
        ("temperature", 2, pytest.approx(100 * 20 / 180), 0),
    ]


def test_alarm_threshold_sweep(spark, tiny_fleet):
    """Rig 1's five 20-row batches have discrepancies 0, 0, sqrt(26), sqrt(46.5) and sqrt(17.5); rig 2's only batch has 0."""
    sweep_df = health.alarm_threshold_sweep(spark, tiny_fleet).where(
        "log_name = 'rig_readings' AND batch_size = 20"
    )
    counts = collect_sorted_rows(
        sweep_df, "threshold", "n_batches", "n_red_batches", "n_red_machines"
    )
    assert counts == [
        (1, 6, 3, 1),
        (2, 6, 3, 1),
        (3, 6, 3, 1),
        (4, 6, 3, 1),
        (5, 6, 2, 1),
    ]


def test_latest_snapshot_clears_alarms_for_repaired_rig(spark, tiny_fleet):
    results = collect_sorted_rows(
        health.refresh_result_store(spark, tiny_fleet),
        "equipment_id",
        "agent",
        "snapshot_id",
        "status",
    )
    assert results == [
        (1, "Master", 1, "green"),
        (2, "Master", None, None),
        (3, "Master", None, None),
    ]
