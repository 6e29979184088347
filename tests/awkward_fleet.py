"""A small fleet covering every data quality issue the schemas allow. All data, including corrupted text, is synthetic.

The logs are skewed: rig 1 and pump 21 account for about a third of their logs or more. Rig 2 has a stuck thermocouple,
3 a sudden loss of flow, 4 constant overheating, 5 a single reading, 6 four readings, 7 never runs, 8 has no history,
9 has two collinear sensors, and 10 has constant readings.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearline.schema import PUMP_SENSORS, RIG_SENSORS

START = datetime(2025, 3, 1)
DIRTY_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -0.0)
RIG_ROW_COUNTS = {
    1: 700,
    2: 150,
    3: 200,
    4: 150,
    5: 1,
    6: 4,
    7: 70,
    8: 90,
    9: 120,
    10: 80,
}
PUMP_ROW_COUNTS = {21: 400, 22: 150, 23: 3, 24: 90}

# Each rig sensor is a linear function of two latent loads: (intercept, slope 1, slope 2, noise scale).
RIG_SENSOR_PARAMS = {
    "motor_current": (1.8, 3.0, 0.0, 0.05),
    "pressure": (1.0, 0.8, 1.2, 0.03),
    "temperature": (60.0, 20.0, 5.0, 0.4),
    "thermocouple": (24.0, 4.0, 2.0, 0.1),
    "voltage": (235.0, -8.0, 4.0, 0.2),
    "flow": (100.0, 30.0, -12.0, 0.6),
}
SUBSYSTEMS = {
    "rig": {
        "Motors": {
            "rig_motor_load": ["pressure", "thermocouple", "flow"],
            "temperature_drift": ["voltage", "flow"],
        },
        "Hydraulics": {
            "flow_pressure": ["motor_current", "voltage"],
            "cavitation_index": ["flow"],
        },
        "Électrique/aux": {
            "overcurrent": ["flow", "voltage_imbalance"],
            "thermal_anomaly": ["pressure", "flow"],
        },
    },
    "pump": {
        "Motors": {
            "motor_load": ["headloss", "integrated_flow", "speed"],
            "acceleration": ["raw_power", "speed"],
        },
        "Electrics": {
            "power_speed_ratio": ["headloss", "instantaneous_flow"],
            "power_stability": ["speed"],
        },
    },
}
MASTER_PREDICTORS = {
    target: [name for name in RIG_SENSORS if name != target] for target in RIG_SENSORS
}


def _inject_dirty_values(
    rng: np.random.Generator, values: dict, rate: float, extra_values: tuple = ()
) -> dict:
    choices = DIRTY_VALUES + extra_values
    return {
        key: choices[rng.integers(len(choices))] if rng.random() < rate else x
        for key, x in values.items()
    }


def _generate_rig_reading(
    rng: np.random.Generator, machine: int, progress: float, faulty: bool
) -> dict:
    min_load = 0.1 if machine in (5, 6) else 0.0
    loads = (
        (1, 0.5, 0.5, 0)
        if machine == 10
        else (1, rng.uniform(min_load, 1), rng.random(), rng.normal())
    )
    values = {
        name: float(f"{np.dot(params, loads):.3f}")
        for name, params in RIG_SENSOR_PARAMS.items()
    }
    if machine == 2:
        values["thermocouple"] = 25.37
    if machine == 7:
        values.update(
            motor_current=0.0, pressure=0.0, flow=0.0 if progress < 0.8 else -0.25
        )
    if machine == 9:
        values["pressure"] = values["motor_current"] / 2
    if faulty and machine in (1, 3) and progress > 0.6:
        values["flow"] -= 90
    if faulty and machine == 4:
        values["temperature"] += 24
    return _inject_dirty_values(
        rng,
        values,
        {1: 0.003, 2: 0.003, 4: 0.015, 8: 0.06}.get(machine, 0),
        (-999.0,) if faulty else (),
    )


def _generate_pump_reading(
    rng: np.random.Generator, machine: int, progress: float, faulty: bool
) -> dict:
    load, running = rng.random(), rng.random() > 0.03
    values = {
        "headloss": running * (2 + 6 * load**2 + rng.normal(0, 0.1)),
        "instantaneous_flow": running
        * (rng.random() > 0.02)
        * (40 + 60 * load + rng.normal()),
        "integrated_flow": 1e5 * machine + 5e4 * progress,
        "raw_power": running
        * (5 + 25 * load**3 + rng.normal(0, 0.2))
        * (4 if faulty and machine == 22 else 1),
        "speed": 1480.0 if machine == 24 else running * (900 + 600 * load),
    }
    return _inject_dirty_values(
        rng, {name: float(f"{value:.2f}") for name, value in values.items()}, 0.006
    )


def _generate_sensor_log(
    rng: np.random.Generator, row_counts: dict[int, int], generate_reading, faulty: bool
) -> list[dict]:
    arrivals = sorted(
        (step / n_rows, machine)
        for machine, n_rows in row_counts.items()
        for step in range(n_rows)
    )
    rows, reading_id = [], 2**31 - 20_000
    for progress, machine in arrivals:
        timestamp = START + timedelta(
            hours=int(progress * 200) - 30 * (rng.random() < 0.02), microseconds=machine
        )
        row = {
            "equipment_id": machine,
            "read_at": None if rng.random() < 0.01 else timestamp,
        }
        row.update(generate_reading(rng, machine, progress, faulty))
        for _ in range(1 + (rng.random() < 0.02)):
            reading_id += int(rng.integers(1, 50))
            rows.append({"reading_id": reading_id, **row})
    return rows


def _generate_snapshots(rng: np.random.Generator) -> list[dict]:
    rows = []
    for snapshot_id, machine in enumerate(
        [1, 3, 1, 2, 1, 4, 1, 3, 8, 1, 7, 1, 3, 11, 1, 9, 1, 3, 1, 1], start=1
    ):
        n_readings, faulty = {3: 0, 4: 20, 5: 400}.get(
            snapshot_id, 70
        ), snapshot_id % 3 != 0
        readings = [
            {
                "read_at": START + timedelta(seconds=step),
                **_generate_rig_reading(rng, machine, step / n_readings, faulty),
            }
            for step in range(n_readings)
        ]
        if snapshot_id == 2:
            readings[5] = None
        taken_at = START + timedelta(
            days=snapshot_id // 3 - 4 * (snapshot_id in (15, 18))
        )
        snapshot = {
            "snapshot_id": snapshot_id,
            "equipment_id": machine,
            "taken_at": taken_at,
        }
        rows.append({**snapshot, "readings": None if snapshot_id == 6 else readings})
    return rows + rows[:3] + rows[4:5] * 3


def _generate_pump_files(rng: np.random.Generator) -> list[dict]:
    def generate_csv(
        columns: list[str], n_rows: int, date_format: str, line_end: str = "\n"
    ) -> str:
        lines = [";".join(columns)]
        for step in range(n_rows):
            values = {
                "Date": f"{START + timedelta(minutes=step):{date_format}}",
                **_generate_pump_reading(rng, 21, 0, False),
            }
            lines.append(
                ";".join(
                    "" if values[name] is None else str(values[name])
                    for name in columns
                )
            )
        return line_end.join(lines).replace("nan", "NaN") + line_end

    header = ["Date", *PUMP_SENSORS]
    dates = [
        "2025-02-30 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-3-1 10:00:00",
        "2025-03-01",
    ]
    dates += ["13/01/2025 10:00:00", "2025-03/01 10:00:00", " 2025-03-01 10:00:00"]
    dates += ["", " ", '"late', "a\\", "été\rx", "#1", "NaN"]
    numbers = [
        "+1.",
        ".5",
        "1e999",
        "-1E-2",
        "1,5",
        "nan",
        "Inf",
        "+inf",
        " 1",
        "1d",
        ".",
        "1e",
        "0x10",
        "٣",
        "-0.0",
    ]
    edge_case_lines = [f"{date};1;2;3;4;5" for date in dates] + [
        f"2025-03-01T10:00:00;1;{text};3;4;5" for text in numbers
    ]
    edge_case_lines += [
        "",
        "\r",
        "\r\r",
        ";;;;;",
        ";;;;;;",
        "logger restarted",
        ";".join(header),
        "x;1;2;3;4;5\r\r",
    ]
    csv_texts = [
        generate_csv(header, 300, "%Y-%m-%d %H:%M:%S"),
        generate_csv(header[::-1], 40, "%m/%d/%YT%H:%M:%S", "\r\n"),
        generate_csv(header, 6, "%Y/%m/%d %H:%M:%S") + "\n".join(edge_case_lines),
        generate_csv(header[:-1], 5, "%Y-%m-%d %H:%M:%S"),
        generate_csv([*header, "speed"], 5, "%Y-%m-%d %H:%M:%S"),
        "\n" + generate_csv(header, 3, "%Y-%m-%d %H:%M:%S"),
        generate_csv(header, 0, ""),
        "",
        None,
    ]
    rows = [
        {
            "file_id": file_id,
            "equipment_id": 21 + file_id % 2,
            "exported_at": START,
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts)
    ]
    return rows + rows[:3] + rows[-1:]


def _generate_stored_models(rng: np.random.Generator) -> list[dict]:
    healthy_readings = np.array(
        [list(_generate_rig_reading(rng, 3, 0, False).values()) for _ in range(300)]
    )
    rows = []

    def add_model(
        machine: int,
        agent: str,
        target: str,
        intercept: float,
        terms: dict,
        min_value: float,
        max_value: float,
    ) -> None:
        term_structs = [
            {"predictor": name, "coefficient": float(value)}
            for name, value in terms.items()
        ]
        model = {
            "model_id": len(rows),
            "equipment_id": machine,
            "agent": agent,
            "target": target,
        }
        rows.append(
            {
                **model,
                "intercept": intercept,
                "terms": term_structs,
                "min_value": min_value,
                "max_value": max_value,
            }
        )

    for machine in (1, 2, 3, 4, 5, 7, 9, 10, 11):
        for index, target in enumerate(RIG_SENSORS[: 5 if machine == 10 else 6]):
            design_matrix = np.column_stack(
                [np.delete(healthy_readings, index, 1), np.ones(len(healthy_readings))]
            )
            values = healthy_readings[:, index]
            *weights, intercept = np.linalg.lstsq(design_matrix, values)[0]
            if (machine, target) in (
                (2, "thermocouple"),
                (5, "pressure"),
                (5, "voltage"),
            ):
                add_model(
                    machine,
                    "Master",
                    target,
                    25.37,
                    dict.fromkeys(MASTER_PREDICTORS[target], 0.0),
                    25.37,
                    25.37,
                )
            else:
                add_model(
                    machine,
                    "Master",
                    target,
                    intercept,
                    dict(zip(MASTER_PREDICTORS[target], weights)),
                    min(values),
                    max(values),
                )
    malformed_models = [row for row in rows if row["equipment_id"] == 9]
    malformed_models[0]["terms"][1] = None
    malformed_models[1]["terms"][0]["coefficient"] = None
    malformed_models[2]["terms"][2]["predictor"] = "Voltage"
    malformed_models[3].update(target="vibration")
    malformed_models[4].update(terms=[], max_value=math.inf)
    malformed_models[5]["terms"] += malformed_models[5]["terms"][:1]
    for kind, machines in (("rig", (1, 2, 3, 8, 11)), ("pump", (21, 22, 23, 25))):
        for machine in machines:
            for agent, targets in SUBSYSTEMS[kind].items():
                for target, predictors in targets.items():
                    add_model(
                        machine,
                        agent,
                        target,
                        0.5,
                        dict.fromkeys(predictors, 1e-7),
                        0.0,
                        1.0 + 2 * len(agent) % 7,
                    )
    add_model(3, "Bearings", "vibration", 0.0, {"flow": 1.0}, 0.0, 1.0)
    add_model(3, "master", "flow", 0.0, {"pressure": 1.0}, math.nan, 1.0)
    return rows


def _generate_equipment() -> list[dict]:
    filters_by_machine = {
        1: [("flow", "Greater than", 90.0), ("voltage", "Less than", math.inf)],
        2: [("thermocouple", "greater than", 25.37)],
        3: [],
        4: [("temperature", "Less than", math.nan)],
        5: [("Flow", "Greater than", 0.0)],
        7: [("flow", None, 0.0)],
        8: None,
        9: [("flow", "Greater than", None)],
        10: [None],
        12: [],
        21: [("speed", "Greater than", 0.0)],
    }
    sites = ["Érable Works", " ÉRABLE WORKS ", None, "Quay\t", ""]
    return [
        {
            "equipment_id": machine,
            "kind": "pump" if machine in (8, 21) else "rig",
            "site": sites[machine % len(sites)],
            "saved_filters": filters
            and [
                rule and dict(zip(("sensor", "op", "threshold"), rule))
                for rule in filters
            ],
        }
        for machine, filters in filters_by_machine.items()
    ]


def _generate_config_tables() -> dict[str, list[dict]]:
    valid_types = ("Semi Supervised", "Regression")
    agents = [
        (
            "rig",
            "rig",
            "Master",
            *valid_types,
            MASTER_PREDICTORS,
            [("motor_current", "Greater than", 2.0)],
        )
    ]
    for kind, subsystems in SUBSYSTEMS.items():
        for name, targets in subsystems.items():
            model_type = (
                "Time Series" if (kind, name) == ("rig", "Motors") else "Regression"
            )
            filters = (
                [("overcurrent", "Less than", 1.3)] if name == "Hydraulics" else []
            )
            agents.append(
                (kind, kind, name, "Semi Supervised", model_type, targets, filters)
            )
    agents += [
        (
            "rig",
            "rig",
            "Seals",
            None,
            "Regression",
            {"flow": None},
            [("flow", "Less than", 95.0)],
        ),
        ("pump", "pump", "Intake", *valid_types, {"headloss": []}, []),
        ("pump", "pump", "Bearings", *valid_types, {"speed": ["vibration"]}, []),
        (
            "draft",
            "rig",
            "master",
            "Supervised",
            None,
            {"flow ": ["Voltage", None]},
            [("flow", "At least", 0.0)],
        ),
        (
            "draft",
            "rig",
            "Idle",
            *valid_types,
            {},
            [("reading_id", "Greater than", 0.0)],
        ),
        (
            "draft",
            "rig",
            "Blank",
            *valid_types,
            {"flow": []},
            [("flow", "Less than", math.nan)],
        ),
        (
            "draft",
            "fan",
            "Blades",
            *valid_types,
            {"speed": ["flow"]},
            [("flow", None, None)],
        ),
    ]
    tables = {"agents": [], "agent_targets": [], "agent_filters": []}
    for agent_id, (*attributes, targets, filters) in enumerate(agents):
        columns = ("workflow", "kind", "agent", "training_type", "model_type")
        tables["agents"].append(
            {"agent_id": agent_id, **dict(zip(columns, attributes))}
        )
        for target, predictors in targets.items():
            entry = {"agent_id": agent_id, "target": target, "predictors": predictors}
            tables["agent_targets"].append(
                {"target_id": len(tables["agent_targets"]), **entry}
            )
        for rule in filters:
            entry = {
                "agent_id": agent_id,
                **dict(zip(("sensor", "op", "threshold"), rule)),
            }
            tables["agent_filters"].append(
                {"filter_id": len(tables["agent_filters"]), **entry}
            )
    tables["agent_targets"].append(
        {"target_id": 999, "agent_id": 999, "target": "orphan", "predictors": []}
    )
    return tables


def write_edge_case_fleet(output_dir: Path, seed: int = 7) -> str:
    """Write every table to ``output_dir`` as Parquet, with rows in random order."""
    rng = np.random.default_rng(seed)
    history_row_counts = {
        machine: n_rows for machine, n_rows in RIG_ROW_COUNTS.items() if machine != 8
    }
    tables = {
        "rig_history": _generate_sensor_log(
            rng, history_row_counts, _generate_rig_reading, False
        ),
        "rig_readings": _generate_sensor_log(
            rng, RIG_ROW_COUNTS, _generate_rig_reading, True
        ),
        "pump_history": _generate_sensor_log(
            rng, PUMP_ROW_COUNTS, _generate_pump_reading, False
        ),
        "pump_readings": _generate_sensor_log(
            rng, PUMP_ROW_COUNTS, _generate_pump_reading, True
        ),
        "rig_snapshots": _generate_snapshots(rng),
        "pump_files": _generate_pump_files(rng),
        "stored_models": _generate_stored_models(rng),
        "equipment": _generate_equipment(),
        **_generate_config_tables(),
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows).take(rng.permutation(len(rows))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
