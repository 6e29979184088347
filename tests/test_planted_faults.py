"""End-to-end tests on synthetic plants with injected faults of known type, location and onset."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from wearline.jobs import diagnose_from_files, diagnose_with_own_winners, train_workflow
from wearline.models import catalog
from wearline.workflow import REGRESSION, Agent, Target, Workflow, WorkflowError

HEADINGS = {
    "motor_current": "Current",
    "flow": "Flow",
    "rig_motor_load": "Motor load",
    "flow_pressure": "Flow/bar",
}
AGENTS = (
    Agent(
        "Master", (Target("temperature", ("Current",)), Target("Flow", ("Current",)))
    ),
    Agent("Motors", (Target("Motor load", ("Current",)),)),
    Agent("Hydraulics", (Target("Flow/bar", ("Current",)),)),
)
CANDIDATES = {
    REGRESSION: [catalog.RIDGE, replace(catalog.GBT, n_trees=60), catalog.KNN]
}
WARM_UP_ROWS = 27


def generate_rig_log(seed, gain=30.0, leak_start=None):
    """Generate a rig log with flow proportional to current squared and an optional leak from row ``leak_start``."""
    current = np.random.default_rng(seed).uniform(3, 5, 207)
    log = pd.DataFrame(
        {
            "Date": pd.date_range("2025-03-01", periods=207, freq="min"),
            "Current": current,
        }
    )
    log = log.assign(
        pressure=2.0,
        temperature=50 + current,
        thermocouple=20.0,
        voltage=230.0,
        Flow=gain * current**2,
    )
    log.loc[log.index >= (leak_start or len(log)), "Flow"] = -gain * 10
    return log


def write_log_csv(base_dir, machine, log, name="log"):
    path = base_dir / f"equipment_id={machine}" / f"{name}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    log.to_csv(path, sep=";", index=False)


def statuses(store, key="equipment_id"):
    return {row[key]: row.statuses for row in store.read("summary").collect()}


@pytest.fixture
def plant(tmp_path):
    """Return a workflow for two rigs of very different scale. The smaller one leaks from its fourth batch on."""
    for machine, gain, leak_start in ((1, 30.0, WARM_UP_ROWS + 60), (2, 900.0, None)):
        write_log_csv(tmp_path / "history", machine, generate_rig_log(machine, gain))
        write_log_csv(
            tmp_path / "readings",
            machine,
            generate_rig_log(10 + machine, gain, leak_start),
        )
    workflow = Workflow(AGENTS, str(tmp_path / "plant"), "rig", headings=HEADINGS)
    return workflow.reading_from(str(tmp_path / "history"), str(tmp_path / "readings"))


def test_per_machine_best_models_detect_leak_and_onset(spark, plant):
    models, results = diagnose_with_own_winners(spark, plant, CANDIDATES)
    assert statuses(results) == {
        1: {"Master": "red", "Motors": "green", "Hydraulics": "red"},
        2: {"Master": "green"},
    }
    master = (
        results.read("diagnosis").where("equipment_id = 1 AND agent = 'Master'").first()
    )
    assert (master.top_target, master.onset_from) == (
        "Flow",
        generate_rig_log(0).Date[WARM_UP_ROWS + 60],
    )
    assert "ridge" not in {
        row.model
        for row in models["Master"].read("winners").where("target = 'Flow'").collect()
    }
    assert [row.n_rows for row in results.read("coverage").collect()] == [
        207 - WARM_UP_ROWS
    ] * 6


def test_csv_input_produces_residual_files_with_plant_specific_names(
    spark, plant, tmp_path
):
    write_log_csv(tmp_path / "readings", 3, generate_rig_log(3))
    input_dirs = (str(tmp_path / "history"), str(tmp_path / "readings"))
    results = diagnose_from_files(
        spark, plant, *input_dirs, {REGRESSION: [catalog.RIDGE]}
    )
    assert [statuses(results)[machine]["Master"] for machine in (1, 2, 3)] == [
        "red",
        "green",
        None,
    ]
    files = [
        path
        for out_dir in results.locations("residuals")
        for path in Path(out_dir).glob("*=Hydraulics/*/*.csv")
    ]
    residuals = pd.concat(pd.read_csv(path, sep=";") for path in files).sort_values(
        "reading_id"
    )
    assert residuals.reading_id.tolist() == list(range(2 + WARM_UP_ROWS, 209))
    assert residuals.actual.to_numpy() == pytest.approx(
        generate_rig_log(11, 30.0, WARM_UP_ROWS + 60).Flow[WARM_UP_ROWS:] / 2
    )


def test_missing_heading_or_master_agent_fails_before_writing_output(
    spark, plant, tmp_path
):
    input_dirs = (str(tmp_path / "history"), str(tmp_path / "readings"))
    with pytest.raises(WorkflowError, match="missing_heading 'Bar'"):
        diagnose_from_files(
            spark, replace(plant, headings={**HEADINGS, "pressure": "Bar"}), *input_dirs
        )
    with pytest.raises(WorkflowError, match="no agent named 'Master'"):
        diagnose_with_own_winners(spark, replace(plant, agents=plant.agents[1:]))
    assert not (tmp_path / "plant").exists()
