"""End-to-end tests for training and diagnosis."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import yaml
from pyspark.ml.regression import DecisionTreeRegressor

from tests.support import assert_same_rows, load_valid_rows
from wearline.cli import main
from wearline.models import catalog
from wearline.models.baselines import MachineMean, Quadratic
from wearline.models.estimators import EstimatorAdapter
from wearline.models.registry import ModelNotFoundError, TrainedAgent, get_agent_store
from wearline.operators.splits import hash_split
from wearline.plans import training
from wearline.queries import linear, preparation, regressors
from wearline.queries.common import FLOW_AGENT
from wearline.schema import COLUMNS_BY_KIND
from wearline.sources.store import Store
from wearline.sources.tables import load_agents, read_table
from wearline.workflow import REGRESSION, RIG_MASTER, Workflow

FAST_CANDIDATES = {REGRESSION: [catalog.LINEAR]}


def assert_valid_leaderboard(leaderboard, expected_counts):
    assert leaderboard.groupby("agent").size().to_dict() == expected_counts
    for _, candidates in leaderboard.groupby(["agent", "target"]):
        assert candidates.test_r2[candidates.is_best].tolist() == [
            candidates.test_r2.max()
        ]
        assert (
            candidates[["n_train", "n_test", "min_value", "max_value"]].nunique() == 1
        ).all()
        train_r2 = candidates.set_index("model").train_r2.filter(
            ["linear", "ridge", "lasso", "elastic_net"]
        )
        assert train_r2.empty or train_r2.linear >= train_r2.max() - 1e-9


@pytest.mark.parametrize(
    ("candidate", "per_machine"),
    [
        (catalog.LASSO, True),
        (catalog.FOREST, False),
        (catalog.SVR, True),
        (catalog.KNN, True),
        (Quadratic("quadratic"), False),
        (MachineMean("machine_mean"), False),
        (EstimatorAdapter("mllib_tree", None), False),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_reloaded_best_model_reproduces_holdout_predictions(
    spark, awkward_fleet, tmp_path, candidate, per_machine
):
    if isinstance(candidate, EstimatorAdapter):
        candidate = replace(candidate, estimator=DecisionTreeRegressor())
    history_df = read_table(spark, awkward_fleet, "rig_history")
    store = training.train_agent(
        history_df, FLOW_AGENT, str(tmp_path), [candidate], per_machine=per_machine
    )
    holdout_df = store.read("holdout").select("reading_id", "model", "predicted")
    scored_df = TrainedAgent.load(spark, str(tmp_path), "Master").score(history_df)
    assert holdout_df.count() > 100
    assert_same_rows(
        scored_df.join(holdout_df, "reading_id", "left_semi").select(
            *holdout_df.columns
        ),
        holdout_df,
    )


def test_partial_retraining_overwrites_only_retrained_machines(
    spark, awkward_fleet, tmp_path
):
    history_df = read_table(spark, awkward_fleet, "rig_history")

    def train_and_score(train_df, subdir="shared"):
        candidates = [catalog.RIDGE, catalog.KNN]
        training.train_agent(
            train_df, FLOW_AGENT, f"{tmp_path}/{subdir}", candidates, per_machine=True
        )
        scored_df = TrainedAgent.load(spark, f"{tmp_path}/{subdir}", "Master").score(
            history_df
        )
        return scored_df.select(
            "equipment_id", "reading_id", "model", "predicted", "deviation"
        )

    before_df = train_and_score(history_df)
    unchanged_holdout_df = (
        get_agent_store(spark, f"{tmp_path}/shared", "Master")
        .read("holdout")
        .where("equipment_id NOT IN (3, 10)")
    )
    overhauled_df = history_df.where("equipment_id = 3").withColumn(
        "flow", history_df.flow + 10
    )
    short_history_df = history_df.where("equipment_id = 10").limit(3)
    after_df = train_and_score(overhauled_df.union(short_history_df))
    expected_df = before_df.where("equipment_id NOT IN (3, 10)").union(
        train_and_score(overhauled_df, "alone")
    )
    assert_same_rows(after_df, expected_df)
    shared_df, isolated_df = (
        get_agent_store(spark, f"{tmp_path}/{name}", "Master").read("holdout")
        for name in ("shared", "alone")
    )
    assert_same_rows(shared_df, unchanged_holdout_df.union(isolated_df))


def test_refit_stored_agent_is_idempotent(spark, awkward_fleet, tmp_path):
    store = training.init_model_store(
        read_table(spark, awkward_fleet, "stored_models"), str(tmp_path)
    )
    versions = []
    for _ in range(2):
        training.refit_stored_agent(
            store, read_table(spark, awkward_fleet, "rig_history"), FLOW_AGENT
        )
        versions.append(store.read("models").drop("terms"))
    assert_same_rows(*versions)


def test_scoring_uses_saved_filter_and_range(spark, fleet):
    scored_pdf = (
        regressors.model_store_roundtrip(spark, fleet)
        .toPandas()
        .sort_values("reading_id")
    )
    flow_range = np.ptp(load_valid_rows(fleet, "rig_history").flow)
    assert (
        scored_pdf.actual.tolist()
        == load_valid_rows(fleet, "rig_readings").flow.tolist()
    )
    assert (
        scored_pdf.predicted == scored_pdf.predicted_before
    ).all() and scored_pdf.deviation.median() < 0.005
    np.testing.assert_allclose(
        scored_pdf.deviation,
        ((scored_pdf.actual - scored_pdf.predicted) / flow_range) ** 2,
    )


def test_missing_models_raise_model_not_found(spark, small_fleet, tmp_path):
    with pytest.raises(ModelNotFoundError, match="has not been trained"):
        TrainedAgent.load(spark, str(tmp_path), "Master")
    empty_df = read_table(spark, small_fleet, "rig_history").where("flow > 1e9")
    assert (
        training.train_agent(empty_df, FLOW_AGENT, str(tmp_path), split=hash_split)
        .read("report")
        .isEmpty()
    )
    with pytest.raises(ModelNotFoundError, match="no model of .'flow'."):
        TrainedAgent.load(spark, str(tmp_path), "Master")


def test_failure_keeps_previous_models_and_restart_skips_completed_agents(
    spark, small_fleet, tmp_path, monkeypatch
):
    agents = (FLOW_AGENT, replace(FLOW_AGENT, name="Second"))
    workflow = Workflow(agents, str(tmp_path)).reading_from(
        f"{small_fleet}/rig_history.parquet"
    )
    original_train_agent = training.train_agent

    def get_commit_counts():
        return [
            get_agent_store(spark, str(tmp_path), agent.name).commits
            for agent in agents
        ]

    def fail_on_second_agent(df, agent, *args, **kwargs):
        if agent.name == "Second":
            raise RuntimeError("stopped")
        return original_train_agent(df, agent, *args, **kwargs)

    training.train_workflow(spark, workflow, FAST_CANDIDATES)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(training, "train_agent", fail_on_second_agent)
        training.train_workflow(spark, workflow, FAST_CANDIDATES)
    assert get_commit_counts() == [2, 1] and TrainedAgent.load(
        spark, str(tmp_path), "Second"
    )
    training.train_workflow(spark, workflow, FAST_CANDIDATES)
    assert get_commit_counts() == [2, 2]


def test_example_workflow_is_valid():
    config = yaml.safe_load(
        (Path(__file__).parents[1] / "examples" / "rig_workflow.yaml").read_text()
    )
    workflow = Workflow.from_dict(config)
    assert workflow.agent("Master").without_paths() == RIG_MASTER
    assert (
        workflow.without_faulty_agents(COLUMNS_BY_KIND[workflow.raw_kind]) == workflow
    )


def test_agent_validation_matches_table_audit(spark, data_dir):
    tables = [
        read_table(spark, data_dir, name)
        for name in ("agents", "agent_targets", "agent_filters")
    ]
    agents = load_agents(*tables)
    agent_problems = {
        (row.workflow, row.agent, *problem)
        for row in tables[0].collect()
        for problem in agents[row.agent_id].problems(COLUMNS_BY_KIND.get(row.kind, ()))
    }
    assert agent_problems == set(
        map(
            tuple,
            preparation.validate_workflows(spark, data_dir)
            .dropna(subset="agent")
            .collect(),
        )
    )


def test_cli_trains_and_diagnoses_single_machine_from_csv(spark, tmp_path):
    rng = np.random.default_rng(0)
    current = rng.uniform(1, 5, 200)
    healthy_pdf = pd.DataFrame(
        {
            "Date": pd.date_range("2025-03-01", periods=200, freq="min"),
            "Current": current,
        }
    )
    healthy_pdf["Flow (l.min)"], healthy_pdf["Motor load"] = (
        30 * current + rng.normal(size=200),
        current**2,
    )
    faulty_pdf = healthy_pdf.assign(
        Current=3.0,
        **{"Flow (l.min)": np.repeat([90.0, -200.0], 100), "Motor load": 9.0},
    )
    (tmp_path / "inbox").mkdir()
    healthy_pdf.to_csv(tmp_path / "healthy.csv", sep=";", index=False)
    faulty_pdf.to_csv(tmp_path / "inbox" / "faulty.csv", sep=";", index=False)
    paths = {"df_train": f"{tmp_path}/healthy.csv", "df_predict": f"{tmp_path}/inbox"}
    base_config = {"training_type": "Semi Supervised", **paths}
    master_config = {
        "variables": {"Flow (l.min)": ["Current"]},
        "filters": {"Current": ["Greater than", 2]},
    }
    agents = {
        "Master": {**base_config, "model_type": "Regression", **master_config},
        "Motors": {
            **base_config,
            "model_type": "Time Series",
            "variables": {"Motor load": ["Current"]},
        },
    }
    config_path = tmp_path / "workflow.yaml"
    config_path.write_text(
        yaml.safe_dump(
            {"System": {"save_repo": f"{tmp_path}/plant"}, "Workflow": agents}
        )
    )

    main(["train", str(config_path), "--trees", "forest=10"])
    main(["diagnose", str(config_path)])
    result_store = Store(spark, f"{tmp_path}/plant/results")
    (summary,) = [
        json.loads(path.read_text())
        for path in Path(*result_store.locations("summary")).glob("*.json")
    ]
    assert summary["statuses"] == {"Master": "red", "Motors": "green"}
    assert result_store.read("onsets").first().onset_from == faulty_pdf.Date[100]

    healthy_pdf[healthy_pdf.columns[::-1]].to_csv(
        tmp_path / "inbox" / "later.csv", sep=";", index=False
    )
    (tmp_path / "inbox" / "silent.csv").write_text("Date;Current\n")
    # Synthetic malformed records in a file with a quoted header.
    dirty_lines = [
        '"Date";"Current";"Flow (l.min)";"Motor load"',
        '2025-05-01;"3";90;9',
        "2025-05-01;3,5;90;9",
        "reboot",
    ]
    (tmp_path / "inbox" / "dirty.csv").write_text(
        "\n".join([*dirty_lines, "yesterday;3;90;9"])
    )
    (tmp_path / "inbox" / "mistyped.csv").write_text("Date;Curent\n2025-05-01;3\n")
    main(["diagnose", str(config_path), "--live", "--files-per-batch", "3"])
    result_store = Store(spark, f"{tmp_path}/plant/live_results")
    assert result_store.commits == 2
    assert {
        (Path(row.snapshot_id).stem, row.line_no, row.verdict)
        for row in result_store.read("quarantine").collect()
    } == {
        ("dirty", 3, "bad_number"),
        ("dirty", 4, "bad_width"),
        ("dirty", 5, "bad_date"),
        ("mistyped", 2, "bad_header"),
    }
    live_summaries = result_store.read("summary").collect()
    assert {Path(row.snapshot_id).stem: row.statuses for row in live_summaries} == {
        "faulty": summary["statuses"],
        "later": {"Master": "green"},
        "silent": {"Master": None},
        "dirty": {"Master": "green"},
        "mistyped": {"Master": None},
    }
