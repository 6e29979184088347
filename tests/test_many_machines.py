"""Tests for fitting per-machine models on a fleet of machines with short histories."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, override_wearline_conf
from tests.test_iterative_models import create_training_df
from wearline.models import Task, catalog
from wearline.models.readings import (
    LocalDataset,
    TargetProfile,
    TargetBlock,
    TargetView,
)
from wearline.models.tournament import run_model_selection
from wearline.operators.splits import hash_split
from wearline.workflow import Target

EDGES = np.tile([*np.linspace(0.02, 0.98, 49), np.inf], (3, 1))
TREES = [
    replace(learner, n_trees=min(learner.n_trees, 40))
    for learner in (*catalog.TREE_CANDIDATES, *catalog.BOOSTED_CANDIDATES)
]


def make_case(n_rows, scale=1.0):
    rng = np.random.default_rng(n_rows)
    values = rng.random((3, n_rows))
    label = scale * (np.sin(6 * values[0]) + values[1] + rng.normal(0, 0.5, n_rows))
    profile = TargetProfile(
        TargetView([0, 1, 2], 3, label.mean()),
        n_rows,
        EDGES,
        1 / 12,
        label.min(),
        label.max(),
    )
    bins = EDGES[0].searchsorted(values).astype(np.uint8)
    seeds = rng.integers(0, 2**63, n_rows, np.uint64)
    return LocalDataset(profile, TargetBlock(values, bins, label - label.mean(), seeds))


def test_unselected_models_are_fully_reported_but_not_stored(spark):
    rng = np.random.default_rng(1)
    machines = np.r_[np.arange(600) % 6, [6], [7] * 900]
    x = rng.normal(size=(len(machines), 2))
    y = np.where(machines % 2, x[:, 0] ** 2, x[:, 0] + x[:, 1]) + rng.normal(
        0, 0.05, len(x)
    )
    df = hash_split(
        create_training_df(spark, x, np.where(machines == 5, 3.0, y), machines)
    )
    task = Task((Target("y", ("a", "b")), Target("b", ("y",))), ("equipment_id",))
    candidates = [
        replace(catalog.BAGGING, n_trees=3, max_depth=4),
        catalog.LINEAR,
        replace(catalog.GBT, n_trees=2),
    ]
    with override_wearline_conf(spark, minBlockRows=100):
        full, best_only = (
            run_model_selection(df, task, candidates, 1e-9, keep_losers=keep)
            for keep in (True, False)
        )
    assert_same_rows(best_only.report, full.report)
    assert_same_rows(best_only.holdout(), full.holdout())
    assert_same_rows(best_only.families[0].weights(), full.families[0].weights())
    stored_df = best_only.families[0].table.where(
        "basis IS NOT NULL AND target = 'y' AND equipment_id < 5"
    )
    assert_same_rows(
        stored_df.select("equipment_id", "model"),
        pd.DataFrame({"equipment_id": [1, 3], "model": "bagging"}),
    )


def test_machine_with_only_test_rows_gets_no_models(spark):
    x = np.random.default_rng(2).normal(size=(40, 2))
    df = create_training_df(spark, x, x[:, 0], np.r_[[0] * 30, 1:11])
    df = df.withColumn("split", expr("if(reading_id < 25, 'train', 'test')"))
    task = Task((Target("y", ("a", "b")),), ("equipment_id",))
    report = run_model_selection(
        df, task, [catalog.TREE], keep_losers=False
    ).report.collect()
    assert {(row.equipment_id, row.split, row.n_rows) for row in report} == {
        (0, "train", 25),
        (0, "test", 5),
    }
