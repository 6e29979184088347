"""Tests that each export writes to its output directory and that a rerun overwrites the previous output."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, load_valid_rows, r_squared
from wearline.jobs import (
    evaluate_candidate,
    export_blame,
    export_holdout,
    export_report,
    export_residuals,
)
from wearline.models import catalog
from wearline.queries.common import load_master_models, split_history
from wearline.queries.regressors import FLOW_TASK
from wearline.workflow import RIG_MASTER

READERS = {
    "csv": lambda path: pd.read_csv(path, sep=";"),
    "json": lambda path: pd.read_json(path, lines=True),
}


def read_current_export(store, name, file_format):
    paths = [
        path
        for directory in store.locations(name)
        for path in Path(directory).rglob(f"*.{file_format}")
    ]
    return pd.concat(map(READERS[file_format], paths))


@pytest.mark.parametrize(
    ("name", "file_format"),
    [("holdout", "csv"), ("residuals", "csv"), ("health", "json")],
)
def test_rerun_overwrites_previous_export(
    spark, awkward_fleet, tmp_path, name, file_format
):
    history_df = split_history(spark, awkward_fleet)
    models = load_master_models(spark, awkward_fleet)
    export = {
        "holdout": lambda df: export_holdout(
            df, FLOW_TASK, catalog.RIDGE, str(tmp_path)
        ),
        "residuals": lambda df: export_residuals(df, models, RIG_MASTER, str(tmp_path)),
        "health": lambda df: export_blame(df, models, RIG_MASTER, str(tmp_path)),
    }[name]
    first = read_current_export(export(history_df), name, file_format)
    second = read_current_export(
        export(history_df.where("equipment_id = 3")), name, file_format
    )
    assert first.equipment_id.nunique() > 1
    assert (
        second.equipment_id.tolist()
        == first.equipment_id[first.equipment_id == 3].tolist()
        != []
    )


def test_candidate_report_has_seven_metrics_for_both_splits(
    spark, small_fleet, tmp_path
):
    store = evaluate_candidate(
        split_history(spark, small_fleet), FLOW_TASK, catalog.GBT, str(tmp_path)
    )
    report = pd.read_parquet(*store.locations("report")).set_index("split")
    predictions = store.read("predictions").toPandas()
    assert len(predictions) == len(load_valid_rows(small_fleet, "rig_history")) and set(
        report.index
    ) == {"train", "test"}
    for split, pdf in predictions.groupby("split"):
        error = (pdf.actual - pdf.predicted).abs()
        expected = {
            "r2": r_squared(pdf.actual, pdf.predicted),
            "mse": (error**2).mean(),
            "rmse": np.sqrt((error**2).mean()),
            "nrmse": np.sqrt((error**2).mean()) / np.ptp(pdf.actual),
            "mae": error.mean(),
            "mape": 100 * (error / pdf.actual.abs()).mean(),
            "smape": 200 * (error / (pdf.actual.abs() + pdf.predicted.abs())).mean(),
        }
        assert report.loc[split, list(expected)].to_dict() == pytest.approx(expected)


def test_rerun_overwrites_previous_report(spark, small_fleet, tmp_path):
    for candidate in (catalog.LASSO, catalog.RIDGE):
        store = export_report(
            split_history(spark, small_fleet), FLOW_TASK, [candidate], str(tmp_path)
        )
    assert pd.read_parquet(*store.locations("report")).model.tolist() == [
        "ridge",
        "ridge",
    ]


def test_large_residual_exports_are_compressed_losslessly(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    history_df = split_history(spark, awkward_fleet)
    models = load_master_models(spark, awkward_fleet)
    plain_store = export_residuals(history_df, models, RIG_MASTER, f"{tmp_path}/plain")
    monkeypatch.setattr("wearline.plans.exports.MAX_PLAIN_READINGS", 10)
    gzip_store = export_residuals(history_df, models, RIG_MASTER, f"{tmp_path}/packed")
    assert_same_rows(
        gzip_store.read("residuals"), plain_store.read("residuals"), atol=0, rtol=0
    )
    gzip_pdf = pd.concat(map(READERS["csv"], tmp_path.rglob("*.csv.gz")))
    assert sorted(gzip_pdf.reading_id) == sorted(
        read_current_export(plain_store, "residuals", "csv").reading_id
    )
    gzip_size, plain_size = (
        sum(path.stat().st_size for path in tmp_path.rglob(pattern))
        for pattern in ("*.csv.gz", "*.csv")
    )
    assert gzip_size < 0.6 * plain_size
