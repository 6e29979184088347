import math

import numpy as np
import pytest

from tests.support import run_sql
from wearline.operators.health import (
    AlarmPolicy,
    evaluate_health_with_onset,
    with_batch_numbers,
)
from wearline.operators.metrics import compute_error_metrics
from wearline.operators.series import Series
from wearline.queries import health, health_sql
from wearline.sources.tables import create_small_dataframe


def evaluate_health(spark, deviations, policy=AlarmPolicy()):
    df = create_small_dataframe(
        spark,
        list(enumerate(deviations, start=1)),
        "reading_id bigint, deviation double",
    )
    df = df.selectExpr(
        "*",
        "1 AS equipment_id",
        "reading_id AS read_at",
        "1 AS model_id",
        "'flow' AS target",
    )
    batched_df = with_batch_numbers(df, Series.of(df), policy.batch_rows)
    return evaluate_health_with_onset(batched_df, ["equipment_id"], policy).first()


@pytest.mark.parametrize(
    ("deviations", "discrepancy", "status", "onset"),
    [
        ([1] * 9, 3, "green", None),
        ([1] * 10, math.sqrt(10), "red", (1, 10)),
        ([0.25] * 40, math.sqrt(10), "red", None),
        ([100] * 9, 30, "red", None),
        ([0] * 44 + [100], 10, "red", (41, 45)),
        ([None] * 20 + [math.inf] * 40, math.inf, "red", (21, 40)),
    ],
    ids=[
        "at the threshold",
        "just above",
        "no red batch",
        "too short",
        "short last batch",
        "infinite",
    ],
)
def test_health_status_and_fault_onset(spark, deviations, discrepancy, status, onset):
    result = evaluate_health(spark, deviations)
    assert (result.discrepancy, result.status) == (pytest.approx(discrepancy), status)
    assert (
        result.onset and (result.onset.first_read_at, result.onset.last_read_at)
    ) == onset


def test_perfect_predictions_have_no_fault_attribution(spark):
    result = evaluate_health(spark, [0] * 30)
    assert (result.discrepancy, result.status, result.top_weight) == (0, "green", None)


def test_alarm_policy_is_configurable(spark):
    result = evaluate_health(
        spark, [0, 0, 2, 0], AlarmPolicy(threshold=1, batch_rows=2, min_onset_rows=4)
    )
    assert (result.status, result.onset.batch_no) == ("red", 1)


def test_error_metrics_handle_degenerate_targets(spark):
    cases = {
        "lone": [(1, 2)],
        "perfect": [(0, 0), (0, 0)],
        "missed": [(0, 1), (0, 0), (math.inf, 1)],
    }
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    metrics_df = compute_error_metrics(
        create_small_dataframe(
            spark, rows, "name string, actual double, predicted double"
        ),
        ["name"],
    )
    assert {
        row.name: (row.n_rows, row.r2, row.mape, row.smape, row.nrmse)
        for row in metrics_df.collect()
    } == {
        "lone": (1, None, 100, pytest.approx(200 / 3), math.inf),
        "perfect": (2, 1, None, None, None),
        "missed": (2, 0, math.inf, 200, math.inf),
    }


def test_deviation_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    residuals = run_sql(health_sql.RESIDUAL_EXPORT, data_dir).to_pandas()
    deviations = residuals[np.isfinite(residuals.deviation)].groupby("target").deviation
    summaries = health.deviation_quantiles(spark, data_dir).collect()
    assert len(summaries) == deviations.ngroups
    for row in summaries:
        values = np.sort(deviations.get_group(row.target))
        assert (row.n_values, row.max_deviation) == (
            len(values),
            pytest.approx(values[-1]),
        )
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [
                math.floor((quantile - 0.001) * len(values)),
                math.ceil((quantile + 0.001) * len(values)),
            ]
            low, high = values[np.clip(ranks, 1, len(values)) - 1]
            assert low * (1 - 1e-7) <= estimate <= high * (1 + 1e-7)
