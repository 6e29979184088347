"""Check physical plans when no table is small enough to broadcast, as on a large fleet."""

import re

import pytest

from tests.support import override_spark_conf
from wearline.queries import features, health, linear, preparation


@pytest.fixture
def plan_of(spark, awkward_fleet, capsys):
    def explain(query):
        with override_spark_conf(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.maxMetadataStringLength": 999,
            },
        ):
            query(spark, awkward_fleet).explain()
        return capsys.readouterr().out

    return explain


def test_rolling_statistic_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<reading_id:bigint,equipment_id:bigint,flow:double>"
        in plan_of(features.rolling_crest)
    )


def test_rule_sets_are_applied_without_a_shuffle(plan_of):
    assert "Exchange" not in plan_of(preparation.agent_filtering)


def test_all_targets_are_fitted_from_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(linear.fit_lasso)
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and "partial_covar_pop" in plan
    )


def test_batching_scoring_and_onset_detection_share_one_readings_shuffle(plan_of):
    assert plan_of(health.anomaly_onset).count("Exchange") == 2


def test_onset_detection_aggregates_residuals_before_explode(plan_of):
    plan = plan_of(health.anomaly_onset)
    assert plan.index("explode(array(batch_no") < plan.index("partial_sum(deviation")


@pytest.mark.parametrize(
    "query",
    [
        health.batch_health,
        health.site_health_summary,
        preparation.filter_replay,
        linear.pooled_versus_own_models,
    ],
)
def test_chunked_series_join_on_chunk_key_without_cross_join(
    plan_of, cut_finely, query
):
    plan = plan_of(query)
    assert re.search(r"SortMergeJoin \[equipment_id#\w+, _piece_", plan)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
