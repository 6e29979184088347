"""Tests for the shuffle volume, partitioning and output size of diagnosis jobs."""

import re

import pytest

from tests.support import assert_same_rows, override_spark_conf
from wearline.operators.series import Series
from wearline.queries import health
from wearline.sources.store import Store


@pytest.fixture(params=[-1, 10 << 20], ids=["shuffled models", "broadcast models"])
def stock_session(spark, request):
    settings = {
        "autoBroadcastJoinThreshold": request.param,
        "requireAllClusterKeysForCoPartition": "true",
    }
    with override_spark_conf(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        yield spark


def shuffles_readings_per_agent(plan):
    return re.search(
        r"hashpartitioning\(equipment_id#\w+, _piece_\w+#\w+, agent#\w+, \d+\).*\n.*read_at",
        plan,
    )


def test_readings_are_not_shuffled_per_agent(
    stock_session, awkward_fleet, cut_finely, capsys, monkeypatch
):
    materialize = health.materialize
    monkeypatch.setattr(
        health, "materialize", lambda df: df.explain() or materialize(df)
    )
    health.subsystem_fault_order(stock_session, awkward_fleet).explain()
    plan = capsys.readouterr().out
    assert "partial_sum(deviation" in plan and not shuffles_readings_per_agent(plan)


def test_store_encodes_sequential_ids_and_timestamps_compactly(spark, tmp_path):
    df = spark.range(50_000).selectExpr(
        "id AS reading_id", "CAST(timestamp_seconds(id) AS timestamp_ntz) AS read_at"
    )
    with Store(spark, str(tmp_path)).commit() as commit:
        assert_same_rows(commit.replace("residuals", df), df)
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000


def test_partitions_are_not_coalesced_before_row_replication(spark):
    df = spark.range(100).selectExpr("id AS equipment_id", "id AS reading_id")
    assert (
        Series(("equipment_id",), ("reading_id",), tasks=7)
        .gathered(df)
        .rdd.getNumPartitions()
        == 7
    )
