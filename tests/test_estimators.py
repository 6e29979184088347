"""Tests for using MLlib regressors as candidate models."""

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import spark_partition_id

from wearline.models import Task, estimators
from wearline.workflow import Target


def test_estimator_receives_all_rows_in_size_bounded_partitions(spark, monkeypatch):
    partition_sizes = []

    class SpyRegression(LinearRegression):
        def _fit(self, dataset):
            partition_sizes.extend(
                row["count"]
                for row in dataset.groupBy(spark_partition_id()).count().collect()
            )
            return super()._fit(dataset)

    monkeypatch.setattr(estimators, "MAX_PARTITION_ROWS", 100)
    df = spark.range(0, 1000, 1, 1).selectExpr("double(id) AS x", "2D * id AS y")
    task = Task((Target("y", ("x",)),))
    candidate = estimators.EstimatorAdapter("line", SpyRegression())
    assert estimators.EstimatorModels.fit(
        df, task, [candidate]
    ).weights().first().weight == pytest.approx(2)
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 100
