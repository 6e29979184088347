"""Regression metrics comparing predicted and actual values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, sqrt

from wearline.functions.numeric import divide, finite_sql

METRICS = ("r2", "rmse", "mae", "mape", "mse", "smape", "nrmse")

# Errors below this tolerance are treated as floating-point noise.
NEGLIGIBLE_ERROR = 1e-9


def compute_error_metrics(
    predictions: DataFrame, keys: Sequence[str], noise_floor: float = 0.0
) -> DataFrame:
    """Compute all ``METRICS`` from ``actual`` and ``predicted`` per group, in a single aggregation.

    Non-finite pairs are skipped, 0/0 terms are excluded from the percentage errors, and errors below ``noise_floor``
    count as 0. R-squared requires at least two rows; for a constant target it is 1 if the fit is perfect, else 0.
    The result also includes ``n_rows``, ``min_actual`` and ``max_actual``.
    """
    error = col("error")
    abs_actual = F.abs("actual")
    # Null out non-finite pairs instead of filtering: a filter would be pushed down and recompute every prediction.
    masked_actual_sql = f"if({finite_sql('actual')} AND {finite_sql('predicted')}, actual, NULL) AS actual"
    stats = (
        predictions.selectExpr(*keys, "predicted", masked_actual_sql)
        .selectExpr(
            "*",
            f"if(abs(actual - predicted) < {noise_floor}D, 0, abs(actual - predicted)) AS error",
        )
        .groupBy(*keys)
        .agg(
            expr("count(actual) AS n_rows"),
            expr("avg(error * error) AS mse"),
            expr("avg(error) AS mae"),
            (100 * avg(divide(error, abs_actual))).alias("mape"),
            (200 * avg(divide(error, abs_actual + F.abs("predicted")))).alias("smape"),
            expr("var_pop(actual) AS variance"),
            expr("min(actual) AS min_actual"),
            expr("max(actual) AS max_actual"),
        )
    )
    r2_sql = f"""
        CASE WHEN n_rows < 2 THEN NULL
             WHEN min_actual = max_actual THEN double(sqrt(mse) < {NEGLIGIBLE_ERROR})
             ELSE nanvl(1 - try_divide(mse, variance), NULL) END
    """
    derived = {
        "r2": expr(r2_sql),
        "rmse": sqrt("mse"),
        "nrmse": divide(sqrt("mse"), expr("max_actual - min_actual")),
    }
    return (
        stats.filter("n_rows > 0")
        .withColumns(derived)
        .select(*keys, "n_rows", *METRICS, "min_actual", "max_actual")
    )
