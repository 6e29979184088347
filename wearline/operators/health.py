"""Health evaluation from residuals: discrepancy scores, per-target contributions and alarm onset detection.

A residual table has one row per reading and model, with ``model_id``, ``target`` and ``deviation``. A *scope* is
the list of grouping columns for one health result, such as machine, machine and day, or snapshot and agent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    struct,
    transform,
    trim,
    when,
)

from wearline.functions.numeric import divide
from wearline.operators.series import Series
from wearline.schema import MACHINE, READ_AT, READING_ID
from wearline.sources.tables import create_small_dataframe

GREEN = "green"
RED = "red"


@dataclass(frozen=True)
class AlarmPolicy:
    """Alarm settings. A discrepancy above ``threshold`` is red.

    Onset detection uses batches of ``batch_rows`` rows and requires at least ``min_onset_rows`` rows per series.
    """

    threshold: float = 3.0
    batch_rows: int = 20
    min_onset_rows: int = 10

    def status(self, discrepancy: Column) -> Column:
        """Return green or red, or null for a null discrepancy so that missing data is not reported as healthy."""
        return when(discrepancy <= self.threshold, GREEN).when(
            discrepancy > self.threshold, RED
        )


DEFAULT_POLICY = AlarmPolicy()


def is_red() -> Column:
    """Return a predicate that is true where ``status`` is red."""
    return col("status") == RED


def with_batch_numbers(
    df: DataFrame, series: Series, batch_size: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``batch_no`` for every ``batch_size`` rows of a series. The last batch may be partial."""
    numbered_df = series.numbered(series.pinned(df), within)
    return numbered_df.selectExpr(
        "* EXCEPT (row_no, series_rows)", f"(row_no - 1) div {batch_size:d} AS batch_no"
    )


def sum_deviations(residuals: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Sum deviations per scope and model, treating nulls as 0, and record the row count and reading range."""
    return residuals.groupBy(*scope, "model_id", "target").agg(
        expr("count(*) AS n_rows"),
        expr("coalesce(sum(deviation), 0) AS total_deviation"),
        expr(f"min({READING_ID}) AS first_reading_id"),
        expr(f"max({READING_ID}) AS last_reading_id"),
        expr(f"min_by({READ_AT}, {READING_ID}) AS first_read_at"),
        expr(f"max_by({READ_AT}, {READING_ID}) AS last_read_at"),
    )


def evaluate_health(
    residuals: DataFrame, scope: Sequence[str], policy: AlarmPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per scope with ``discrepancy``, ``status`` and target ``weights``, largest contribution first.

    The discrepancy is the square root of the mean per-target total deviation. It is not normalized by row count,
    so it grows with the number of rows evaluated and should be interpreted alongside ``n_rows``.
    """
    return _evaluate_totals(sum_deviations(residuals, scope), scope, policy)


def _evaluate_totals(
    totals: DataFrame, scope: Sequence[str], policy: AlarmPolicy
) -> DataFrame:
    range_columns = (
        "n_rows",
        "first_reading_id",
        "last_reading_id",
        "first_read_at",
        "last_read_at",
    )
    health_df = totals.groupBy(*scope).agg(
        *(expr(f"max({name}) AS {name}") for name in range_columns),
        expr("count(*) AS n_targets"),
        expr("sum(total_deviation) AS deviation_sum"),
        expr("sqrt(avg(total_deviation)) AS discrepancy"),
        expr(
            "sort_array(collect_list(struct(-total_deviation, model_id, target, total_deviation))) AS weights"
        ),
    )

    def to_weight_struct(entry: Column) -> Column:
        total = entry["total_deviation"]
        weight = 100 * divide(total, col("deviation_sum"))
        return struct(
            entry["target"].alias("target"),
            total.alias("total_deviation"),
            weight.alias("weight"),
        )

    return health_df.withColumns(
        {
            "status": policy.status(col("discrepancy")),
            "weights": transform("weights", to_weight_struct),
        }
    ).selectExpr(
        "*", "weights[0].target AS top_target", "weights[0].weight AS top_weight"
    )


def evaluate_health_with_onset(
    residuals: DataFrame, scope: Sequence[str], policy: AlarmPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate health per scope, adding ``n_red_batches`` and the first red batch as ``onset``.

    ``residuals`` must have a ``batch_no`` column. Deviations are summed once per batch and then rolled up, so a
    single pass produces both batch-level and overall results.
    """
    rollup_df = (
        sum_deviations(residuals, [*scope, "batch_no"])
        .withColumn("batch_no", expr("explode(array(batch_no, NULL))"))
        .groupBy(*scope, "batch_no", "model_id", "target")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(total_deviation) AS total_deviation"),
            expr("min(first_reading_id) AS first_reading_id"),
            expr("max(last_reading_id) AS last_reading_id"),
            expr("min_by(first_read_at, first_reading_id) AS first_read_at"),
            expr("max_by(last_read_at, last_reading_id) AS last_read_at"),
        )
    )
    overall_struct = (
        "struct(n_rows, discrepancy, status, weights, top_target, top_weight)"
    )
    batch_struct = (
        "struct(batch_no, first_reading_id, first_read_at, last_read_at, weights)"
    )
    return (
        _evaluate_totals(rollup_df, [*scope, "batch_no"], policy)
        .filter(isnull("batch_no") | is_red())
        .groupBy(*scope)
        .agg(
            expr(
                f"any_value({overall_struct}) FILTER (WHERE batch_no IS NULL) AS whole"
            ),
            expr("count(batch_no) AS n_red_batches"),
            expr(f"min_by({batch_struct}, batch_no) AS onset"),
        )
        .selectExpr(
            *scope,
            "whole.*",
            "n_red_batches",
            f"if(whole.n_rows >= {policy.min_onset_rows:d}, onset, NULL) AS onset",
        )
    )


def get_onset_totals(health_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one row per onset and target, with the time range and total deviation of the first red batch."""
    return health_df.selectExpr(
        *scope,
        "onset.batch_no",
        "onset.first_read_at AS onset_from",
        "onset.last_read_at AS onset_to",
        "inline(onset.weights)",
    ).select(*scope, "target", "batch_no", "onset_from", "onset_to", "total_deviation")


def collect_status_by_agent(health_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per evaluation, with a map from each evaluated agent to its status."""
    return health_df.groupBy(*keys).agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(agent, status)))) AS statuses"
        )
    )


def common_batch_size(batch_sizes: Sequence[int]) -> int:
    """Return the greatest common divisor of ``batch_sizes``, the base batch size for ``count_alarms``."""
    return math.gcd(*batch_sizes)


def count_alarms(
    residuals: DataFrame, batch_sizes: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    """Count batches, red batches and machines with alarms for every batch size and threshold.

    ``residuals`` must be batched by ``common_batch_size``. Only the batch totals are exploded across the settings.
    """
    base_batch_size = common_batch_size(batch_sizes)
    batches = (
        evaluate_health(residuals, [MACHINE, "batch_no"])
        .withColumn("batch_size", explode(lit(list(batch_sizes))))
        .groupBy(
            MACHINE, "batch_size", expr(f"batch_no * {base_batch_size} div batch_size")
        )
        .agg(expr("sqrt(sum(deviation_sum) / max(n_targets)) AS discrepancy"))
    )
    machine_counts = (
        batches.withColumn(
            "threshold", explode(lit([float(value) for value in thresholds]))
        )
        .groupBy("batch_size", "threshold", MACHINE)
        .agg(
            expr("count(*) AS n_batches"),
            expr("count_if(discrepancy > threshold) AS n_red"),
        )
        .drop(MACHINE)
    )
    zero_counts = create_small_dataframe(
        residuals.sparkSession,
        [
            (size, float(threshold), 0, 0)
            for size in batch_sizes
            for threshold in thresholds
        ],
        machine_counts.schema,
    )
    return (
        machine_counts.unionByName(zero_counts)
        .groupBy("batch_size", "threshold")
        .agg(
            expr("sum(n_batches) AS n_batches"),
            expr("sum(n_red) AS n_red_batches"),
            expr("count_if(n_red > 0) AS n_red_machines"),
        )
    )


def summarize_by_site(
    health_df: DataFrame, equipment: DataFrame, kind: str
) -> DataFrame:
    """Aggregate machine health by site. Registered machines of ``kind`` with no health result count as unknown."""
    machines = (
        health_df.withColumn("judged", lit(True))
        .join(equipment, MACHINE, "full")
        .filter(col("judged") | (col("kind") == kind))
    )
    worst_machine_sql = f"min_by({MACHINE}, struct(-discrepancy, {MACHINE})) FILTER (WHERE discrepancy IS NOT NULL)"
    return machines.groupBy(lower(trim("site")).alias("site")).agg(
        count("*").alias("n_machines"),
        count_if(is_red()).alias("n_red"),
        count_if(col("status") == GREEN).alias("n_green"),
        count_if(isnull("status")).alias("n_unknown"),
        expr(worst_machine_sql).alias("worst_equipment_id"),
        F.max("discrepancy").alias("worst_discrepancy"),
    )
