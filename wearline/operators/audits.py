"""Validation checks for configurations, stored models and sensor ranges, run before or alongside a diagnosis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    get,
    inline,
    isnull,
    lit,
    struct,
)

from wearline.functions.numeric import quote_identifier
from wearline.operators.series import Series
from wearline.schema import COLUMNS_BY_KIND, MACHINE, MASTER
from wearline.sources.tables import create_small_dataframe
from wearline.workflow import REGRESSION, SEMI_SUPERVISED, TIME_SERIES, Workflow


def validate_configuration(
    agents: DataFrame,
    targets: DataFrame,
    filters: DataFrame,
    columns_by_kind: Mapping[str, Sequence[str]] = COLUMNS_BY_KIND,
) -> DataFrame:
    """Return configuration issues as distinct (workflow, agent, problem, item) rows. Strings must match exactly."""
    null_string = lit(None).cast("string")

    def build_issues(df: DataFrame, problem: str, item: Column) -> DataFrame:
        return df.select(
            "workflow", "agent", lit(problem).alias("problem"), item.alias("item")
        )

    def find_invalid_values(name: str, *allowed: str) -> DataFrame:
        return build_issues(
            agents.filter(isnull(name) | ~col(name).isin(*allowed)), name, col(name)
        )

    known_columns = [
        (kind, name) for kind, names in columns_by_kind.items() for name in names
    ]
    model_columns = targets.selectExpr(
        "agent_id",
        "explode(array_prepend(coalesce(predictors, array()), target)) AS item",
    )
    unknown_columns = agents.join(
        model_columns.union(filters.select("agent_id", "sensor")), "agent_id"
    ).join(
        create_small_dataframe(
            agents.sparkSession, known_columns, "kind string, item string"
        ),
        ["kind", "item"],
        "left_anti",
    )
    no_master_df = (
        agents.groupBy("workflow")
        .agg(bool_or(col("agent") == MASTER).alias("led"))
        .filter("NOT led")
    )
    no_predictors_df = agents.join(
        targets.filter("predictors IS NULL OR size(predictors) = 0"), "agent_id"
    )
    issues = [
        build_issues(
            no_master_df.withColumn("agent", null_string), "no_master", null_string
        ),
        find_invalid_values("training_type", SEMI_SUPERVISED),
        find_invalid_values("model_type", REGRESSION, TIME_SERIES),
        build_issues(
            agents.join(targets, "agent_id", "left_anti"), "no_targets", null_string
        ),
        build_issues(no_predictors_df, "no_predictors", col("target")),
        build_issues(unknown_columns, "unknown_column", col("item")),
    ]
    return reduce(DataFrame.union, issues).distinct()


def audit_model_coverage(
    readings: DataFrame, models: DataFrame, workflow: Workflow
) -> DataFrame:
    """Return configured targets whose stored model is missing, uses different predictors or has an invalid range.

    Only machines that appear in ``readings`` are checked.
    """
    target_structs = [
        struct(
            lit(agent.name),
            lit(target.name),
            lit(list(target.predictors)).cast("array<string>"),
        )
        for agent in workflow.agents
        for target in agent.targets
    ]
    configured_targets = array(*target_structs).cast(
        "array<struct<agent string, target string, predictors array<string>>>"
    )
    problem_sql = """
        CASE WHEN model_id IS NULL THEN 'missing_model'
             WHEN NOT terms.predictor <=> predictors THEN 'other_predictors'
             WHEN NOT (max_value - min_value > 0 AND max_value - min_value < double('inf')) THEN 'bad_range' END
    """
    return (
        readings.groupBy(MACHINE)
        .agg(count("*").alias("n_readings"))
        .select("*", inline(configured_targets))
        .join(models, [MACHINE, "agent", "target"], "left")
        .selectExpr(
            MACHINE, "agent", "target", f"{problem_sql} AS problem", "n_readings"
        )
        .dropna(subset="problem")
    )


def count_out_of_range_readings(
    history: DataFrame, readings: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Return the healthy range in ``history`` per machine and target, with counts of readings below and above it."""
    indexed_targets = list(enumerate(map(quote_identifier, targets)))
    ranges = history.groupBy(MACHINE).agg(
        count("*").alias("n_history"),
        *(
            expr(f"{agg_func}({name}) AS {agg_func}_{index}")
            for index, name in indexed_targets
            for agg_func in ("min", "max")
        ),
    )
    counts = (
        Series.of(readings)
        .join(readings, ranges)
        .groupBy(MACHINE)
        .agg(
            count("*").alias("n_rows"),
            *(
                expr(f"count_if({name} < min_{index}) AS below_{index}")
                for index, name in indexed_targets
            ),
            *(
                expr(f"count_if({name} > max_{index}) AS above_{index}")
                for index, name in indexed_targets
            ),
        )
    )
    template = "{i} AS position, min_{i} AS min_value, max_{i} AS max_value, below_{i} AS n_below, above_{i} AS n_above"
    target_structs = ", ".join(
        f"struct({template.format(i=index)})" for index, _ in indexed_targets
    )
    return (
        ranges.join(counts, MACHINE, "left")
        .selectExpr(MACHINE, "n_history", "n_rows", f"inline(array({target_structs}))")
        .withColumn("target", get(lit(list(targets)), "position"))
        .fillna(0, ["n_rows", "n_below", "n_above"])
        .select(
            MACHINE,
            "target",
            "n_history",
            "min_value",
            "max_value",
            "n_rows",
            "n_below",
            "n_above",
        )
    )
