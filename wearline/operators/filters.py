"""Filter readings by an agent's rules or a machine's saved rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    size,
    when,
)

from wearline.functions.numeric import (
    all_finite,
    column,
    get_double_columns,
    nan_to_null,
    quote_identifier,
)
from wearline.functions.rules import passes_rules, passes_saved_rules
from wearline.operators.series import Series
from wearline.schema import MACHINE, READ_AT, RULES_TYPE
from wearline.sources.tables import create_small_dataframe
from wearline.workflow import Agent, Rule, columns_of


def is_usable(df: DataFrame, agent: Agent) -> Column:
    """Return a predicate for rows in the agent's operating regime with finite values in every column its models use."""
    available_cols = get_double_columns(df)
    required_cols = columns_of(agent.targets)
    if not set(required_cols) <= set(available_cols):
        return lit(False)
    return passes_rules(agent.rules, available_cols) & all_finite(required_cols)


def filter_usable_rows(df: DataFrame, agent: Agent) -> DataFrame:
    """Return the rows that ``agent`` can use for training or scoring."""
    return df.filter(is_usable(df, agent))


def explode_by_rule_set(
    df: DataFrame, rule_sets: Mapping[int, Sequence[Rule]]
) -> DataFrame:
    """Emit each row once per matching rule set, tagged with its ``agent_id``, in one scan and without a join."""
    sensors = get_double_columns(df)
    matched_ids = [
        when(passes_rules(rules, sensors), agent_id)
        for agent_id, rules in rule_sets.items()
    ]
    return df.withColumn(
        "agent_id", explode(array(*matched_ids).cast("array<bigint>"))
    ).dropna(subset="agent_id")


def build_rule_sets_table(
    spark: SparkSession, rule_sets: Mapping[int, Sequence[Rule]]
) -> DataFrame:
    """Convert rule sets to the (agent_id, saved_filters) DataFrame that ``apply_saved_filters`` expects."""
    rows = [
        (agent_id, [astuple(rule) for rule in rules])
        for agent_id, rules in rule_sets.items()
    ]
    return create_small_dataframe(
        spark, rows, f"agent_id bigint, saved_filters {RULES_TYPE}"
    )


def apply_saved_filters(
    df: DataFrame, filters_df: DataFrame, join_key: str = MACHINE
) -> DataFrame:
    """Keep the rows that pass the ``saved_filters`` stored for their ``join_key``, and replace NaN with null."""
    sensors = get_double_columns(df)
    nonempty_filters_df = filters_df.select(join_key, "saved_filters").filter(
        size("saved_filters") > 0
    )
    return (
        Series.of(df, [join_key])
        .join(df, nonempty_filters_df, "left")
        .filter(passes_saved_rules(col("saved_filters"), sensors))
        .withColumns({sensor: nan_to_null(column(sensor)) for sensor in sensors})
        .select(*map(quote_identifier, df.columns))
    )


def count_dropped_rows_by_reason(df: DataFrame, agent: Agent) -> DataFrame:
    """Count each machine's readings by the first reason ``agent`` drops them, along with usable and total counts."""
    sensors = columns_of(agent.targets)
    any_missing_sql = " OR ".join(
        f"{name} IS NULL OR isnan({name})" for name in map(quote_identifier, sensors)
    )
    row_status = (
        when(isnull(READ_AT) | expr(any_missing_sql), "incomplete")
        .when(~all_finite(sensors), "infinite")
        .when(is_usable(df, agent), "usable")
        .otherwise("unloaded")
    )
    counts = [
        count_if(col("fate") == status).alias(f"n_{status}")
        for status in ("incomplete", "infinite", "unloaded", "usable")
    ]
    return (
        df.withColumn("fate", row_status)
        .groupBy(MACHINE)
        .agg(count("*").alias("n_readings"), *counts)
    )
