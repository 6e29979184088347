"""Score readings with linear models stored as table rows, entirely inside the JVM.

A model row has a ``target``, an ``intercept`` and ``terms`` of (predictor, coefficient). Column names are resolved
once per model, so scoring a reading only requires a dot product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from wearline.functions.numeric import (
    get_double_columns,
    finite_sql,
    quote_identifier,
    relative_deviation,
)
from wearline.functions.rules import passes_rules
from wearline.operators.series import Series
from wearline.schema import MACHINE
from wearline.workflow import Agent, Rule


def _resolve_coefficients(models: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``terms`` into one coefficient per column. The intercept is null if any term cannot be evaluated."""
    indexed_models = models.withColumn("_known", lit(list(columns))).selectExpr(
        "* EXCEPT (terms, _known)",
        "array_position(_known, target) AS _target",
        "transform(terms, term -> struct(array_position(_known, term.predictor) AS slot, term.coefficient)) AS terms",
    )
    coefficient_exprs = [
        f"aggregate(filter(terms, term -> term.slot = {slot}), double(NULL), "
        f"(total, term) -> coalesce(total, 0) + term.coefficient) AS _coefficient_{slot}"
        for slot in range(1, len(columns) + 1)
    ]
    return indexed_models.selectExpr(
        "* EXCEPT (terms, intercept)",
        "if(forall(terms, term -> term.slot > 0 AND term.coefficient IS NOT NULL), intercept, NULL) AS _intercept",
        *coefficient_exprs,
    )


def predict_linear(
    df: DataFrame, models: DataFrame, series: Series | None, also_on: Sequence[str] = ()
) -> DataFrame:
    """Return one row per reading and model of its series, with ``actual`` and ``predicted``.

    If ``series`` is None, the models are fleet-wide, one per configured target and candidate, and are broadcast.
    Values that depend on an unknown column or a null term are null.
    """
    columns = get_double_columns(df)
    resolved_models = _resolve_coefficients(models, columns)
    if series:
        joined_df = series.join(df, resolved_models, also_on=also_on)
    else:
        joined_df = df.withColumn("target", explode(lit(columns))).join(
            broadcast(resolved_models), "target"
        )
    slots = list(enumerate(map(quote_identifier, columns), start=1))
    when_clauses = " ".join(f"WHEN {slot} THEN {name}" for slot, name in slots)
    dot_product = " + ".join(
        f"if(_coefficient_{slot} IS NULL, 0, _coefficient_{slot} * {name})"
        for slot, name in slots
    )
    temp_columns = ", ".join(
        ["_target", "_intercept", *(f"_coefficient_{slot}" for slot, _ in slots)]
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({temp_columns})",
        f"CASE _target {when_clauses} END AS actual",
        f"nanvl(_intercept + {dot_product}, NULL) AS predicted",
    )


def with_deviation(predictions: DataFrame) -> DataFrame:
    """Add each prediction's ``deviation``, scaled by its model's ``min_value`` and ``max_value``."""
    input_columns = map(col, ("actual", "predicted", "min_value", "max_value"))
    return predictions.withColumn("deviation", relative_deviation(*input_columns))


def compute_linear_residuals(
    df: DataFrame, models: DataFrame, series: Series | None
) -> DataFrame:
    """Run ``predict_linear`` and add the ``deviation`` column."""
    return with_deviation(predict_linear(df, models, series))


def compute_agent_residuals(
    df: DataFrame, models: DataFrame, agent: Agent, series: Series
) -> DataFrame:
    """Compute residuals with the agent's stored ``models``. ``df`` must contain only rows usable by that agent."""
    return compute_linear_residuals(
        df, models.filter(col("agent") == agent.name), series
    )


@dataclass(frozen=True)
class StoredAgents:
    """Agents defined by a table of per-machine linear models and their configured rules."""

    models: DataFrame
    rules: Mapping[str, Sequence[Rule]] = field(default_factory=dict)

    def assigned_to(self, evaluations: DataFrame, series: Series) -> DataFrame:
        """Join each evaluation to every ``agent`` that has models for its machine."""
        return series.join(evaluations, self.models.select(MACHINE, "agent").distinct())

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Drop sensor and feature columns that are not referenced by any model or rule."""
        columns = get_double_columns(df)
        names_df = self.models.selectExpr(
            "explode(concat(array(target), coalesce(terms.predictor, array()))) AS name"
        )
        model_columns = {
            row.name
            for row in names_df.filter(col("name").isin(columns)).distinct().collect()
        }
        rule_columns = {rule.sensor for rules in self.rules.values() for rule in rules}
        return (
            df.drop(*(set(columns) - model_columns - rule_columns))
            if model_columns
            else df
        )

    def admit(self, df: DataFrame, series: Series) -> DataFrame:
        """Join each row to every ``agent`` whose rules it passes and whose targets and predictors are all finite."""
        columns = get_double_columns(df)
        model_columns = expr(
            "flatten(collect_list(array_prepend(terms.predictor, target)))"
        )
        required_df = (
            self.models.groupBy(MACHINE, "agent")
            .agg(model_columns.alias("named"), lit(columns).alias("known"))
            .filter("size(array_except(named, known)) = 0")
            .selectExpr(
                MACHINE,
                "agent",
                "transform(known, name -> array_contains(named, name)) AS _needs",
            )
        )
        all_finite = " AND ".join(
            f"(NOT _needs[{index}] OR {finite_sql(name)})"
            for index, name in enumerate(columns)
        )
        return (
            series.join(df, required_df)
            .filter(all_finite)
            .filter(self._in_regime(columns))
            .drop("_needs")
        )

    def residuals(self, usable_df: DataFrame, series: Series) -> DataFrame:
        """Score rows from ``admit`` with their agent's models, adding ``actual``, ``predicted`` and ``deviation``."""
        return with_deviation(
            predict_linear(usable_df, self.models, series, also_on=["agent"])
        )

    def _in_regime(self, columns: Sequence[str]) -> Column:
        predicate = lit(True)
        for agent, rules in self.rules.items():
            if rules:
                predicate &= (col("agent") != agent) | passes_rules(rules, columns)
        return predicate
