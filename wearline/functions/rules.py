"""Filter predicates for threshold rules. A rule never passes with a missing value or threshold, or an unknown sensor."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, forall, isnan, lit, when

from wearline.functions.numeric import column
from wearline.workflow import Rule

# Recognized comparison operators. Any other operator string is treated as equality.
GREATER_THAN = "Greater than"
LESS_THAN = "Less than"


def _passes_threshold(value: Column, op: Column, threshold: Column) -> Column:
    comparison = (
        when(op == GREATER_THAN, value > threshold)
        .when(op == LESS_THAN, value < threshold)
        .otherwise(value == threshold)
    )
    return comparison & ~isnan(value) & ~isnan(threshold)


def passes_rules(rules: Iterable[Rule], sensors: Collection[str]) -> Column:
    """Build a predicate that requires every rule to pass. Constant folding makes it eligible for predicate pushdown."""
    predicate = lit(True)
    for rule in rules:
        if rule.sensor not in sensors or rule.threshold is None:
            return lit(False)
        predicate &= _passes_threshold(
            column(rule.sensor), lit(rule.op or ""), lit(float(rule.threshold))
        )
    return predicate


def passes_saved_rules(rules: Column, sensors: Collection[str]) -> Column:
    """Check that each row passes every rule in its array of (sensor, op, threshold) structs. A null array passes."""

    def passes_rule(rule: Column) -> Column:
        sensor_name = rule["sensor"]
        value = coalesce(
            *(when(sensor_name == sensor, column(sensor)) for sensor in sensors)
        )
        return _passes_threshold(value, rule["op"], rule["threshold"]).eqNullSafe(True)

    return rules.isNull() | forall(rules, passes_rule)
