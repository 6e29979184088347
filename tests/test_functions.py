import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import override_spark_conf
from wearline.functions.numeric import all_finite, divide
from wearline.functions.rules import passes_rules
from wearline.operators.filters import (
    apply_saved_filters,
    build_rule_sets_table,
    filter_usable_rows,
)
from wearline.sources.tables import read_table, create_small_dataframe
from wearline.workflow import RIG_MASTER, Rule

SPECIAL_VALUES = (3.0, -2.0, 0.0, -0.0, math.inf, -math.inf, math.nan, None)


@pytest.mark.parametrize("ansi", [True, False])
def test_divide_follows_ieee_but_returns_null_for_nan(spark, ansi):
    pairs_df = create_small_dataframe(
        spark,
        list(itertools.product(SPECIAL_VALUES, SPECIAL_VALUES)),
        "a double, b double",
    )
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}), np.errstate(
        all="ignore"
    ):
        for a, b, quotient in pairs_df.withColumn(
            "quotient", divide(col("a"), col("b"))
        ).collect():
            expected = np.float64(a) / np.float64(b)
            assert quotient == (None if np.isnan(expected) else expected), (a, b)


def test_all_finite_excludes_infinity_nan_and_null(spark):
    df = create_small_dataframe(
        spark, [(value,) for value in SPECIAL_VALUES], "`odd.name` double"
    )
    assert [row[0] for row in df.filter(all_finite(["odd.name"])).collect()] == [
        3.0,
        -2.0,
        0.0,
        -0.0,
    ]


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        (Rule("current", "Greater than", 2), [3.0, math.inf]),
        (Rule("current", "Less than", 2), [1.0]),
        (Rule("current", "At least", 2), [2.0]),
        (Rule("current", None, math.inf), [math.inf]),
        (Rule("current", "Less than", math.nan), []),
        (Rule("current", "Greater than", None), []),
        (Rule("Current", "Greater than", 0), []),
    ],
)
def test_configured_and_saved_rules_filter_identically(spark, rule, kept):
    rows = [
        (1, reading_id, value)
        for reading_id, value in enumerate([1.0, 2.0, 3.0, math.inf, math.nan, None])
    ]
    df = create_small_dataframe(
        spark, rows, "agent_id bigint, reading_id bigint, current double"
    )
    saved_filter_df = apply_saved_filters(
        df, build_rule_sets_table(spark, {1: [rule]}), "agent_id"
    )
    for result_df in (df.filter(passes_rules([rule], ["current"])), saved_filter_df):
        assert sorted(row.current for row in result_df.collect()) == kept


def test_rule_and_finiteness_predicates_are_pushed_down(spark, fleet, capsys):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        filter_usable_rows(read_table(spark, fleet, "rig_history"), RIG_MASTER).explain(
            "formatted"
        )
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "GreaterThan(motor_current,2.0)" in pushed_filters
        and "LessThan(flow,Infinity)" in pushed_filters
    )
