import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import Pipeline

from tests.support import assert_same_rows, override_spark_conf
from wearline.functions.rolling import STATISTICS, compute_rolling_stats
from wearline.operators.features import (
    RIG_STAGES,
    FirstDifference,
    BaselineDeviation,
    DropIncomplete,
    FeatureChain,
    Ratio,
    Rolling,
    Stability,
    WindowStageGroup,
    derive_features,
    build_lagged_stages,
)
from wearline.schema import RIG_SENSORS
from wearline.sources.tables import read_table, create_small_dataframe

GAP = [None] * 4


def create_series_df(spark, values, col_name="x"):
    rows = [(reading_id, 1, value) for reading_id, value in enumerate(values)]
    return create_small_dataframe(
        spark, rows, f"reading_id bigint, equipment_id bigint, `{col_name}` double"
    )


@pytest.mark.parametrize(
    ("stages", "values", "expected"),
    [
        (
            [FirstDifference("y", "x")],
            [10, 13, 11, None, math.inf, math.inf, 1],
            [0, 3, -2, 0, 0, 0, -math.inf],
        ),
        ([Stability("y", "x")], [1, 2, 3, 4, 5], [0, 0, 0, 0, math.sqrt(2.5)]),
        (
            [BaselineDeviation("y", "x", "median"), DropIncomplete()],
            range(1, 11),
            [4.5],
        ),
        (
            [Rolling("x", ["mean"], 2)],
            [1, math.inf, 2, 3, 4],
            [None, None, None, 2.5, 3.5],
        ),
        ([Rolling("x", ["std"], 5)], [0.1] * 5, [*GAP, 0]),
        ([Rolling("x", ["skew"], 5)], [0.1] * 5, [*GAP, 0]),
        ([Rolling("x", ["kurt"], 5)], [0.1] * 5, [*GAP, -3]),
        ([Rolling("x", ["kurt"], 3)], [1, 2, 4, 8], GAP),
        ([Rolling("x", ["crest"], 2)], [-2, -2, 0, 0], [None, -1, 0, None]),
        ([Rolling("x", ["form"], 2)], [-2, -2, 2], [None, -1, math.inf]),
        (build_lagged_stages("x"), [3] * 50 + [99], [3]),
    ],
)
def test_feature_stages_on_small_series(spark, stages, values, expected):
    rows = (
        derive_features(create_series_df(spark, values), stages)
        .sort("reading_id")
        .collect()
    )
    assert [row[-1] for row in rows] == pytest.approx(expected)


@pytest.mark.filterwarnings("ignore:All-NaN slice")
@given(
    st.lists(
        st.one_of(
            st.integers(-50, 50).map(float), st.sampled_from([math.nan, math.inf])
        ),
        min_size=1,
    ),
    st.integers(4, 8),
)
def test_rolling_stats_match_pandas(values, size):
    stat_names = ["max", "min", "mean", "median", "std", "skew", "kurt"]
    with np.errstate(all="ignore"):
        rolling_stats = compute_rolling_stats(np.array(values), size, stat_names)
    for end in range(len(values)):
        window = pd.Series(values[max(end + 1 - size, 0) : end + 1])
        expected = [
            getattr(window.rolling(size), name)().iloc[-1] for name in stat_names
        ]
        np.testing.assert_allclose(
            [result[end] for result in rolling_stats], expected, atol=1e-6
        )


@pytest.mark.parametrize("lagged", [False, True])
def test_long_windows_match_window_functions_across_batches_and_chunks(
    spark, awkward_fleet, cut_finely, lagged
):
    readings_df = read_table(spark, awkward_fleet, "rig_readings")
    stage = Rolling("flow", list(STATISTICS), 25, lagged)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert_same_rows(
            derive_features(readings_df, [stage]),
            derive_features(readings_df, [WindowStageGroup([stage])]),
            atol=1e-7,
        )


def test_rig_stages_shuffle_once_and_drop_27_warmup_rows_per_rig(spark, capsys):
    sensor_exprs = [
        f"{index + 1} + id % 7 / 10 AS {name}" for index, name in enumerate(RIG_SENSORS)
    ]
    df = spark.range(100).selectExpr(
        "id AS reading_id", "id % 2 AS equipment_id", *sensor_exprs
    )
    features_df = derive_features(df, RIG_STAGES)
    features_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert features_df.count() == 100 - 2 * 27


def test_feature_chain_runs_in_ml_pipeline_with_special_character_columns(spark):
    stages = [
        Ratio("One.", ["Flow (l.min)"], ["Flow (l.min)"]),
        Rolling("Flow (l.min)", ["max"], 30),
        DropIncomplete(),
    ]
    df = create_series_df(spark, range(31), "Flow (l.min)")
    result_df = Pipeline(stages=[FeatureChain(stages)]).fit(df).transform(df)
    assert sorted(tuple(row)[2:] for row in result_df.collect()) == [
        (29, 1, 29),
        (30, 1, 30),
    ]


def test_rolling_rejects_unknown_statistics():
    with pytest.raises(ValueError, match="statistics among"):
        Rolling("flow", ["mode"])
