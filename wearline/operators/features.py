"""Physical and rolling-window features, built as pipelines of stages.

Order matters: a stage receives only the rows that earlier stages kept, and may depend on the columns they added.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, coalesce, expr, get, lag, lit

from wearline.functions.numeric import (
    column,
    divide,
    get_double_columns,
    nan_to_null,
    quote_identifier,
)
from wearline.functions.rolling import STATISTICS, RollingWindow, compute_rolling_stats
from wearline.operators.series import Series
from wearline.schema import MACHINE, READING_ID
from wearline.session import materialize

# Rolling windows up to this length use Spark window frames; longer ones are computed with NumPy.
MAX_FRAME_ROWS = 20


class Stage(ABC):
    """One step of a feature pipeline. Subclass it to add a custom stage."""

    # Whether a row's result depends on other rows of its series.
    reads_series: ClassVar[bool] = True

    @abstractmethod
    def apply(self, df: DataFrame, series: Series) -> DataFrame:
        """Add columns to ``df`` or filter its rows."""


@dataclass(frozen=True)
class DropIncomplete(Stage):
    """Drop rows with null or NaN in any column. Infinite values are kept."""

    reads_series = False

    def apply(self, df: DataFrame, series: Series) -> DataFrame:
        # ``dropna`` would be one predicate over all derived columns, which the optimizer expands exponentially.
        not_null_checks = [
            f"{quote_identifier(name)} IS NOT NULL" for name in df.columns
        ]
        return df.filter(
            " AND ".join(
                [
                    *not_null_checks,
                    *(
                        f"NOT isnan({quote_identifier(name)})"
                        for name in get_double_columns(df)
                    ),
                ]
            )
        )


@dataclass(frozen=True)
class Ratio(Stage):
    """Divide the product of the ``above`` columns by the product of the ``below`` columns."""

    name: str
    above: Sequence[str]
    below: Sequence[str]
    reads_series = False

    def value(self) -> Column:
        """Return the ratio expression, which is signed infinity for nonzero/0 and null where undefined."""
        return divide(
            *(
                expr(" * ".join(map(quote_identifier, names)))
                for names in (self.above, self.below)
            )
        )

    def apply(self, df: DataFrame, series: Series) -> DataFrame:
        return df.withColumn(self.name, self.value())


@dataclass(frozen=True)
class RatioToSeriesMean(Stage):
    """Divide a column by its per-series mean, computed over the rows remaining at this stage."""

    name: str
    source: str

    def apply(self, df: DataFrame, series: Series) -> DataFrame:
        value = column(self.source)
        df = series.with_aggregate(df, self.name, avg(value))
        return df.withColumn(self.name, divide(value, column(self.name)))


class WindowStage(Stage):
    """A stage whose output columns depend on a bounded number of preceding rows."""

    @property
    @abstractmethod
    def lookback(self) -> int:
        """The number of preceding rows required."""

    @abstractmethod
    def columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        """Return the output column expressions by name, given the window spec that orders a series."""

    def apply(self, df: DataFrame, series: Series) -> DataFrame:
        return series.windowed(df, self.lookback, self.columns)


@dataclass(frozen=True)
class Rolling(WindowStage):
    """Compute rolling statistics of a column, named ``<statistic>_<source>`` unless overridden in ``names``.

    With ``lagged`` the window ends before the current row, so a target cannot leak into its own features.
    """

    source: str
    statistics: Sequence[str]
    window: int = 50
    lagged: bool = False
    names: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if self.window < 1 or not set(self.statistics) <= set(STATISTICS):
            raise ValueError(
                f"A rolling stage needs a positive window and statistics among {', '.join(STATISTICS)}."
            )

    @property
    def lookback(self) -> int:
        return self.window if self.lagged else self.window - 1

    @property
    def outputs(self) -> list[str]:
        """The output column names."""
        return [
            (self.names or {}).get(stat, f"{stat}_{self.source}")
            for stat in self.statistics
        ]

    def columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        rolling_window = RollingWindow(
            column(self.source), window_spec, self.window, self.lagged
        )
        return dict(zip(self.outputs, map(rolling_window.statistic, self.statistics)))

    def apply(self, df: DataFrame, series: Series) -> DataFrame:
        return (
            super().apply(df, series)
            if self.window <= MAX_FRAME_ROWS
            else _apply_rolling_stages(df, series, [self])
        )


def _apply_rolling_stages(
    df: DataFrame, series: Series, stages: Sequence[Rolling]
) -> DataFrame:
    """Compute independent rolling stages in one vectorised pass."""
    settings = [
        (stage.source, stage.window, stage.statistics, stage.lagged, stage.lookback)
        for stage in stages
    ]

    def compute_batch(
        batch: pa.RecordBatch, n_preceding: np.ndarray
    ) -> Iterator[np.ndarray]:
        for source, window, statistics, lagged, lookback in settings:
            values = np.roll(
                batch[source].to_numpy(zero_copy_only=False).astype(float), int(lagged)
            )
            with np.errstate(all="ignore"):
                results = compute_rolling_stats(values, window, statistics)
            yield from (
                np.where(n_preceding >= lookback, result, np.nan) for result in results
            )

    output_cols = [name for stage in stages for name in stage.outputs]
    return series.swept(
        df, max(stage.lookback for stage in stages), output_cols, compute_batch
    )


@dataclass(frozen=True)
class BaselineDeviation(WindowStage):
    """Compute a column's deviation from its rolling mean or median, as selected by ``level``."""

    name: str
    source: str
    level: str = "mean"
    window: int = 10

    @property
    def lookback(self) -> int:
        return self.window - 1

    def columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        value = column(self.source)
        return {
            self.name: value
            - RollingWindow(value, window_spec, self.window).statistic(self.level)
        }


@dataclass(frozen=True)
class FirstDifference(WindowStage):
    """Compute the difference from the previous row, defaulting to 0 where undefined."""

    name: str
    source: str
    lookback = 1

    def columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        value = column(self.source)
        return {
            self.name: coalesce(
                nan_to_null(value - lag(value).over(window_spec)), lit(0.0)
            )
        }


@dataclass(frozen=True)
class Stability(WindowStage):
    """Compute the standard deviation over a short rolling window, defaulting to 0 where undefined."""

    name: str
    source: str
    window: int = 5

    @property
    def lookback(self) -> int:
        return self.window - 1

    def columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        rolling_std = RollingWindow(
            column(self.source), window_spec, self.window
        ).statistic("std")
        return {self.name: coalesce(rolling_std, lit(0.0))}


@dataclass(frozen=True)
class WindowStageGroup(WindowStage):
    """Compute independent window stages in one pass."""

    stages: Sequence[WindowStage]

    @property
    def lookback(self) -> int:
        return max(stage.lookback for stage in self.stages)

    def columns(self, window_spec: WindowSpec) -> dict[str, Column]:
        return {
            name: value
            for stage in self.stages
            for name, value in stage.columns(window_spec).items()
        }


RIG_MOTOR_LOAD = Ratio("rig_motor_load", ["motor_current", "voltage"], ["temperature"])
MOTOR_STAGES = (
    RIG_MOTOR_LOAD,
    Ratio("rig_motor_efficiency", ["motor_current", "voltage"], ["pressure"]),
    DropIncomplete(),
    BaselineDeviation("temperature_drift", "temperature", level="median"),
    DropIncomplete(),
)
HYDRAULIC_STAGES = (
    Ratio("flow_pressure", ["flow"], ["pressure"]),
    Ratio(
        "rig_hydraulic_efficiency", ["flow", "pressure"], ["motor_current", "voltage"]
    ),
    DropIncomplete(),
    BaselineDeviation("cavitation_index", "pressure"),
    DropIncomplete(),
)
ELECTRIC_STAGES = (
    DropIncomplete(),
    BaselineDeviation("voltage_imbalance", "voltage"),
    DropIncomplete(),
    RatioToSeriesMean("overcurrent", "motor_current"),
    Ratio("thermal_anomaly", ["temperature"], ["motor_current"]),
    DropIncomplete(),
)
RIG_STAGES = MOTOR_STAGES + HYDRAULIC_STAGES + ELECTRIC_STAGES

PUMP_DYNAMICS = WindowStageGroup(
    [
        FirstDifference("acceleration", "speed"),
        Stability("flow_stability", "instantaneous_flow"),
        Stability("power_stability", "raw_power"),
    ]
)
PUMP_STAGES = (
    PUMP_DYNAMICS,
    Ratio("motor_load", ["raw_power"], ["instantaneous_flow"]),
    Ratio("motor_efficiency", ["instantaneous_flow"], ["raw_power"]),
    Ratio("flow_resistance", ["headloss"], ["instantaneous_flow"]),
    Ratio("hydraulic_efficiency", ["instantaneous_flow"], ["integrated_flow"]),
    Ratio("power_speed_ratio", ["raw_power"], ["speed"]),
    Ratio("energy_loss", ["headloss"], ["raw_power"]),
    DropIncomplete(),
)
STAGES_BY_KIND = {"rig": RIG_STAGES, "pump": PUMP_STAGES}


def build_lagged_stages(target: str, window: int = 50) -> tuple[Stage, ...]:
    """Build stages that add five lagged rolling statistics of ``target`` and then drop incomplete rows."""
    return (
        Rolling(target, ["mean", "std", "max", "min", "rms"], window, lagged=True),
        DropIncomplete(),
    )


def derive_features(
    df: DataFrame, stages: Sequence[Stage], series: Series | None = None
) -> DataFrame:
    """Apply ``stages`` to every series. By default, a series is one machine's readings in arrival order."""

    def apply_stages(subset_df: DataFrame, subset_series: Series) -> DataFrame:
        shuffled = False
        for stage in stages:
            # A chunked series scans its input twice per stage, so materialize it to avoid recomputing earlier stages.
            if stage.reads_series and shuffled and subset_series.cuts:
                subset_df = materialize(subset_df)
            subset_df = stage.apply(subset_df, subset_series)
            shuffled |= stage.reads_series
        return subset_df

    series = series or Series.of(df)
    if sum(stage.reads_series for stage in stages) > 1:
        return series.separately(df, apply_stages)
    return apply_stages(df, series)


def compute_lagged_features(
    df: DataFrame, sensors: Sequence[str], statistics: Sequence[str], window: int = 50
) -> DataFrame:
    """Return one row per reading and sensor, with ``lag_<statistic>`` columns over the preceding ``window`` rows."""
    stages = [Rolling(sensor, statistics, window, lagged=True) for sensor in sensors]
    wide_df = _apply_rolling_stages(
        df.select(READING_ID, MACHINE, *map(quote_identifier, sensors)),
        Series.of(df),
        stages,
    )
    fields = ", ".join(f"lag_{stat} double" for stat in statistics)
    sensor_structs = ", ".join(
        f"CAST(struct({', '.join(map(quote_identifier, s.outputs))}) AS struct<{fields}>)"
        for s in stages
    )
    exploded_df = wide_df.selectExpr(
        READING_ID, MACHINE, f"posexplode_outer(array({sensor_structs}))"
    )
    return exploded_df.select(
        READING_ID, get(lit(list(sensors)), "pos").alias("sensor"), MACHINE, "col.*"
    )


class FeatureChain(Transformer):
    """A transformer that applies a sequence of feature stages as one step of a ``pyspark.ml.Pipeline``."""

    def __init__(
        self,
        stages: Sequence[Stage],
        keys: Sequence[str] = (MACHINE,),
        order: Sequence[str] = (READING_ID,),
    ):
        super().__init__()
        self.stages = stages
        self.keys = keys
        self.order = order

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive_features(
            dataset, self.stages, Series.of(dataset, self.keys, self.order)
        )
