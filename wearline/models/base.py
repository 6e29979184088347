"""Base classes shared by all regressors.

To add one, subclass ``Models`` with a new ``family`` name, and ``Candidate`` with the same name and your settings.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wearline.operators.series import Series
from wearline.workflow import Target, columns_of

DEFAULT_BINS = 256


@dataclass(frozen=True)
class Task:
    """A training specification: one model per target and value of ``keys``, or fleet-wide if ``keys`` is empty.

    Tree models discretize each predictor into ``bins`` quantile bins.
    """

    targets: tuple[Target, ...]
    keys: tuple[str, ...] = ()
    bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        if self.bins < 2:
            raise ValueError(f"Trees need at least two bins, not {self.bins}.")

    @property
    def columns(self) -> list[str]:
        """All target and predictor columns."""
        return columns_of(self.targets)

    @property
    def target_names(self) -> list[str]:
        """The target column names, in configured order."""
        return [target.name for target in self.targets]

    @property
    def width(self) -> int:
        """The number of predictors per target after padding with constants."""
        return max(1, *(len(target.predictors) for target in self.targets))

    @property
    def model_key(self) -> list[str]:
        """The columns that identify one fitted model."""
        return [*self.keys, "target", "model"]

    def carried(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` passed through to predictions: all except targets and predictors."""
        return [name for name in df.columns if name not in self.columns]

    def schema(self, df: DataFrame, fields: str) -> StructType:
        """Build a schema of the key columns, typed as in ``df``, followed by the DDL ``fields``."""
        return StructType(
            [*(df.schema[key] for key in self.keys), *StructType.fromDDL(fields)]
        )


@dataclass(frozen=True)
class Candidate:
    """A named regressor with its settings. Candidates of one ``family`` are fitted together and share their scans."""

    name: str
    family: ClassVar[str]


@dataclass(frozen=True)
class Models(ABC):
    """The fitted models of one family, stored in a ``table`` that includes the task's ``model_key`` columns.

    ``settings`` maps candidate names to small JSON-compatible values. Only the settings and the table are
    persisted, so prediction must not depend on any other state.
    """

    task: Task
    table: DataFrame
    settings: Mapping[str, Mapping] = field(default_factory=dict)

    family: ClassVar[str]
    # Whether ``predict`` returns materialized rows, so that rereading a subset is cheaper than calling it again.
    keeps_predictions: ClassVar[bool] = False
    families: ClassVar[dict[str, type[Models]]] = {}

    def __init_subclass__(cls, **kwargs):
        super().__init_subclass__(**kwargs)
        Models.families[cls.family] = cls

    @classmethod
    @abstractmethod
    def fit(
        cls, train_df: DataFrame, task: Task, candidates: Sequence[Candidate]
    ) -> Models:
        """Fit every candidate to every target. ``train_df`` must be finite in all of the task's columns."""

    @abstractmethod
    def predict(self, df: DataFrame, series: Series | None) -> DataFrame:
        """Return ``target``, ``model``, ``actual`` and ``predicted`` for each input row and applicable model.

        ``series`` describes ``df`` grouped by the task's keys, and is None for a fleet-wide task.
        """

    def weights(self) -> DataFrame | None:
        """Return the ``weight`` of each ``predictor`` in each model, or None if the family does not report weights."""
        return None

    def diagnostics(self) -> DataFrame | None:
        """Return each model's ``diagnostics`` map, for families whose fits may not converge."""
        return None

    def only(self, selected_keys: DataFrame) -> Models:
        """Filter to the models whose ``model_key`` appears in ``selected_keys``."""
        return replace(
            self, table=self.table.join(selected_keys, self.task.model_key, "left_semi")
        )

    def saved_in(self, directory: str) -> Models:
        """Save any artifacts besides the table to the unused ``directory`` and return models that refer to them."""
        return self
