"""Two baselines outside the default candidate set. They use only public extension points, so they double as examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, create_map, explode, lit

from wearline.functions.numeric import quote_identifier
from wearline.models.base import Candidate, Models, Task
from wearline.models.linear import Linear, LinearModels
from wearline.operators.series import Series
from wearline.schema import MACHINE
from wearline.session import materialize
from wearline.workflow import Target


def _compute_fleet_means(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    return dict(
        zip(
            columns,
            train_df.selectExpr(
                *(f"avg({quote_identifier(name)})" for name in columns)
            ).first(),
        )
    )


class Quadratic(Candidate):
    """Least squares on the predictors, their squares and their pairwise products."""

    family = "quadratic"


def _product_terms(target: Target) -> dict[str, tuple[str, str]]:
    return {
        " * ".join(pair): pair
        for pair in combinations_with_replacement(sorted(target.predictors), 2)
    }


def _add_quadratic_features(
    df: DataFrame, task: Task, means: Mapping[str, float | None]
) -> tuple[DataFrame, Task]:
    """Add quadratic terms. Mean-centring the factors gives an equivalent model with well-conditioned equations."""
    centred = {
        name: f"({quote_identifier(name)} - double('{mean or 0.0!r}'))"
        for name, mean in means.items()
    }
    pairs = {
        name: pair
        for target in task.targets
        for name, pair in _product_terms(target).items()
    }
    products = [
        f"{centred[first]} * {centred[second]} AS {quote_identifier(name)}"
        for name, (first, second) in pairs.items()
    ]
    targets = tuple(
        Target(target.name, (*target.predictors, *_product_terms(target)))
        for target in task.targets
    )
    return df.selectExpr("*", *products), replace(task, targets=targets)


@dataclass(frozen=True)
class QuadraticModels(Models):
    """Linear models over the expanded predictors. ``settings`` stores the means used for centring."""

    family = "quadratic"

    @classmethod
    def fit(
        cls, train_df: DataFrame, task: Task, candidates: Sequence[Candidate]
    ) -> QuadraticModels:
        means = _compute_fleet_means(train_df, task.columns)
        linear = LinearModels.fit(
            *_add_quadratic_features(train_df, task, means),
            [Linear(candidate.name) for candidate in candidates],
        )
        return cls(
            task, linear.table, {candidate.name: means for candidate in candidates}
        )

    def predict(self, df: DataFrame, series: Series | None) -> DataFrame:
        df, task = _add_quadratic_features(
            df, self.task, next(iter(self.settings.values()))
        )
        return LinearModels(task, self.table).predict(df, series)


class MachineMean(Candidate):
    """Predicts the machine's training mean of the target, or the fleet mean for machines without training rows."""

    family = "machine_mean"


@dataclass(frozen=True)
class MachineMeanModels(Models):
    """One mean per machine and target. ``settings`` stores the fleet-wide means."""

    family = "machine_mean"

    @classmethod
    def fit(
        cls, train_df: DataFrame, task: Task, candidates: Sequence[Candidate]
    ) -> MachineMeanModels:
        model_names = [candidate.name for candidate in candidates]
        means = (
            train_df.unpivot(
                MACHINE,
                list(map(quote_identifier, task.target_names)),
                "target",
                "actual",
            )
            .groupBy(MACHINE, "target")
            .agg(avg("actual").alias("own_mean"))
            .withColumn("model", explode(lit(model_names)))
        )
        return cls(
            task,
            materialize(means),
            dict.fromkeys(
                model_names, _compute_fleet_means(train_df, task.target_names)
            ),
        )

    def predict(self, df: DataFrame, series: Series | None) -> DataFrame:
        fleet_means = create_map(
            *(
                lit(x)
                for entry in next(iter(self.settings.values())).items()
                for x in entry
            )
        )
        unpivoted = df.unpivot(
            self.task.carried(df),
            list(map(quote_identifier, self.task.target_names)),
            "target",
            "actual",
        )
        unpivoted = unpivoted.withColumn("model", explode(lit(list(self.settings))))
        # A per-machine task has no fleet-wide model to fall back on.
        join_type = "inner" if series else "left"
        joined = (series or Series.of(df)).join(
            unpivoted, self.table, join_type, also_on=["target", "model"]
        )
        return joined.withColumn(
            "predicted", coalesce("own_mean", fleet_means[col("target")])
        )
