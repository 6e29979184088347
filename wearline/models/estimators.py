"""Adapter for using any MLlib regressor as a model selection candidate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from wearline.functions.numeric import quote_identifier
from wearline.models.base import Candidate, Models, Task
from wearline.operators.series import Series
from wearline.session import run_concurrently, materialize
from wearline.sources.tables import create_small_dataframe
from wearline.workflow import Target

# MLlib caches a copy of each partition that is many times its size on disk, and scans all of it in every pass.
MAX_PARTITION_ROWS = 500_000

_KEY_SCHEMA = "target string, model string"


@dataclass(frozen=True)
class EstimatorAdapter(Candidate):
    """A fleet-wide ``pyspark.ml`` estimator or pipeline that reads ``features`` and ``label`` and outputs ``prediction``."""

    estimator: Estimator
    family = "estimator"


def _select_inputs(
    df: DataFrame, target: Target, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    predictors = [
        f"{quote_identifier(name)} AS _input_{index}"
        for index, name in enumerate(target.predictors)
    ]
    return df.selectExpr(
        *passthrough_cols, *predictors, f"{quote_identifier(target.name)} AS label"
    )


def _repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition if any partition exceeds ``MAX_PARTITION_ROWS``."""
    total_rows, max_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    if not total_rows or max_rows <= MAX_PARTITION_ROWS:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        df.repartition(cores * (total_rows // (cores * MAX_PARTITION_ROWS) + 1))
    )


def _fit(
    train: DataFrame, target: Target, candidate: EstimatorAdapter
) -> PipelineModel:
    input_df = _select_inputs(train, target)
    assembler = VectorAssembler(inputCols=input_df.columns[:-1], outputCol="features")
    return Pipeline(stages=[assembler, candidate.estimator.copy()]).fit(input_df)


@dataclass(frozen=True)
class EstimatorModels(Models):
    """One MLlib pipeline per target and candidate. Once they are saved, the table has the ``path`` of each."""

    unsaved: Mapping[tuple[str, str], PipelineModel] = field(default_factory=dict)
    family = "estimator"

    @classmethod
    def fit(
        cls, train: DataFrame, task: Task, candidates: Sequence[EstimatorAdapter]
    ) -> EstimatorModels:
        if task.keys:
            raise ValueError(
                "MLlib fits one model per job, so its estimators compete fleet-wide only."
            )
        spark = train.sparkSession
        pairs = (
            []
            if train.isEmpty()
            else [
                (target, candidate)
                for target in task.targets
                for candidate in candidates
            ]
        )
        train = _repartition_if_oversized(train)
        pipelines = run_concurrently(
            spark, [partial(_fit, train, *pair) for pair in pairs]
        )
        model_keys = [(target.name, candidate.name) for target, candidate in pairs]
        return cls(
            task,
            create_small_dataframe(spark, model_keys, _KEY_SCHEMA),
            unsaved=dict(zip(model_keys, pipelines)),
        )

    @cached_property
    def pipelines(self) -> dict[tuple[Target, str], PipelineModel]:
        """The fitted pipelines, keyed by target and candidate name."""
        targets = dict(zip(self.task.target_names, self.task.targets))
        return {
            (targets[row.target], row.model): self.unsaved.get((row.target, row.model))
            or PipelineModel.load(row.path)
            for row in self.table.collect()
        }

    def predict(self, df: DataFrame, series: Series | None) -> DataFrame:
        passthrough_cols = list(map(quote_identifier, self.task.carried(df)))
        empty_df = df.selectExpr(
            *passthrough_cols,
            "'' AS target",
            "'' AS model",
            "0D AS actual",
            "0D AS predicted",
        ).limit(0)
        prediction_dfs = [
            pipeline.transform(_select_inputs(df, target, passthrough_cols)).select(
                *passthrough_cols, lit(target.name), lit(name), "label", "prediction"
            )
            for (target, name), pipeline in self.pipelines.items()
        ]
        return reduce(DataFrame.union, prediction_dfs, empty_df)

    def weights(self) -> DataFrame:
        rows = []
        for (target, name), pipeline in self.pipelines.items():
            model = pipeline.stages[-1]
            values = getattr(
                model, "coefficients", getattr(model, "featureImportances", None)
            )
            if values is not None:
                rows += [
                    (target.name, name, *entry)
                    for entry in zip(target.predictors, values.toArray())
                ]
        return create_small_dataframe(
            self.table.sparkSession,
            rows,
            f"{_KEY_SCHEMA}, predictor string, weight double",
        )

    def saved_in(self, folder: str) -> EstimatorModels:
        rows = []
        for index, ((target, name), pipeline) in enumerate(self.pipelines.items()):
            pipeline.save(f"{folder}/{index}")
            rows.append((target.name, name, f"{folder}/{index}"))
        return replace(
            self,
            table=create_small_dataframe(
                self.table.sparkSession, rows, f"{_KEY_SCHEMA}, path string"
            ),
        )
