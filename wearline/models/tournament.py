"""Model selection: compare candidate models for each target on the same train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, expr, lit, when

from wearline.functions.numeric import quote_identifier
from wearline.models.base import Candidate, Models, Task
from wearline.models.iterative import IterativeModels
from wearline.operators.metrics import NEGLIGIBLE_ERROR, compute_error_metrics
from wearline.operators.series import Series
from wearline.operators.splits import TEST, TRAIN, get_test_rows, get_training_rows
from wearline.session import run_concurrently, materialize

PREDICTION_COLUMNS = ("target", "model", "actual", "predicted")


def get_family_predictions(
    models: Models,
    df: DataFrame,
    series: Series | None,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return one model family's predictions in the schema shared by all families."""
    inputs = df.select(
        *map(quote_identifier, [*passthrough_cols, *models.task.columns])
    )
    return models.predict(inputs, series).select(
        *map(quote_identifier, passthrough_cols), *PREDICTION_COLUMNS
    )


def join_best_models(
    predictions: DataFrame, best_models: DataFrame, series: Series | None
) -> DataFrame:
    """Inner join ``predictions`` with ``best_models``, keeping only the selected models' predictions."""
    if series:
        return series.join(predictions, best_models, also_on=["target", "model"])
    # Fleet-wide selection yields one row per configured target, which is small enough to broadcast.
    return predictions.join(broadcast(best_models), ["target", "model"])


@dataclass(frozen=True)
class ModelSelectionResult:
    """The result of ``run_model_selection``.

    ``predictions`` has one DataFrame per entry in ``families``.
    ``report`` has one row per model and split, with the error metrics, the target's ``min_value`` and
    ``max_value`` over both splits, and ``is_best``. The best model is selected and evaluated on the same test rows,
    so its test score is slightly optimistic.
    """

    task: Task
    candidates: Sequence[Candidate]
    rows: DataFrame
    series: Series | None
    families: Sequence[Models]
    predictions: Sequence[DataFrame]
    report: DataFrame

    def holdout(self) -> DataFrame:
        """Return the best models' predictions for the test rows, with their ``test_r2``."""
        best_models = get_test_rows(self.report.filter("is_best")).selectExpr(
            *self.task.model_key, "r2 AS test_r2"
        )
        test_df = get_test_rows(self.rows)
        passthrough_cols = self.task.carried(self.rows)
        predictions = [
            (
                get_test_rows(family_predictions)
                if models.keeps_predictions
                else get_family_predictions(
                    models.only(best_models), test_df, self.series, passthrough_cols
                )
            )
            for models, family_predictions in zip(self.families, self.predictions)
        ]
        return join_best_models(
            reduce(DataFrame.unionByName, predictions), best_models, self.series
        )

    def report_with_weights(self) -> DataFrame:
        """Return ``report`` with two extra map columns, each null for models that do not provide it.

        ``weights`` holds coefficients or importances, and ``diagnostics`` describes an approximate fit's convergence.
        """
        model_key = self.task.model_key
        report = self.report
        total_weight = expr("sum(weight) AS weight")
        weight_map = expr(
            "map_from_entries(collect_list(struct(predictor, weight))) AS weights"
        )
        weights = [
            df.repartition(*model_key)
            .groupBy(*model_key, "predictor")
            .agg(total_weight)
            .groupBy(*model_key)
            .agg(weight_map)
            for family in self.families
            if (df := family.weights()) is not None
        ]
        diagnostics = [
            df for family in self.families if (df := family.diagnostics()) is not None
        ]
        for name, dfs in (("weights", weights), ("diagnostics", diagnostics)):
            if dfs:
                report = report.join(
                    reduce(DataFrame.unionByName, dfs), model_key, "left"
                )
            else:
                report = report.withColumn(name, lit(None).cast("map<string, double>"))
        return report


def build_leaderboard(report: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate a model selection report to one row per model, with its row counts and main metrics."""
    train_filter, test_filter = (
        f"FILTER (WHERE split = '{split}')" for split in (TRAIN, TEST)
    )
    return report.groupBy(*keys, "target", "model").agg(
        expr(f"coalesce(max(n_rows) {train_filter}, 0) AS n_train"),
        expr(f"coalesce(max(n_rows) {test_filter}, 0) AS n_test"),
        expr("min(min_value) AS min_value"),
        expr("max(max_value) AS max_value"),
        expr(f"max(r2) {train_filter} AS train_r2"),
        expr(f"max(r2) {test_filter} AS test_r2"),
        expr(f"max(rmse) {test_filter} AS test_rmse"),
        expr("bool_or(is_best) AS is_best"),
    )


def summarize_best_models(report: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate a model selection report to one row per target.

    The best model's name and metrics are null if no model was selected.
    """
    return report.groupBy(*keys, "target").agg(
        *(
            expr(
                f"coalesce(max(n_rows) FILTER (WHERE split = '{split}'), 0) AS n_{split}"
            )
            for split in (TRAIN, TEST)
        ),
        expr("min(min_value) AS min_value"),
        expr("max(max_value) AS max_value"),
        expr("max(model) FILTER (WHERE is_best) AS model"),
        expr(f"max(r2) FILTER (WHERE is_best AND split = '{TEST}') AS test_r2"),
        expr(f"max(rmse) FILTER (WHERE is_best AND split = '{TEST}') AS test_rmse"),
    )


def _flag_best_models(
    scores: DataFrame, task: Task, model_names: list[str], tie_tolerance: float
) -> DataFrame:
    target_window = Window.partitionBy(*task.keys, "target")
    test_r2 = when(col("split") == TEST, col("r2"))
    position = array_position(lit(model_names), col("model"))
    annotated_df = scores.withColumns(
        {
            "min_value": F.min("min_actual").over(target_window),
            "max_value": F.max("max_actual").over(target_window),
            "_on_top": (
                test_r2 >= F.max(test_r2).over(target_window) - tie_tolerance
                if len(model_names) > 1 or task.keys
                else lit(True)
            ),
        }
    )
    best_position = F.min(when(col("_on_top"), position)).over(target_window)
    return annotated_df.withColumn("is_best", position.eqNullSafe(best_position)).drop(
        "_on_top"
    )


def run_model_selection(
    df: DataFrame,
    task: Task,
    candidates: Sequence[Candidate],
    tie_tolerance: float = 0.0,
    *,
    keep_losers: bool = True,
) -> ModelSelectionResult:
    """Fit all candidates on the training rows, evaluate them on both splits and select the best model per target.

    Selects the earliest candidate within ``tie_tolerance`` of the highest test R-squared. A single fleet-wide candidate
    is selected even without a test score. Models are not refitted. ``df`` must have a ``split`` column and finite
    values in the task's columns, and is scanned several times.

    With ``keep_losers=False`` the report is the same, but clearly outperformed per-machine tree and kernel models are
    never stored, and that family's ``predictions`` pass through only the key and split columns.
    """
    model_names = [candidate.name for candidate in candidates]
    if len(set(model_names)) != len(model_names):
        raise ValueError(f"Candidates need distinct names, not {model_names}.")
    series = Series.of(df, task.keys) if task.keys else None
    families = list(dict.fromkeys(candidate.family for candidate in candidates))
    deferred_family = IterativeModels.family if task.keys and not keep_losers else None
    results = {}

    def fit_and_evaluate(family: str) -> tuple[Models, DataFrame, DataFrame]:
        family_candidates = [
            candidate for candidate in candidates if candidate.family == family
        ]
        if family == deferred_family:
            baseline_scores = [scores for *_, scores in results.values()]
            models, predictions = IterativeModels.contenders(
                df, task, family_candidates, baseline_scores, tie_tolerance
            )
        else:
            models = Models.families[family].fit(
                get_training_rows(df), task, family_candidates
            )
            predictions = get_family_predictions(models, df, series, task.carried(df))
        scores = compute_error_metrics(
            predictions, [*task.model_key, "split"], NEGLIGIBLE_ERROR
        )
        return models, predictions, materialize(scores) if len(families) > 1 else scores

    initial_families = [family for family in families if family != deferred_family]
    results.update(
        zip(
            initial_families,
            run_concurrently(
                df.sparkSession,
                [partial(fit_and_evaluate, family) for family in initial_families],
            ),
        )
    )
    fitted_models, predictions, scores = zip(
        *(results.get(family) or fit_and_evaluate(family) for family in families)
    )
    report = materialize(
        _flag_best_models(
            reduce(DataFrame.unionByName, scores), task, model_names, tie_tolerance
        )
    )
    return ModelSelectionResult(
        task, candidates, df, series, fitted_models, predictions, report
    )
