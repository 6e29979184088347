"""Jobs that export reports and files for manual review. Each overwrites its previous output in the given folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.models import Candidate, Models, Task
from wearline.models.tournament import run_model_selection, get_family_predictions
from wearline.operators.filters import build_rule_sets_table, filter_usable_rows
from wearline.operators.health import DEFAULT_POLICY, AlarmPolicy, evaluate_health
from wearline.operators.metrics import compute_error_metrics
from wearline.operators.scoring import compute_agent_residuals
from wearline.operators.series import Series
from wearline.operators.splits import get_test_rows, get_training_rows
from wearline.schema import MACHINE, READ_AT, READING_ID
from wearline.session import ensure_min_partitions, use_concurrent_writers
from wearline.sources.store import Store
from wearline.workflow import Agent, Rule

_PREDICTION_EXPORT_COLUMNS = (
    READING_ID,
    "target",
    MACHINE,
    READ_AT,
    "actual",
    "predicted",
)
# Above this many readings, the residuals per target exceed the spreadsheet row limit, so the export is compressed.
MAX_PLAIN_READINGS = 1 << 20
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _publish_table(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> Store:
    store = Store(df.sparkSession, folder)
    with store.commit() as commit:
        commit.replace(name, df, file_format, partition_by, **options)
    return store


def _fit_candidate(df: DataFrame, task: Task, candidate: Candidate) -> Models:
    return Models.families[candidate.family].fit(
        get_training_rows(df), task, [candidate]
    )


def _predict(models: Models, df: DataFrame) -> DataFrame:
    series = Series.of(df, models.task.keys) if models.task.keys else None
    return get_family_predictions(
        models, ensure_min_partitions(df), series, models.task.carried(df)
    )


def evaluate_candidate(
    df: DataFrame, task: Task, candidate: Candidate, folder: str
) -> Store:
    """Fit a candidate on the training split and publish ``predictions`` and a metrics ``report`` for both splits."""
    store = Store(df.sparkSession, folder)
    models = _fit_candidate(df, task, candidate)
    with store.commit() as commit:
        predictions = commit.replace("predictions", _predict(models, df))
        report = compute_error_metrics(predictions, [*task.model_key, "split"])
        diagnostics = models.diagnostics()
        commit.replace(
            "report",
            report if diagnostics is None else report.join(diagnostics, task.model_key),
        )
    return store


def export_holdout(
    df: DataFrame, task: Task, candidate: Candidate, folder: str
) -> Store:
    """Publish a candidate's test predictions as semicolon-separated ``holdout`` files, partitioned by target."""
    predictions = _predict(_fit_candidate(df, task, candidate), get_test_rows(df))
    return _publish_table(
        predictions.select(*_PREDICTION_EXPORT_COLUMNS),
        folder,
        "holdout",
        "csv",
        ["target"],
    )


def export_report(
    df: DataFrame, task: Task, candidates: Sequence[Candidate], folder: str
) -> Store:
    """Run model selection on data with a train/test split and publish the ``report``, without saving any model."""
    return _publish_table(
        run_model_selection(
            ensure_min_partitions(df), task, candidates
        ).report_with_weights(),
        folder,
        "report",
    )


def export_residuals(
    readings: DataFrame,
    models: DataFrame,
    agent: Agent,
    folder: str,
    compressed: bool | None = None,
) -> Store:
    """Publish the ``residuals`` of an agent's stored models as semicolon-separated files.

    The output is partitioned by agent and target. As text it is about 30 times the size of the input log, so it is
    gzipped for large logs by default. Set ``compressed`` to override this.
    """
    if compressed is None:
        compressed = readings.count() > MAX_PLAIN_READINGS
    residuals = compute_agent_residuals(
        ensure_min_partitions(filter_usable_rows(readings, agent)),
        models,
        agent,
        Series.of(readings),
    )
    export_df = residuals.select(*_PREDICTION_EXPORT_COLUMNS, "deviation", "agent")
    with use_concurrent_writers(readings.sparkSession):
        return _publish_table(
            export_df,
            folder,
            "residuals",
            "csv",
            ["agent", "target"],
            **(_GZIP_OPTIONS if compressed else {}),
        )


def export_blame(
    readings: DataFrame,
    models: DataFrame,
    agent: Agent,
    folder: str,
    policy: AlarmPolicy = DEFAULT_POLICY,
) -> Store:
    """Publish one ``health`` JSON document per machine, with an agent's ranked weights, discrepancy and status."""
    residuals = compute_agent_residuals(
        ensure_min_partitions(filter_usable_rows(readings, agent)),
        models,
        agent,
        Series.of(readings),
    )
    health_df = evaluate_health(residuals, [MACHINE], policy).select(
        MACHINE, "weights", "discrepancy", "status"
    )
    return _publish_table(health_df, folder, "health", "json")


def export_rules(
    spark: SparkSession, rule_sets: Mapping[int, Sequence[Rule]], folder: str
) -> Store:
    """Publish agents' ``rule_sets`` in the format expected by ``apply_saved_filters``."""
    return _publish_table(build_rule_sets_table(spark, rule_sets), folder, "rule_sets")
