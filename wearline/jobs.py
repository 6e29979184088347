"""Entry points for scheduled jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wearline.operators.health import DEFAULT_POLICY, AlarmPolicy
from wearline.plans.cycles import diagnose_from_files, diagnose_with_own_winners
from wearline.plans.diagnosis import diagnose_history, score_workflow
from wearline.plans.exports import (
    evaluate_candidate,
    export_blame,
    export_holdout,
    export_report,
    export_residuals,
)
from wearline.plans.preprocessing import preprocess_log, preprocess_pump_folder
from wearline.plans.training import train_workflow
from wearline.sources.store import Store
from wearline.streaming.exports import score_arrivals
from wearline.streaming.runner import FILES_PER_BATCH
from wearline.streaming.snapshots import diagnose_arrivals, live_results
from wearline.workflow import Workflow

__all__ = [
    "diagnose",
    "diagnose_from_files",
    "diagnose_with_own_winners",
    "evaluate_candidate",
    "export_blame",
    "export_holdout",
    "export_report",
    "export_residuals",
    "preprocess_log",
    "preprocess_pump_folder",
    "score_arrivals",
    "score_workflow",
    "train_workflow",
]


def diagnose(
    spark: SparkSession,
    workflow: Workflow,
    *,
    live: bool = False,
    policy: AlarmPolicy = DEFAULT_POLICY,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Store:
    """Evaluate the workflow's Master agent, then its subsystems where the Master is red, and return the result store.

    By default, evaluate each machine's full history and detect fault onsets. If ``live``, evaluate each new snapshot
    since the last run independently. Also set ``every`` to a trigger interval, e.g. "30 seconds", to run until stopped.
    """
    if not live:
        return diagnose_history(spark, workflow, policy)
    diagnose_arrivals(
        spark, workflow, policy, every=every, files_per_batch=files_per_batch
    ).awaitTermination()
    return live_results(spark, workflow)
