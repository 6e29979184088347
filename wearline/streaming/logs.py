"""Stateful streaming jobs over sensor reading logs.

Order-dependent state is stored as a few rows per machine, committed with the results and prepended to the next
micro-batch. Unlike a per-key state function, this allows a skewed machine key to be split across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit, pmod, to_date
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.numeric import quote_identifier
from wearline.models import Task
from wearline.models.catalog import RIDGE
from wearline.models.linear import Linear, compute_moments, fit_from_moments
from wearline.operators.features import PUMP_DYNAMICS, WindowStage
from wearline.operators.filters import filter_usable_rows
from wearline.operators.health import (
    DEFAULT_POLICY,
    AlarmPolicy,
    is_red,
    evaluate_health,
)
from wearline.operators.scoring import compute_agent_residuals, compute_linear_residuals
from wearline.operators.series import Series
from wearline.schema import MACHINE, READ_AT, READING_ID
from wearline.session import run_concurrently, materialize
from wearline.sources.store import Commit, Store
from wearline.streaming.runner import read_state_for_batch, start
from wearline.workflow import RIG_MASTER, Agent

# Salt buckets per machine for joining readings to models. Fixed because a stream's skew cannot be measured up front.
MODEL_REPLICATION_FACTOR = 16

_ALERT_SELECT_SQL = "batch_no, last_reading_id, first_read_at AS onset_from, last_read_at AS onset_to, discrepancy, top_target"


def start_daily_health_stream(
    readings: DataFrame,
    models_df: DataFrame,
    folder: str,
    agent: Agent = RIG_MASTER,
    policy: AlarmPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a status per machine and calendar day in ``health``. Late readings always update their day.

    Running aggregates are kept in Spark's state store with no watermark. Each micro-batch writes only updated days.
    """
    group_keys = [MACHINE, "read_day"]
    usable_df = (
        filter_usable_rows(readings, agent)
        .dropna(subset=READ_AT)
        .withColumn("read_day", to_date(READ_AT))
    )
    n_targets = expr(f"count(*) OVER (PARTITION BY {MACHINE})")
    agent_models_df = models_df.filter(col("agent") == agent.name).withColumn(
        "n_targets", n_targets
    )
    residuals_df = compute_linear_residuals(
        usable_df.withColumn(
            "salt", pmod(F.hash(READING_ID), lit(MODEL_REPLICATION_FACTOR))
        ),
        agent_models_df.withColumn(
            "salt", explode(lit(list(range(MODEL_REPLICATION_FACTOR))))
        ),
        Series((MACHINE, "salt"), ()),
    )
    daily_df = residuals_df.groupBy(*group_keys).agg(
        expr("count(*) div max(n_targets) AS n_rows"),
        expr("sqrt(coalesce(sum(deviation), 0) / max(n_targets)) AS discrepancy"),
    )

    def process_batch(updates_df: DataFrame, store: Store, commit: Commit) -> None:
        commit.revise(
            "health",
            updates_df.withColumn("status", policy.status(col("discrepancy"))),
            keys=group_keys,
        )

    return start(daily_df, folder, process_batch, every, output_mode="update")


def start_onset_alert_stream(
    readings: DataFrame,
    models_df: DataFrame,
    folder: str,
    agent: Agent = RIG_MASTER,
    policy: AlarmPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row to ``alerts`` per machine, for its first complete batch of readings with a red status.

    Readings must arrive in ``reading_id`` order. The ``progress`` table buffers each machine's incomplete batch.
    """
    batch_size = policy.batch_rows
    reading_cols = [
        quote_identifier(name) for name in readings.columns if name != MACHINE
    ]

    def process_batch(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        series = Series.of(batch_df)
        df = batch_df.withColumn("batches_done", lit(0).cast("bigint"))
        if "progress" in store:
            progress_df = materialize(read_state_for_batch(batch_df, store, "progress"))
            df = batch_df.unionByName(progress_df.select(MACHINE, inline("waiting")))
            df = series.join(df, progress_df.drop("waiting"), "left").filter(
                "alerted IS NOT TRUE"
            )
            df = df.drop("alerted").fillna(0, ["batches_done"])
        df = materialize(
            series.numbered(df).selectExpr(
                MACHINE,
                *reading_cols,
                f"batches_done + (row_no - 1) div {batch_size} AS batch_no",
                f"batches_done + series_rows div {batch_size} AS batches_done",
            )
        )
        complete_batches_df = df.filter("batch_no < batches_done")
        residuals_df = compute_agent_residuals(
            complete_batches_df, models_df, agent, series
        )
        alerts_df = (
            evaluate_health(residuals_df, [MACHINE, "batch_no"], policy)
            .filter(is_red())
            .groupBy(MACHINE)
            .agg(expr(f"min_by(struct({_ALERT_SELECT_SQL}), batch_no) AS alert"))
        )
        alerted_df = commit.append(
            "alerts", alerts_df.select(MACHINE, "alert.*")
        ).selectExpr(MACHINE, "true AS alerted")
        progress_df = df.groupBy(MACHINE, "batches_done").agg(
            expr(
                f"collect_list(struct({', '.join(reading_cols)})) FILTER (WHERE batch_no = batches_done) AS waiting"
            )
        )
        commit.upsert(
            "progress", progress_df.join(alerted_df, MACHINE, "left"), [MACHINE]
        )

    return start(filter_usable_rows(readings, agent), folder, process_batch, every)


def start_rolling_features_stream(
    readings: DataFrame,
    folder: str,
    stage: WindowStage = PUMP_DYNAMICS,
    every: str | None = None,
) -> StreamingQuery:
    """Append readings and their rolling features from ``stage`` to ``features``. Windows span input files.

    Readings must arrive in ``reading_id`` order. The ``recent`` table stores each machine's lookback rows.
    """

    def process_batch(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        series, df = Series.of(batch_df), batch_df.withColumn("_is_new", lit(True))
        if "recent" in store:
            df = df.unionByName(
                materialize(read_state_for_batch(batch_df, store, "recent")),
                allowMissingColumns=True,
            )
        writes = [
            lambda: commit.append(
                "features", stage.apply(df, series).filter("_is_new").drop("_is_new")
            ),
            lambda: commit.upsert(
                "recent",
                series.last_rows(df, stage.lookback).drop("_is_new"),
                [MACHINE],
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return start(readings, folder, process_batch, every)


def start_model_update_stream(
    history: DataFrame,
    folder: str,
    agent: Agent,
    candidate: Linear = RIDGE,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update each machine's linear ``models`` to match a batch fit on its full history.

    The state is only a running count, means and covariances per machine, so old readings are never reprocessed.
    """
    task = Task(agent.targets, (MACHINE,))

    def process_batch(moments_df: DataFrame, store: Store, commit: Commit) -> None:
        renames = {
            "n_train": "n_rows",
            "train_min": "min_value",
            "train_max": "max_value",
        }
        commit.upsert(
            "models",
            fit_from_moments(moments_df, task, [candidate]).withColumnsRenamed(renames),
            [MACHINE],
        )

    return start(
        compute_moments(filter_usable_rows(history, agent), task),
        folder,
        process_batch,
        every,
        output_mode="update",
    )
