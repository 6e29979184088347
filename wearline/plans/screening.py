"""Single-run screening jobs for raw logs: fit linear models on historical data and evaluate new readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from wearline.models.catalog import LINEAR, RIDGE
from wearline.operators.features import Stage, derive_features
from wearline.operators.filters import filter_usable_rows
from wearline.operators.health import (
    DEFAULT_POLICY,
    AlarmPolicy,
    evaluate_health,
    evaluate_health_with_onset,
    with_batch_numbers,
)
from wearline.operators.scoring import StoredAgents, compute_linear_residuals
from wearline.operators.series import Series
from wearline.plans.training import fit_linear_agent
from wearline.schema import MACHINE, TABLE_SCHEMAS
from wearline.session import run_concurrently, materialize
from wearline.sources.store import Store
from wearline.sources.tables import create_small_dataframe
from wearline.workflow import Agent


def screen_fleet(
    history: DataFrame,
    readings: DataFrame,
    agent: Agent,
    folder: str,
    policy: AlarmPolicy = DEFAULT_POLICY,
) -> Store:
    """Publish fleet-wide least-squares ``models`` and a per-machine ``diagnosis`` that includes the alarm onset."""
    store = Store(history.sparkSession, folder)
    with store.commit() as commit:
        write_models = partial(
            commit.replace, "models", fit_linear_agent(history, agent, LINEAR, keys=())
        )
        models, series = run_concurrently(
            store.spark, [write_models, lambda: Series.of(readings)]
        )
        residuals = compute_linear_residuals(
            with_batch_numbers(
                filter_usable_rows(readings, agent), series, policy.batch_rows
            ),
            models,
            None,
        )
        diagnosis = evaluate_health_with_onset(residuals, [MACHINE], policy).selectExpr(
            *(MACHINE, "n_rows", "discrepancy", "status", "top_target", "top_weight"),
            "onset.batch_no AS onset_batch",
            "onset.first_read_at AS onset_from",
        )
        commit.replace("diagnosis", diagnosis)
    return store


def screen_machines(
    history: DataFrame,
    readings: DataFrame,
    stages: Sequence[Stage],
    agents: Sequence[Agent],
    folder: str,
    policy: AlarmPolicy = DEFAULT_POLICY,
) -> Store:
    """Publish ridge ``models`` per machine and agent, and the resulting health ``status`` of the new readings."""
    store = Store(history.sparkSession, folder)
    with store.commit() as commit:

        def fit_and_write_models() -> DataFrame:
            features = materialize(derive_features(history, stages))
            empty_df = create_small_dataframe(
                store.spark, [], f"{TABLE_SCHEMAS['stored_models']}, n_train bigint"
            )
            fitted_models = reduce(
                DataFrame.unionByName,
                [fit_linear_agent(features, agent, RIDGE) for agent in agents],
                empty_df,
            )
            return commit.replace("models", fitted_models)

        models, series = run_concurrently(
            store.spark, [fit_and_write_models, lambda: Series.of(readings)]
        )
        stored_agents = StoredAgents(
            models, {agent.name: agent.rules for agent in agents}
        )
        usable_df = stored_agents.admit(
            derive_features(series.pinned(readings), stages, series), series
        )
        residuals = stored_agents.residuals(usable_df, series)
        scope = [MACHINE, "agent", "n_train"]
        commit.replace(
            "status",
            evaluate_health(residuals, scope, policy).select(
                *scope, "n_rows", "discrepancy", "status"
            ),
        )
    return store
