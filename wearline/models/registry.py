"""Save an agent's best models and load them in a later job. Models are stored as Parquet and JSON, never pickled."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import array_position, col, count, lit

from wearline.functions.numeric import get_double_columns, quote_identifier
from wearline.models.base import Models, Task
from wearline.models.tournament import (
    ModelSelectionResult,
    summarize_best_models,
    get_family_predictions,
    join_best_models,
)
from wearline.operators.filters import filter_usable_rows
from wearline.operators.scoring import with_deviation
from wearline.operators.series import Series
from wearline.operators.splits import get_training_rows
from wearline.session import run_concurrently, materialize
from wearline.sources.store import Commit, Store
from wearline.workflow import Agent, Rule, Target


class ModelNotFoundError(LookupError):
    """Raised when an agent, or one of its targets, has no saved model."""


def get_agent_store(spark: SparkSession, registry_dir: str, agent: str) -> Store:
    """Return the agent's store. Each agent has its own, so retraining one does not affect the others."""
    return Store(spark, f"{registry_dir}/agent={quote(agent, safe='')}")


def get_unmodelled_targets(store: Store) -> list[str]:
    """Return a trained agent's targets that have no selected model because no candidate had a test score."""
    modelled = {
        name
        for metadata in store.note["parameters"].values()
        for name in metadata["targets"]
    }
    return [
        target["name"]
        for target in store.note["definition"]["targets"]
        if target["name"] not in modelled
    ]


def _save_parameters(
    commit: Commit,
    models: Models,
    best_keys_df: DataFrame,
    target_model_pairs: Sequence[Row],
) -> None:
    """Save a family's selected models and record the metadata needed to load them."""
    model_names = {pair.model for pair in target_model_pairs}
    selected_models = models.only(best_keys_df.filter(col("model").isin(model_names)))
    saved_models = selected_models.saved_in(commit.new_folder(f"{models.family}_files"))
    table = f"{models.family}_models_{commit.number}"
    commit.replace(table, saved_models.table)
    commit.note["parameters"][table] = {
        "family": models.family,
        "run": commit.number,
        "targets": sorted({pair.target for pair in target_model_pairs}),
        "settings": {
            name: value
            for name, value in saved_models.settings.items()
            if name in model_names
        },
    }


def _get_retained_parameter_metadata(
    store: Store, retrained_keys_df: DataFrame
) -> dict[str, dict]:
    """Return metadata for earlier parameter tables still used by machines that are not being retrained."""
    retained_df = store.read("winners").join(
        retrained_keys_df, retrained_keys_df.columns, "left_anti"
    )
    runs = {row.run for row in retained_df.select("run").distinct().collect()}
    return {
        table: metadata
        for table, metadata in store.note["parameters"].items()
        if metadata["run"] in runs
    }


def save_winners(
    store: Store,
    agent: Agent,
    selection: ModelSelectionResult,
    holdout: bool = True,
    **metadata: object,
) -> None:
    """Atomically commit the agent's ``winners``, their parameters, the ``report`` and the ``holdout`` files.

    Overwrites all previously saved data, unless this is a per-machine run with an unchanged agent definition. Such a
    run upserts by machine: machines with no history in this run keep their best models, reports and holdout rows.
    """
    task = selection.task
    definition = json.loads(
        json.dumps({**asdict(agent.without_paths()), "keys": task.keys})
    )
    is_upsert = bool(task.keys) and store.note.get("definition") == definition
    best_keys_df = get_training_rows(selection.report.filter("is_best")).select(
        *task.model_key
    )
    target_model_pairs = best_keys_df.select("target", "model").distinct().collect()
    family_by_model = {
        candidate.name: candidate.family for candidate in selection.candidates
    }
    target_position = array_position(lit(task.target_names), col("target"))
    predictors = lit([list(target.predictors) for target in task.targets]).cast(
        "array<array<string>>"
    )

    retrained_keys_df = (
        materialize(selection.rows.select(*task.keys).distinct()) if is_upsert else None
    )
    retained_parameters = (
        _get_retained_parameter_metadata(store, retrained_keys_df) if is_upsert else {}
    )
    upsert_tables = ["winners", "report", "holdout"] if is_upsert else []
    with store.commit(
        **metadata, definition=definition, parameters=retained_parameters
    ) as commit:
        commit.keep_only([*retained_parameters, *upsert_tables])
        run_concurrently(
            store.spark,
            [
                partial(commit.discard, table, retrained_keys_df)
                for table in upsert_tables
            ],
        )
        metadata_cols = {
            "model_id": target_position,
            "predictors": predictors[target_position - 1],
            "run": lit(commit.number),
        }
        writes = [
            lambda: commit.append(
                "winners",
                summarize_best_models(selection.report, task.keys).withColumns(
                    metadata_cols
                ),
            ),
            lambda: commit.append("report", selection.report_with_weights()),
        ]
        if holdout:
            writes.append(
                lambda: commit.append(
                    "holdout", selection.holdout().drop("split"), "csv", ["target"]
                )
            )
        for models in selection.families:
            if family_pairs := [
                pair
                for pair in target_model_pairs
                if family_by_model[pair.model] == models.family
            ]:
                writes.append(
                    partial(
                        _save_parameters, commit, models, best_keys_df, family_pairs
                    )
                )
        run_concurrently(store.spark, writes, len(writes))


def _load_parameters(store: Store, table: str, task: Task) -> Models:
    metadata = store.note["parameters"][table]
    family_task = replace(
        task,
        targets=tuple(
            target for target in task.targets if target.name in metadata["targets"]
        ),
    )
    models = Models.families[metadata["family"]](
        family_task, store.read(table), metadata["settings"]
    )
    if metadata["run"] == store.commits:
        return models
    return models.only(
        store.read("winners")
        .filter(col("run") == metadata["run"])
        .select(*task.model_key)
    )


@dataclass(frozen=True)
class TrainedAgent:
    """A saved agent: its rules, plus the best model and healthy range for each target."""

    agent: Agent
    keys: tuple[str, ...]
    winners: DataFrame
    families: Sequence[Models]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        registry_dir: str,
        name: str,
        require_best_models: bool = True,
    ) -> TrainedAgent:
        """Load an agent from its store, without needing its configuration or training data.

        An agent scores a machine only if it has a best model for every target. If ``require_best_models`` is False,
        an agent with no complete set of models for any machine still loads, but scores nothing.
        """
        store = get_agent_store(spark, registry_dir, name)
        if not store.commits:
            raise ModelNotFoundError(
                f"Agent {name!r} has not been trained in {registry_dir}."
            )
        if (missing := get_unmodelled_targets(store)) and require_best_models:
            raise ModelNotFoundError(
                f"Agent {name!r} has no model of {missing}: no candidate had a test score."
            )
        definition = dict(store.note["definition"])
        keys = tuple(definition.pop("keys"))
        targets = tuple(
            Target(entry["name"], tuple(entry["predictors"]))
            for entry in definition["targets"]
        )
        families = [
            _load_parameters(store, table, Task(targets, keys))
            for table in sorted(store.note["parameters"])
        ]
        rules = tuple(Rule(**entry) for entry in definition["rules"])
        return cls(
            replace(Agent(**definition), targets=targets, rules=rules),
            keys,
            store.read("winners"),
            families,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` with ``admit`` and compute ``residuals`` for the remaining rows."""
        machines = Series.of(df) if self.keys else None
        return self.residuals(self.admit(df, machines), machines)

    def assigned_to(self, evaluations_df: DataFrame, machines: Series) -> DataFrame:
        """Filter evaluations to machines that this agent has models for, and add the ``agent`` column."""
        if self.keys:
            evaluations_df = machines.join(
                evaluations_df, self.winners.select(*self.keys), "left_semi"
            )
        return evaluations_df.withColumn("agent", lit(self.agent.name))

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Drop sensor and feature columns that no model or rule references."""
        required_cols = {
            *Task(self.agent.targets).columns,
            *(rule.sensor for rule in self.agent.rules),
        }
        return df.drop(*(set(get_double_columns(df)) - required_cols))

    def admit(self, df: DataFrame, machines: Series | None) -> DataFrame:
        """Keep rows that pass the saved rules and are finite in all model columns, and add the ``agent`` column."""
        return filter_usable_rows(df, self.agent).withColumn(
            "agent", lit(self.agent.name)
        )

    def residuals(self, valid_df: DataFrame, machines: Series | None) -> DataFrame:
        """Return ``actual``, the best model's ``predicted`` and their ``deviation`` for each input row and target."""
        series = machines if self.keys else None
        passthrough_cols = Task(self.agent.targets).carried(valid_df)
        valid_df = materialize(valid_df)
        scorers = [
            partial(get_family_predictions, models, valid_df, series, passthrough_cols)
            for models in self.families
        ]
        empty_df = valid_df.selectExpr(
            *map(quote_identifier, passthrough_cols),
            "'' target",
            "'' model",
            "0D actual",
            "0D predicted",
        ).limit(0)
        predictions_df = reduce(
            DataFrame.unionByName,
            run_concurrently(valid_df.sparkSession, scorers),
            empty_df,
        )
        n_models = count("model").over(Window.partitionBy(*self.keys, "run"))
        best_models_df = (
            self.winners.withColumn("n_won", n_models)
            .filter(col("n_won") == len(self.agent.targets))
            .drop("n_won")
        )
        return with_deviation(join_best_models(predictions_df, best_models_df, series))
