"""Training jobs that fit and save models of normal behaviour from each machine's healthy history."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from wearline.functions.numeric import quote_identifier
from wearline.models import Candidate, Task
from wearline.models.base import DEFAULT_BINS
from wearline.models.catalog import RIDGE, standard_candidates
from wearline.models.linear import Linear, compute_moments, fit_from_moments
from wearline.models.registry import get_agent_store, save_winners
from wearline.models.tournament import run_model_selection
from wearline.operators.filters import filter_usable_rows
from wearline.operators.metrics import NEGLIGIBLE_ERROR
from wearline.operators.splits import (
    chronological_split,
    hash_split,
    random_split,
    get_training_rows,
)
from wearline.plans.inputs import load_inputs, require_trainable
from wearline.schema import MACHINE, READING_COLUMNS
from wearline.session import run_concurrently, materialize, ensure_min_partitions
from wearline.sources.store import Store
from wearline.workflow import REGRESSION, TIME_SERIES, Agent, Workflow, columns_of

SPLITS = {REGRESSION: random_split, TIME_SERIES: chronological_split}


def prepare_training_data(
    df: DataFrame, agent: Agent, split: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Split the agent's usable rows, prune unused columns, and checkpoint for reuse during model selection."""
    columns = [*READING_COLUMNS, *map(quote_identifier, columns_of(agent.targets))]
    split_df = (split or SPLITS[agent.model_type])(
        filter_usable_rows(df, agent).select(*columns)
    )
    checkpointed = materialize(split_df.select(*columns, "split"))
    return (
        checkpointed
        if (repartitioned := ensure_min_partitions(checkpointed)) is checkpointed
        else materialize(repartitioned)
    )


def train_agent(
    df: DataFrame,
    agent: Agent,
    folder: str,
    candidates: Sequence[Candidate] | None = None,
    *,
    per_machine: bool = False,
    split: Callable[[DataFrame], DataFrame] | None = None,
    bins: int = DEFAULT_BINS,
    holdout: bool = True,
    attempt: str | None = None,
) -> Store:
    """Run model selection for one agent and overwrite its previous results.

    Candidates and split default to those of the agent's model type. Models are fleet-wide unless ``per_machine``.
    ``attempt`` is saved with the results so that a restarted workflow can skip agents it has already trained.
    """
    task = Task(agent.targets, (MACHINE,) if per_machine else (), bins)
    # On short or constant histories, different candidates tie up to floating-point noise.
    tie_tolerance = NEGLIGIBLE_ERROR if per_machine else 0.0
    agent_candidates = candidates or standard_candidates()[agent.model_type]
    store = get_agent_store(df.sparkSession, folder, agent.name)
    selection = run_model_selection(
        prepare_training_data(df, agent, split),
        task,
        agent_candidates,
        tie_tolerance,
        keep_losers=False,
    )
    save_winners(store, agent, selection, holdout, attempt=attempt)
    return store


def train_workflow(
    spark: SparkSession,
    workflow: Workflow,
    candidates: Mapping[str, Sequence[Candidate]] | None = None,
    *,
    per_machine: bool = False,
    splits: Mapping[str, Callable[[DataFrame], DataFrame]] = SPLITS,
    bins: int = DEFAULT_BINS,
    resume: bool = True,
) -> dict[str, Store]:
    """Validate a workflow, train its agents concurrently, and return each agent's store.

    ``candidates`` (including tree count and depth) and ``splits`` are keyed by model type. Tree models discretize
    each predictor into ``bins`` quantile bins. None of these settings depends on data volume.

    An agent's outputs are replaced only after it trains successfully. If the previous run was interrupted,
    agents it completed with the same settings are skipped, unless ``resume`` is false.
    """
    require_trainable(spark, workflow)
    candidates = candidates or standard_candidates()
    finished_runs = Store(spark, f"{workflow.folder}/training_runs")

    def build_attempt_key(agent: Agent) -> str:
        split = splits[agent.model_type]
        settings = (
            candidates[agent.model_type],
            getattr(split, "__name__", split),
            per_machine,
            bins,
        )
        return repr(
            (
                finished_runs.commits,
                agent,
                workflow.raw_kind,
                workflow.headings,
                *settings,
            )
        )

    def is_done(agent: Agent) -> bool:
        return resume and get_agent_store(spark, workflow.folder, agent.name).note.get(
            "attempt"
        ) == build_attempt_key(agent)

    pending = replace(
        workflow, agents=tuple(agent for agent in workflow.agents if not is_done(agent))
    )
    inputs = load_inputs(spark, pending, lambda agent: agent.history_path)

    def train(agent: Agent) -> Store:
        features = inputs[agent.name].features
        agent_candidates = candidates[agent.model_type]
        options = {
            "per_machine": per_machine,
            "split": splits[agent.model_type],
            "bins": bins,
        }
        return train_agent(
            features,
            agent,
            workflow.folder,
            agent_candidates,
            attempt=build_attempt_key(agent),
            **options,
        )

    run_concurrently(spark, [partial(train, agent) for agent in pending.agents])
    with finished_runs.commit(agents=[agent.name for agent in workflow.agents]):
        return {
            agent.name: get_agent_store(spark, workflow.folder, agent.name)
            for agent in workflow.agents
        }


def fit_linear_agent(
    df: DataFrame, agent: Agent, candidate: Linear, keys: tuple[str, ...] = (MACHINE,)
) -> DataFrame:
    """Fit one agent's linear models per ``keys`` group and return them in the stored-model schema, plus ``n_train``.

    Models are fitted on the training split; target ranges span both splits. ``model_id`` follows target order.
    """
    task = Task(agent.targets, keys)
    usable_df = filter_usable_rows(df, agent)
    ranges = (
        usable_df.unpivot(
            list(keys),
            list(map(quote_identifier, task.target_names)),
            "target",
            "value",
        )
        .groupBy(*keys, "target")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )
    return (
        fit_from_moments(
            compute_moments(get_training_rows(hash_split(usable_df)), task),
            task,
            [candidate],
        )
        .join(ranges, [*keys, "target"])
        .withColumn("model_id", array_position(lit(task.target_names), col("target")))
        .withColumn("agent", lit(agent.name))
        .select(
            "model_id",
            *keys,
            "agent",
            "target",
            "intercept",
            "terms",
            "min_value",
            "max_value",
            "n_train",
        )
    )


def init_model_store(models: DataFrame, folder: str) -> Store:
    """Create a writable store and seed its ``models`` table with a copy of the given linear models."""
    store = Store(models.sparkSession, folder)
    with store.commit() as commit:
        commit.replace("models", models.withColumn("origin", lit("kept")))
    return store


def refit_stored_agent(
    store: Store, history: DataFrame, agent: Agent, candidate: Linear = RIDGE
) -> None:
    """Refit and upsert all of one agent's models for machines with training rows, leaving other models unchanged."""
    fitted = (
        fit_linear_agent(history, agent, candidate)
        .drop("n_train")
        .withColumn("origin", lit("new"))
    )
    with store.commit() as commit:
        commit.upsert("models", fitted, [MACHINE, "agent"])
