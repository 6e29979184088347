"""Monitoring configuration: workflows, their agents, and each agent's targets and operating regime."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from wearline.schema import MASTER, RIG_SENSORS, SENSORS_BY_KIND

# Supported configuration values for training and model types.
SEMI_SUPERVISED = "Semi Supervised"
REGRESSION = "Regression"
TIME_SERIES = "Time Series"


class WorkflowError(ValueError):
    """Raised when a workflow cannot be run as configured."""


@dataclass(frozen=True)
class Target:
    """A monitored column and its ordered predictor columns."""

    name: str
    predictors: tuple[str, ...]


@dataclass(frozen=True)
class Rule:
    """A row filter comparing ``sensor`` to ``threshold``: "Greater than", "Less than", or equality for any other op."""

    sensor: str
    op: str | None
    threshold: float | None


def build_leave_one_out_targets(columns: Sequence[str]) -> tuple[Target, ...]:
    """Build one target per column, using all other columns as predictors."""
    return tuple(
        Target(name, tuple(other for other in columns if other != name))
        for name in columns
    )


def columns_of(targets: Iterable[Target]) -> list[str]:
    """Return the distinct target and predictor column names, in order of first appearance."""
    return list(
        dict.fromkeys(
            name for target in targets for name in (target.name, *target.predictors)
        )
    )


@dataclass(frozen=True)
class Agent:
    """A named group of targets that are trained and scored together on the rows that pass its filter rules.

    ``input_columns`` declares the input's columns when it has more than the targets and rules reference.
    """

    name: str
    targets: tuple[Target, ...]
    rules: tuple[Rule, ...] = ()
    model_type: str | None = REGRESSION
    training_type: str | None = SEMI_SUPERVISED
    history_path: str | None = None
    readings_path: str | None = None
    input_columns: tuple[str, ...] | None = None

    @property
    def columns(self) -> list[str]:
        """The distinct columns required by the agent's models and rules."""
        return list(
            dict.fromkeys(
                [*columns_of(self.targets), *(rule.sensor for rule in self.rules)]
            )
        )

    def without_paths(self) -> Agent:
        """Return a copy with the input paths and ``input_columns`` cleared."""
        return replace(self, history_path=None, readings_path=None, input_columns=None)

    def problems(
        self, available_columns: Collection[str]
    ) -> list[tuple[str, str | None]]:
        """Return the validation errors that prevent training, as (error code, offending value) pairs."""
        errors: list[tuple[str, str | None]] = []
        if self.training_type != SEMI_SUPERVISED:
            errors.append(("training_type", self.training_type))
        if self.model_type not in (REGRESSION, TIME_SERIES):
            errors.append(("model_type", self.model_type))
        if not self.targets:
            errors.append(("no_targets", None))
        errors += [
            ("no_predictors", target.name)
            for target in self.targets
            if not target.predictors
        ]
        return errors + [
            ("unknown_column", name)
            for name in self.columns
            if name not in available_columns
        ]


@dataclass(frozen=True)
class Workflow:
    """The agents that monitor one kind of machine, and the output directory for their models and results.

    If ``raw_kind`` is "rig" or "pump", inputs contain only raw sensor data and that kind's features are derived first.
    If ``stored_models`` is the path to a table of linear models, diagnosis uses it instead of the best trained models.
    ``headings`` maps standard sensor and feature names to workflow-specific column names.
    ``residual_format`` is "parquet", or "csv" for semicolon-separated files.
    """

    agents: tuple[Agent, ...]
    folder: str | None = None
    raw_kind: str | None = None
    stored_models: str | None = None
    headings: Mapping[str, str] = field(default_factory=dict)
    residual_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.raw_kind not in (None, *SENSORS_BY_KIND):
            raise WorkflowError(
                f"raw_kind must be one of {list(SENSORS_BY_KIND)}, not {self.raw_kind!r}."
            )
        if self.residual_format not in ("parquet", "csv"):
            raise WorkflowError(
                f"residual_format must be parquet or csv, not {self.residual_format!r}."
            )

    @classmethod
    def from_dict(cls, config: Mapping) -> Workflow:
        """Build a workflow from a configuration mapping. See the README for the format."""
        agents = tuple(
            Agent(
                name=name,
                targets=tuple(
                    Target(target, tuple(predictors or ()))
                    for target, predictors in (
                        agent_config.get("variables") or {}
                    ).items()
                ),
                rules=tuple(
                    Rule(sensor, op, None if threshold is None else float(threshold))
                    for sensor, (op, threshold) in (
                        agent_config.get("filters") or {}
                    ).items()
                ),
                model_type=agent_config.get("model_type"),
                training_type=agent_config.get("training_type"),
                history_path=agent_config.get("df_train"),
                readings_path=agent_config.get("df_predict"),
                input_columns=(
                    tuple(agent_config["columns"])
                    if "columns" in agent_config
                    else None
                ),
            )
            for name, agent_config in config["Workflow"].items()
        )
        system = config["System"]
        optional_keys = ("raw_kind", "stored_models", "headings", "residual_format")
        return cls(
            agents,
            system["save_repo"],
            **{key: system[key] for key in optional_keys if key in system},
        )

    def own_names(self, columns: Iterable[str]) -> list[str]:
        """Map standard sensor and feature names to this workflow's column names."""
        return [self.headings.get(name, name) for name in columns]

    def reading_from(
        self, history_path: str | None = None, readings_path: str | None = None
    ) -> Workflow:
        """Return a copy with the given input paths set on every agent."""
        paths = {"history_path": history_path, "readings_path": readings_path}
        return replace(
            self, agents=tuple(replace(agent, **paths) for agent in self.agents)
        )

    def agent(self, name: str) -> Agent:
        """Return the named agent, or raise ``WorkflowError`` if it does not exist."""
        for agent in self.agents:
            if agent.name == name:
                return agent
        raise WorkflowError(f"The workflow has no agent named {name!r}.")

    def without_faulty_agents(self, available_columns: Collection[str]) -> Workflow:
        """Return a copy with only the agents that can be trained on ``available_columns``."""
        return replace(
            self,
            agents=tuple(
                agent for agent in self.agents if not agent.problems(available_columns)
            ),
        )


# Default machine-level agent for rigs: predicts each sensor from the other five while the motor is under load.
RIG_MASTER = Agent(
    MASTER,
    build_leave_one_out_targets(RIG_SENSORS),
    (Rule("motor_current", "Greater than", 2.0),),
)
