"""Readers for the fleet's Parquet tables and the workflows defined in its three configuration tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.schema import TABLE_SCHEMAS
from wearline.workflow import Agent, Rule, Target, Workflow, WorkflowError

MAX_CONFIGURATION_ROWS = 100_000


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few config rows, using Arrow to avoid a Python job each time it is evaluated."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a manually maintained config table, sorted by its first column. Raise if it exceeds the row limit."""
    rows = config_df.take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise WorkflowError(
            f"A configuration table has more than {MAX_CONFIGURATION_ROWS} rows."
        )
    return sorted(rows, key=lambda row: row[0])


def load_agents(
    agents_df: DataFrame, targets: DataFrame | None, filters: DataFrame | None
) -> dict[int, Agent]:
    """Load agents from the configuration tables, keyed by ID. Pass None to skip ``targets`` or ``filters``."""
    target_rows = [] if targets is None else _collect_config_rows(targets)
    filter_rows = [] if filters is None else _collect_config_rows(filters)
    return {
        row.agent_id: Agent(
            name=row.agent,
            targets=tuple(
                Target(entry.target, tuple(entry.predictors or ()))
                for entry in target_rows
                if entry.agent_id == row.agent_id
            ),
            rules=tuple(
                Rule(entry.sensor, entry.op, entry.threshold)
                for entry in filter_rows
                if entry.agent_id == row.agent_id
            ),
            model_type=row.model_type,
            training_type=row.training_type,
        )
        for row in _collect_config_rows(agents_df)
    }


def read_workflow(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    kind: str | None = None,
    targets: bool = True,
    rules: bool = True,
) -> Workflow:
    """Load one workflow from the configuration tables, optionally including its agents' targets and rules.

    If ``kind`` is set, only agents for that machine kind are loaded.
    """
    agents_df = read_table(spark, data_dir, "agents").where(col("workflow") == name)
    agents = load_agents(
        agents_df.where(col("kind") == kind) if kind else agents_df,
        read_table(spark, data_dir, "agent_targets") if targets else None,
        read_table(spark, data_dir, "agent_filters") if rules else None,
    )
    return Workflow(tuple(agents.values()))
