"""Input loaders shared by the queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearline.operators.filters import filter_usable_rows
from wearline.operators.splits import hash_split
from wearline.schema import COLUMNS_BY_KIND, MASTER
from wearline.session import create_scratch_dir
from wearline.sources.tables import read_table, read_workflow, get_table_path
from wearline.workflow import RIG_MASTER, Workflow

# The rig Master agent restricted to the flow target. It still reads all six sensors.
FLOW_AGENT = replace(
    RIG_MASTER,
    targets=tuple(target for target in RIG_MASTER.targets if target.name == "flow"),
)


def read_rows_under_load(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the rows of a rig table where all six sensor values are finite and the motor is running."""
    return filter_usable_rows(read_table(spark, data_dir, table_name), RIG_MASTER)


def split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the healthy rig history under load, holding out about 20% by a hash of the reading id."""
    return hash_split(read_rows_under_load(spark, data_dir, "rig_history"))


def load_master_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed Master (whole-machine) models."""
    return read_table(spark, data_dir, "stored_models").filter(col("agent") == MASTER)


def load_scoring_workflow(
    spark: SparkSession, data_dir: str, readings_table: str
) -> Workflow:
    """Load the rig workflow, configured to score the raw ``readings_table`` with the stored models."""
    workflow = read_workflow(spark, data_dir, "rig", targets=False).reading_from(
        None, get_table_path(data_dir, readings_table)
    )
    folder = create_scratch_dir(spark, "diagnosis")
    return replace(
        workflow,
        folder=folder,
        raw_kind="rig",
        stored_models=get_table_path(data_dir, "stored_models"),
    )


def load_training_workflow(spark: SparkSession, data_dir: str, kind: str) -> Workflow:
    """Load the rig or pump workflow with only its valid agents, configured to read that kind's raw tables."""
    workflow = read_workflow(spark, data_dir, kind, kind=kind).without_faulty_agents(
        COLUMNS_BY_KIND[kind]
    )
    workflow = workflow.reading_from(
        get_table_path(data_dir, f"{kind}_history"),
        get_table_path(data_dir, f"{kind}_readings"),
    )
    return replace(
        workflow, folder=create_scratch_dir(spark, f"{kind}-workflow"), raw_kind=kind
    )
