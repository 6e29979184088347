"""Ingestion, row filtering and configuration validation queries that run before training or scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import audits, filters, splits
from wearline.plans import preprocessing
from wearline.plans.exports import export_rules
from wearline.queries.common import read_rows_under_load
from wearline.schema import MACHINE, PUMP_SENSORS, READ_AT, READING_ID, RIG_SENSORS
from wearline.session import create_scratch_dir
from wearline.sources.pump_exports import (
    LINE_COLUMNS,
    deduplicate_files,
    explode_csv_lines,
)
from wearline.sources.tables import (
    load_agents,
    read_table,
    read_workflow,
    get_table_path,
)
from wearline.workflow import RIG_MASTER


def preprocess_pump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw pump exports to feature files for training and scoring, with one row per complete line."""
    lines = explode_csv_lines(
        deduplicate_files(read_table(spark, data_dir, "pump_files"))
    )
    return preprocessing.preprocess_pump_lines(
        lines, create_scratch_dir(spark, "pump-features")
    ).read("features")


def preprocess_rig_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rig feature table. Warm-up for its three windows drops at least the first 27 readings per machine."""
    source_path = get_table_path(data_dir, "rig_readings")
    return preprocessing.preprocess_log(
        spark, "rig", source_path, create_scratch_dir(spark, "rig-features")
    ).read("features")


def ingest_pump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw pump exports and return each data line's validation result, with typed values for accepted lines."""
    files = read_table(spark, data_dir, "pump_files")
    store = preprocessing.ingest_pump_exports(
        files, create_scratch_dir(spark, "pump-readings")
    )
    return preprocessing.read_ingested_lines(store).select(
        *LINE_COLUMNS, "verdict", "date_text", READ_AT, *PUMP_SENSORS
    )


def validate_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workflow's configuration errors before spending cluster time on it."""
    config_tables = (
        read_table(spark, data_dir, name)
        for name in ("agents", "agent_targets", "agent_filters")
    )
    return audits.validate_configuration(*config_tables)


def check_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rigs that have readings but whose stored models are missing or invalid for the configured targets."""
    readings, models = (
        read_table(spark, data_dir, name) for name in ("rig_readings", "stored_models")
    )
    return audits.audit_model_coverage(
        readings, models, read_workflow(spark, data_dir, "rig", rules=False)
    )


def agent_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings in each rig agent's operating regime, and export the filter rules for reuse."""
    rig_agents = read_table(spark, data_dir, "agents").filter("kind = 'rig'")
    agents = load_agents(rig_agents, None, read_table(spark, data_dir, "agent_filters"))
    rule_sets = {agent_id: agent.rules for agent_id, agent in agents.items()}
    export_rules(spark, rule_sets, create_scratch_dir(spark, "rules"))
    matched_df = filters.explode_by_rule_set(
        read_table(spark, data_dir, "rig_readings"), rule_sets
    )
    return matched_df.select("agent_id", READING_ID, MACHINE)


def filter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each machine's readings by its saved rules in the equipment table."""
    return filters.apply_saved_filters(
        read_table(spark, data_dir, "rig_readings"),
        read_table(spark, data_dir, "equipment"),
    )


def incomplete_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped per rig due to missing values, infinite values and the load filter."""
    return filters.count_dropped_rows_by_reason(
        read_table(spark, data_dir, "rig_readings"), RIG_MASTER
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random 20% of each rig's history."""
    return splits.random_split(read_table(spark, data_dir, "rig_history")).select(
        READING_ID, MACHINE, "split"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest 20% of each rig's history, ordered by logger timestamp."""
    split_df = splits.chronological_split(read_table(spark, data_dir, "rig_history"))
    return split_df.select(READING_ID, MACHINE, "row_no", "split")


def target_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's healthy range per rig, and count the new readings that are out of range."""
    history, readings = (
        read_rows_under_load(spark, data_dir, name)
        for name in ("rig_history", "rig_readings")
    )
    return audits.count_out_of_range_readings(history, readings, RIG_SENSORS)
