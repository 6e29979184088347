"""Jobs that transform raw logs and exports into feature tables for training and diagnosis."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearline.operators.features import PUMP_STAGES, STAGES_BY_KIND, derive_features
from wearline.operators.series import Series
from wearline.schema import (
    COLUMNS_BY_KIND,
    PUMP_FEATURES,
    PUMP_SENSORS,
    READING_COLUMNS,
    SENSORS_BY_KIND,
)
from wearline.session import run_concurrently, materialize
from wearline.sources.files import read_readings
from wearline.sources.pump_exports import (
    ACCEPTED,
    LINE_COLUMNS,
    get_accepted_lines,
    deduplicate_files,
    read_export_lines,
    explode_csv_lines,
    parse_lines,
    get_rejected_lines,
    get_typed_readings,
)
from wearline.sources.store import Store


def preprocess_log(
    spark: SparkSession,
    kind: str,
    source: str,
    folder: str,
    column_mapping: Mapping[str, str] | None = None,
) -> Store:
    """Publish the ``features`` table for a "rig" or "pump" log stored as Parquet or clean delimited files.

    ``column_mapping`` maps sensor names to source column names where they differ.
    """
    sensors = {
        (column_mapping or {}).get(sensor, sensor): sensor
        for sensor in SENSORS_BY_KIND[kind]
    }
    readings = read_readings(spark, source, list(sensors)).toDF(
        *READING_COLUMNS, *sensors.values()
    )
    features = derive_features(readings, STAGES_BY_KIND[kind]).select(
        *READING_COLUMNS, *COLUMNS_BY_KIND[kind]
    )
    store = Store(spark, folder)
    with store.commit() as commit:
        commit.replace("features", features)
    return store


def derive_export_features(parsed_lines: DataFrame) -> DataFrame:
    """Derive pump features from parsed export lines, treating each file as a separate series."""
    readings = get_accepted_lines(parsed_lines)
    features = derive_features(
        readings, PUMP_STAGES, Series.of(readings, ["file_id"], ["line_no"])
    )
    return features.select(*LINE_COLUMNS, "date_text", *PUMP_SENSORS, *PUMP_FEATURES)


def preprocess_pump_lines(lines: DataFrame, folder: str) -> Store:
    """Publish semicolon-separated ``features`` files and a ``quarantine`` table from pump export lines."""
    parsed_lines = materialize(parse_lines(lines))
    store = Store(lines.sparkSession, folder)
    with store.commit() as commit:
        writes = [
            lambda: commit.replace(
                "features", derive_export_features(parsed_lines), "csv"
            ),
            lambda: commit.replace("quarantine", get_rejected_lines(parsed_lines)),
        ]
        run_concurrently(store.spark, writes)
    return store


def preprocess_pump_folder(spark: SparkSession, source: str, folder: str) -> Store:
    """Run ``preprocess_pump_lines`` on a folder of export files."""
    return preprocess_pump_lines(read_export_lines(spark, source), folder)


def ingest_pump_exports(files: DataFrame, folder: str) -> Store:
    """Append exports to the typed ``readings`` and the ``quarantine`` tables, skipping files already ingested."""
    store = Store(files.sparkSession, folder)
    new_files = deduplicate_files(files)
    if "files" in store:
        new_files = new_files.join(store.read("files"), "file_id", "left_anti")
    parsed_lines = materialize(parse_lines(explode_csv_lines(new_files)))
    tables = {
        "readings": get_typed_readings(parsed_lines),
        "quarantine": get_rejected_lines(parsed_lines),
        "files": new_files.drop("csv_text"),
    }
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            [partial(commit.append, name, df) for name, df in tables.items()],
        )
    return store


def read_ingested_lines(store: Store) -> DataFrame:
    """Return all accepted and quarantined lines loaded by ``ingest_pump_exports``, with their ``verdict``."""
    accepted_lines = store.read("readings").withColumn("verdict", lit(ACCEPTED))
    return accepted_lines.unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
