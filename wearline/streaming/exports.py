"""Streaming jobs over raw pump exports. Each export file is processed as an independent series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.dates import parse_logger_date
from wearline.operators.health import DEFAULT_POLICY, AlarmPolicy
from wearline.operators.scoring import StoredAgents
from wearline.operators.series import Series
from wearline.plans.diagnosis import Check, Examination
from wearline.plans.preprocessing import derive_export_features
from wearline.schema import MACHINE, READ_AT, READING_ID, TABLE_SCHEMAS
from wearline.session import run_concurrently, materialize
from wearline.sources.pump_exports import (
    ACCEPTED,
    explode_csv_lines,
    parse_lines,
    get_rejected_lines,
)
from wearline.sources.store import Commit, Store
from wearline.streaming.runner import FILES_PER_BATCH, start, stream_table

EXPORT_COLUMNS = ("file_id", MACHINE, "exported_at")


def start_preprocessing_stream(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and parse exports, append to ``features`` and ``quarantine``, and log line counts in ``ledger``."""

    def process_batch(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        parsed_df = materialize(parse_lines(explode_csv_lines(batch_df)))
        writes = [
            lambda: commit.append("features", derive_export_features(parsed_df)),
            lambda: commit.append("quarantine", get_rejected_lines(parsed_df)),
        ]
        features_df, _ = run_concurrently(batch_df.sparkSession, writes)
        line_counts_df = parsed_df.groupBy("file_id").agg(
            count("*").alias("n_lines"),
            count_if(col("verdict") != ACCEPTED).alias("n_rejected"),
        )
        ledger_df = (
            batch_df.drop("csv_text")
            .join(line_counts_df, "file_id", "left")
            .join(
                features_df.groupBy("file_id").agg(count("*").alias("n_written")),
                "file_id",
                "left",
            )
            .fillna(0, ["n_lines", "n_rejected", "n_written"])
            .selectExpr(
                "* EXCEPT (n_written)",
                "n_lines - n_rejected - n_written AS n_dropped",
                "n_written",
            )
        )
        commit.append("ledger", ledger_df)

    return start(files, folder, process_batch, every, once_per="file_id")


def score_arrivals(
    spark: SparkSession,
    source_path: str,
    models_path: str,
    folder: str,
    policy: AlarmPolicy = DEFAULT_POLICY,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Score each export arriving at ``source_path`` independently, using all agents with stored models for its pump.

    Appends to ``diagnosis``, ``residuals``, ``health``, ``summary``, ``quarantine`` and ``feature_rows`` (feature
    row counts per file). A file without usable rows gets null statuses.
    """
    agents = StoredAgents(
        spark.read.schema(TABLE_SCHEMAS["stored_models"]).parquet(models_path)
    )

    def process_batch(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        parsed_df = materialize(parse_lines(explode_csv_lines(batch_df)))
        exports_df = batch_df.select(*EXPORT_COLUMNS)
        reading_cols = {
            READING_ID: col("line_no").cast("bigint"),
            READ_AT: parse_logger_date(col("date_text")),
        }
        series = Series.of(parsed_df, ["file_id"], ["line_no"])
        features_df = materialize(
            series.join(
                derive_export_features(parsed_df), exports_df.drop(MACHINE)
            ).withColumns(reading_cols)
        )
        check = Check(
            agents,
            features_df,
            Series.of(features_df, [MACHINE], ["file_id", READING_ID]),
        )
        examination = Examination(commit, EXPORT_COLUMNS, policy, find_onsets=False)
        writes = [
            lambda: examination.publish(examination.ungated(exports_df, [check])),
            lambda: commit.append("quarantine", get_rejected_lines(parsed_df)),
            lambda: commit.append(
                "feature_rows", features_df.groupBy("file_id").count()
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return start(
        stream_table(spark, source_path, "pump_files", files_per_batch),
        folder,
        process_batch,
        every,
        once_per="file_id",
    )
