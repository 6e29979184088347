import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, run_sql
from wearline.cli import main
from wearline.plans.preprocessing import (
    ingest_pump_exports,
    read_ingested_lines,
    preprocess_log,
)
from wearline.queries import features_sql, preparation_sql
from wearline.sources.store import Store
from wearline.sources.tables import read_table

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 5000,
    "spark.sql.files.openCostInBytes": 100,
}


def test_pump_export_ingestion_is_idempotent(spark, awkward_fleet, tmp_path):
    files_df = read_table(spark, awkward_fleet, "pump_files")
    ingest_pump_exports(files_df.where("file_id IN (0, 3)"), str(tmp_path))
    expected = run_sql(preparation_sql.INGEST_PUMP_FILES, awkward_fleet)
    assert_same_rows(
        read_ingested_lines(ingest_pump_exports(files_df, str(tmp_path))).select(
            *expected.column_names
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        ("rig", preparation_sql.PREPROCESS_RIG_FLEET),
        ("pump", features_sql.PUMP_FLEET_FEATURES),
    ],
    ids=["rig", "pump"],
)
def test_preprocess_accepts_custom_csv_headers(
    spark, small_fleet, tmp_path, kind, statement
):
    headers = {"motor_current": "Current", "flow": "Flow (l/min)", "speed": "r.p.m."}
    readings_pdf = pd.read_parquet(f"{small_fleet}/{kind}_readings.parquet").rename(
        columns={**headers, "read_at": "Date"}
    )
    readings_pdf.to_csv(tmp_path / "log.csv", sep=";", index=False)
    options = [f"--heading={sensor}={name}" for sensor, name in headers.items()]
    main(["preprocess", kind, f"{tmp_path}/log.csv", f"{tmp_path}/out", *options])
    assert_same_rows(
        Store(spark, f"{tmp_path}/out").read("features"),
        run_sql(statement, small_fleet),
    )


def test_preprocess_rejects_missing_or_non_numeric_sensors_before_writing(
    spark, small_fleet, tmp_path
):
    readings_df = read_table(spark, small_fleet, "rig_readings")
    invalid_inputs = {
        "lack these columns": readings_df.drop("flow"),
        "not numeric": readings_df.withColumn("flow", lit("high")),
    }
    for error_message, df in invalid_inputs.items():
        df.write.parquet(str(tmp_path / error_message))
        with pytest.raises(ValueError, match=error_message):
            preprocess_log(
                spark, "rig", str(tmp_path / error_message), str(tmp_path / "out")
            )
    assert not (tmp_path / "out").exists()
