"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearline.schema import RIG_SENSORS, TABLE_SCHEMAS


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def override_wearline_conf(spark: SparkSession, **settings: int):
    return override_spark_conf(
        spark, {f"spark.wearline.{name}": value for name, value in settings.items()}
    )


def run_sql(
    statement: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run a query in DuckDB. Tables are loaded via Arrow so DuckDB cannot use Parquet column statistics, which omit NaN."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return pa.table(connection.sql(statement))


def _to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def assert_same_rows(actual, expected, atol: float = 1e-9, rtol: float = 1e-7) -> None:
    """Assert that two tables match, ignoring row order. Rows are aligned on non-float columns; null and NaN are distinct."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in non_float_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if name in non_float_cols:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
        else:
            np.testing.assert_allclose(
                actual[name], expected[name].cast("double"), rtol, atol, err_msg=name
            )
            assert actual[name].is_null().equals(expected[name].is_null()), name


def is_held_out(reading_ids: pd.Series) -> pd.Series:
    hashed = (reading_ids % 2147483647 * 1103515245 + 42) % 2147483647
    return hashed * hashed % 2147483647 % 5 == 0


def load_valid_rows(
    data_dir: str, table_name: str, sensors: Sequence[str] = RIG_SENSORS
) -> pd.DataFrame:
    """Load a rig log's valid rows, sorted by ``reading_id``, and add an ``is_test`` flag."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").sort_values("reading_id")
    pdf = pdf[np.isfinite(pdf[list(sensors)]).all(axis=1) & (pdf.motor_current > 2)]
    return pdf.assign(is_test=is_held_out(pdf.reading_id))


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        actual
    )
