"""Arithmetic on sensor values. Null and NaN are treated as missing; infinity is not."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, try_divide
from pyspark.sql.types import DoubleType


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. Sensor names may contain spaces, dots and quotes."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quote_identifier(name))


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of the double columns, which hold the sensor values and features."""
    return [field.name for field in df.schema if isinstance(field.dataType, DoubleType)]


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_sql(name: str) -> str:
    """Express ``is_finite`` as a SQL range predicate that can be pushed down to Parquet scans."""
    return f"({quote_identifier(name)} > double('-inf') AND {quote_identifier(name)} < double('inf'))"


def all_finite(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are finite."""
    return expr(" AND ".join(map(finite_sql, columns)) or "true")


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide per IEEE 754 regardless of ANSI mode: nonzero/0 is signed infinity, and undefined results are null."""
    zero_division_result = numerator * F.pow(denominator, -1.0)
    return nan_to_null(
        coalesce(try_divide(numerator, denominator), zero_division_result)
    )


def relative_deviation(
    actual: Column, predicted: Column, min_value: Column, max_value: Column
) -> Column:
    """Normalize the prediction error by the target's healthy range and square it."""
    return F.pow(divide(actual - predicted, max_value - min_value), 2.0)
