"""Train/test splits. Each adds a ``split`` column and is independent of the table's physical layout."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from wearline.operators.series import Series, time_order
from wearline.schema import READING_ID

TRAIN = "train"
TEST = "test"
TEST_FRACTION = Fraction(1, 5)
SEED = 42

# Parameters of a linear congruential hash that any SQL engine can reproduce with 64-bit integers.
_MULTIPLIER = 1103515245
_MODULUS = 2147483647


def hash_split(
    df: DataFrame, seed: int = SEED, share: Fraction = TEST_FRACTION
) -> DataFrame:
    """Hold out approximately ``share`` of the rows by hashing the reading id, without a shuffle."""
    hash_sql = f"(({READING_ID} % {_MODULUS}L * {_MULTIPLIER} + {seed:d}) % {_MODULUS})"
    is_test = f"{hash_sql} * {hash_sql} % {_MODULUS} % {share.denominator} < {share.numerator}"
    return df.withColumn("split", expr(f"if({is_test}, '{TEST}', '{TRAIN}')"))


def hold_out_last(
    df: DataFrame, series: Series, share: Fraction = TEST_FRACTION
) -> DataFrame:
    """Hold out the last ``share`` of each series, rounded up. Also add the row number as ``row_no``."""
    is_test = f"(series_rows - row_no) * {share.denominator} < series_rows * {share.numerator}"
    return (
        series.numbered(df)
        .withColumn("split", expr(f"if({is_test}, '{TEST}', '{TRAIN}')"))
        .drop("series_rows")
    )


def random_split(
    df: DataFrame, seed: int = SEED, share: Fraction = TEST_FRACTION
) -> DataFrame:
    """Hold out a random sample of exactly ``share`` of each machine's rows, rounded up."""
    shuffled_series = Series.of(df, order=[xxhash64(lit(seed), READING_ID), READING_ID])
    return hold_out_last(df, shuffled_series, share).drop("row_no")


def chronological_split(df: DataFrame, share: Fraction = TEST_FRACTION) -> DataFrame:
    """Hold out each machine's latest rows to avoid temporal leakage."""
    return hold_out_last(df, Series.of(df, order=time_order()), share)


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(f"split = '{TRAIN}'")


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(f"split = '{TEST}'")
