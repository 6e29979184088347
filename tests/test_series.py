"""Check that splitting a series into chunks changes its partitioning but not the results."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, row_number

from tests.support import assert_same_rows, override_spark_conf, override_wearline_conf
from wearline.operators import series as series_module
from wearline.operators.series import Series, time_order

FULL_SERIES = Series(("equipment_id",), ("reading_id",))


@pytest.fixture
def rows(spark):
    """Return 6,000 skewed readings: machine 0 has half of them, and all non-null timestamps are equal."""
    return spark.range(6000).selectExpr(
        "id AS reading_id",
        "if(id % 2 = 0, 0, id % 101) AS equipment_id",
        "if(id % 10 = 0, NULL, timestamp_ntz'2025-03-01 00:00:00.000001') AS read_at",
        "double(hash(id) % 1000) AS value",
    )


@pytest.fixture
def cut(spark, rows):
    with override_wearline_conf(spark, minLongRows=1), override_spark_conf(
        spark, {"spark.sql.shuffle.partitions": 32}
    ):
        series = Series.of(rows)
    assert series.cuts.count >= 5
    return series


def test_short_series_are_not_chunked(rows):
    assert Series.of(rows).cuts is None
    assert Series.of(rows.where("false")).cuts is None


@pytest.mark.parametrize(
    "kept",
    ["true", "reading_id % 400 = 0", "reading_id NOT BETWEEN 500 AND 5000"],
    ids=["full pieces", "pieces shorter than the window", "empty pieces"],
)
def test_windows_and_row_numbers_span_chunk_boundaries(rows, cut, kept):
    def build_columns(window):
        return {
            "total": F.sum("value").over(window.rowsBetween(-7, 0)),
            "before": lag("value", 7).over(window),
        }

    rows = rows.where(kept)
    assert_same_rows(
        cut.windowed(rows, 7, build_columns),
        FULL_SERIES.windowed(rows, 7, build_columns),
    )
    assert_same_rows(cut.numbered(rows), FULL_SERIES.numbered(rows))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, cut, how):
    lookup_df = spark.range(100).selectExpr(
        "int(id div 2) AS equipment_id", "id AS model_id"
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            cut.join(rows, lookup_df, how), rows.join(lookup_df, "equipment_id", how)
        )


@pytest.mark.parametrize("by_time", [False, True])
def test_chunking_limits_window_partition_skew(spark, rows, by_time):
    with override_wearline_conf(spark, minLongRows=1):
        series = Series.of(rows, order=time_order() if by_time else ["reading_id"])
    numbered_df = series.windowed(
        rows, 0, lambda window: {"place": row_number().over(window)}
    )
    assert numbered_df.agg(F.max("place")).first()[0] < 1500


def test_oversized_chunks_are_loaded_in_slices(spark, rows, cut_finely, monkeypatch):
    def count_rows(left, right):
        return pa.table({"n_rows": [len(left)], "n_side": [len(right)]})

    monkeypatch.setattr(series_module, "MAX_CUTS", 2)
    cogrouped = Series.of(rows).cogroup(rows, rows.select("equipment_id").distinct())
    counts = cogrouped.applyInArrow(count_rows, "n_rows long, n_side long").toPandas()
    assert (
        counts.n_rows.sum() == 6000
        and counts.n_rows.max() < 500
        and set(counts.n_side) == {1}
    )


def test_long_series_filter_is_pushed_down(spark, rows, cut, tmp_path, capsys):
    rows.write.parquet(str(tmp_path / "log"))
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 999}):
        spark.read.parquet(str(tmp_path / "log")).where(cut.cuts.is_long).explain()
    assert (
        "PushedFilters: [Or(IsNull(equipment_id),EqualTo(equipment_id,0))]"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "key",
    ["nullif(equipment_id, 0)", "nullif(equipment_id, 1)", "string(equipment_id)"],
    ids=["long series without id", "short series without id", "text ids"],
)
def test_every_row_belongs_to_either_short_or_long_series(rows, cut_finely, key):
    rows = rows.withColumn("equipment_id", expr(key))
    flagged_df = Series.of(rows).separately(
        rows, lambda df, series: df.withColumn("is_cut", lit(bool(series.cuts)))
    )
    assert dict(flagged_df.groupBy("is_cut").count().collect()) == {
        True: 3030,
        False: 2970,
    }
