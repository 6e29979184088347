import numpy as np

from tests.support import assert_same_rows, is_held_out, override_wearline_conf
from wearline.operators.splits import chronological_split, hash_split, random_split
from wearline.queries import preparation
from wearline.sources.tables import read_table


def test_random_split_holds_out_20_percent_per_machine(spark, data_dir):
    split_df = (
        preparation.random_split(spark, data_dir).toPandas().sort_values("reading_id")
    )
    assert (
        len(split_df)
        == split_df.reading_id.nunique()
        == read_table(spark, data_dir, "rig_history").count()
    )
    for _, machine_df in split_df.groupby("equipment_id"):
        is_test = (machine_df.split == "test").to_numpy()
        assert is_test.sum() == np.ceil(len(machine_df) / 5)
        assert (
            len(machine_df) < 500
            or 0.3 < is_test[: len(machine_df) // 2].sum() / is_test.sum() < 0.7
        )


def test_random_split_is_independent_of_partitioning_and_other_machines(
    spark, awkward_fleet
):
    history_df = read_table(spark, awkward_fleet, "rig_history").select(
        "equipment_id", "reading_id"
    )
    expected_df = random_split(history_df).where("equipment_id = 1")
    with override_wearline_conf(spark, minLongRows=1):
        assert_same_rows(
            random_split(history_df.where("equipment_id = 1").repartition(7)),
            expected_df,
        )


def test_chronological_split_rounds_test_size_up(spark):
    df = spark.range(13).selectExpr(
        "id AS reading_id", "id div 12 AS equipment_id", "-id AS read_at"
    )
    held_out = chronological_split(df).where("split = 'test'").collect()
    assert sorted(row.reading_id for row in held_out) == [0, 1, 2, 12]


def test_hash_split_does_not_overflow(spark):
    ids_df = spark.range(1000).selectExpr("xxhash64(id) AS reading_id")
    split_df = hash_split(ids_df).toPandas()
    assert ((split_df.split == "test") == is_held_out(split_df.reading_id)).all()
