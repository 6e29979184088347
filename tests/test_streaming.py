"""Check that streaming results match batch results across file boundaries, crashes and restarts."""

from dataclasses import replace
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, override_spark_conf, run_sql
from wearline.models import Task
from wearline.models.catalog import RIDGE
from wearline.models.linear import compute_moments, fit_from_moments
from wearline.queries import live_sql, preparation_sql
from wearline.queries.common import FLOW_AGENT, read_rows_under_load
from wearline.sources.filesystem import SharedPath
from wearline.sources.store import Store
from wearline.streaming import exports, logs
from wearline.streaming.runner import start, stream_parquet, stream_table


@pytest.fixture
def replay(spark, awkward_fleet, tmp_path, monkeypatch):
    """Replay a table as unevenly sized files, restarting the job for each and crashing it around its second commit."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live_results")
    create_text = SharedPath.create_text
    input_dir.mkdir()

    def run(table, job, sort_key=None, crash_after_commit=False):
        def crash(path, text):
            if crash_after_commit:
                create_text(path, text)
            raise RuntimeError("power cut")

        rows = pq.read_table(f"{awkward_fleet}/{table}.parquet")
        rows = rows.sort_by(sort_key) if sort_key else rows
        offsets = [
            0,
            len(rows) * 6 // 10,
            len(rows) * 6 // 10 + 3,
            len(rows) * 8 // 10,
            len(rows),
        ]
        for file_index, (start_row, end_row) in enumerate(zip(offsets, offsets[1:])):
            pq.write_table(rows[start_row:end_row], input_dir / f"{file_index}.parquet")
            if file_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(SharedPath, "create_text", crash)
                    job(
                        stream_table(spark, str(input_dir), table), folder=output_dir
                    ).awaitTermination()
            else:
                job(
                    stream_table(spark, str(input_dir), table), folder=output_dir
                ).awaitTermination()
        return Store(spark, output_dir)

    return run


def assert_table_matches_sql(store, name, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert_same_rows(store.read(name).select(*expected.column_names), expected)


def test_exports_are_written_exactly_once(replay, awkward_fleet):
    store = replay(
        "pump_files", exports.start_preprocessing_stream, crash_after_commit=True
    )
    assert_table_matches_sql(
        store, "ledger", live_sql.STREAM_PREPROCESS_PUMP_FILES, awkward_fleet
    )
    assert_table_matches_sql(
        store, "features", preparation_sql.PREPROCESS_PUMP_FILES, awkward_fleet
    )


def test_exports_are_scored_exactly_once(spark, replay, awkward_fleet, tmp_path):
    paths = (str(tmp_path / "inbox"), f"{awkward_fleet}/stored_models.parquet")
    store = replay(
        "pump_files",
        lambda stream, folder: exports.score_arrivals(spark, *paths, folder),
    )
    expected = f"SELECT * EXCLUDE n_skipped FROM ({live_sql.STREAM_SCORE_PUMP_FILES})"
    assert_table_matches_sql(store, "diagnosis", expected, awkward_fleet)
    assert not store.read("quarantine").isEmpty()


def test_long_running_stream_reads_only_new_files_and_drops_late_duplicates(
    spark, tmp_path, monkeypatch
):
    def process_batch(batch, store, commit):
        commit.append("ids", batch)

    (tmp_path / "inbox").mkdir()
    for file_index in range(20):
        pq.write_table(
            pa.table({"id": [file_index, 0]}),
            tmp_path / "inbox" / f"{file_index}.parquet",
        )
    stream = stream_parquet(
        spark, str(tmp_path / "inbox"), "id long", files_per_batch=1
    )
    with monkeypatch.context() as patch, override_spark_conf(
        spark, {"spark.sql.shuffle.partitions": 1}
    ):
        patch.delattr(Store, "read")
        query = start(stream, str(tmp_path / "out"), process_batch, once_per="id")
        query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2] * 20
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert sorted(
        row.id for row in Store(spark, str(tmp_path / "out")).read("ids").collect()
    ) == list(range(20))


def test_windows_span_file_boundaries(replay, awkward_fleet, cut_finely):
    store = replay("pump_readings", logs.start_rolling_features_stream, "reading_id")
    assert_table_matches_sql(
        store, "features", live_sql.STREAM_ROLLING_FEATURES, awkward_fleet
    )


def test_incremental_model_updates_count_each_row_exactly_once(
    spark, replay, awkward_fleet
):
    store = replay(
        "rig_history",
        partial(logs.start_model_update_stream, agent=FLOW_AGENT),
        crash_after_commit=True,
    )
    task = Task(FLOW_AGENT.targets, ("equipment_id",))
    batch_models = fit_from_moments(
        compute_moments(
            read_rows_under_load(spark, awkward_fleet, "rig_history"), task
        ),
        task,
        [RIDGE],
    )
    columns = ("equipment_id", "n_rows", "intercept", "inline(terms)")
    expected = batch_models.withColumnRenamed("n_train", "n_rows").selectExpr(*columns)
    assert_same_rows(store.read("models").selectExpr(*columns), expected, atol=1e-7)
