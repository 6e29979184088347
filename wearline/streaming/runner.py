"""Exactly-once micro-batch processing for file streams.

A job's directory holds both its Spark checkpoint and its output store. Each micro-batch is one atomic commit, so a
batch replayed after a restart has either been committed already or produced no visible output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wearline.schema import MACHINE, TABLE_SCHEMAS
from wearline.session import materialize, override_conf
from wearline.sources.filesystem import SharedPath
from wearline.sources.store import Commit, Store

BatchHandler = Callable[[DataFrame, Store, Commit], None]

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, but late-arriving files must be processed.
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``."""
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or glob, so convert the path to a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a fleet table's Parquet files using its declared schema."""
    return stream_parquet(spark, path, TABLE_SCHEMAS[table_name], files_per_batch)


def stream_text_files(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new text files under ``source_dir``, one row per file."""
    return _create_stream_reader(spark, files_per_batch).text(
        source_dir, wholetext=True, recursiveFileLookup=True
    )


def read_state_for_batch(
    batch_df: DataFrame, store: Store, table_name: str
) -> DataFrame:
    """Read a state table (a few rows per machine), filtered to the machines in this micro-batch."""
    return store.read(table_name).join(
        batch_df.select(MACHINE).distinct(), MACHINE, "left_semi"
    )


def start(
    stream_df: DataFrame,
    folder: str,
    batch_handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
    once_per: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, store, commit)`` for each micro-batch.

    ``store`` is the snapshot as of the previous batch. ``every`` is the trigger interval, such as "30 seconds";
    without it, the query processes all available data and stops. ``once_per`` is a column to deduplicate on: only
    the first row per value is kept, however late its duplicates arrive. Streaming state is stored in RocksDB unless
    the session configures another provider.
    """
    spark = stream_df.sparkSession
    is_stateful = once_per or output_mode == "update"
    aqe_enabled = spark.conf.get(_AQE_ENABLED_KEY)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits Spark's state, so do it exactly once, even if the output is already committed.
        batch_df = materialize(batch_df) if is_stateful else batch_df
        store = Store(batch_df.sparkSession, folder)
        if batch_id > store.note.get("batch_id", -1):
            # Spark disables AQE for streams. Restore the session's setting because the handler runs batch queries.
            with override_conf(
                batch_df.sparkSession, _AQE_ENABLED_KEY, aqe_enabled
            ), store.commit(batch_id=batch_id) as commit:
                batch_handler(batch_df, store, commit)

    stream_df = stream_df.dropDuplicates([once_per]) if once_per else stream_df
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/_progress"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with override_conf(
        spark,
        _STATE_PROVIDER_KEY,
        spark.conf.get(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS),
    ):
        return writer.foreachBatch(commit_batch).trigger(**trigger).start()
