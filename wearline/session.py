"""Spark session setup, tuning settings and shared scratch storage."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wearline.sources.filesystem import SharedPath

T = TypeVar("T")

MIN_TASK_ROWS = 50_000
MAX_OPEN_FILES = 16

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Defaults for the ``spark.wearline.*`` settings, which select between equivalent execution plans.
DEFAULT_SETTINGS = {
    # Series are only split into chunks if at least one exceeds this row count.
    "minLongRows": 10_000,
    # A neighbour search is only partitioned into regions if it has more points than this.
    "minRegionPoints": 8_000,
    # Minimum rows per block when partitioning training data.
    "minBlockRows": 30_000,
}


def build_session(
    master: str | None = None, config: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. All jobs also support externally created sessions."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        _REQUIRE_ALL_CLUSTER_KEYS_CONF: "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("wearline").config(
        map={**defaults, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value of ``spark.wearline.<name>``, or its default if unset."""
    return int(spark.conf.get(f"spark.wearline.{name}", str(DEFAULT_SETTINGS[name])))


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


def reuse_join_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow data partitioned by machine to be joined on machine and agent without another shuffle."""
    return override_conf(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent file writers, so tasks writing a few output partitions avoid a sort and spill."""
    return override_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def get_num_partitions(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return a compute-heavy stage's partition count: one per core, up to the shuffle partition count for large inputs."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = (
        shuffle_partitions
        if n_rows is None
        else min(shuffle_partitions, n_rows // MIN_TASK_ROWS)
    )
    return max(target_partitions, spark.sparkContext.defaultParallelism)


def _get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which may only be unset in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = f"{tempfile.gettempdir()}/wearline-{uuid.uuid4().hex}"
            SharedPath(spark, checkpoint_dir).make_temporary_folder()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{_get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    SharedPath(spark, scratch_dir).make_temporary_folder()
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    _get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage, so later reads get column pruning and predicate pushdown."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so Spark promptly removes unreferenced shuffles and checkpoints."""
    gc.collect()
    spark._jvm.System.gc()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cluster has cores. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
