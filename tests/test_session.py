from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from wearline.session import run_concurrently, materialize, create_scratch_dir


def test_materialize_checkpoints_to_shared_storage(spark):
    checkpoint_dir = Path(urlparse(create_scratch_dir(spark, "probe")).path).parent
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints and df.count() == 10
    assert checkpoint_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir", "/"))


def test_cluster_requires_checkpoint_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "probe")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
