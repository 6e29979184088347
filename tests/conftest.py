import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_fleet import write_edge_case_fleet
from tests.support import override_wearline_conf
from wearline.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": False,
        "spark.python.unix.domain.socket.enabled": True,
        "spark.python.unix.domain.socket.dir": "/tmp",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "Set TEST_DATA_DIR to the folder of the sample tables."
    )


@pytest.fixture(scope="session")
def small_fleet(sample_tables: str) -> str:
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def fleet(sample_tables: str) -> str:
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward_fleet"))


@pytest.fixture
def cut_finely(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that even tiny series and point sets are partitioned across tasks."""
    with override_wearline_conf(spark, minLongRows=1, minRegionPoints=1):
        yield


@pytest.fixture(params=["fleet", "awkward_fleet"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample fleet (short-series query plans) and the edge-case fleet (long-series plans)."""
    if request.param == "awkward_fleet":
        request.getfixturevalue("cut_finely")
    return request.getfixturevalue(request.param)
