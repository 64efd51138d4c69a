import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barrelbook.session import build_session
from barrelbook.storage.warehouse import Warehouse
from tests.odd_data import write_edge_case_snapshot
from tests.support import create_stress_test_session

_TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Skip the JVM's optimising JIT compiler (C2): most test code runs only once and won't benefit.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that retries a failed task once, to mimic cluster task retries."""
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session("local[*,2]", _TEST_SPARK_SETTINGS | catalog_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    return create_stress_test_session(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
