import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from weirwatch.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.unix.domain.socket.enabled": "true",
        # Small memory pages and C1-only JIT compilation speed up thousands of tiny tasks.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
