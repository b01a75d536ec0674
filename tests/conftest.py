"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_dir
from tillwise.session import build_session, scoped_settings

# Tests run many tiny jobs, so favour fast JIT compilation over full optimization.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Force large-table execution paths on tiny tables: multiple partitions and no auto-broadcast.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving to expose any reliance on UTC."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with scoped_settings(spark, CLUSTER_LIKE_CONF):
        yield


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
