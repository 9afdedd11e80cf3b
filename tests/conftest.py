"""Shared pytest fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_shop import write_edge_case_shop
from tests.support import LARGE_DATA_CONF, session_settings, write_shop
from tillmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are short and small, so they run fastest with quick JIT compilation and a small young generation.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xmn400m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillmart-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset of about 50,000 orders with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the three data directories, forcing large-input query plans for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
