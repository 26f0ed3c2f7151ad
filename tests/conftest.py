"""Shared test fixtures. `TEST_DATA_DIR` must point to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reachmill.jobs.workspace import Workspace
from tests.awkward_tables import write_awkward_tables
from tests.support import database, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reachmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def release_databases():
    yield
    database.cache_clear()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables_dir(request, spark, data_dir, tmp_path_factory):
    """Return an input directory, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return data_dir
    input_dir = tmp_path_factory.mktemp(request.param)
    return (
        write_awkward_tables(input_dir)
        if request.param == "awkward"
        else write_tables(input_dir)
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large tables: no automatic broadcast joins, and many shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
