"""Shared fixtures for the Spark session and input data folders."""

import os
from pathlib import Path

import pytest

from riskloom.session import create_session
from tests.awkward import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "8g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("riskloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_folder(tiny_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_dirty_tables(tiny_folder, folder)
    return folder


@pytest.fixture(params=["small_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)
