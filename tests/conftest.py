"""Shared fixtures: one local Spark session per test run.

Test tables are read from the folder named by TEST_DATA_DIR, which holds the
sf0.001, sf0.01 and sf0.1 folders.  Jobs that write use a fresh scratch folder
as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("insidertrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
