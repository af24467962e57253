"""Shared fixtures: one local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="enginewatch-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("enginewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from enginewatch import session as ew_session

    ew_session.prepare(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return data_dir("sf0.001")
