"""Shared fixtures: one local Spark session and a scratch folder per test.

The test tables are found through ``data.source`` (``TEST_DATA_DIR``).
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("blockboard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blockboard-tests-"))
    yield session


@pytest.fixture
def scratch():
    """A new folder for one test's tables."""
    return tempfile.mkdtemp(prefix="blockboard-test-")
