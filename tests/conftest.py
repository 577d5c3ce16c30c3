"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tickbars-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickbars-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ["TEST_DATA_DIR"]
    return Path(root)


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return str(data_root / "sf0.001")
