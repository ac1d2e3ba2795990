"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("geoaudience-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001() -> str:
    """Folder of the 0.01 scale tables."""
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    """Folder of the 0.1 scale tables."""
    return str(_data_root() / "sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    """Folder of the 0.001 scale tables."""
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Folder of the small tables with NULLs, repeated rows and repeated keys."""
    return str(_data_root() / "odd")
