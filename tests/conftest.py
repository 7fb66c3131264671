"""Shared fixtures, including one Spark session for all tests. ``TEST_DATA_DIR`` points to the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallywick.operators.joins import BROADCAST_CONFIG_KEY
from tallywick.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Set the broadcast limit to zero so that joins use the fallback for lookups too large to broadcast."""
    spark.conf.set(BROADCAST_CONFIG_KEY, "0")
    yield
    spark.conf.unset(BROADCAST_CONFIG_KEY)
