"""Shared fixtures for the local Spark session and the sample data directory."""

import os

import pytest

from quayside.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Edmonton",
    }
    session = get_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]
