"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logscope.session import build_session
from tests.odd_tables import write_edge_case_tables, write_tables

# Force the large-input code paths on small test data: smaller slices and no broadcast joins.
LARGE_INPUT_CONFIG = {
    "spark.logscope.smallInputBytes": 0,
    "spark.logscope.maxSliceRows": 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Return a local, non-UTC session to catch results that depend on the session time zone."""
    return SparkSession.getActiveSession() or build_session(
        {
            "spark.master": "local[*]",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample warehouses `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config, and restore the config after the test."""
    original_config = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_config.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_overrides
    for name, value in original_config.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_INPUT_CONFIG)
