"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hopledger.schemas import SCHEMAS
from hopledger.session import build_session
from tests.faults import crashes_enabled
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession in a non-UTC time zone, since results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def simulated_crashes() -> Iterator[None]:
    """Enable fault injection so that any test can crash a job between writes."""
    with crashes_enabled():
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at all three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root: Path) -> str:
    """Return the path to a small, realistic dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root: Path) -> str:
    """Return the path to a dataset large enough to test the accuracy of approximate results."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic dataset with ties, duplicates, nulls and boundary values, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
