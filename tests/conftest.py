"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from foldwise.runtime import get_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with about 2,000 training rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small tables covering edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, records in make_edge_case_tables().items():
        write_table(data_dir, name, records)
    return str(data_dir)


@pytest.fixture
def out(tmp_path) -> str:
    """Path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
