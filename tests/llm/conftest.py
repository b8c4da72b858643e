"""Small corpus fixtures for the corpus operator tests. All texts are synthetic."""

from __future__ import annotations

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``EDGE_CASE_TEXTS`` as a documents DataFrame, with ids starting at 0."""
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture
def as_folder(tmp_path):
    """A function that writes DataFrames as Parquet tables to a temporary directory and returns its path."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
