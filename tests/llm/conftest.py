"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a function that reads a table from `data_dir` as a list of dictionaries."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
