"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import chdir
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.scaling.blocks import MAX_CUTS_SETTING, MIN_ROWS_SETTING
from fleetgauge.session import build_session
from tests.awkward import write_edge_case_fleet
from tests.builders import make_arrow_table, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Start Spark in another directory so that Python workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema (or input table name) and rows."""
    return lambda schema, rows: spark.createDataFrame(make_arrow_table(schema, rows))


@pytest.fixture
def make_fleet(spark, tmp_path) -> Callable[..., Fleet]:
    """Return a factory that builds a `Fleet` from the rows of its input tables."""
    input_ids = count()
    return lambda **tables: Fleet(
        spark, write_tables(tmp_path / f"input{next(input_ids)}", **tables)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "cut groups"])
def either_way(request, configure) -> None:
    """Run a test twice: with default settings, and with even small groups split as if too large for one task."""
    if request.param == "cut groups":
        configure({MIN_ROWS_SETTING: 2, MAX_CUTS_SETTING: 5000})
