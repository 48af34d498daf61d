"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.odd_delivery import LOOKUP_TABLES, write_edge_case_delivery
from tests.support import LOW_THRESHOLD_CONF, write_delivery
from wardstat.operators.joins import local_table
from wardstat.session import session_builder, settings_in_force


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("wardstat-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_table, spark)


def _sample_delivery_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample deliveries",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_delivery() -> str:
    return _sample_delivery_path("sf0.001")


@pytest.fixture(scope="session")
def medium_delivery() -> str:
    return _sample_delivery_path("sf0.01")


@pytest.fixture(scope="session")
def odd_delivery(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_delivery(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_delivery(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_delivery(tmp_path_factory.mktemp("empty"), **LOOKUP_TABLES)


@pytest.fixture(params=["fits one task", "too large for one task"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default config, and with low thresholds that force the large-data code paths."""
    if request.param == "fits one task":
        yield
    else:
        with settings_in_force(spark, LOW_THRESHOLD_CONF):
            yield
