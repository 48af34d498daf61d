"""Fixtures for the corpus operators."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from wardstat.operators.joins import local_table
from wardstat.session import settings_in_force


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use three partitions: enough to expose partition-dependent results, with fewer Python tasks than eight."""
    with settings_in_force(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[list], DataFrame]:
    """Return a factory that builds a DataFrame from (doc_id, text) pairs."""
    return lambda rows: local_table(spark, rows, "doc_id long, text string")
