"""Manage intermediate tables in the cluster's shared scratch directory."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardstat.session import new_scratch_path, settings_in_force
from wardstat.sources import files

_WRITE_CONFIG = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # How a task packs rows into batches depends on their order. If a retried task receives them in a
    # different order, Spark detects the mismatch and reruns everything that read the first attempt.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


class Workspace:
    """Context manager that writes an operator's intermediate tables as Parquet and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._steps: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._steps:
            files.delete_folder(self._spark, path)

    def step(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a table that is readable until the workspace closes."""
        self._steps.append(new_scratch_path(self._spark))
        return self._write(df, self._steps[-1])

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a table that is readable until the application ends."""
        path = new_scratch_path(self._spark)
        table = self._write(df, path)
        files.delete_on_exit(self._spark, path)
        return table

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with settings_in_force(self._spark, _WRITE_CONFIG):
            df.write.option("parquet.block.size", 16 << 20).parquet(
                path, compression="zstd"
            )
        return self._spark.read.schema(df.schema).parquet(path)
