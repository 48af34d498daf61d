"""Parquet directories bucketed by a key, so aggregations and joins on that key need no shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is temporarily registered as an external
table while it is written or opened. It remains a plain Parquet directory, which any later application
can reopen given the number of buckets.
"""

import io
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wardstat.functions.sql import literal, quoted
from wardstat.operators.joins import get_max_task_rows
from wardstat.operators.shaping import union_tables
from wardstat.session import new_scratch_path
from wardstat.sources import files

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000
_MAX_HOT_KEYS = 1000
# Expected sample count for a key at the per-task row limit, which estimates its size to within about 2%.
_HOT_KEY_SAMPLE_HITS = 2000
# A key is hot unless its estimated row count is this many standard errors below the per-task limit.
_SAFETY_MARGIN = 5


@dataclass(frozen=True)
class Bucketing:
    """A bucketing spec shared by several tables: rows are hash-partitioned on ``key`` into ``buckets`` buckets.

    The ``hot`` keys have too many rows for one task. Their rows are written to separate files and read back
    in parallel; the task that reads a hot key's bucket skips those files using Parquet statistics.
    """

    key: str
    buckets: int
    hot: Sequence[object] = ()

    @classmethod
    def for_rows(
        cls, spark: SparkSession, key: str, rows: float, hot: Sequence[object] = ()
    ) -> Self:
        """Choose enough buckets to use every core and keep each bucket within the per-task row limit."""
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(rows / get_max_task_rows(spark)),
        )
        return cls(key, min(num_buckets, _MAX_BUCKETS), hot)

    @classmethod
    def for_tables(cls, tables: Iterable[DataFrame], key: str) -> Self:
        """Derive a spec from the tables' key distribution. A sample suffices, as the spec affects only performance."""
        keys = union_tables(
            table.selectExpr(f"{quoted(key)} AS key") for table in tables
        )
        max_task_rows = get_max_task_rows(keys.sparkSession)
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / max_task_rows)
        sizes = (
            keys.sample(fraction, seed=0)
            .groupBy("key")
            .agg(F.expr(f"count(*) / {literal(fraction)} AS size"))
        )
        threshold = literal(
            max_task_rows
            * (1 - _SAFETY_MARGIN * math.sqrt((1 - fraction) / _HOT_KEY_SAMPLE_HITS))
        )
        group_sizes = sizes.groupBy(
            F.expr(f"IF(size > {threshold}, struct(key), NULL) AS hot")
        ).agg(F.sum("size").alias("size"))
        key_stats = group_sizes.orderBy(F.expr("hot IS NOT NULL"), F.desc("size")).head(
            _MAX_HOT_KEYS + 1
        )
        hot_keys = [row.hot.key for row in key_stats if row.hot]
        return cls.for_rows(
            keys.sparkSession,
            key,
            sum(row.size for row in key_stats if not row.hot),
            hot_keys,
        )

    @property
    def is_hot(self) -> str:
        """SQL predicate matching hot keys. It is never null and can be pushed down to the Parquet reader."""
        key = quoted(self.key)
        hot_literals = [literal(value) for value in self.hot if value is not None]
        in_clause = f"{key} IN ({', '.join(hot_literals)})" if hot_literals else "FALSE"
        return (
            f"({key} IS NULL OR {in_clause})"
            if None in self.hot
            else f"({key} IS NOT NULL AND {in_clause})"
        )

    def deal(self, rows: DataFrame, merging: Sequence[str] = ()) -> DataFrame:
        """Repartition the rows for ``write`` in a single shuffle.

        If ``merging`` is given, sum those columns, grouping by all the others.
        """
        parts = [
            rows.where(f"NOT {self.is_hot}").repartition(self.buckets, quoted(self.key))
        ]
        parts += [rows.where(self.is_hot)] if self.hot else []
        if merging:
            sums = [F.sum(quoted(name)).alias(name) for name in merging]
            parts = [
                part.groupBy(*rows.drop(*merging).columns).agg(*sums) for part in parts
            ]
        return union_tables(parts)

    def write(self, partitioned_df: DataFrame, path: str) -> None:
        """Overwrite the directory with the given rows and write a ``_SUCCESS`` marker."""
        with self._entered(partitioned_df, path) as table:
            partitioned_df.write.insertInto(table, overwrite=True)
        # Empty buckets produce no files, so add a schema-only file to keep an empty table readable.
        schema_buffer = io.BytesIO()
        pq.write_table(
            to_arrow_schema(partitioned_df.schema).empty_table(), schema_buffer
        )
        files.write_bytes(
            partitioned_df.sparkSession,
            f"{path}/schema_00000.parquet",
            schema_buffer.getvalue(),
        )

    def open(self, df: DataFrame, path: str) -> list[DataFrame]:
        """Open a directory as DataFrames with disjoint keys, given ``df``, a plain read of the same data.

        The first DataFrame is bucketed. If there are hot keys, a second one holds their rows.
        """
        with self._entered(df, path) as table:
            bucketed_df = df.sparkSession.table(table).where(f"NOT {self.is_hot}")
        return [bucketed_df, df.where(self.is_hot)] if self.hot else [bucketed_df]

    def scratch_table(self, rows: DataFrame) -> DataFrame:
        """Store rows as a bucketed scratch table, deleted when the application exits. Hot keys are not supported."""
        path = new_scratch_path(rows.sparkSession)
        self.write(self.deal(rows), path)
        files.delete_on_exit(rows.sparkSession, path)
        (table,) = self.open(rows, path)
        return table

    @contextmanager
    def _entered(self, template_df: DataFrame, path: str) -> Iterator[str]:
        spark = template_df.sparkSession
        table = f"wardstat_{uuid.uuid4().hex}"
        columns = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in template_df.dtypes
        )
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet"
            " OPTIONS ('mapreduce.fileoutputcommitter.marksuccessfuljobs' 'true')"
            f" CLUSTERED BY ({quoted(self.key)}) INTO {self.buckets} BUCKETS"
            f" LOCATION {literal(files.qualify_path(spark, path))}"
        )
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")
