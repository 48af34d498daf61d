"""Join helpers that handle unexpectedly large inputs and skewed keys.

A join side is broadcast only after its size has been measured. If it is too large, Spark
shuffles it and splits skewed partitions.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardstat.functions.sql import literal, quoted
from wardstat.session import scratch_table
from wardstat.sources import files

BROADCAST_ROWS_CONFIG_KEY = "spark.wardstat.broadcastRows"
TASK_ROWS_CONFIG_KEY = "spark.wardstat.taskRows"

_MAX_INLINE_KEYS = 1000
_MAX_BROADCAST_LOOKUP_BYTES = 4 * 2**20
_MIN_TASK_ROWS = 1000


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of summary rows that may be collected and broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONFIG_KEY, "100000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort or join."""
    return int(spark.conf.get(TASK_ROWS_CONFIG_KEY, "2000000"))


def compute_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` that uses every core and leaves each task 2x headroom.

    Spark would size partitions by compressed bytes, which for an extract are a tenth of the in-memory size.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(2 * rows / get_max_task_rows(spark)),
    )
    return min(target_partitions, 1 + rows // _MIN_TASK_ROWS)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a table of settings or estimates that is embedded in the query plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is read from a few small files; otherwise return it unchanged.

    Spark's size estimate is inflated when lookup tables are joined to each other, and streaming queries
    have no adaptive query execution to correct it.
    """
    paths = lookup_df.inputFiles()
    sizes = accumulate(
        files.get_file_size(lookup_df.sparkSession, path) for path in paths
    )
    return (
        F.broadcast(lookup_df)
        if paths and all(size <= _MAX_BROADCAST_LOOKUP_BYTES for size in sizes)
        else lookup_df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Collect and broadcast ``df`` if it is within the broadcast row limit; otherwise return it unchanged."""
    spark = df.sparkSession
    max_rows = get_max_broadcast_rows(spark)
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(spark.createDataFrame(head, df.schema))


def keys_fit_broadcast(keys_df: DataFrame) -> bool:
    """Return whether a key-only table is small enough to broadcast. Ten keys are about the size of a summary row."""
    return keys_df.count() <= 10 * get_max_broadcast_rows(keys_df.sparkSession)


def with_membership(
    df: DataFrame, members_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``key`` is among the distinct keys of ``members_df``.

    Small key sets are inlined as an ``IN`` list; larger ones use a join.
    """
    members_df = members_df.selectExpr(quoted(key))
    key_literals = [
        literal(row[0]) for row in members_df.limit(_MAX_INLINE_KEYS + 1).collect()
    ]
    if len(key_literals) <= min(
        _MAX_INLINE_KEYS, get_max_broadcast_rows(df.sparkSession)
    ):
        is_member = (
            f"{quoted(key)} IN ({', '.join(key_literals)})" if key_literals else "FALSE"
        )
        return df.withColumn(flag_col, F.expr(f"coalesce({is_member}, FALSE)"))
    joined_df = df.join(members_df.withColumn(flag_col, F.lit(True)), key, "left")
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"{quoted(flag_col)} <=> TRUE AS {quoted(flag_col)}"
    )


def salted_join(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join a one-row-per-key summary back to its rows, salting hot keys to spread them across tasks.

    ``count_col`` is the summary column holding each key's row count. Keys over the per-task row limit
    are salted by input partition ID, which also separates identical rows. Adaptive query execution
    cannot do this, as it never splits a skewed join when one side is an aggregate.
    ``how`` is ``inner`` or ``left``. If ``partitions`` is not given, Spark chooses the partition count.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if partitions:
            left = left.repartition(partitions, *on)
            right = right.repartition(partitions, *on)
        return left.join(right, on, how)

    keys = list(keys)
    num_salts = F.expr(
        f"int(ceil({quoted(count_col)} / {get_max_task_rows(rows.sparkSession)}))"
    )
    summary_df = scratch_table(summary_df)
    hot_keys_df = summary_df.select(*keys, num_salts.alias("_shares")).where(
        "_shares > 1"
    )
    if hot_keys_df.count() == 0:
        return join(rows, summary_df, keys)
    salted_df = (
        rows.withColumn("_salt", F.spark_partition_id())
        .join(broadcast_if_small(hot_keys_df), keys, "left")
        .withColumn("_salt", F.expr("_salt % coalesce(_shares, 1)"))
    )
    replicated_df = summary_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt", "_shares")
