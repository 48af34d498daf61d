"""Date range partitioning into balanced, bounded partitions that can be deduplicated in memory.

A plain ``distinct`` first runs a partial aggregation per scan task, which spills and removes few rows, and
then hash-partitions the rows, after which they compress poorly. Here rows stay clustered and ordered by day.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.joins import local_table, compute_num_partitions

DAY_RANGE_COLUMN = "_day_range"


def partition_by_day_range(
    df: DataFrame, date_expr: str, rows_per_day: Mapping[int, int], keys: Sequence[str]
) -> DataFrame:
    """Add ``DAY_RANGE_COLUMN`` and repartition by it, co-locating rows with the same date and ``keys``.

    ``rows_per_day`` maps each value of the SQL ``date_expr``, in days since the Unix epoch, to an approximate
    row count, and affects only partition balance. Each day is split by a hash of the keys, so it does not
    have to fit in one task.
    """
    spark = df.sparkSession
    days = sorted(rows_per_day)
    total_rows = sum(rows_per_day.values())
    counts = [rows_per_day[day] for day in days]
    partitions = compute_num_partitions(spark, total_rows)
    offsets = accumulate(counts, initial=0)
    offsets_df = local_table(
        spark, zip(days, counts, offsets), "_day int, _rows long, _before long"
    )
    position_expr = (
        f"coalesce(_before + pmod(xxhash64({', '.join(map(quoted, keys))}), _rows), 0)"
    )
    return (
        df.join(
            F.broadcast(offsets_df), F.expr(f"unix_date({date_expr}) = _day"), "left"
        )
        .selectExpr(
            *map(quoted, df.columns),
            f"int({position_expr} * {partitions} DIV {max(total_rows, 1)}) AS {DAY_RANGE_COLUMN}",
        )
        .repartitionById(partitions, DAY_RANGE_COLUMN)
    )
