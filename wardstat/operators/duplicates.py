"""Duplicate record detection, using null-safe equality and exact string comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.joins import salted_join


def find_duplicate_groups(
    df: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return each duplicated combination of ``columns`` with its ``group_size`` and minimum key as ``first_id``."""
    agg_exprs = F.expr("count(*) AS group_size"), F.expr(
        f"min({quoted(key)}) AS first_id"
    )
    return df.groupBy(*map(quoted, columns)).agg(*agg_exprs).filter("group_size > 1")


def mark_duplicates(df: DataFrame, repeated: DataFrame, key: str = "id") -> DataFrame:
    """Return each row's ``key`` with the ``first_id`` and ``group_size`` of its duplicate group.

    ``repeated`` is the output of ``find_duplicate_groups``. ``is_duplicate`` is true for all but the first
    row of a group. The join is salted to spread very large groups across tasks.
    """
    record = F.struct(
        *map(quoted, repeated.drop("group_size", "first_id").columns)
    ).alias("_record")
    groups_df = repeated.select(record, "group_size", "first_id")
    return salted_join(
        df.select(quoted(key), record), groups_df, ["_record"], "group_size", "left"
    ).selectExpr(
        quoted(key),
        f"coalesce(first_id, {quoted(key)}) AS first_id",
        "coalesce(group_size, 1) AS group_size",
        f"coalesce({quoted(key)} <> first_id, FALSE) AS is_duplicate",
    )


def surplus_rows(repeated: DataFrame) -> int:
    """Count the rows that deduplication would remove, given the output of ``find_duplicate_groups``."""
    return repeated.selectExpr("coalesce(sum(group_size - 1), 0)").first()[0]
