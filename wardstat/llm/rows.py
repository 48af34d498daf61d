"""Unique row keys, and helpers for joining results back to their source rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardstat.session import materialise

_NUM_SALTS = 64


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in range(len(existing_names) + 1)
        if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names."""
    struct_col = get_unused_column_name(df)
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame with a unique integer key per row, where keys follow id order."""

    table: DataFrame
    id: str
    key: str

    @classmethod
    def of(cls, df: DataFrame, id: str, content_col: str) -> Self:
        """Key rows by their id, or materialise a surrogate key if any id is duplicated or null.

        Surrogate keys order null ids last and break ties by a hash of ``content_col``.
        """
        if not isinstance(id_type := df.select(id).schema[0].dataType, IntegralType):
            raise TypeError(
                f"the id column {id} must hold integers, not {id_type.simpleString()}; number the rows first"
            )
        num_rows, num_distinct_ids = df.agg(F.count("*"), F.count_distinct(id)).first()
        if num_rows == num_distinct_ids:
            return cls(df, id, id)
        key_col = get_unused_column_name(df)
        sorted_df = df.orderBy(
            F.asc_nulls_last(id),
            F.xxhash64(content_col),
            F.monotonically_increasing_id(),
        )
        return cls(
            materialise(sorted_df.withColumn(key_col, F.monotonically_increasing_id())),
            id,
            key_col,
        )

    def select(self, **columns: Column) -> DataFrame:
        """Select ``key`` and the given expressions, aliased to their keyword names."""
        aliased_cols = (column.alias(name) for name, column in columns.items())
        return self.table.select(
            F.col(self.key).cast("long").alias("key"), *aliased_cols
        )

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Left join the rows with ``results_df``, which must have at most one row per ``key``.

        Results grow with the table but compress very well, so a sort-merge join hint stops Spark from
        broadcasting them based on their file size.
        """
        join_key = get_unused_column_name(self.table)
        keyed_df = self.table.withColumn(join_key, F.col(self.key).cast("long"))
        struct_col = get_unused_column_name(keyed_df)
        nested_df = results_df.select(
            F.col("key").alias(join_key),
            F.struct(*results_df.drop("key").columns).alias(struct_col),
        )
        joined_df = _flatten_struct(
            keyed_df.join(nested_df.hint("merge"), join_key, "left").drop(join_key),
            struct_col,
        )
        return joined_df if self.key == self.id else joined_df.drop(self.key)

    def keys_to_ids(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the keys in ``column`` with the corresponding row ids."""
        if self.key == self.id:
            return df
        temp_col = get_unused_column_name(df)
        lookup_df = self.table.select(
            F.col(self.key).alias(column), F.col(self.id).cast("long").alias(temp_col)
        )
        return (
            df.join(lookup_df, column)
            .withColumn(column, F.col(temp_col))
            .drop(temp_col)
        )


def with_group_summary(
    df: DataFrame, by: Sequence[str], *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add group-level aggregates to every row, keeping only groups that satisfy ``having``.

    Rows are salted by ``key`` and each summary is replicated only to the salts its group uses,
    so the join for a skewed group is spread across many tasks at no extra cost to small groups.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash("key"), F.lit(_NUM_SALTS)))
    summary_df = (
        salted_df.groupBy(*by)
        .agg(*aggregates, F.expr("bit_or(shiftleft(1L, salt))").alias("salts"))
        .filter(having)
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    return salted_df.join(
        summary_df.withColumn("salt", F.explode(used_salts)), [*by, "salt"]
    ).drop("salt", "salts")
