"""Reshaping and casting DataFrames, operating on groups of columns at a time."""

from collections.abc import Iterable, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted

OVERALL = "Overall"


def match_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the sorted column names that match a glob pattern such as ``lab_*``."""
    return sorted(name for name in df.columns if fnmatchcase(name, pattern))


def select_and_rename_columns(
    df: DataFrame,
    patterns: Iterable[str],
    *,
    without: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename columns, then select those matching ``patterns``, in that order, excluding ``without``.

    Matches of a glob such as ``lab_*`` are sorted, and missing columns are skipped, so the same
    patterns work for tables with and without optional columns.
    """
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    names = dict.fromkeys(
        name for pattern in patterns for name in match_columns(df, pattern)
    )
    return df.selectExpr(*(quoted(name) for name in names if name not in without))


def cast_by_pattern(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns matching each pattern, later rules overriding earlier ones.

    Values that cannot be cast, such as the placeholders ``.`` and the empty string, become null.
    """
    return df.withColumns(
        {
            name: F.expr(f"try_cast({quoted(name)} AS {data_type})")
            for pattern, data_type in types.items()
            for name in match_columns(df, pattern)
        }
    )


def fill_nulls_by_pattern(df: DataFrame, pattern: str, value: object = 0) -> DataFrame:
    """Replace nulls with ``value`` in the columns matching ``pattern``."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, {literal(value)})")
            for name in match_columns(df, pattern)
        }
    )


def round_float_columns(df: DataFrame, decimals: int) -> DataFrame:
    """Round every floating-point column, using round-half-to-even as NumPy and pandas do."""
    scale = f"1E{decimals}"
    return df.withColumns(
        {
            name: F.expr(f"rint({quoted(name)} * {scale}) / {scale}")
            for name, data_type in df.dtypes
            if data_type in ("float", "double")
        }
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``; intended for columns that are expensive to compute.

    Spark would push a plain filter below the parsing of such a column and so parse it twice.
    Passing the values through a ``stack`` generator blocks that predicate pushdown.
    """
    names = ", ".join(map(quoted, columns))
    stacked = df.selectExpr(f"* EXCEPT ({names})", f"stack(1, {names}) AS ({names})")
    non_null_rows = stacked.where(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    return non_null_rows.selectExpr(*map(quoted, df.columns))


def _explode_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, id_columns: Sequence[str]
) -> DataFrame:
    values = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    array_expr = f"CAST(array({values}) AS ARRAY<{data_type}>)"
    return df.selectExpr(
        *map(quoted, id_columns), f"posexplode({array_expr}) AS (variable, value)"
    )


def _with_variable_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("variable", F.expr(f"string({literal(columns)}[variable])"))


def melt(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to ``id_columns``, ``variable`` and ``value``, so that one aggregation covers all columns."""
    return _with_variable_names(
        _explode_columns(df, columns, data_type, id_columns), columns
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group, ``variable`` and ``value``, including nulls, for all columns in one pass."""
    counts = (
        _explode_columns(df, columns, data_type, by)
        .groupBy(*by, "variable", "value")
        .agg(F.expr("count(*) AS n"))
    )
    return _with_variable_names(counts, columns)


def with_overall(df: DataFrame, group_column: str) -> DataFrame:
    """Emit each row twice: once with its own ``group_column`` value and once with ``Overall``."""
    return df.withColumn(
        group_column, F.expr(f"explode(array({quoted(group_column)}, '{OVERALL}'))")
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, ascending with nulls last, numbered by ``row_no``."""
    sort_key = [F.asc_nulls_last(quoted(name)) for name in order_by]
    order_clause = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    head = df.orderBy(*sort_key).limit(num_rows)
    return head.selectExpr(
        f"row_number() OVER (ORDER BY {order_clause}) AS row_no", "*"
    )
