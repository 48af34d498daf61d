"""Helpers shared by the tests."""

import datetime
import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wardstat.operators.joins import BROADCAST_ROWS_CONFIG_KEY, TASK_ROWS_CONFIG_KEY
from wardstat.sources.schemas import SCHEMAS

LOW_THRESHOLD_CONF = {
    BROADCAST_ROWS_CONFIG_KEY: "0",
    TASK_ROWS_CONFIG_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_DAY_ZERO = datetime.date(2021, 6, 1)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after an arbitrary reference date."""
    return _DAY_ZERO + datetime.timedelta(days=offset)


def day_text(offset: int) -> str:
    """Return ``day(offset)`` in the registry's YYYYMMDD format."""
    return f"{day(offset):%Y%m%d}"


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each operator's columns."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def report(output_dir: Path, name: str) -> pd.DataFrame:
    """Read a saved CSV report with every column as a string."""
    (csv_path,) = (output_dir / "reports" / name).glob("*.csv")
    return pd.read_csv(csv_path, dtype=str, keep_default_na=False)


def note(output_dir: Path, name: str) -> dict:
    """Read a saved JSON note."""
    return json.loads((output_dir / "notes" / f"{name}.json").read_text())


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the registry schema for ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_delivery(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every registry table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each registry table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        for column in () if actual_row == expected_row else actual_row:
            a, b = actual_row[column], expected_row[column]
            abs_tolerance = 0 if column.endswith(("p_value", "_p")) else 1e-12
            both_doubles = isinstance(a, float) and isinstance(b, float)
            is_close = both_doubles and math.isclose(
                a, b, rel_tol=tolerance, abs_tol=abs_tolerance
            )
            assert is_close or a == b, f"{column}: {a!r} != {b!r} in {actual_row}"
