"""Read and write the registry's delimited text format: UTF-8 with a header, quoted where needed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.sources import files
from wardstat.sources.csv_text import read_csv_text
from wardstat.sources.schemas import EXTRACTS, REGISTRY_HEADERS, column_types

# monotonically_increasing_id() starts each partition at a multiple of this.
_IDS_PER_TASK = 2**33


def get_file_name(table_name: str) -> str:
    """Return a table's file name: ``.txt`` for pipe-delimited extracts, ``.csv`` for semicolon-delimited tables."""
    return f"{table_name}.txt" if table_name in EXTRACTS else f"{table_name}.csv"


def _get_separator(table_name: str) -> str:
    return "|" if table_name in EXTRACTS else ";"


def read_delimited(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table's columns as raw strings and flag ``malformed`` rows.

    Columns are matched by header, including the registry's original names; extra columns are ignored. Empty
    strings become null. A row is malformed if it has the wrong field count, an unclosed quote, or a
    value that cannot be cast to its declared type.
    """
    csv_text = read_csv_text(spark, path, _get_separator(table_name))
    types = column_types(table_name)
    positions = {
        REGISTRY_HEADERS.get(header, header): index
        for index, header in enumerate(csv_text.headers)
    }
    if missing_columns := sorted(set(types) - set(positions)):
        raise ValueError(f"{path} has no header for {', '.join(missing_columns)}")
    df = csv_text.rows.selectExpr(
        *(f"nullif(c{positions[column]}, '') AS {column}" for column in types), "ragged"
    )
    is_malformed = F.col("ragged")
    for column, cast_expr in _build_cast_exprs(table_name).items():
        is_malformed |= F.col(column).isNotNull() & cast_expr.isNull()
    return df.select(*types, is_malformed.alias("malformed"))


def with_declared_types(df: DataFrame, table_name: str) -> DataFrame:
    """Cast ``read_delimited`` output to the declared types. Accepts decimal commas, and ``1.0`` as the integer 1."""
    return df.withColumns(_build_cast_exprs(table_name))


def _build_cast_exprs(table_name: str) -> dict[str, Column]:
    def build_cast(column: str, data_type: str) -> str:
        as_double = f"try_cast(replace({column}, ',', '.') AS DOUBLE)"
        numeric_casts = {
            "double": as_double,
            "int": f"IF({as_double} % 1 = 0, try_cast({as_double} AS INT), NULL)",
        }
        return numeric_casts.get(data_type, f"try_cast({column} AS {data_type})")

    return {
        column: F.expr(build_cast(column, dtype))
        for column, dtype in column_types(table_name).items()
        if dtype != "string"
    }


def format_delimited_line(columns: Sequence[str], table_name: str) -> Column:
    """Format a row as delimited text. Avoids Spark's CSV writer, which would rewrite line breaks inside values."""

    def format_field(column: str) -> Column:
        text = F.coalesce(F.col(column).cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            reduce(or_, map(text.contains, f'{_get_separator(table_name)}"\r\n')),
            quoted,
        ).otherwise(text)

    return F.concat_ws(_get_separator(table_name), *map(format_field, columns))


def write_delimited(
    df: DataFrame,
    path: str,
    table_name: str,
    line_end: str = "\n",
    line: Column | None = None,
    *,
    gzip: bool = False,
) -> None:
    """Write a table in the registry's format, one file per task. The path must not already exist.

    Rows are formatted with ``format_delimited_line`` unless a ``line`` expression is given. An extra header-only file
    ensures that empty tables have a header. ``gzip`` compresses the data files, which readers detect automatically.
    """
    header = _get_separator(table_name).join(df.columns)
    line = format_delimited_line(df.columns, table_name) if line is None else line
    with_headers = df.select(F.posexplode(F.array(F.lit(header), line)))
    lines = with_headers.filter(
        f"pos = 1 OR monotonically_increasing_id() % {_IDS_PER_TASK} = 0"
    )
    compression_options = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"} if gzip else {}
    )
    lines.select("col").write.options(**compression_options).text(
        path, lineSep=line_end
    )
    files.write_text(df.sparkSession, f"{path}/header.txt", header + line_end)
