"""Parallel CSV reader for files of any size, with LF or CRLF line endings and multiline quoted fields.

Spark's built-in reader either breaks up multiline rows or reads each file in a single task. This module reads
files as lines, which keeps them splittable. One pass finds the files in which a line ends inside quotes, and
only those files have their rows reassembled by ``broken_rows``.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.sql import literal
from wardstat.sources.broken_rows import merge_multiline_rows
from wardstat.sources.quoting import QuotingRules

# If more files than this need multiline handling, apply it to all files instead of filtering by path.
_LISTED_FILES = 1000
# Up to this many columns, extracting each field of an unquoted line by substring is faster than CSV parsing.
_CUT_COLUMNS = 12


@dataclass(frozen=True)
class CsvText:
    """The untyped contents of a CSV file or directory.

    ``rows`` holds column ``n`` as the string ``c<n>``, and a ``ragged`` flag for rows with the wrong field
    count or an unclosed quote. An unclosed quote is read as literal text and does not affect other rows.
    Values are not trimmed, and only unquoted empty values are null.
    """

    headers: list[str]
    headers_are_quoted: bool
    rows: DataFrame


def read_csv_text(spark: SparkSession, path: str, separator: str) -> CsvText:
    """Read UTF-8 files that all begin with the same header line. Blank lines are skipped."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    first_row = lines.select("line").first()
    quoting = QuotingRules(separator)
    header = first_row.line.removesuffix("\r") if first_row else ""
    headers = next(csv.reader([header], delimiter=separator), [])
    is_header = f"line IN ({literal(header)}, {literal(header)} || char(13))"
    file_checks = F.expr(f"any({is_header}) AS headed"), F.expr(
        f"any({quoting.ends_inside('line')}) AS broken"
    )
    file_flags = lines.groupBy("file").agg(*file_checks)
    flagged_files = (
        file_flags.filter("broken OR NOT headed")
        .orderBy("headed")
        .head(_LISTED_FILES + 1)
    )
    if flagged_files and not flagged_files[0].headed:
        raise ValueError(f"{flagged_files[0].file} does not have the header {header!r}")
    needs_merge = F.col("file").isin([row.file for row in flagged_files]) | F.lit(
        len(flagged_files) > _LISTED_FILES
    )
    records = lines.filter(~needs_merge).selectExpr("line", "FALSE AS unclosed")
    if flagged_files:
        records = records.union(
            merge_multiline_rows(lines.filter(needs_merge), quoting, len(headers))
        )
    data_records = records.filter(f"NOT {is_header} AND line NOT IN ('', char(13))")
    return CsvText(
        headers,
        header.startswith('"'),
        _parse_records(data_records, len(headers), quoting),
    )


def _parse_records(
    records: DataFrame, num_columns: int, quoting: QuotingRules
) -> DataFrame:
    names = [f"c{index}" for index in range(num_columns)]
    schema = ", ".join(f"{name} string" for name in [*names, "rest"])
    # Use the noncharacter U+FFFF as the null marker so quoted empty values remain empty strings.
    options = {
        "sep": quoting.separator,
        "escape": '"',
        "nullValue": "\uffff",
        "columnNameOfCorruptRecord": "rest",
    }
    stripped = records.withColumn(
        "line",
        F.expr("IF(endswith(line, char(13)), left(line, length(line) - 1), line)"),
    )
    parseable_line = F.expr(
        f"IF(unclosed, {quoting.with_unclosed_quote_as_text('line')}, line)"
    )
    use_fast_path = F.expr(
        """NOT contains(line, '"') AND is_valid_utf8(line)"""
        if num_columns <= _CUT_COLUMNS
        else "FALSE"
    )
    parsed = stripped.withColumn("plain", use_fast_path).withColumns(
        {
            "row": F.when(~F.col("plain"), F.from_csv(parseable_line, schema, options)),
            "padded": F.concat("line", F.lit(quoting.separator * num_columns)),
        }
    )
    sep_literal = literal(quoting.separator)
    field_exprs = (
        f"substring_index(substring_index(padded, {sep_literal}, {position}), {sep_literal}, -1) AS cut_{name}"
        for position, name in enumerate(names, 1)
    )
    return parsed.selectExpr("*", *field_exprs).selectExpr(
        *(f"IF(plain, nullif(cut_{name}, ''), row.{name}) AS {name}" for name in names),
        f"IF(plain, {quoting.all_separators('line')} + 1 <> {num_columns}, unclosed OR row.rest IS NOT NULL) AS ragged",
    )
