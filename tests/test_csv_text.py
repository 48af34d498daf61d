"""Tests for the parallel CSV reader against Python's csv module, using synthetic adversarial input."""

import csv
import random
import re

import pytest

from tests.support import get_physical_plan, rows_of
from wardstat.session import scratch_table, settings_in_force
from wardstat.sources import broken_rows, csv_text
from wardstat.sources.csv_text import read_csv_text

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def values(parsed_csv):
    return sorted(
        tuple(value or "" for value in row)
        for row in parsed_csv.rows.drop("ragged").collect()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_line_breaks_across_splits(spark, tmp_path, line_end):
    rng = random.Random(1)
    tokens = ["a", "é ", "|", '"', '""', "\n", "\r\n", "\r", "\\", "#"]
    rows = [
        (str(n), *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "xy"))
        for n in range(300)
    ]
    rows.append(("long", "a line|of a note\n" * 150, "id|x|y\n"))
    with open(tmp_path / "rows.txt", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter="|", lineterminator=line_end).writerows(
            [("id", "x", "y"), *rows]
        )
    with settings_in_force(spark, TINY_SPLITS_CONF):
        parsed_csv = read_csv_text(spark, str(tmp_path / "rows.txt"), "|")
        assert parsed_csv.headers == ["id", "x", "y"]
        assert values(parsed_csv) == sorted(rows)


def test_reads_single_line_records_in_parallel_without_shuffle(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "\ufeffid,x\n" + "".join(f'{n},"a, b"\n' for n in range(500)), encoding="utf-8"
    )
    with settings_in_force(spark, TINY_SPLITS_CONF):
        parsed_csv = read_csv_text(spark, str(tmp_path / "rows.csv"), ",")
        assert parsed_csv.headers == ["id", "x"]
        assert parsed_csv.rows.rdd.getNumPartitions() > 5
        assert parsed_csv.rows.count() == 500
        assert (
            "Exchange"
            not in parsed_csv.rows._jdf.queryExecution().executedPlan().toString()
        )


def test_stray_quotes_and_ragged_rows_do_not_affect_other_rows(spark, tmp_path):
    (tmp_path / "1.txt").write_text(
        'id|x\n1|5" tall\n\n2|"two\nlines"\n3\n4|a|b\n5|""\n'
    )
    (tmp_path / "2.txt").write_text("id|x\r\n6|\r\n")
    assert rows_of(read_csv_text(spark, str(tmp_path), "|").rows) == [
        ("1", '5" tall', False),
        ("2", "two\nlines", False),
        ("3", None, True),
        ("4", "a", True),
        ("5", "", False),
        ("6", None, False),
    ]


@pytest.mark.parametrize("separator", ["|", "§"])
def test_unquoted_fast_path_matches_csv_parser(spark, tmp_path, monkeypatch, separator):
    rng = random.Random(4)
    separator_bytes = separator.encode()
    tokens = [
        separator_bytes,
        separator_bytes,
        separator_bytes,
        b"a",
        "é".encode(),
        b" ",
        b"\t",
        b"\r",
        b"\\",
        b"#",
        b"\0",
    ]
    lines = [
        separator_bytes.join([b"id", b"x", b"y"]),
        *(b"".join(rng.choices(tokens, k=n % 9)) for n in range(900)),
    ]
    (tmp_path / "rows.txt").write_bytes(b"\n".join(lines))
    with monkeypatch.context() as patch:
        patch.setattr(
            csv_text.F,
            "from_csv",
            lambda _, schema, __: csv_text.F.lit(None).cast(f"struct<{schema}>"),
        )
        fast_path_rows = rows_of(read_csv_text(spark, str(tmp_path), separator).rows)
    monkeypatch.setattr(csv_text, "_CUT_COLUMNS", 0, raising=False)
    assert fast_path_rows == rows_of(
        read_csv_text(spark, str(tmp_path), separator).rows
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.txt").write_text("id|x\n")
    (tmp_path / "2.txt").write_text("x|id\n")
    with pytest.raises(ValueError, match="does not have the header"):
        read_csv_text(spark, str(tmp_path), "|")


@pytest.mark.parametrize(
    ("line_end", "splits"), [("\n", {}), ("\r\n", TINY_SPLITS_CONF)]
)
def test_flags_one_row_per_unclosed_quote(spark, tmp_path, line_end, splits):
    rows = [(str(n), "PCR", "1,5", False) for n in range(1000)]
    # Each unclosed quote is followed by a different quote pattern, most of which could be mistaken for its closing quote.
    malformed_rows = {
        10: ("PCR", '"12'),
        100: ("PCR", '"7'),
        200: ("PCR", '"'),
        400: ('"PCR', "3"),
        500: ("PCR", '"a""b'),
    }
    for row_id, fields in (
        malformed_rows | {700: ("PCR", '"x'), 701: ("PCR", '"y'), 999: ("PCR", '"end')}
    ).items():
        rows[row_id] = (str(row_id), *fields, True)
    rows[300] = ("300", "PCR", '5"', False)
    lines = ["|".join(row[:3]) for row in rows]
    for row_id, fields in {
        450: ("PCR", "a|b"),
        600: ("PCR", "\nnote"),
        702: ("two\nlines", "1|2|3\n4|5|6\n"),
    }.items():
        rows[row_id], lines[row_id] = (
            str(row_id),
            *fields,
            False,
        ), f'{row_id}|"{fields[0]}"|"{fields[1]}"'
    lines[600] = lines[600].replace('"PCR"', "PCR")
    (tmp_path / "rows.txt").write_bytes(line_end.join(["id|x|y", *lines]).encode())
    with settings_in_force(spark, splits):
        assert rows_of(
            read_csv_text(spark, str(tmp_path / "rows.txt"), "|").rows
        ) == sorted(rows)


def parse_rows_sequentially(lines, num_columns):
    """Return ``(text, has_unclosed_quote)`` per row, looking ahead line by line to close each open quote."""

    def scan(text):
        state, num_fields = "start", 1
        for char in text:
            if char == '"' and state != "plain":
                state = "closed" if state == "inside" else "inside"
            elif state != "inside":
                state, num_fields = (
                    ("start", num_fields + 1) if char == "|" else ("plain", num_fields)
                )
        return state == "inside", num_fields

    def find_row_end(start):
        for end in range(start + 1, len(lines)):
            if re.match(r'(?:[^"]|"")*+"[^|]', lines[end]):
                return None
            in_quotes, num_fields = scan("\n".join(lines[start : end + 1]))
            if not in_quotes:
                return end if num_fields == num_columns else None

    rows, start = [], 0
    while start < len(lines):
        end = find_row_end(start) if scan(lines[start])[0] else start
        rows.append(("\n".join(lines[start : (end or start) + 1]), end is None))
        start = (end or start) + 1
    return rows


@pytest.mark.parametrize("width", [1, 2, 3])
def test_random_quoting_matches_sequential_parser(spark, tmp_path, width):
    rng, expected = random.Random(width), []
    for filename in ("1.txt", "2.txt"):
        lines = [
            "".join(rng.choices('"""||a', k=rng.randrange(5))) for _ in range(1500)
        ]
        lines += ["|" * (width - 1) + '"'] * 9
        (tmp_path / filename).write_text("\n".join(lines) + "\n")
        expected += parse_rows_sequentially(lines, width)
    with settings_in_force(spark, TINY_SPLITS_CONF):
        lines_df = spark.read.text(str(tmp_path)).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "value AS line",
        )
        assert rows_of(
            broken_rows.merge_multiline_rows(
                lines_df, broken_rows.QuotingRules("|"), width
            )
        ) == sorted(expected)


def test_multiline_value_size_and_file_list_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(broken_rows, "MAX_RUN_ON_BYTES", 20)
    monkeypatch.setattr(csv_text, "_LISTED_FILES", 0)
    (tmp_path / "1.txt").write_text('id|x\n1|"a\n' + "b" * 20 + '\nc"\n')
    (tmp_path / "2.txt").write_text('id|x\n2|"a\nb"\n')
    (tmp_path / "3.txt").write_text("id|x\n3|a\n")
    assert rows_of(read_csv_text(spark, str(tmp_path), "|").rows) == [
        ("1", '"a', True),
        ("2", "a\nb", False),
        ("3", "a", False),
        ("b" * 20, None, True),
        ('c"', None, True),
    ]


def test_numbers_lines_across_batches_without_shuffle(spark, tmp_path, monkeypatch):
    rows = [
        (str(n), "two\nlines" if n % 7 == 0 else "plain", False) for n in range(300)
    ]
    lines = [f'{n}|"{text}"' if "\n" in text else f"{n}|{text}" for n, text, _ in rows]
    (tmp_path / "rows.txt").write_text("\n".join(["id|x", *lines, 'last|"open']))
    materialized_dfs = []
    monkeypatch.setattr(
        broken_rows,
        "scratch_table",
        lambda df, **kwargs: materialized_dfs.append(df) or scratch_table(df, **kwargs),
    )
    with settings_in_force(
        spark, TINY_SPLITS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        assert rows_of(read_csv_text(spark, str(tmp_path), "|").rows) == sorted(
            [*rows, ("last", '"open', True)]
        )
    (lines_df,) = (df for df in materialized_dfs if "line" in df.columns)
    assert not re.search("Exchange|Sort", get_physical_plan(lines_df))
