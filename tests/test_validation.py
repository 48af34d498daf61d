"""Tests for row validation on large extracts. All data is synthetic."""

import pytest

from tests.support import get_physical_plan, rows_of
from wardstat.operators.validation import with_validation_status
from wardstat.session import settings_in_force
from wardstat.sources.delimited import read_delimited, write_delimited
from wardstat.sources.schemas import SCHEMAS


@pytest.fixture
def judge(table):
    rows = [
        (patient_id, "20210601", False) for patient_id in ("a", "a", "b", "b", "", None)
    ]
    doses_df = table(rows, "id string, dose_date string, malformed boolean")
    persons_df = table(
        [("a", "-1"), ("a", "-1"), (None, "-1")], "id string, death_date string"
    )
    return lambda: with_validation_status(doses_df, ["dose_date"], persons_df)


@pytest.mark.usefixtures("any_size")
def test_orphan_ids_are_flagged_at_any_size(judge):
    expected = [
        ("", "accepted"),
        *[("a", "accepted")] * 2,
        *[("b", "no_person")] * 2,
        (None, "accepted"),
    ]
    assert rows_of(judge(), "id", "verdict") == expected


def test_validation_does_not_shuffle_events(spark, judge):
    with settings_in_force(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_physical_plan(judge())


def test_gzip_round_trip_preserves_rows(spark, table, tmp_path):
    labs_df = table(
        [
            ("a", "20210601", "PCR", text)
            for text in ("1,5", 'a|"b"', "two\r\nlines", None)
        ],
        SCHEMAS["labs"],
    )
    write_delimited(labs_df, str(tmp_path / "labs"), "labs", gzip=True)
    assert list(tmp_path.glob("labs/*.gz"))
    assert rows_of(
        read_delimited(spark, str(tmp_path / "labs"), "labs").drop("malformed")
    ) == rows_of(labs_df)
