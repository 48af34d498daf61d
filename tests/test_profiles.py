"""Tests for missing-value patterns, duplicate detection and profile outputs. All patient data is synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import LOW_THRESHOLD_CONF, day, note, report, rows_of
from wardstat.operators.duplicates import (
    mark_duplicates,
    find_duplicate_groups,
    surplus_rows,
)
from wardstat.operators.missing_patterns import count_missing_patterns
from wardstat.session import settings_in_force
from wardstat.sources.store import Store
from wardstat.stages.profile import store_profile


@pytest.mark.parametrize(
    ("width", "limits"), [(7, {}), (20, LOW_THRESHOLD_CONF), (70, {})]
)
def test_missing_patterns_match_pairwise_comparison(spark, table, width, limits):
    rng = np.random.default_rng(width)
    null_mask = rng.random((600, width)) < rng.choice(
        [0, 0.05, 0.3, 0.9, 1], size=(600, 1)
    )
    columns = [f"c.{i}" for i in range(width - 1)] + ["n"]
    rows = [("", *(None if is_null else 1 for is_null in row)) for row in null_mask]
    df = table(rows, ", ".join(["note string", *(f"`{name}` int" for name in columns)]))
    patterns = Counter(
        frozenset(np.compress(row, columns).tolist()) for row in null_mask
    )
    expected = sorted(
        (
            sorted(pattern),
            n,
            100 * n / len(rows),
            sum(count for other, count in patterns.items() if pattern <= other),
        )
        for pattern, n in patterns.items()
    )
    with settings_in_force(spark, limits):
        assert rows_of(count_missing_patterns(df, df.columns)) == expected


def test_missing_patterns_for_complete_and_empty_tables(table):
    assert rows_of(count_missing_patterns(table([(1,), (2,)], "x int"), ["x"])) == [
        ([], 2, 100, 2)
    ]
    assert rows_of(count_missing_patterns(table([], "x int"), ["x"])) == []


@pytest.mark.usefixtures("any_size")
def test_duplicate_detection_is_null_safe_and_handles_skew(table):
    records = {
        "a": ("x", None),
        "B": ("x", None),
        "c": (None, "x"),
        "d": ("X", None),
        "e": ("x", ""),
    }
    records |= {f"same {i:03}": (None, None) for i in range(200)}
    patients_df = table(
        [(key, *values) for key, values in records.items()],
        "id string, ward string, note string",
    )
    duplicate_groups_df = find_duplicate_groups(patients_df, ["ward", "note"])
    assert rows_of(duplicate_groups_df) == [
        ("x", None, 2, "B"),
        (None, None, 200, "same 000"),
    ]
    assert surplus_rows(duplicate_groups_df) == 200
    groups = {
        key: sorted(other for other in records if records[other] == values)
        for key, values in records.items()
    }
    expected = sorted(
        (key, group[0], len(group), key != group[0]) for key, group in groups.items()
    )
    assert rows_of(mark_duplicates(patients_df, duplicate_groups_df)) == expected


def test_store_profile_writes_all_outputs(spark, table, tmp_path):
    rows = [
        (0, 0.0, "low"),
        (0, 0.0, "low"),
        (3, 0.3, "low"),
        (7, None, "low"),
        (10, 1.0, "high"),
    ]
    schema = "id int, age int, lab double, grade string, ward string, seen date"
    patients_df = table(
        [(i, *row, "east", day(row[0])) for i, row in enumerate(rows)], schema
    )
    measures_df = store_profile(
        Store(spark, str(tmp_path)), patients_df, ["age", "lab"]
    )
    values = {
        (measure, a, b): value for measure, a, b, value, _ in measures_df.collect()
    }
    assert len(values) == 1 + 2 * 5 + 2 * 2 + 2 + 6
    assert values["imbalance", "grade", ""] == pytest.approx(
        1 + 0.8 * math.log2(0.8) + 0.2 * math.log2(0.2)
    )
    assert (
        values["imbalance", "ward", ""] is values["association", "age", "ward"] is None
    )

    assert [
        (*alert[:3], float(alert[3]))
        for alert in report(tmp_path, "Profile_Alerts").values
    ] == [
        ("association", "age", "grade", pytest.approx(1)),
        ("association", "age", "lab", pytest.approx(1)),
        ("association", "grade", "lab", pytest.approx(1)),
        ("constant", "ward", "", 1),
        ("duplicates", "", "", 1),
        ("missing", "lab", "", 0.2),
        ("zeros", "age", "", 0.4),
        ("zeros", "lab", "", 0.4),
    ]
    assert report(tmp_path, "Profile_Overview").values.tolist() == [
        ["5", "5", "1", "1"]
    ]
    assert note(tmp_path, "profile_repeated_records") == {
        "rows": 5,
        "duplicate_rows": 1,
        "duplicate_pct": 20,
    }
    assert report(tmp_path, "Profile_Histograms").groupby("variable")[
        "n"
    ].sum().to_dict() == {
        "age": "2001000101",
        "lab": "2001000001",
    }
    assert list(report(tmp_path, "Profile_Columns")["column_name"]) == [
        "age",
        "grade",
        "lab",
        "seen",
        "ward",
    ]
    assert list(
        report(tmp_path, "Profile_Top_Values").query("variable == 'grade'")["value"]
    ) == ["low", "high"]
    assert Counter(report(tmp_path, "Profile_Associations")["method"]) == {
        "cramers_v": 5,
        "spearman": 1,
    }
    patterns_df = spark.read.parquet(f"{tmp_path}/tables/profile_missing_patterns")
    assert rows_of(patterns_df) == [([], 4, 80, 5), (["lab"], 1, 20, 1)]
