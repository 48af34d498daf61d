"""Tests for cleaning lab results and matching them to admissions."""

import pytest

from tests.support import day, day_text, rows_of
from wardstat.operators import labs

# Patient ID -> list of (days since admission, lab, value).
HISTORIES = {
    "same day": [
        (0, "crp", 9.0),
        (0, "crp", 4.0),
        (0, "crp", 4.0),
        (0, "urea", None),
        (1, "urea", 5.0),
    ],
    "later": [(-5, "crp", 1.0), (2, "urea", 3.0), (2, "crp", None), (2, "crp", 2.0)],
    "tie": [(-1, "urea", 6.0), (1, "crp", 7.0)],
    "too late": [(3, "crp", 1.0)],
    "long ago": [(-900, "urea", 8.0)],
    "junk first": [(1, "crp", None), (1, "urea", 2.0)],
    "unlisted first": [(1, "iron", 1.0), (1, "urea", 2.0)],
    "hot": [(0, "crp", 1.0)] * 150,
    "none": [],
}


@pytest.fixture
def admissions(table):
    return table(
        [(patient_id, day(0)) for patient_id in HISTORIES],
        "id string, admission_date date",
    )


def make_lab_history(table, rows, lab_names=("crp", "iron", "urea")):
    raw_df = table(
        [
            (patient_id, "-1" if n is None else day_text(n), lab, str(value))
            for patient_id, n, lab, value in rows
        ],
        "id string, sample_date string, analyte string, value_text string",
    )
    lookup_df = table([(lab, lab) for lab in lab_names], "analyte string, lab string")
    return labs.LabHistory(raw_df, lookup_df)


@pytest.fixture
def results(table):
    rows = [
        (patient_id, *result)
        for patient_id, history in HISTORIES.items()
        for result in history
    ]
    return make_lab_history(table, [*rows, ("none", None, "crp", 1.0)])


def test_cleaning_normalises_analytes_and_keeps_invalid_values_as_null(table):
    raw_df = table(
        [
            ("a", day(0), " PCR\t", "1,50"),
            ("a", day(0), "C protein", "1.5"),
            ("a", day(0), "PCR", "<5"),
            ("a", day(0), "PCR", "-2"),
            ("a", day(0), "pcr", "3"),
            ("a", None, "PCR", "4"),
            ("a", day(0), None, "5"),
        ],
        "id string, sample_date date, analyte string, value_text string",
    )
    lookup_df = table(
        [("PCR", "crp"), ("C protein", "crp")], "analyte string, lab string"
    )
    history = labs.LabHistory(raw_df, lookup_df)
    assert rows_of(history.distinct_results()) == [
        ("a", day(0), "crp", 1.5),
        ("a", day(0), "crp", None),
    ]
    assert history.panel_labs() == ["crp"]


@pytest.mark.usefixtures("any_size")
def test_baseline_uses_admission_day_results_or_single_nearest_result(
    admissions, results
):
    baseline_df = labs.get_baseline_results(admissions, results)
    assert rows_of(baseline_df, "id", "gap_days", "lab", "lab_value") == [
        ("hot", 0, "crp", 1.0),
        ("junk first", 1, "crp", None),
        ("later", 2, "crp", 2.0),
        ("long ago", -900, "urea", 8.0),
        ("same day", 0, "crp", 4.0),
        ("same day", 0, "crp", 9.0),
        ("same day", 0, "urea", None),
        ("tie", -1, "urea", 6.0),
        ("unlisted first", 1, "iron", 1.0),
    ]


def test_wide_baseline_never_falls_back_to_another_result(admissions, results):
    wide_df = labs.with_baseline_labs(admissions, results, ["crp", "urea"])
    assert wide_df.count() == len(HISTORIES)
    assert rows_of(wide_df.filter("has_labs"), "id", "crp", "urea") == [
        ("hot", 1.0, None),
        ("later", 2.0, None),
        ("long ago", None, 8.0),
        ("same day", 4.0, None),
        ("tie", None, 6.0),
    ]


def test_nearest_result_searches_full_window_for_every_admission_date(table):
    admissions = table(
        [("a", day(n)) for n in range(-10, 80)], "id string, admission_date date"
    )
    samples = {0: 1.0, 4: 2.0, 40: 3.0}
    history = make_lab_history(
        table,
        [("a", n, "crp", value) for n, value in samples.items()]
        + [("a", 20, "crp", None)],
    )
    expected = []
    for admission_day in range(-10, 80):
        gaps = [n - admission_day for n in samples if -30 <= n - admission_day <= 2]
        if gaps:
            gap = min(gaps, key=lambda gap: (abs(gap), gap))
            expected.append((day(admission_day), gap, samples[admission_day + gap]))
    nearest_df = labs.get_nearest_lab_results(admissions, history)
    assert rows_of(nearest_df, "admission_date", "gap_days", "lab_value") == expected


def test_supports_lookup_table_with_over_1000_labs(table):
    lab_names = [f"lab{i:04}" for i in range(1001)]
    rows = [
        ("a", gap, lab, abs(gap) + offset)
        for lab in lab_names
        for gap in (-3, 0, 1)
        for offset in (1.0, 0.5)
    ]
    history = make_lab_history(table, rows, lab_names)
    admissions = table([("a", day(0))], "id string, admission_date date")
    nearest_rows = rows_of(
        labs.get_nearest_lab_results(admissions, history),
        "lab",
        "gap_days",
        "lab_value",
    )
    assert nearest_rows == [(lab, 0, 0.5) for lab in lab_names]
    assert labs.get_baseline_results(admissions, history).count() == 2 * len(lab_names)
