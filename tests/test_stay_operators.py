"""Boundary tests for the operators that derive patient-level records from hospital stays."""

import datetime

import pytest

from tests.support import day, rows_of
from wardstat.operators import centers, comorbidities, doses, outcomes, periods, stays
from wardstat.operators.eligibility import (
    AgeGroup,
    ExclusionRule,
    apply_exclusions,
    compute_attrition,
    with_subcohort,
)
from wardstat.operators.transfers import resolve_transfers

STAY_SCHEMA = "id string, admission_date date, discharge_date date, center string, icu int, icu_days double"


def make_stay(
    patient_id, admission_day, discharge_day, center="North", icu=0, icu_days=None
):
    dates = (
        None if offset is None else day(offset)
        for offset in (admission_day, discharge_day)
    )
    return (patient_id, *dates, center, icu, icu_days)


def test_reinfection_uses_first_to_last_admission_gap(table):
    admissions = {"a": (0, 49), "b": (0, 50), "c": (0, 30, 60), "d": (None,)}
    rows = [
        make_stay(patient_id, offset, None)
        for patient_id, days in admissions.items()
        for offset in days
    ]
    latest_df = stays.get_latest_stays(table(rows, STAY_SCHEMA))
    assert dict(rows_of(latest_df, "id", "reinfected")) == {
        "a": 0,
        "b": 1,
        "c": 1,
        "d": 0,
    }


def test_latest_stay_forward_fills_nulls_unless_whole_row(table):
    stays_df = table(
        [make_stay("a", 0, 9, "North", 1, 7.0), make_stay("a", 20, None, "South")],
        STAY_SCHEMA,
    )
    filled_rows = rows_of(stays.get_latest_stays(stays_df), *stays.STAY_COLUMNS)
    whole_rows = rows_of(
        stays.get_latest_stays(stays_df, whole_row=True), *stays.STAY_COLUMNS
    )
    assert filled_rows == [(day(20), day(9), "South", 0, 7.0)]
    assert whole_rows == [(day(20), None, "South", 0, None)]


def test_null_admission_date_sorts_last(table):
    stays_df = table(
        [make_stay("a", None, 3, "East"), make_stay("a", 20, 25, "South")], STAY_SCHEMA
    )
    latest_rows = rows_of(
        stays.get_latest_stays(stays_df), "admission_date", "discharge_date", "center"
    )
    assert latest_rows == [(day(20), day(3), "East")]


@pytest.mark.usefixtures("any_size")
def test_repeated_stays_preserve_duplicates_for_hot_key(table):
    rows = [make_stay("hot", 0, 1)] * 200 + [
        make_stay("twice", 0, 1),
        make_stay("twice", None, None),
    ]
    rows += [make_stay("once", 0, 1)] + [make_stay("stranger", 0, 1)] * 2
    persons_df = table([("hot",), ("twice",), ("once",)], "id string")
    repeated_df = stays.get_repeated_stays(table(rows, STAY_SCHEMA), persons_df)
    assert rows_of(repeated_df, "id", "stay_count", "needs_review") == (
        [("hot", 200, True)] * 200 + [("twice", 2, False)] * 2
    )


@pytest.mark.usefixtures("any_size")
def test_transfer_resolution_cases(table):
    rows = [
        *[make_stay("single", 0, 5)] * 2,
        make_stay("single", 9, None),
        *(make_stay("transfer", 0, 5), make_stay("transfer", 5, 9, "South")),
        *(make_stay("back", 0, 5), make_stay("back", 5, 9)),
        *(make_stay("readmitted", 0, 0), make_stay("readmitted", 1, 9)),
        *(make_stay("moved", 0, 0), make_stay("moved", 1, 9, "South")),
        *(make_stay("died late", 0, 5), make_stay("died late", 30, 36)),
        *(make_stay("died soon", 0, 5), make_stay("died soon", 30, 35)),
        *(make_stay("hot", 0, length) for length in range(1, 101)),
    ]
    deaths = {row[0]: None for row in rows} | {
        "died late": day(36),
        "died soon": day(35),
    }
    resolved_df = resolve_transfers(
        table(rows, STAY_SCHEMA), table(deaths.items(), "id string, death_date date")
    )
    assert rows_of(resolved_df.drop("center")) == [
        ("back", day(0), day(5), None, "none"),
        ("back", day(5), day(9), None, "none"),
        ("died late", day(0), day(5), None, "death_cleared"),
        ("died late", day(30), day(36), day(36), "death_cleared"),
        ("died soon", day(0), day(5), day(35), "none"),
        ("died soon", day(30), day(35), day(35), "none"),
        ("hot", day(0), day(100), None, "merged"),
        ("readmitted", day(0), day(9), None, "merged"),
        ("single", day(0), day(5), None, "single"),
    ]


def test_outcome_window_length_of_stay_and_followup(table):
    gaps = (-366, -365, 10, 30, 31, None)
    rows = [(day(0), day(5), None if gap is None else day(5 + gap)) for gap in gaps]
    outcome_df = outcomes.with_outcome(
        table(rows, "admission_date date, discharge_date date, death_date date")
    )
    followup_df = outcomes.mask_unrelated_deaths(outcomes.with_followup(outcome_df))
    columns = (
        "gap_days",
        "hospital_outcome",
        "inpatient_days",
        "followup_days",
        "delta_days_death",
    )
    assert rows_of(
        followup_df.filter(f"NOT {outcomes.invalid_death_date_condition()}"), *columns
    ) == [
        (-365, 1, -360, -360, -360),
        (10, 1, 15, 15, 15),
        (30, 1, 35, 35, 35),
        (31, 0, 5, 35, None),
        (None, 0, 5, 35, None),
    ]


def test_wave_bounds_are_inclusive_and_overlaps_use_earliest_period(table):
    periods_df = table(
        [
            ("Wave 2 late", day(10), day(20)),
            ("Wave 1", day(0), day(10)),
            ("Wave 9", day(10), day(20)),
            ("Nameless", day(30), day(30)),
            ("Wave backwards", day(50), day(40)),
            ("Wave 7 still open", day(60), datetime.date.max),
            ("Wave 8 inside", day(70), day(80)),
        ],
        "period_name string, start_date date, end_date date",
    )
    days = [(day(n),) for n in (-1, 0, 10, 11, 20, 30, 45, 75, 9000)] + [(None,)]
    waves_df = periods.with_wave(table(days, "admission_date date"), periods_df)
    expected = [
        "Unknown",
        "1",
        "1",
        "2",
        "2",
        "Unknown",
        "Unknown",
        "7",
        "7",
        "Unknown",
    ]
    assert [wave for _, wave in rows_of(waves_df)] == expected


def test_doses_and_immunisation_strata(table):
    days_before = {
        "day 14": [14],
        "day 15": [15, 15],
        "full, recent": [180, 200, 220],
        "full, old": [181, 200, 220],
        "partial, recent": [180, 200],
        "partial, old": [181, 200],
        "after": [-5],
        "undated": [None],
        "never": [],
    }
    dose_rows = [
        (p, None if n is None else day(-n))
        for p, days in days_before.items()
        for n in days
    ]
    admissions_df = table(
        [(patient_id, day(0)) for patient_id in days_before],
        "id string, admission_date date",
    )
    result_df = doses.with_doses(
        admissions_df, table(dose_rows, "id string, dose_date date")
    )
    assert rows_of(
        result_df.select(
            "id", "num_shots", "days_since_dose", doses.immunisation_stratum()
        )
    ) == [
        ("after", 0, None, "Unclassified"),
        ("day 14", 0, None, "Unclassified"),
        ("day 15", 1, 15, "Unclassified"),
        ("full, old", 3, 181, "Unclassified"),
        ("full, recent", 3, 180, "Protected"),
        ("never", 0, None, "Unprotected"),
        ("partial, old", 2, 181, "Incomplete"),
        ("partial, recent", 2, 180, "Unclassified"),
        ("undated", 0, None, "Unprotected"),
    ]


def test_comorbidities_with_and_without_dates(table):
    flags = ["heart", "lung"]
    groups_df = table(
        [("Angina", "heart"), ("Asthma", "lung")], "description string, flag string"
    )
    conditions_df = table(
        [
            ("a", "Angina", day(0)),
            ("a", "Asthma", day(1)),
            ("b", "asthma ", day(-9)),
            ("c", "Asthma", None),
        ],
        "id string, description string, start_date date",
    )
    admissions_df = table(
        [(patient_id, day(0)) for patient_id in "abcd"],
        "id string, admission_date date",
    )
    history_df = comorbidities.with_history(
        admissions_df, conditions_df, groups_df, flags
    )
    assert rows_of(
        comorbidities.expand_history_flags(history_df, flags),
        "id",
        "has_conditions",
        *flags,
    ) == [
        ("a", True, 1, 1),
        ("b", True, 0, 0),
        ("c", True, 0, 1),
        ("d", False, 0, 0),
    ]
    as_of_df = comorbidities.with_flags_as_of(
        admissions_df, conditions_df, groups_df, flags
    ).drop("admission_date")
    assert rows_of(as_of_df) == [
        ("a", 1, 0, 1),
        ("b", 0, 0, 0),
        ("c", 0, 0, 1),
        ("d", 0, 0, 0),
    ]


def test_hospital_lookup_joins_do_not_duplicate_rows(table):
    directory_df = table(
        [
            ("North General", "B"),
            ("North", "A"),
            ("North", None),
            ("South", None),
            ("east", "C"),
        ],
        "hospital string, type_center string",
    )
    aliases_df = table([("North General", "North")], "hospital string, center string")
    provinces_df = table([("North", "Uplands")], "center string, province string")
    hospitals_df = table([("North",), ("South",), ("East",), (None,)], "center string")
    enriched_df = centers.with_province(
        centers.with_center_type(hospitals_df, directory_df, aliases_df), provinces_df
    )
    assert rows_of(enriched_df) == [
        ("East", False, None, "East"),
        ("North", True, "A", "Uplands"),
        ("South", True, None, "South"),
        (None, False, None, None),
    ]


def test_hospital_coverage_and_size_threshold_boundaries(table):
    rows = [("half", "P", i < 50, i % 2) for i in range(100)] + [(None, None, False, 0)]
    rows += [("most", "P", i < 49, 0) for i in range(99)]
    patients_df = table(
        rows,
        "center string, province string, has_conditions boolean, hospital_outcome int",
    )
    assert rows_of(
        centers.compute_center_coverage(patients_df), "center", "dropped"
    ) == [("half", False), ("most", True)]
    sizes_df = centers.compute_center_sizes(patients_df.dropna(), min_patients=100)
    assert rows_of(sizes_df) == [("half", 100, 50, True), ("most", 99, 0, False)]


def test_attrition_attributes_row_to_first_failed_rule(table):
    patients_df = table(
        [(17, -1), (None, 1), (18, -1), (18, 0), (90, 3)], "age int, days int"
    )
    rules = [
        ExclusionRule("age", "age >= 18"),
        ExclusionRule("idle", "TRUE"),
        ExclusionRule("stay", "days >= 0"),
    ]
    assert rows_of(compute_attrition(patients_df, rules)) == [
        (1, "age", 5, 2, 3),
        (2, "idle", 3, 0, 3),
        (3, "stay", 3, 1, 2),
    ]
    assert rows_of(apply_exclusions(patients_df, rules)) == [(18, 0), (90, 3)]


def test_subcohorts_overlap_and_start_after_lag(table):
    groups = [AgeGroup("old", 80, day(0)), AgeGroup("adult", 18, day(10))]
    patients_df = table(
        [(80, day(13)), (81, day(14)), (82, day(24)), (79, day(24))],
        "age int, admission_date date",
    )
    assert rows_of(with_subcohort(patients_df, groups), "age", "subcohort") == [
        (79, "adult"),
        (81, "old"),
        (82, "adult"),
        (82, "old"),
    ]


def test_history_flags_span_multiple_bitmasks(table):
    flags = [f"flag{i}" for i in range(130)]
    groups_df = table(
        [(flag, flag) for flag in [*flags, "unlisted"]],
        "description string, flag string",
    )
    expected_flags = ["flag0", "flag63", "flag64", "flag129"]
    conditions_df = table(
        [("a", name) for name in expected_flags] + [("b", "unlisted")],
        "id string, description string",
    )
    history_df = comorbidities.with_history(
        table([("a",), ("b",), ("c",)], "id string"), conditions_df, groups_df, flags
    )
    rows = comorbidities.expand_history_flags(history_df, flags).collect()
    flags_by_id = {row.id: [flag for flag in flags if row[flag]] for row in rows}
    assert flags_by_id == {"a": expected_flags, "b": [], "c": []}
