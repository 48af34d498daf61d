"""Tests for jobs against hand-computed results on a small dataset with synthetic data quality issues."""

import datetime

import pytest

from tests.support import day, day_text, note, rows_of, write_delivery
from wardstat.jobs import audits, centers, descriptive, labs, models, stays


def make_stay(patient_id, center, admission_day, discharge_day, icu):
    return (
        patient_id,
        None,
        center,
        day_text(admission_day),
        day_text(discharge_day),
        icu,
        None,
    )


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    """Write a delivery whose cohort is patients a to e, with 4, 10, 32, 35 and 60 days of follow-up."""
    return write_delivery(
        tmp_path_factory.mktemp("by_hand"),
        persons=[
            ("a", "19310101", 0, None, day_text(104)),
            ("b", "19400101", 1, None, day_text(111)),
            ("c", "19500101", 1, None, "-1"),
            ("d", "19900101", 0, None, ""),
            ("e", "19600101", 0, None, None),
            ("gone", "1960-01-01", 0, None, day_text(-400)),
        ],
        admissions=[
            make_stay("a", "North", 100, 104, 1),
            make_stay("b", " North", 101, 103, 0),
            make_stay("c", "South", 0, 1, 0),
            make_stay("c", "North", 104, 106, 0),
            make_stay("d", "South", 110, 115, None),
            make_stay("e", "South", 120, 150, None),
            make_stay("gone", "North", 0, 1, 0),
            make_stay("gone", "North", 0, -1, 0),
            ("gone", None, "North", "-1", None, None, None),
            ("unknown", None, None, "20210230", None, None, None),
        ],
        conditions=[
            (patient_id, None, "Asthma", day_text(-9), "-1") for patient_id in "abcde"
        ],
        labs=[
            ("a", day_text(100), " PCR", value)
            for value in ("12", "1,5", "-1", ".", None, "<5", "½")
        ]
        + [("unknown", "", None, "7")],
        doses=[("c", day_text(0)), ("d", day_text(96))],
        periods=[("Ola 5", day(0), day(200))],
        center_types=[("North", "Hospital regional"), ("South", "Hospital comarcal")],
        center_provinces=[("North", "Uplands")],
        condition_groups=[("Asthma", "pmhx_asthma")],
        analyte_names=[("PCR", "lab_crp")],
    )


def test_date_sanity_check(spark, delivery):
    assert rows_of(audits.date_sanity_check(spark, delivery)) == [
        ("admissions", "admission_date", 10, 8, 1, 1, day(0), day(120)),
        ("admissions", "discharge_date", 10, 8, 2, 0, day(-1), day(150)),
        ("conditions", "end_date", 5, 0, 5, 0, None, None),
        ("conditions", "start_date", 5, 5, 0, 0, day(-9), day(-9)),
        ("doses", "dose_date", 2, 2, 0, 0, day(0), day(96)),
        ("labs", "sample_date", 8, 7, 1, 0, day(100), day(100)),
        (
            "persons",
            "birth_date",
            6,
            5,
            0,
            1,
            datetime.date(1931, 1, 1),
            datetime.date(1990, 1, 1),
        ),
        ("persons", "death_date", 6, 3, 3, 0, day(-400), day(111)),
    ]


def test_lab_value_quality(spark, delivery):
    actual = rows_of(audits.lab_value_quality(spark, delivery))
    assert actual == [
        ("", None, 1, 1, 0, 0, 0, 1),
        ("PCR", "lab_crp", 7, 2, 1, 2, 2, 2),
    ]


def test_repeat_stay_share(spark, delivery):
    actual = rows_of(audits.repeat_stay_share_by_center(spark, delivery))
    assert actual == [
        ("", 1, 0, 0.0),
        ("North", 4, 2, 50.0),
        ("South", 3, 1, pytest.approx(100 / 3)),
    ]


def test_followup_summary(spark, delivery):
    actual = {
        row[:2]: row[2:]
        for row in descriptive.followup_summary(spark, delivery).collect()
    }
    deceased_stats = pytest.approx((2, 7, 18**0.5, 4, 5.5, 7, 8.5, 10))
    assert actual == {
        ("untrimmed", "Overall"): pytest.approx(
            (5, 28.2, 497.2**0.5, 4, 10, 32, 35, 60)
        ),
        ("untrimmed", "Deceased"): deceased_stats,
        ("untrimmed", "Survivor"): pytest.approx(
            (3, 127 / 3, (709 / 3) ** 0.5, 32, 33.5, 35, 47.5, 60)
        ),
        ("trimmed", "Overall"): pytest.approx(
            (4, 20.25, (724.75 / 3) ** 0.5, 4, 8.5, 21, 32.75, 35)
        ),
        ("trimmed", "Deceased"): deceased_stats,
        ("trimmed", "Survivor"): pytest.approx(
            (2, 33.5, 4.5**0.5, 32, 32.75, 33.5, 34.25, 35)
        ),
    }


def test_subcohort_summary(spark, delivery):
    three_patient_stats = (
        3,
        71,
        76.0,
        81.0,
        pytest.approx(242 / 3),
        85.5,
        90,
        day(100),
        day(101),
        day(101),
        day(104),
    )
    assert rows_of(descriptive.subcohort_summary(spark, delivery)) == [
        (
            "A",
            2,
            81,
            83.25,
            85.5,
            85.5,
            87.75,
            90,
            day(100),
            day(100),
            day(100),
            day(101),
        ),
        *((group, *three_patient_stats) for group in "BCD"),
        (
            "E",
            4,
            31,
            61.0,
            76.0,
            68.25,
            83.25,
            90,
            day(100),
            day(102),
            day(103),
            day(110),
        ),
    ]


def test_center_scorecard(spark, delivery):
    one_third = pytest.approx(100 / 3)
    two_thirds = pytest.approx(200 / 3)
    assert rows_of(centers.center_scorecard(spark, delivery)) == [
        (
            "North",
            "Uplands",
            "Hospital regional",
            3,
            two_thirds,
            one_third,
            one_third,
            one_third,
            two_thirds,
            81.0,
            4.0,
        ),
        (
            "South",
            "South",
            "Hospital comarcal",
            2,
            0.0,
            0.0,
            0.0,
            None,
            100.0,
            46.0,
            17.5,
        ),
    ]


def test_jobs_write_summary_notes(spark, delivery, tmp_path):
    for job in (
        stays.latest_stay_per_patient,
        models.cox_design_matrix,
        labs.admission_labs_with_history,
    ):
        job(spark, delivery, str(tmp_path))
    assert note(tmp_path, "reinfections") == {
        "patients": 6,
        "reinfections": 1,
        "pct": pytest.approx(100 / 6),
    }
    assert note(tmp_path, "design_matrix") == {"rows": 3, "incomplete_rows": 1}
    assert note(tmp_path, "labs_with_history") == {"labs_only": 0, "diagnoses_only": 4}
