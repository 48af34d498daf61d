"""Tests for lab histories too large for the session's shuffle partition count. All data is synthetic."""

import pytest

from tests.support import max_rows_per_task
from wardstat.operators import labs
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.session import settings_in_force


@pytest.fixture
def history(spark, table):
    """Yield a lab history of 3,000 patients with 20 distinct same-day results each, plus some duplicates."""
    exprs = (
        "string(id % 3000)",
        "string(20210601 + id % 2)",
        "'PCR'",
        "string(id % 60000)",
    )
    raw_df = (
        spark.range(66_000)
        .selectExpr(*exprs)
        .toDF("id", "sample_date", "analyte", "value_text")
    )
    with settings_in_force(spark, {TASK_ROWS_CONFIG_KEY: "5000"}):
        yield labs.LabHistory(
            raw_df, table([("PCR", "lab_crp")], "analyte string, lab string")
        )


def test_deduplication_respects_task_row_limit(history):
    results_df = history.distinct_results()
    assert results_df.count() == 60_000
    assert max_rows_per_task(results_df) <= 5000


def test_baseline_selection_respects_task_row_limit(spark, history):
    admissions_df = spark.range(3000).selectExpr(
        "string(id)", "date_add(DATE '2021-06-01', int(id % 2))"
    )
    results_df = labs.get_baseline_results(
        admissions_df.toDF("id", "admission_date"), history
    )
    assert results_df.count() == 60_000
    assert max_rows_per_task(results_df) <= 5000
