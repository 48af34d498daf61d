"""Tests for survival curves, log-rank tests and concordance when most follow-up times are distinct.

All patient data is synthetic.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import LOW_THRESHOLD_CONF, rows_of
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.operators.survival import log_rank as log_ranks
from wardstat.operators.survival.concordance import compute_concordance
from wardstat.operators.survival.concordance_errors import compute_concordance_errors
from wardstat.operators.survival.curve_summaries import compute_restricted_means
from wardstat.operators.survival.life_table import (
    EVENT_COLUMN,
    TIME_COLUMN,
    kaplan_meier,
    build_life_table,
    get_survival_at_landmarks,
)
from wardstat.operators.survival.log_rank import run_log_rank_test
from wardstat.session import settings_in_force


def patients(size: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    arm = rng.integers(0, 4, size)
    death_times = rng.exponential(10 + 5 * arm)
    censoring_times = rng.uniform(0, 60, size)
    outcome = {
        TIME_COLUMN: np.minimum(death_times, censoring_times),
        EVENT_COLUMN: (death_times < censoring_times).astype(int),
    }
    return pd.DataFrame(
        {
            "test": "arms",
            "arm": arm,
            "score": (rng.normal(size=size) - arm).round(1),
            **outcome,
        }
    )


@pytest.fixture(scope="module")
def trial() -> pd.DataFrame:
    """Build a trial where a third of the times are tied, arm 0 ends early, and everyone at risk at the last time dies.

    One site is large and the others are tiny. Arms 0 and 1 never share a ward with arms 2 and 3.
    """
    patients_pdf = patients(240, seed=1)
    patients_pdf.loc[::3, TIME_COLUMN] = 12.5
    patients_pdf.loc[:9, [TIME_COLUMN, EVENT_COLUMN]] = 99, 1
    patients_pdf.loc[patients_pdf["arm"] == 0, TIME_COLUMN] /= 10
    return patients_pdf.assign(
        site=np.where(patients_pdf.index < 160, 0, patients_pdf.index // 5),
        ward=patients_pdf["arm"] // 2,
    )


def test_kaplan_meier_matches_brute_force_across_range_partitions(
    spark, trial, any_size
):
    df = spark.createDataFrame(trial).selectExpr(
        "nullif(arm, 3) AS value", TIME_COLUMN, EVENT_COLUMN
    )
    curves_df = kaplan_meier(build_life_table(df, ["value"]), ["value"])
    curves_pdf = curves_df.orderBy("followup_day").toPandas().fillna({"value": 3})
    landmarks_pdf = (
        get_survival_at_landmarks(curves_df, ["value"], {"between": 7.25, "end": None})
        .fillna({"value": 3})
        .toPandas()
    )
    for arm, arm_pdf in trial.groupby("arm"):
        curve = curves_pdf[curves_pdf["value"] == arm]
        expected = brute_force.kaplan_meier(arm_pdf[TIME_COLUMN], arm_pdf[EVENT_COLUMN])
        np.testing.assert_allclose(
            curve[["followup_day", "at_risk", "survival", "se"]], expected, rtol=1e-12
        )
        assert curve["survival"].is_monotonic_decreasing
        expected_between = (
            7.25,
            (arm_pdf[TIME_COLUMN] >= 7.25).sum(),
            expected[expected[:, 0] <= 7.25][-1, 2],
        )
        arm_landmarks = landmarks_pdf[landmarks_pdf["value"] == arm].sort_values(
            "landmark"
        )[["followup_day", "at_risk", "survival"]]
        np.testing.assert_allclose(
            arm_landmarks, [expected_between, expected[-1, :3]], rtol=1e-12
        )


def test_restricted_means_with_horizons_before_during_and_after_followup(
    spark, trial, any_size
):
    curves_df = kaplan_meier(
        build_life_table(spark.createDataFrame(trial), ["arm"]), ["arm"]
    )
    actual = compute_restricted_means(curves_df, ["arm"], [0, 3.5, 12.5, 200]).collect()
    assert len(actual) == 16
    for row in actual:
        arm_pdf = trial[trial["arm"] == row.arm]
        assert (row.mean_days, row.se) == pytest.approx(
            brute_force.restricted_mean(
                arm_pdf[TIME_COLUMN], arm_pdf[EVENT_COLUMN], row.horizon
            )
        )


def test_ungrouped_curve_excludes_rows_with_missing_time_or_event(table):
    rows = [
        (0.5, 1),
        (0.5, 0),
        (2.0, 0),
        (3.0, 0),
        (None, 1),
        (float("nan"), 1),
        (1.0, None),
    ]
    curve_df = kaplan_meier(
        build_life_table(table(rows, f"{TIME_COLUMN} double, {EVENT_COLUMN} int"), []),
        [],
    )
    assert rows_of(curve_df, "followup_day", "at_risk", "survival") == [
        (0.5, 4, 0.75),
        (2.0, 2, 0.75),
        (3.0, 1, 0.75),
    ]


@pytest.mark.parametrize(
    ("within", "dof"),
    [([], 3), (["site"], 3), (["ward"], 2)],
    ids=["all", "sites", "wards"],
)
def test_log_rank_matches_brute_force_across_range_partitions(
    spark, trial, any_size, within, dof
):
    life_table_df = build_life_table(
        spark.createDataFrame(trial).replace(0, None, ["site"]),
        ["test", "arm", *within],
    )
    actual = (
        run_log_rank_test(life_table_df, "test", "arm", within)
        .toPandas()
        .sort_values("arm")
    )
    strata = trial[within[0] if within else "test"]
    expected, statistic, rank = brute_force.log_rank(
        trial["arm"], trial[TIME_COLUMN], trial[EVENT_COLUMN], strata
    )
    np.testing.assert_array_equal(
        actual[["patients", "observed"]],
        trial.groupby("arm")[EVENT_COLUMN].agg(["size", "sum"]),
    )
    np.testing.assert_allclose(actual["expected"], expected, rtol=1e-12)
    np.testing.assert_allclose(actual["statistic"], statistic, rtol=1e-10)
    assert set(actual["dof"]) == {rank} == {dof}


def test_log_rank_keeps_degrees_of_freedom_with_extremely_skewed_groups(table):
    large_count = 10**12
    rows = [
        ("t", "a", 1, 1, large_count),
        ("t", "b", 1, 0, large_count),
        ("t", "c", 1, 1, 0),
    ]
    counts_df = table(
        rows, "test string, arm string, followup_day int, deaths long, censored long"
    )
    assert {
        row.dof for row in run_log_rank_test(counts_df, "test", "arm").collect()
    } == {2}


def test_log_rank_bounds_rows_per_time_range(spark, trial, monkeypatch):
    def spy_in_time_ranges(counts_df, ranges):
        partitioned_df = original_in_time_ranges(counts_df, ranges)
        range_sizes.extend(
            row["count"] for row in partitioned_df.groupBy("range").count().collect()
        )
        return partitioned_df

    range_sizes = []
    original_in_time_ranges = log_ranks.in_time_ranges
    monkeypatch.setattr(log_ranks, "in_time_ranges", spy_in_time_ranges)
    life_table_df = build_life_table(spark.createDataFrame(trial), ["test", "arm"])
    with settings_in_force(spark, LOW_THRESHOLD_CONF):
        run_log_rank_test(life_table_df, "test", "arm")
    assert len(range_sizes) > 10 and max(range_sizes) < 20


def test_concordance_handles_fractional_and_missing_times(spark, trial, any_size):
    df = spark.createDataFrame(trial).select("score", TIME_COLUMN, EVENT_COLUMN)
    missing_time_df = df.limit(3).selectExpr(
        "score", "explode(array(NULL, double('nan')))", EVENT_COLUMN
    )
    actual = compute_concordance(df.union(missing_time_df), ["score"]).first()
    expected = brute_force.concordance_counts(
        *(trial[column].to_numpy() for column in ("score", TIME_COLUMN, EVENT_COLUMN))
    )
    assert (actual.concordant, actual.discordant, actual.tied) == expected


def test_concordance_standard_errors_and_gain_match_brute_force(spark, trial, any_size):
    scored_pdf = trial.assign(coarse=-trial["ward"])
    coarse, fine = compute_concordance_errors(
        spark.createDataFrame(scored_pdf), ["coarse", "score"]
    ).collect()
    (base_c_index, base_influence), (c_index, influence) = (
        brute_force.concordance_influence(
            scored_pdf[column], scored_pdf[TIME_COLUMN], scored_pdf[EVENT_COLUMN]
        )
        for column in ("coarse", "score")
    )
    assert (coarse.c_index, coarse.se) == pytest.approx(
        (base_c_index, np.linalg.norm(base_influence))
    )
    assert (fine.c_index, fine.se) == pytest.approx(
        (c_index, np.linalg.norm(influence))
    )
    assert (fine.gain, fine.gain_se) == pytest.approx(
        (c_index - base_c_index, np.linalg.norm(influence - base_influence))
    )
    assert fine.p_value == pytest.approx(
        math.erfc(abs(fine.gain) / fine.gain_se / math.sqrt(2))
    )


def test_scales_to_one_million_distinct_times(spark):
    patients_pdf = patients(1_000_000, seed=2).sort_values(TIME_COLUMN)
    conf = {
        TASK_ROWS_CONFIG_KEY: "250000",
        "spark.sql.execution.arrow.localRelationThreshold": "0",
    }
    with settings_in_force(spark, conf):
        df = spark.createDataFrame(
            pa.Table.from_pandas(patients_pdf, preserve_index=False)
        )
        curve = (
            kaplan_meier(build_life_table(df, []), [])
            .select("followup_day", "survival")
            .toArrow()
        )
        log_rank_results = (
            run_log_rank_test(build_life_table(df, ["test", "arm"]), "test", "arm")
            .toArrow()
            .sort_by("arm")
        )

    # With no ties, the risk set shrinks by one patient at each time.
    events = patients_pdf[EVENT_COLUMN].to_numpy()
    at_risk = np.arange(len(patients_pdf), 0, -1)
    survival = curve.sort_by("followup_day")["survival"].to_numpy()
    np.testing.assert_allclose(survival, np.cumprod(1 - events / at_risk), rtol=1e-9)
    assert (np.diff(survival) <= 0).all()
    at_risk_fractions = (
        np.eye(4)[patients_pdf["arm"]][::-1].cumsum(axis=0)[::-1] / at_risk[:, None]
    )
    np.testing.assert_allclose(
        log_rank_results["expected"], events @ at_risk_fractions, rtol=1e-10
    )
