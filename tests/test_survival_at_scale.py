"""Tests for Cox models with many strata or event times, where risk sets and baselines stay on the executors.

All patient data is synthetic.
"""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import LOW_THRESHOLD_CONF
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.operators.survival import adjusted, cox, prediction
from wardstat.operators.survival.fits import Baseline, CoxFit, StoredBaselines
from wardstat.operators.survival.proportionality import check_proportional_hazards
from wardstat.operators.survival.time_ranges import TimeRanges
from wardstat.session import settings_in_force

TERMS = ["dose", "flag"]


@pytest.fixture(autouse=True)
def no_baseline_is_fetched(monkeypatch):
    for method in ("__getitem__", "__iter__"):
        monkeypatch.setattr(
            StoredBaselines,
            method,
            lambda *_: pytest.fail("a baseline left the executors"),
        )


def patients(size: int, num_sites: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {"dose": rng.normal(size=size), "flag": rng.integers(0, 2, size)}
    )
    death_time = rng.exponential(20 / np.exp(0.6 * pdf["dose"] - pdf["flag"]))
    censor_time = rng.uniform(0, 60, size)
    outcome = {
        "followup_days": np.minimum(death_time, censor_time),
        "hospital_outcome": (death_time < censor_time).astype(int),
    }
    return pdf.assign(site=np.arange(size) % num_sites, **outcome)


def columns(pdf: pd.DataFrame) -> tuple:
    return pdf[TERMS], pdf["followup_days"], pdf["hospital_outcome"]


@pytest.fixture(scope="module")
def crowded() -> pd.DataFrame:
    """Return a skewed cohort with one large site and many tiny ones.

    Most times are unique, but about a third are tied, and everyone at risk at the final time dies.
    """
    pdf = patients(700, 700, seed=1)
    pdf["site"] = np.where(pdf.index < 600, "large", (pdf.index // 4).astype(str))
    pdf.loc[::3, "followup_days"] = 12.5
    pdf.loc[:90, ["followup_days", "hospital_outcome"]] = 99, 1
    return pdf


@pytest.mark.parametrize(
    "summary_numbers", [10**6, 0], ids=["summed together", "in ranges of 40 patients"]
)
def test_fit_and_confidence_intervals_when_ranges_split_strata_and_ties(
    spark, crowded, monkeypatch, summary_numbers
):
    monkeypatch.setattr(cox, "MAX_SUMMARY_NUMBERS", summary_numbers)
    covariates = np.array([1.5, 1])
    expected = brute_force.fit_cox(*columns(crowded), crowded["site"])
    with settings_in_force(spark, LOW_THRESHOLD_CONF):
        fit = cox.fit_cox(spark.createDataFrame(crowded), TERMS, strata="site")
        curves = (
            prediction.predict_curves_with_ci(spark, fit, covariates)
            .orderBy("stratum", "followup_day")
            .toPandas()
        )
    np.testing.assert_allclose(
        [fit.coef, np.sqrt(fit.covariance.diagonal())], expected[:2], rtol=1e-7
    )
    np.testing.assert_allclose(
        [fit.loglik_null, fit.loglik, fit.wald_statistic, fit.score_statistic],
        expected[2:],
    )

    expected_hazards = brute_force.cumulative_hazard_with_se(
        crowded[TERMS] - covariates,
        *columns(crowded)[1:],
        crowded["site"],
        expected.coef,
    )
    assert list(zip(curves["stratum"], curves["followup_day"])) == list(
        expected_hazards
    )
    np.testing.assert_allclose(
        curves[["cum_hazard", "cum_hazard_se"]],
        list(expected_hazards.values()),
        rtol=1e-6,
    )
    at_risk = [
        ((crowded["site"] == site) & (crowded["followup_days"] >= day)).sum()
        for site, day in expected_hazards
    ]
    assert (
        list(curves["at_risk"]) == at_risk
        and curves["deaths"].sum() == crowded["hospital_outcome"].sum()
    )
    assert (curves.loc[curves["cum_hazard"] == 0, ["ci_low", "ci_high"]] == 1).all(
        axis=None
    )
    assert (fit.hazard_through("large", -1), fit.hazard_through("nowhere", 5)) == (
        0,
        None,
    )


def test_proportional_hazards_tests_with_range_partitioning(
    spark, crowded, monkeypatch
):
    df = spark.createDataFrame(crowded)
    fit = cox.fit_cox(df, TERMS)
    monkeypatch.setattr(cox, "MAX_SUMMARY_NUMBERS", 0)
    with settings_in_force(spark, LOW_THRESHOLD_CONF):
        statistics = [
            row.statistic for row in check_proportional_hazards(df, fit).collect()
        ]
    assert statistics == pytest.approx(
        brute_force.drift_tests(*columns(crowded), fit.coef), rel=1e-6
    )


def test_range_sizes_are_bounded_and_patient_rows_are_not_reshuffled(
    spark, crowded, capsys
):
    df = spark.createDataFrame(crowded).selectExpr(
        "0 AS _number",
        "0 AS _stratum",
        "followup_days AS _day",
        "hospital_outcome AS _died",
        "1D AS _weight",
        *TERMS,
    )
    zeros = np.zeros((1, 2))
    with settings_in_force(spark, LOW_THRESHOLD_CONF):
        ranges = TimeRanges(df, TERMS, zeros, len(crowded))
        sizes_df = ranges.map(
            zeros,
            lambda segments: ({"days": [len(seg.days)]} for seg in segments),
            "days long",
        )
        sizes_df.explain("formatted")
        max_days, total_days = sizes_df.selectExpr("max(days)", "sum(days)").first()
    assert max_days <= 40 and total_days == crowded["followup_days"].nunique()
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "_died" in column_names for column_names in shuffle_inputs
    )


def test_one_stratum_with_a_million_distinct_times(spark):
    pdf = patients(1_000_000, 1, seed=2).sort_values("followup_days", ascending=False)
    settings = {
        TASK_ROWS_CONFIG_KEY: "300000",
        "spark.sql.execution.arrow.localRelationThreshold": "0",
    }
    with settings_in_force(spark, settings):
        df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
        fit = cox.fit_cox(df, ["dose"])
        curve = (
            prediction.predict_baseline_curves(spark, fit, np.zeros(1))
            .toArrow()
            .sort_by("followup_day")
        )

    # Without ties, risk set totals are cumulative sums in descending time order.
    x = pdf["dose"].to_numpy()
    died = pdf["hospital_outcome"].to_numpy()
    s0, s1, s2 = (np.cumsum(np.exp(fit.coef[0] * x) * x**power) for power in range(3))
    gradient = died @ (x - s1 / s0)
    information = died @ (s2 / s0 - (s1 / s0) ** 2)
    assert fit.converged and abs(gradient / information) < 1e-9
    assert fit.covariance[0, 0] == pytest.approx(1 / information)
    np.testing.assert_allclose(
        curve["cum_hazard"], np.cumsum((died / s0)[::-1]), rtol=1e-7
    )


def test_adjusted_curves_with_a_thousand_strata(spark, monkeypatch, capsys):
    monkeypatch.setattr(cox, "MAX_SUMMARY_NUMBERS", 0)
    pdf = patients(6000, 1000, seed=3).round({"followup_days": 0})
    days = range(0, 70, 3)
    df = spark.createDataFrame(pdf)
    fit = cox.fit_cox(df, TERMS, strata="site")
    curves_df = adjusted.compute_adjusted_curves(df, fit, days)
    actual = curves_df.toPandas().pivot(
        index="followup_day", columns="stratum", values="survival"
    )
    risk = np.exp(pdf[TERMS] @ brute_force.fit_cox(*columns(pdf), pdf["site"]).coef)
    assert actual.shape == (len(days), 1000)
    for site, site_pdf in pdf.groupby("site"):
        hazard = brute_force.cumulative_hazard(
            risk[site_pdf.index], *columns(site_pdf)[1:], days
        )
        np.testing.assert_allclose(
            actual[str(site)], np.exp(-np.outer(risk, hazard)).mean(axis=0), rtol=1e-6
        )
    curves_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
    assert adjusted.aggregate_risk_blocks(df, {None: fit}, None).count() < 60


def test_risk_blocks_preserve_precision_across_hazard_magnitudes(spark):
    scores = np.random.default_rng(4).normal(0, 6, 3000)
    hazards = np.append(0, np.logspace(-14, 30, 200))
    zeros = np.zeros(len(hazards), np.int32)
    baseline = Baseline(
        np.arange(len(hazards)),
        zeros,
        zeros,
        hazards,
        0 * hazards,
        0 * hazards[:, None],
    )
    fit = CoxFit(
        ("x",),
        np.ones(1, bool),
        np.ones(1),
        np.eye(1),
        np.zeros(1),
        baselines={"only": baseline},
    )
    curve_df = adjusted.compute_adjusted_curves(
        spark.createDataFrame(pd.DataFrame({"x": scores})), fit, range(len(hazards))
    )
    actual = curve_df.toPandas()["survival"]
    np.testing.assert_allclose(
        actual,
        np.exp(-np.outer(np.exp(scores), hazards)).mean(axis=0),
        rtol=0,
        atol=1e-13,
    )
    assert actual[0] == 1 and actual.is_monotonic_decreasing


def test_range_memory_is_bounded_regardless_of_rows_per_core(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    terms = [f"x{n}" for n in range(19)]
    base_exprs = (
        "0 AS _number",
        "0 AS _stratum",
        "id AS _day",
        "1 AS _died",
        "1D AS _weight",
    )
    df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        *base_exprs, *(f"id % 2 AS {term}" for term in terms)
    )
    with settings_in_force(spark, {"spark.sql.shuffle.partitions": "1"}):
        ranges = TimeRanges(df, terms, np.zeros((1, 19)), 120_000)
        sizes_df = ranges.map(
            np.zeros((1, 19)),
            lambda segments: ({"bytes": [seg.sums.nbytes]} for seg in segments),
            "bytes long",
        )
        max_bytes, total_bytes = sizes_df.selectExpr("max(bytes)", "sum(bytes)").first()
    assert max_bytes <= 8 << 20
    assert total_bytes == 120_000 * 2 * 20 * 8
