"""Test survival estimators against a published trial and brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import rows_of
from wardstat.operators.ranks import Tally
from wardstat.operators.survival import adjusted, cox, inference, prediction
from wardstat.operators.survival.concordance import compute_concordance, count_pairs
from wardstat.operators.survival.concordance_errors import compute_concordance_errors
from wardstat.operators.survival.curve_summaries import (
    compute_survival_quantiles,
    compute_restricted_means,
)
from wardstat.operators.survival.design import with_dummies
from wardstat.operators.survival.efron import compute_tie_sums
from wardstat.operators.survival.life_table import (
    kaplan_meier,
    build_life_table,
    build_risk_table,
    get_survival_at_landmarks,
)
from wardstat.operators.survival.log_rank import run_log_rank_test
from wardstat.operators.survival.proportionality import check_proportional_hazards

PATIENT_SCHEMA = "x int, followup_days int, hospital_outcome int"

# Weeks of remission in the leukaemia trial of Freireich et al. (1963).
TREATED = [6, 6, 6, 7, 10, 13, 16, 22, 23]
TREATED_CENSORED = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]

TERMS = ["age", "flag", "lab"]


@pytest.fixture(scope="module")
def trial(table):
    rows = [(0, t, 1) for t in TREATED] + [(0, t, 0) for t in TREATED_CENSORED]
    return table(rows + [(1, t, 1) for t in PLACEBO], PATIENT_SCHEMA)


@pytest.fixture(scope="module")
def cohort() -> pd.DataFrame:
    """Return a synthetic cohort with heavily tied event times (over 100 deaths on one day)."""
    rng, size = np.random.default_rng(3), 900
    pdf = pd.DataFrame(
        {
            "age": rng.integers(18, 95, size),
            "flag": rng.integers(0, 2, size),
            "lab": 1e6 + 300 * rng.lognormal(size=size),
            "ward": rng.choice(["east", "west"], size),
            "site": rng.choice(["a", "b"], size),
        }
    )
    hazard = np.exp(
        0.03 * (pdf["age"] - 60) + 1.5 * pdf["flag"] + (pdf["ward"] == "east")
    )
    death_time = rng.exponential(9 / hazard).astype(int)
    censor_time = rng.integers(0, 12, size)
    return pdf.assign(
        followup_days=np.minimum(death_time, censor_time),
        hospital_outcome=(death_time <= censor_time).astype(int),
    )


def by_hand(pdf, terms=TERMS, strata=None):
    return brute_force.fit_cox(
        pdf[terms],
        pdf["followup_days"],
        pdf["hospital_outcome"],
        strata and pdf[strata],
    )


def test_kaplan_meier_on_trial_data(trial):
    curve = (
        kaplan_meier(build_life_table(trial, ["x"]), ["x"])
        .orderBy("followup_day")
        .toPandas()
    )
    treated = curve.query("x == 0 and deaths > 0")
    assert list(treated["at_risk"]) == [21, 17, 15, 12, 11, 7, 6]
    assert list(treated["survival"].round(4)) == [
        0.8571,
        0.8067,
        0.7529,
        0.6902,
        0.6275,
        0.5378,
        0.4482,
    ]
    assert list(treated["se"].round(4)) == [
        0.0764,
        0.0869,
        0.0963,
        0.1068,
        0.1141,
        0.1282,
        0.1346,
    ]
    assert treated["ci_high"].iloc[0] == 1
    last_row = curve.query("x == 1").iloc[-1]
    assert (
        last_row["survival"] == 0 and last_row[["se", "ci_low", "ci_high"]].isna().all()
    )


def test_landmarks_and_numbers_at_risk(trial):
    curves_df = kaplan_meier(build_life_table(trial.where("x = 1"), ["x"]), ["x"])
    landmarks_df = get_survival_at_landmarks(
        curves_df, ["x"], {"start": 0, "end": None, "later": 99}
    )
    assert rows_of(
        landmarks_df, "followup_day", "at_risk", "deaths_so_far", "survival", "se"
    ) == [
        (0, 21, 0, 1.0, 0.0),
        (23, 1, 21, 0.0, None),
        (99, 0, 21, 0.0, None),
    ]
    at_risk_df = build_risk_table(trial, ["x"], [0, 10, 30])
    assert rows_of(at_risk_df) == [
        (0, 0, 21),
        (0, 10, 15),
        (0, 30, 4),
        (1, 0, 21),
        (1, 10, 8),
        (1, 30, 0),
    ]


def test_restricted_means_and_medians_on_trial_data(trial):
    curves_df = kaplan_meier(build_life_table(trial, ["x"]), ["x"])
    means = rows_of(
        compute_restricted_means(curves_df, ["x"], [35]), "x", "mean_days", "se"
    )
    np.testing.assert_allclose(means, [(0, 23.29, 2.83), (1, 8.67, 1.38)], atol=0.005)
    assert rows_of(compute_survival_quantiles(curves_df, ["x"])) == [
        (0, 50, 23, 16, None),
        (1, 50, 8, 4, 12),
    ]


def test_survival_quantiles_handle_plateaus_and_unreached_levels(table):
    curve_df = kaplan_meier(
        build_life_table(
            table([(0, 2, 1), (0, 3, 1), (0, 9, 1), (0, 20, 0)], PATIENT_SCHEMA), []
        ),
        [],
    )
    quantiles = rows_of(
        compute_survival_quantiles(curve_df, [], [40, 50, 75, 80]),
        "dead_pct",
        "followup_day",
    )
    assert quantiles == [(40, 3), (50, 6), (75, 9), (80, None)]


def test_concordance_standard_error_with_and_without_comparable_pairs(trial):
    result = compute_concordance_errors(trial, ["x"]).first()
    assert (result.c_index, result.se) == pytest.approx((0.69, 0.041), abs=5e-4)
    assert (result.gain, result.gain_se, result.p_value) == (0, 0, None)
    for no_pairs_filter in ("hospital_outcome = 0", "x > 1"):
        assert rows_of(
            compute_concordance_errors(trial.where(no_pairs_filter), ["x"])
        ) == [("x", *[None] * 7)]


def test_log_rank_on_trial_data_and_degenerate_groups(table, trial):
    early_censored_df = table([(2, 0, 0)], PATIENT_SCHEMA)
    comparisons_df = (
        trial.union(early_censored_df)
        .selectExpr("'trial' AS test", "*")
        .union(trial.where("x = 0").selectExpr("'one group'", "*"))
        .union(
            table([(0, 5, 1), (1, 5, 1)], PATIENT_SCHEMA).selectExpr(
                "'all die at once'", "*"
            )
        )
    )
    result_df = run_log_rank_test(
        build_life_table(comparisons_df, ["test", "x"]), "test", "x"
    )
    assert rows_of(result_df.where("x = '0'"), "test", "statistic", "dof") == [
        ("all die at once", None, 0),
        ("one group", None, 0),
        ("trial", pytest.approx(16.7929, abs=1e-4), 1),
    ]


def test_cox_on_trial_data(spark, trial):
    fit = cox.fit_cox(trial, ["x"])
    row = inference.build_coefficient_table(spark, fit).first()
    assert (row.coef, row.se, row.hazard_ratio) == pytest.approx(
        (1.5721, 0.4124, 4.8169), abs=1e-4
    )
    assert (row.patients, row.deaths, row.effect) == (42, 30, "Adverse")
    assert dict(
        rows_of(inference.compute_global_tests(spark, fit), "test_name", "statistic")
    ) == pytest.approx(
        {"likelihood_ratio": 16.3517, "wald": 14.5326, "score": 17.2465}, abs=1e-4
    )
    assert compute_concordance(trial, ["x"]).first().c_index == pytest.approx(
        0.69, abs=1e-4
    )


@pytest.mark.parametrize("deaths", [1, 64, 65, 1000, 2_000_000])
def test_tie_sums_match_direct_summation(deaths):
    offsets = np.array([0, 0.3, 50, 1e7, 1e13])
    terms = offsets[:, None] + np.arange(1, deaths + 1)
    expected = [
        np.log(terms).sum(axis=1),
        (1 / terms).sum(axis=1),
        (terms**-2).sum(axis=1),
    ]
    np.testing.assert_allclose(
        compute_tie_sums(offsets, np.full(5, deaths)), expected, rtol=1e-12
    )


@pytest.mark.parametrize(
    ("strata", "partitions", "summary_numbers"),
    [(None, 1, 10**6), ("ward", 7, 10**6), ("ward", 3, 400), ("ward", 3, 0)],
    ids=["plain", "stratified", "two passes per step", "stratum by stratum"],
)
def test_cox_matches_brute_force(
    spark, cohort, monkeypatch, strata, partitions, summary_numbers
):
    monkeypatch.setattr(cox, "MAX_SUMMARY_NUMBERS", summary_numbers)
    fit = cox.fit_cox(
        spark.createDataFrame(cohort).repartition(partitions), TERMS, strata=strata
    )
    expected = by_hand(cohort, strata=strata)
    assert fit.converged
    np.testing.assert_allclose(fit.coef, expected.coef, rtol=1e-8)
    np.testing.assert_allclose(
        np.sqrt(fit.covariance.diagonal()), expected.se, rtol=1e-7
    )
    statistics = (fit.loglik_null, fit.loglik, fit.wald_statistic, fit.score_statistic)
    np.testing.assert_allclose(statistics, expected[2:], rtol=1e-7)


def test_cox_with_over_half_a_million_stratum_day_pairs(spark):
    """Replicating a site as extra strata scales the log-likelihood without changing the coefficients."""
    rng, num_sites = np.random.default_rng(4), 2100
    x = rng.normal(size=300)
    days = np.arange(300) % 250
    died = (rng.random(300) < 1 / (1 + np.exp(-x))).astype(int)
    site_pdf = pd.DataFrame({"x": x, "followup_days": days, "hospital_outcome": died})
    replicated_df = spark.createDataFrame(site_pdf).selectExpr(
        "*", f"explode(sequence(1, {num_sites})) AS site"
    )
    fit = cox.fit_cox(replicated_df, ["x"], strata="site")
    expected = by_hand(site_pdf, ["x"])
    assert (fit.patients, len(fit.baselines)) == (300 * num_sites, num_sites)
    np.testing.assert_allclose(
        [fit.coef[0], fit.loglik / num_sites],
        [expected.coef[0], expected.loglik],
        rtol=1e-8,
    )
    np.testing.assert_allclose(
        np.sqrt(fit.covariance.diagonal() * num_sites), expected.se, rtol=1e-7
    )
    hazard = brute_force.cumulative_hazard(
        np.exp((x - x.mean()) * expected.coef[0]), days, died, range(250)
    )
    np.testing.assert_allclose(fit.baselines[34].cum_hazard, hazard, rtol=1e-7)
    curve = (
        prediction.predict_baseline_curves(spark, fit, fit.center)
        .where("stratum = '7'")
        .toPandas()
    )
    np.testing.assert_allclose(curve["survival"], np.exp(-hazard), rtol=1e-7)


def test_proportional_hazards_tests_match_time_varying_covariates(spark, cohort):
    df = spark.createDataFrame(cohort).selectExpr("*", "1 AS constant")
    results = check_proportional_hazards(
        df, cox.fit_cox(df, ["constant", *TERMS])
    ).collect()
    expected = brute_force.drift_tests(
        cohort[TERMS],
        cohort["followup_days"],
        cohort["hospital_outcome"],
        by_hand(cohort).coef,
    )
    assert tuple(results[0]) == ("constant", 0, None, None)
    assert [(row.term, row.dof) for row in results[1:]] == [
        ("age", 1),
        ("flag", 1),
        ("lab", 1),
        ("global", 3),
    ]
    assert [row.statistic for row in results[1:]] == pytest.approx(expected, rel=1e-6)
    all_tied_df = df.withColumn(
        "hospital_outcome",
        df["hospital_outcome"] * (df["followup_days"] == 1).cast("int"),
    )
    assert check_proportional_hazards(
        all_tied_df, cox.fit_cox(all_tied_df, ["age"])
    ).first()[1:] == (1, None, None)


def test_constant_and_collinear_terms_are_not_fitted(spark, cohort):
    redundant = {
        "constant": "0.1D",
        "sum": "2 * age - flag",
        "in_ward": "int(ward = 'east')",
    }
    df = spark.createDataFrame(cohort).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in redundant.items())
    )
    fit = cox.fit_cox(
        df, ["constant", "age", "flag", "sum", "in_ward", "lab"], strata="ward"
    )
    assert fit.unfitted_terms == list(redundant)
    np.testing.assert_allclose(
        fit.coef[fit.fitted], by_hand(cohort, strata="ward").coef, rtol=1e-8
    )
    coef_df = inference.build_coefficient_table(spark, fit)
    assert coef_df.first()[3:] == (*[None] * 7, "Inconclusive")
    assert inference.select_refined_terms(coef_df, ["flag", "sum", "lab"]) == [
        "constant",
        "age",
        "flag",
        "in_ward",
    ]


def test_failed_fit_does_not_affect_other_groups(table, trial, caplog):
    separated_df = table([(1, 1, 1), (1, 2, 1), (0, 3, 1), (0, 4, 0)], PATIENT_SCHEMA)
    groups_df = (
        trial.selectExpr("'trial' AS g", "*")
        .union(separated_df.selectExpr("'infinite'", "*"))
        .union(trial.where("hospital_outcome = 0").selectExpr("'no deaths'", "*"))
        .union(table([(None, 1, 1)], PATIENT_SCHEMA).selectExpr("'incomplete'", "*"))
    )
    fits = cox.fit_cox_models(groups_df.coalesce(2), ["x"], "g")
    assert set(fits) == {"trial", "infinite", "no deaths"}
    assert fits["trial"].converged and fits["trial"].coef[0] == pytest.approx(
        1.5721, abs=1e-4
    )
    assert not fits["infinite"].converged
    (warning,) = (
        message for message in caplog.messages if "did not converge" in message
    )
    assert "'infinite'" in warning
    assert fits["no deaths"].unfitted_terms == ["x"]


def test_predictions_match_brute_force(spark, cohort):
    df = spark.createDataFrame(cohort)
    days = range(15)
    fits = cox.fit_cox_models(df, TERMS, "site", strata="ward")
    curves = adjusted.compute_adjusted_curves_by_model(
        df, fits, "site", days
    ).toPandas()
    for site, site_pdf in cohort.groupby("site"):
        risk = np.exp(
            (site_pdf[TERMS] - site_pdf[TERMS].mean())
            @ by_hand(site_pdf, strata="ward").coef
        )
        baselines = prediction.predict_baseline_curves(
            spark, fits[site], fits[site].center
        ).toPandas()
        for ward, ward_pdf in site_pdf.groupby("ward"):
            hazard = brute_force.cumulative_hazard(
                risk[ward_pdf.index],
                ward_pdf["followup_days"],
                ward_pdf["hospital_outcome"],
                days,
            )
            survival = np.exp(-np.outer(risk, hazard))
            curve = curves[(curves["model"] == site) & (curves["stratum"] == ward)]
            np.testing.assert_allclose(
                curve["survival"], survival.mean(axis=0), rtol=1e-7
            )
            baseline = baselines[baselines["stratum"] == ward]
            np.testing.assert_allclose(
                baseline["cum_hazard"], hazard[baseline["followup_day"]], rtol=1e-7
            )
            scores_df = df.where(df["site"] == site).select(
                prediction.predict_survival_in_stratum(fits[site], ward, 3)
            )
            np.testing.assert_allclose(
                scores_df.toPandas().iloc[:, 0], survival[:, 3], rtol=1e-6
            )


@pytest.mark.usefixtures("any_size")
def test_concordance_matches_brute_force(spark, cohort):
    sample_pdf = cohort[:150].assign(
        followup_days=lambda pdf: 7 * pdf["followup_days"] - 20
    )
    for row in compute_concordance(spark.createDataFrame(sample_pdf), TERMS).collect():
        expected = brute_force.concordance_counts(
            sample_pdf[row.score_name],
            sample_pdf["followup_days"],
            sample_pdf["hospital_outcome"],
        )
        assert row[1:5] == (sum(expected), *expected)


def test_pair_counts_are_exact_beyond_bigint_range(table):
    n = 4 * 10**9
    schema = "variable string, digit int, above long, value double, deaths long, n long"
    splits = Tally.store(
        table([("age", 0, 0, 1.0, 0, n), ("age", 0, 0, 2.0, n, 1)], schema)
    )
    assert count_pairs(splits, ["age"]).first()[1:5] == (n * (n + 1), n * n, 0, n)


def test_dummies_are_null_for_null_level(table):
    levels_df = table([("low",), ("high",), (None,)], "grade string")
    assert rows_of(with_dummies(levels_df, "grade", {"is_high": "high"})) == [
        ("high", 1),
        ("low", 0),
        (None, None),
    ]
