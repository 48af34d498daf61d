"""Tests for jobs with no SQL equivalent: models against brute force, approximations against exact results."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import connect_duckdb
from wardstat.jobs import (
    audits,
    cohort,
    cohort_sql,
    common_sql,
    labs,
    models,
    models_sql,
    sensitivity,
)
from wardstat.plans.models import CONFOUNDERS
from wardstat.plans.protocol import LABS, STUDY_LABS

TERMS = ["vaccinated", *CONFOUNDERS]
DAYS = range(91)


@pytest.fixture(scope="module")
def ask(medium_delivery):
    with connect_duckdb(medium_delivery) as conn:
        yield lambda sql: conn.sql(sql).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def run(spark, medium_delivery):
    return lambda job: job(spark, medium_delivery).toArrow().to_pandas()


@pytest.fixture(scope="module")
def design(ask) -> pd.DataFrame:
    pdf = ask(models_sql.COX_DESIGN_MATRIX).merge(
        ask(cohort_sql.IMMUNISATION_STRATA), on="id"
    )
    return pdf.assign(
        vaccination=np.where(pdf["vaccinated"], "Vaccinated", "Unvaccinated"),
        protected=pdf["stratum"] == "Protected",
        incomplete=pdf["stratum"] == "Incomplete",
    )


@pytest.fixture(scope="module")
def lab_design(ask) -> pd.DataFrame:
    pdf = ask(cohort_sql.ANALYSIS_TABLE_WITH_LABS).dropna(
        subset=["sex", "icu", "type_center"]
    )
    return pdf.set_index("id").assign(
        type_regional=lambda pdf: pdf["type_center"] == "Regional Hospital",
        type_specialized=lambda pdf: pdf["type_center"] == "Specialized Hospital",
    )


@pytest.fixture(scope="module")
def imputed(ask) -> pd.DataFrame:
    labs_pdf = ask(cohort_sql.COHORT_WITH_LABS).set_index("id")[list(LABS)]
    return pd.DataFrame(
        brute_force.impute(labs_pdf.to_numpy())[0], labs_pdf.index, labs_pdf.columns
    )


def fit(pdf, terms, strata_col=None) -> brute_force.CoxResult:
    return brute_force.fit_cox(
        pdf[list(terms)],
        pdf["followup_days"],
        pdf["hospital_outcome"],
        strata_col and pdf[strata_col],
    )


def assert_same_fit(report, pdf, terms):
    expected = fit(pdf, terms)
    actual = report.set_index("term").loc[terms]
    assert set(zip(actual["patients"], actual["deaths"])) == {
        (len(pdf), pdf["hospital_outcome"].sum())
    }
    np.testing.assert_allclose(
        actual[["coef", "se"]].T, [expected.coef, expected.se], rtol=1e-6
    )
    np.testing.assert_allclose(
        actual["ci_low"], np.exp(expected.coef - 1.959964 * expected.se), rtol=1e-6
    )


def modelled_survival(pdf, strata_col, terms=CONFOUNDERS) -> dict[str, np.ndarray]:
    """Return every patient's predicted survival by day under each stratum's baseline hazard."""
    risk = np.exp(pdf[list(terms)] @ fit(pdf, terms, strata_col).coef)
    hazards = {
        name: brute_force.cumulative_hazard(
            risk[group.index], group["followup_days"], group["hospital_outcome"], DAYS
        )
        for name, group in pdf.groupby(strata_col)
    }
    return {name: np.exp(-np.outer(risk, hazard)) for name, hazard in hazards.items()}


def assert_same_curves(curves, pdf, strata_col, terms=CONFOUNDERS):
    actual = curves.pivot(index="followup_day", columns="stratum", values="survival")
    expected = pd.DataFrame(
        {
            name: s.mean(axis=0)
            for name, s in modelled_survival(pdf, strata_col, terms).items()
        }
    )
    assert list(actual.columns) == list(expected.columns)
    np.testing.assert_allclose(actual, expected, rtol=1e-7)


def test_vaccination_model_and_diagnostics_match_brute_force(run, design):
    assert_same_fit(run(models.cox_vaccination_model), design, TERMS)
    expected = fit(design, TERMS)
    statistics = (
        run(models.cox_global_tests).set_index("test_name")["statistic"].to_dict()
    )
    lr_stat = 2 * (expected.loglik - expected.loglik_null)
    assert statistics == pytest.approx(
        {"likelihood_ratio": lr_stat, "wald": expected.wald, "score": expected.score}
    )

    ph_stats = brute_force.drift_tests(
        design[TERMS],
        design["followup_days"],
        design["hospital_outcome"],
        expected.coef,
    )
    np.testing.assert_allclose(
        run(models.cox_proportional_hazards_check)["statistic"], ph_stats, rtol=1e-5
    )

    pair_counts = run(models.cox_concordance).set_index("score_name")[
        ["concordant", "discordant", "tied"]
    ]
    scores = {
        "age": design["age"],
        "cox_model": (design[TERMS] @ expected.coef).round(10),
    }
    std_errors = run(models.cox_concordance_errors).set_index("score_name")
    for name, score in scores.items():
        counts = brute_force.concordance_counts(
            score, design["followup_days"], design["hospital_outcome"]
        )
        assert tuple(pair_counts.loc[name]) == counts
        assert std_errors.loc[name, "c_index"] == pytest.approx(
            (counts[0] + counts[2] / 2) / sum(counts)
        )
    assert 0 < std_errors.loc["cox_model", "gain_se"] < std_errors["se"].sum()


def test_stratified_model_and_predictions_match_brute_force(run, design):
    coef = fit(design, CONFOUNDERS, "vaccination").coef
    np.testing.assert_allclose(
        run(models.cox_stratified_model)["coef"], coef, rtol=1e-6
    )
    assert_same_curves(
        run(models.adjusted_curves_by_vaccination), design, "vaccination"
    )

    risk = np.exp(
        design[list(CONFOUNDERS)].assign(age=design["age"] - design["age"].mean())
        @ coef
    )
    scores = run(models.cox_patient_risk).set_index("id").loc[design["id"]]
    np.testing.assert_allclose(scores["relative_risk"], risk, rtol=1e-7)
    for stratum, survival in modelled_survival(design, "vaccination").items():
        np.testing.assert_allclose(
            scores[f"survival_if_{stratum.lower()}"], survival[:, 30], rtol=1e-6
        )

    for stratum, curve in run(models.cox_baseline_curves).groupby("stratum"):
        group = design[design["vaccination"] == stratum]
        hazard = brute_force.cumulative_hazard(
            risk[group.index],
            group["followup_days"],
            group["hospital_outcome"],
            np.unique(group["followup_days"]),
        )
        np.testing.assert_allclose(curve["cum_hazard"], hazard, rtol=1e-7)


def test_confidence_limits_of_stratified_models_match_brute_force(run, design):
    limits = (
        run(models.cox_survival_limits)
        .set_index(["analysis", "stratum", "followup_day"])
        .sort_index()
    )
    classified = design[design["stratum"] != "Unclassified"]
    for analysis, pdf, strata_col in (
        ("vaccination", design, "vaccination"),
        ("immunisation", classified, "stratum"),
    ):
        covariates = pdf[list(CONFOUNDERS)].assign(age=pdf["age"] - pdf["age"].mean())
        coef = fit(pdf, CONFOUNDERS, strata_col).coef
        estimates = brute_force.cumulative_hazard_with_se(
            covariates,
            pdf["followup_days"],
            pdf["hospital_outcome"],
            pdf[strata_col],
            coef,
        )
        hazard, se = np.array(list(estimates.values())).T
        survival = np.exp(-hazard)
        ci_factor = np.exp(1.959964 * se)
        expected = [
            hazard,
            se,
            survival,
            survival * se,
            survival / ci_factor,
            np.minimum(survival * ci_factor, 1),
        ]
        assert list(limits.loc[analysis].index) == list(estimates)
        np.testing.assert_allclose(limits.loc[analysis].T, expected, rtol=1e-6)


def test_age_subcohort_models_and_curves_match_brute_force(run, ask, design):
    reports = run(models.cox_subcohort_models)
    curves = run(models.adjusted_curves_by_subcohort)
    members = design.merge(ask(cohort_sql.AGE_SUBCOHORTS)[["id", "subcohort"]])
    assert set(reports["subcohort"]) == set(members["subcohort"]) == set("ABCDE")
    for name, group in members.groupby("subcohort"):
        assert_same_fit(reports[reports["subcohort"] == name], group, TERMS)
        assert_same_curves(curves[curves["subcohort"] == name], group, "vaccination")


def test_immunisation_model_and_curves_exclude_unclassified_patients(run, design):
    classified = design[design["stratum"] != "Unclassified"]
    assert_same_fit(
        run(models.cox_immunisation_model),
        classified,
        ["protected", "incomplete", *CONFOUNDERS],
    )
    assert_same_curves(
        run(models.adjusted_curves_by_immunisation), classified, "stratum"
    )


def test_stratification_by_center_and_by_center_week(run, ask, design):
    pdf = design.merge(
        ask(
            f"SELECT id, center, yearweek(admission_date) AS week FROM ({cohort_sql.COHORT})"
        )
    )
    curves = run(sensitivity.adjusted_curves_by_center).rename(
        columns={"center": "stratum"}
    )
    terms = [term for term in TERMS if not term.startswith("type_")]
    assert_same_curves(curves, pdf, "center", terms)
    expected = fit(
        pdf.assign(peers=pdf.groupby(["center", "week"]).ngroup()), terms, "peers"
    )
    np.testing.assert_allclose(
        run(sensitivity.cox_matched_model)[["coef", "se"]].T, expected[:2], rtol=1e-6
    )


def test_tie_breaking_orders_deaths_before_same_day_censoring(run, design):
    jitter = [
        int(hashlib.md5(patient_id.encode()).hexdigest()[:8], 16) / 2**33
        for patient_id in design["id"]
    ]
    untied = design.assign(
        followup_days=design["followup_days"]
        + np.where(design["hospital_outcome"], jitter, 0.75)
    )
    assert_same_fit(run(sensitivity.cox_untied_model), untied, TERMS)


def test_refined_model_drops_nonsignificant_labs_and_gains_complete_cases(
    run, ask, lab_design
):
    terms = [*TERMS, *STUDY_LABS]
    complete_cases = lab_design.dropna(subset=terms)
    full_model = run(models.cox_lab_model)
    assert_same_fit(full_model, complete_cases, terms)

    significant_terms = set(full_model.loc[full_model["p_value"] < 0.05, "term"])
    selected_terms = [
        term for term in terms if term in TERMS or term in significant_terms
    ]
    refined_model = run(models.cox_refined_model)
    assert set(refined_model.loc[refined_model["kept"], "term"]) == set(selected_terms)
    assert refined_model.loc[~refined_model["kept"], "coef":].isna().all(axis=None)
    assert (refined_model["patients"] > len(complete_cases)).all()
    assert_same_fit(
        refined_model, lab_design.dropna(subset=selected_terms), selected_terms
    )

    summaries = run(models.cox_lab_model_summaries).set_index("model")
    patient_count = len(ask(cohort_sql.ANALYSIS_TABLE_WITH_LABS))
    for name, model_terms in (("full", terms), ("refined", selected_terms)):
        pdf = lab_design.dropna(subset=model_terms)
        expected = fit(pdf, model_terms)
        score = pdf[model_terms].astype(float) @ expected.coef
        pair_counts = brute_force.concordance_counts(
            score, pdf["followup_days"], pdf["hospital_outcome"]
        )
        expected_summary = {
            "incomplete": patient_count - len(pdf),
            "dof": len(model_terms),
            "lr_statistic": 2 * (expected.loglik - expected.loglik_null),
            "wald_statistic": expected.wald,
            "score_statistic": expected.score,
            "comparable": sum(pair_counts),
            "c_index": (pair_counts[0] + pair_counts[2] / 2) / sum(pair_counts),
        }
        assert summaries.loc[name, list(expected_summary)].to_dict() == pytest.approx(
            expected_summary
        )


def test_imputed_labs_and_model_match_brute_force(run, imputed, lab_design):
    actual = (
        run(cohort.cohort_impute_labs).set_index("id").loc[imputed.index, list(LABS)]
    )
    assert ((actual - imputed).abs() / imputed.std()).max(axis=None) < 1e-4

    terms = [*TERMS, *STUDY_LABS]
    expected = fit(lab_design.assign(**imputed.round(2)), terms)
    report = run(models.cox_imputed_lab_model).set_index("term").loc[terms]
    assert set(report["patients"]) == {len(lab_design)}
    np.testing.assert_allclose(report["hazard_ratio"], np.exp(expected.coef), rtol=1e-3)


def test_approximate_quantiles_are_within_rank_error(run, ask):
    values_by_lab = ask(
        f"""SELECT lab, {common_sql.number("value_text")} AS value
        FROM labs JOIN analyte_names n ON n.analyte = {common_sql.trim("labs.analyte")} WHERE value >= 0"""
    ).groupby("lab")["value"]
    estimates = run(labs.approx_lab_quantiles)
    assert len(estimates) == 6 * values_by_lab.ngroups
    for lab, permille, n, estimate in estimates.itertuples(index=False):
        lab_values = values_by_lab.get_group(lab)
        assert n == len(lab_values)
        assert (lab_values < estimate).sum() <= (permille + 1) / 1000 * n + 1
        assert (lab_values <= estimate).sum() >= (permille - 1) / 1000 * n - 1


def test_approximate_distinct_patient_counts_are_within_tolerance(run, ask):
    date_columns = {
        "admissions": "admission_date",
        "labs": "sample_date",
        "doses": "dose_date",
    }
    events_sql = " UNION ALL ".join(f"""SELECT '{source}' AS source, id,
        unnest([coalesce(strftime({common_sql.parse_date(column)}, '%Y-%m'), 'unknown'), 'all']) AS month_label
        FROM {source}""" for source, column in date_columns.items())
    exact = ask(
        f"SELECT source, month_label, count(*) n, count(DISTINCT id) ids FROM ({events_sql}) GROUP BY ALL"
    )
    joined = exact.merge(run(audits.approx_distinct_patients), how="outer")
    assert (joined["row_count"] == joined["n"]).all()
    assert (
        (joined["patients_estimate"] - joined["ids"]).abs()
        <= np.maximum(0.05 * joined["ids"], 2)
    ).all()
