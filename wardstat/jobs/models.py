"""Jobs that model survival with Cox regression."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.survival.concordance import PAIR_COUNTS, compute_concordance
from wardstat.operators.survival.concordance_errors import compute_concordance_errors
from wardstat.operators.survival.inference import (
    build_coefficient_table,
    compute_global_tests,
)
from wardstat.operators.survival.life_table import EVENT_COLUMN, TIME_COLUMN
from wardstat.operators.survival.prediction import (
    predict_baseline_curves,
    relative_risk,
    predict_survival_in_stratum,
    build_reference_covariates,
)
from wardstat.operators.survival.proportionality import check_proportional_hazards
from wardstat.plans.analysis import Analysis
from wardstat.plans.labels import VACCINATION_STRATA
from wardstat.plans.models import CONFOUNDERS, Models
from wardstat.plans.protocol import DEFAULT_PROTOCOL, STUDY_LABS, Protocol
from wardstat.session import run_concurrently
from wardstat.sources.store import Store
from wardstat.stages import models as stages
from wardstat.stages.tables import store_place_tables


def cox_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Build the numeric complete-case design matrix, and record how many incomplete rows were dropped."""
    models = Models.read(spark, data_dir, protocol, also=["id"])
    input_count, complete_count = run_concurrently(
        spark, models.patients.count, models.design.count
    )
    Store(spark, output_dir).note(
        "design_matrix",
        {"rows": complete_count, "incomplete_rows": input_count - complete_count},
    )
    return models.design.selectExpr(
        "id", TIME_COLUMN, EVENT_COLUMN, "vaccinated", *CONFOUNDERS
    )


def cox_vaccination_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Estimate the effect of vaccination on mortality, adjusted for sex, age, level of care and comorbidities.

    The model is fitted on the exported analysis table, so that anyone given that CSV can reproduce
    the study's main result.
    """
    store = Store(spark, output_dir)
    exported_table = store.export(
        "analysis_table", Analysis.read(spark, data_dir, protocol).table
    )
    return stages.store_vaccination_model(store, Models(exported_table, protocol))


def cox_lab_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Fit the vaccination model with all labs as additional covariates, on patients with complete labs."""
    models = Models.read(spark, data_dir, protocol, STUDY_LABS)
    return stages.store_vaccination_model(
        Store(spark, output_dir).variant(with_labs=True), models
    )


def cox_refined_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Refit the lab model without its non-significant labs, which leaves more complete cases."""
    store = Store(spark, output_dir).variant(with_labs=True)
    models = Models.read(spark, data_dir, protocol, STUDY_LABS)
    full_report = stages.store_vaccination_model(store, models)
    refined_report = stages.store_refined_model(
        store, models, stages.refine_models(models, full_report)
    )
    patient_count, death_count = refined_report.select("patients", "deaths").first()
    all_terms = full_report.selectExpr("term", "p_value AS full_p_value")
    return all_terms.join(
        refined_report.drop("patients", "deaths"), "term", "left"
    ).selectExpr(
        "term",
        "effect IS NOT NULL AS kept",
        "full_p_value",
        f"{patient_count}L AS patients",
        f"{death_count}L AS deaths",
        "* EXCEPT (term, full_p_value)",
    )


def cox_lab_model_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Summarise the full and refined lab models: sample size, global tests and concordance."""
    models = Models.read(spark, data_dir, protocol, STUDY_LABS)
    return stages.store_model_summaries(
        Store(spark, output_dir).variant(with_labs=True), models
    )


def cox_imputed_lab_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Fit the lab model on imputed values, so that patients with missing labs are included."""
    models = Models.read_imputed(spark, data_dir, protocol)
    store = Store(spark, output_dir).variant(with_labs=True, imputed=True)
    return stages.store_vaccination_model(store, models).drop(
        "se", "z", "p_value", "effect"
    )


def cox_subcohort_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Fit the vaccination model for each age group, starting from that group's vaccine availability date."""
    models = Models.read(spark, data_dir, protocol)
    return stages.store_subcohort_models(Store(spark, output_dir), models)


def cox_immunisation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Fit a model comparing recently boosted and incompletely protected patients with the never vaccinated."""
    models = Models.read(spark, data_dir, protocol)
    return stages.store_immunisation_model(Store(spark, output_dir), models)


def cox_global_tests(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Run the global likelihood-ratio, Wald and score tests on the vaccination model."""
    return compute_global_tests(
        spark, Models.read(spark, data_dir, protocol).vaccination_fit()
    )


def cox_concordance(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute the concordance index for the vaccination model and for age alone."""
    models = Models.read(spark, data_dir, protocol)
    risk_score = F.expr(models.vaccination_fit().linear_predictor())
    concordance = compute_concordance(
        models.design.withColumn("cox_model", risk_score), ["cox_model", "age"]
    )
    overflow_error = "raise_error('more pairs than a bigint holds; the concordance operator gives them as decimals')"
    return concordance.withColumns(
        {
            c: F.expr(f"coalesce(try_cast({c} AS BIGINT), {overflow_error})")
            for c in PAIR_COUNTS
        }
    )


def cox_concordance_errors(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute and compare Harrell's C for age and the vaccination model, with 95% confidence intervals.

    Coefficients are treated as fixed. They were fitted on the same patients, so C is optimistic for small cohorts.
    """
    models = Models.read(spark, data_dir, protocol)
    risk_score = F.expr(models.vaccination_fit().linear_predictor())
    return compute_concordance_errors(
        models.design.withColumn("cox_model", risk_score), ["age", "cox_model"]
    )


def cox_proportional_hazards_check(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Test the proportional hazards assumption for each term in the vaccination model."""
    models = Models.read(spark, data_dir, protocol)
    return check_proportional_hazards(models.design, models.vaccination_fit())


def cox_stratified_model(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate confounder effects with the baseline hazard stratified by vaccination status."""
    return build_coefficient_table(
        spark, Models.read(spark, data_dir, protocol).stratified_fit()
    )


def cox_baseline_curves(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Predict hazard and survival by vaccination status, at mean age with all other covariates set to 0."""
    fit = Models.read(spark, data_dir, protocol).stratified_fit()
    return predict_baseline_curves(spark, fit, build_reference_covariates(fit, ["age"]))


def cox_survival_limits(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute standard errors and 95% confidence intervals for the vaccination and immunisation survival curves.

    The curves are evaluated at mean age with all other covariates set to 0. The intervals account for
    uncertainty in both the coefficients and the baseline hazard.
    """
    return (
        Models.read(spark, data_dir, protocol)
        .survival_limits()
        .drop("at_risk", "deaths")
    )


def cox_patient_risk(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    day: int = 30,
) -> DataFrame:
    """Predict each patient's relative risk, and their survival to ``day`` with and without vaccination."""
    models = Models.read(spark, data_dir, protocol, also=["id"])
    fit = models.stratified_fit()
    return models.design.select(
        "id",
        "vaccinated",
        relative_risk(fit, build_reference_covariates(fit, ["age"])).alias(
            "relative_risk"
        ),
        *(
            predict_survival_in_stratum(fit, stratum, day).alias(
                f"survival_if_{stratum.lower()}"
            )
            for stratum in VACCINATION_STRATA.values()
        ),
    )


def adjusted_curves_by_vaccination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Compute the full cohort's expected survival if all patients were vaccinated and if none were."""
    models = Models.read(spark, data_dir, protocol)
    return stages.store_vaccination_curves(Store(spark, output_dir), models)


def adjusted_curves_by_subcohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Compute adjusted survival curves by vaccination status within each age group."""
    models = Models.read(spark, data_dir, protocol)
    return stages.store_subcohort_curves(Store(spark, output_dir), models)


def adjusted_curves_by_immunisation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Compute adjusted survival curves for unprotected, incompletely protected and protected patients."""
    models = Models.read(spark, data_dir, protocol)
    return stages.store_immunisation_curves(Store(spark, output_dir), models)


def collect_hazard_ratios(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build titled hazard ratio tables from the existing model reports in ``output_dir``."""
    return stages.store_hazard_ratio_tables(Store(spark, output_dir))


def hazard_ratio_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Write the paper's model, hospital and province reports, then each model's hazard ratio table."""
    store = Store(spark, output_dir)
    models = Models.read(spark, data_dir, protocol)
    run_concurrently(
        spark,
        partial(stages.store_vaccination_model, store, models),
        partial(stages.store_subcohort_models, store, models),
        partial(stages.store_immunisation_model, store, models),
        partial(store_place_tables, store, models.patients),
    )
    return collect_hazard_ratios(spark, store.root)


def survival_report_imputed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Run the full survival analysis on imputed labs and write all reports.

    Labs are selected once, using the full model, and serve as covariates in all later models and
    curves. The result has one row per ``measure``: the hazard ratio of a model term, or a
    stratum's adjusted survival or number at risk on a given day.
    """
    store = Store(spark, output_dir).variant(with_labs=True, imputed=True)
    models = Models.read_imputed(spark, data_dir, protocol)
    refined_models = stages.refine_models(
        models, stages.store_vaccination_model(store, models)
    )
    report_writers = (
        *(
            stages.store_subcohort_models,
            stages.store_immunisation_model,
            stages.store_risk_tables,
        ),
        *(
            stages.store_vaccination_curves,
            stages.store_subcohort_curves,
            stages.store_immunisation_curves,
        ),
    )
    refit_task = partial(stages.store_refined_model, store, models, refined_models)
    run_concurrently(
        spark,
        refit_task,
        *(partial(writer, store, refined_models) for writer in report_writers),
    )
    stages.store_hazard_ratio_tables(store)
    return stages.load_survival_results(
        store, full="all_labs", refined="vaccination"
    ).selectExpr(
        *("analysis", "measure", "item", "followup_day"),
        "coalesce(hazard_ratio, survival, double(at_risk)) AS estimate",
        *("ci_low", "ci_high", "p_value", "patients", "deaths"),
    )
