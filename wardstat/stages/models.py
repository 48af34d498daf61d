"""Persist the survival models, their curves and their reports."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.coding import recode
from wardstat.functions.formatting import format_fixed_point
from wardstat.functions.sql import literal
from wardstat.functions.text import rewrite_label
from wardstat.operators.shaping import union_tables
from wardstat.operators.survival.fits import CoxFit
from wardstat.operators.survival.inference import (
    build_coefficient_table,
    build_coefficient_tables,
    summarise_model,
    select_refined_terms,
)
from wardstat.plans.analysis import with_immunisation
from wardstat.plans.labels import TERM_LABELS
from wardstat.plans.models import Models
from wardstat.session import run_concurrently
from wardstat.sources.store import Store

_FULL_REPORT = "Table_6_Cox_Model_Report"
_REFINED_REPORT = "Table_7_Cox_Model_Refined_Report"
_FIRST_GROUP_TABLE_NUMBER = 8

_REPORT_SCHEMA = (
    "variable string, term string, patients bigint, deaths bigint, coef double, se double, z double,"
    " p_value double, hazard_ratio double, ci_low double, ci_high double, effect string"
)
_TERM_ORDER_EXPR = f"array_position({literal(TERM_LABELS)}, term) AS _place"


def _get_fit_diagnostics(fit: CoxFit) -> dict[str, object]:
    counts = {"patients": fit.patients, "deaths": fit.deaths}
    return counts | {"converged": fit.converged, "unfitted_terms": fit.unfitted_terms}


def _write_fit_report(store: Store, name: str, fit: CoxFit, **facts: object) -> None:
    """Write a report of a fit's labelled coefficients and a note with its diagnostics."""
    label = recode("term", TERM_LABELS, keep_unmapped=True).alias("variable")
    labelled_df = build_coefficient_table(store.spark, fit).select(
        label, "*", F.expr(_TERM_ORDER_EXPR)
    )
    store.report(name, labelled_df, ["_place"])
    store.note(name, _get_fit_diagnostics(fit) | facts)


def _store_fit(
    store: Store, table_name: str, report_name: str, fit: CoxFit, **facts: object
) -> DataFrame:
    stored_df, _ = run_concurrently(
        store.spark,
        lambda: store.save_summary(
            table_name, build_coefficient_table(store.spark, fit)
        ),
        lambda: _write_fit_report(store, report_name, fit, **facts),
    )
    return stored_df


def _write_reports_by_value(
    store: Store, df: DataFrame, column: str, values: Iterable[str], name: str
) -> None:
    """Write one report of daily results per value of ``column``, appending the value to ``name``."""

    def write_report(value: str) -> None:
        filtered_df = df.filter(f"{column} = {literal(value)}").drop(column)
        store.report(
            f"{name}_{value.title()}", filtered_df, ["stratum", "followup_day"]
        )

    run_concurrently(store.spark, *(partial(write_report, value) for value in values))


def store_vaccination_model(store: Store, models: Models) -> DataFrame:
    """Save the vaccination model's coefficients and report."""
    fit, total_patients = run_concurrently(
        store.spark, models.vaccination_fit, models.patients.count
    )
    return _store_fit(
        store,
        "cox_vaccination_model",
        _FULL_REPORT,
        fit,
        incomplete_rows=total_patients - fit.patients,
    )


def refine_models(models: Models, full: DataFrame) -> Models:
    """Return the models restricted to the labs that are significant in the ``full`` coefficient table."""
    selected_terms = select_refined_terms(
        full, models.labs, models.protocol.significance
    )
    return Models(
        models.patients,
        models.protocol,
        [lab for lab in models.labs if lab in selected_terms],
    )


def store_refined_model(store: Store, full: Models, refined: Models) -> DataFrame:
    """Save the refined vaccination model's coefficients and report, and record which labs were removed."""
    removed_labs = [lab for lab in full.labs if lab not in refined.labs]
    fit, total_patients = run_concurrently(
        store.spark, refined.vaccination_fit, refined.patients.count
    )
    metadata = {
        "removed_labs": removed_labs,
        "incomplete_rows": total_patients - fit.patients,
    }
    return _store_fit(store, "cox_refined_model", _REFINED_REPORT, fit, **metadata)


def store_model_summaries(store: Store, full: Models) -> DataFrame:
    """Save the global tests and concordance of the full and refined models, each evaluated on its own patients."""
    spark = store.spark
    full_fit, total_patients = run_concurrently(
        spark, full.vaccination_fit, full.patients.count
    )
    refined = refine_models(full, build_coefficient_table(spark, full_fit))

    def summarise(name: str, models: Models, fit: CoxFit) -> DataFrame:
        store.note(f"cox_summary_{name}", _get_fit_diagnostics(fit))
        count_exprs = (
            f"'{name}' AS model",
            "patients",
            "deaths",
            f"{total_patients}L - patients AS incomplete",
        )
        return summarise_model(models.design, fit).selectExpr(
            *count_exprs, "* EXCEPT (patients, deaths)"
        )

    summary_dfs = run_concurrently(
        spark,
        lambda: summarise("full", full, full_fit),
        lambda: summarise("refined", refined, refined.vaccination_fit()),
    )
    stored_df = store.save_summary("cox_model_summaries", union_tables(summary_dfs))
    store.report("Cox_Summaries", stored_df, ["model"])
    return stored_df


def store_subcohort_models(store: Store, models: Models) -> DataFrame:
    """Save the coefficients of each age group's model and write one report per group."""
    fits = models.subcohort_fits()
    report_actions = [
        partial(
            _write_fit_report,
            store,
            f"Table_{table_number}_Cox_Model_Report_Group_{name}",
            fits[name],
        )
        for table_number, (name, *_) in enumerate(
            models.protocol.age_groups, _FIRST_GROUP_TABLE_NUMBER
        )
        if name in fits
    ]
    coefficients_df = build_coefficient_tables(store.spark, fits, "subcohort")
    stored_df, *_ = run_concurrently(
        store.spark,
        lambda: store.save_summary("cox_subcohort_models", coefficients_df),
        *report_actions,
    )
    return stored_df


def store_immunisation_model(store: Store, models: Models) -> DataFrame:
    """Save the immunisation model's coefficients and report, and record the size of each stratum."""
    strata_df = (
        with_immunisation(models.design, models.protocol)
        .groupBy("immunisation")
        .count()
    )
    fit, stratum_sizes = run_concurrently(
        store.spark, models.immunisation_fit, strata_df.collect
    )
    table_number = _FIRST_GROUP_TABLE_NUMBER + len(models.protocol.age_groups)
    report_name = f"Table_{table_number}_Cox_Model_Report_Immunisation"
    return _store_fit(
        store,
        "cox_immunisation_model",
        report_name,
        fit,
        strata=dict(sorted(stratum_sizes)),
    )


def store_vaccination_curves(store: Store, models: Models) -> DataFrame:
    """Save the adjusted survival curves by vaccination status and write their chart data."""
    stored_df = store.save_summary(
        "adjusted_curves_by_vaccination", models.vaccination_curves()
    )
    store.report("Curves_Vaccination", stored_df, ["stratum", "followup_day"])
    return stored_df


def store_subcohort_curves(store: Store, models: Models) -> DataFrame:
    """Save the adjusted survival curves within each age group and write chart data per group."""
    stored_df = store.save_summary(
        "adjusted_curves_by_subcohort", models.subcohort_curves()
    )
    group_names = [group.name for group in models.protocol.age_groups]
    _write_reports_by_value(store, stored_df, "subcohort", group_names, "Curves_Group")
    return stored_df


def store_immunisation_curves(store: Store, models: Models) -> DataFrame:
    """Save the adjusted survival curves by immunisation stratum and write their chart data."""
    stored_df = store.save_summary(
        "adjusted_curves_by_immunisation", models.immunisation_curves()
    )
    store.report("Curves_Immunisation", stored_df, ["stratum", "followup_day"])
    return stored_df


def store_risk_tables(store: Store, models: Models) -> DataFrame:
    """Save the number-at-risk tables and write one report per analysis."""
    stored_df = store.save_summary("risk_tables", models.risk_tables())
    _write_reports_by_value(
        store, stored_df, "analysis", ["vaccination", "immunisation"], "Risk_Table"
    )
    return stored_df


def load_survival_results(store: Store, full: str, refined: str) -> DataFrame:
    """Load and union the stored hazard ratios, adjusted survival and numbers at risk for a study with labs.

    ``analysis`` is the model name passed as ``full`` or ``refined``, an age group, ``vaccination``
    or ``immunisation``. ``measure`` names the column that holds a row's value, and ``item`` is its
    term or stratum.
    """
    group_expr = "'group_' || subcohort"
    table_specs = (
        ("cox_vaccination_model", literal(full), "hazard_ratio", "term"),
        ("cox_refined_model", literal(refined), "hazard_ratio", "term"),
        ("cox_subcohort_models", group_expr, "hazard_ratio", "term"),
        ("cox_immunisation_model", "'immunisation'", "hazard_ratio", "term"),
        ("adjusted_curves_by_vaccination", "'vaccination'", "survival", "stratum"),
        ("adjusted_curves_by_subcohort", group_expr, "survival", "stratum"),
        ("adjusted_curves_by_immunisation", "'immunisation'", "survival", "stratum"),
        ("risk_tables", "analysis", "at_risk", "stratum"),
    )
    return union_tables(
        store.load(table_name).withColumns(
            {
                "analysis": F.expr(analysis_expr),
                "measure": F.lit(measure),
                "item": F.col(item_column),
            }
        )
        for table_name, analysis_expr, measure, item_column in table_specs
    )


def store_hazard_ratio_tables(store: Store) -> DataFrame:
    """Write a print-ready hazard ratio table for every report with ``Model`` in its name.

    The title is parsed from the report name, ``Table_<table_no>_<title>``. The formatted tables are written
    to a separate ``hazard_ratios`` folder, so that a rerun does not read them as model reports.
    """
    headers = {
        "hazard_ratio": "Hazard Ratio",
        "ci_low": "Lower CI (95%)",
        "ci_high": "Upper CI (95%)",
    }
    base_name = rewrite_label("report", r"^Table_[0-9]+_|\.[A-Za-z]+$", "")
    hazard_ratios_df = store.read_reports("Model", _REPORT_SCHEMA).select(
        F.expr(
            "try_cast(regexp_extract(report, '^Table_([0-9]+)_') AS INT) AS table_no"
        ),
        F.translate(base_name, "_", " ").alias("title"),
        "term",
        *(F.expr(f"round({column}, 2) AS {column}") for column in headers),
    )
    stored_df = store.save_summary("hazard_ratio_tables", hazard_ratios_df)
    formatted_df = stored_df.select(
        F.expr("title AS _title"),
        F.expr(_TERM_ORDER_EXPR),
        recode("term", TERM_LABELS, keep_unmapped=True).alias("Variables"),
        *(
            format_fixed_point(column, 2).alias(header)
            for column, header in headers.items()
        ),
    )
    hazard_ratio_store = Store(store.spark, store.path("hazard_ratios"))

    def write_report(title: str) -> None:
        hazard_ratio_store.report(
            title, formatted_df.filter(f"_title = {literal(title)}"), ["_place"]
        )

    titles = stored_df.select("title").distinct().collect()
    run_concurrently(
        store.spark, *(partial(write_report, title) for (title,) in titles)
    )
    return stored_df
