"""Inference for fitted Cox models: hazard ratios, global tests and term selection."""

from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.distributions import Z_95, chi_squared_p_value, normal_p_value
from wardstat.functions.sql import literal, quoted
from wardstat.operators.joins import local_table
from wardstat.operators.survival.concordance import compute_concordance
from wardstat.operators.survival.fits import CoxFit

_ESTIMATES_SCHEMA = (
    "term string, patients bigint, deaths bigint, coef double, se double"
)
_EFFECT_EXPR = """
    CASE WHEN ci_low > 1 THEN 'Adverse' WHEN ci_high < 1 THEN 'Protective' ELSE 'Inconclusive' END"""


def _build_estimate_rows(fit: CoxFit) -> list[tuple]:
    standard_errors = np.sqrt(fit.covariance.diagonal())
    return [
        (term, fit.patients, fit.deaths, *((coef, se) if fitted else (None, None)))
        for term, fitted, coef, se in zip(
            fit.terms, fit.fitted, fit.coef, standard_errors, strict=True
        )
    ]


def _with_hazard_ratios(estimates_df: DataFrame) -> DataFrame:
    derived_cols = {
        "z": F.expr("coef / se"),
        "p_value": normal_p_value("coef / se"),
        "hazard_ratio": F.expr("exp(coef)"),
        "ci_low": F.expr(f"exp(coef - {Z_95}D * se)"),
        "ci_high": F.expr(f"exp(coef + {Z_95}D * se)"),
    }
    return estimates_df.withColumns(derived_cols).withColumn(
        "effect", F.expr(_EFFECT_EXPR)
    )


def build_coefficient_table(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Return one row per term with its estimate, Wald test, hazard ratio with 95% CI, and ``effect``.

    A term that was not fitted has null estimates and is ``Inconclusive``.
    """
    return _with_hazard_ratios(
        local_table(spark, _build_estimate_rows(fit), _ESTIMATES_SCHEMA)
    )


def build_coefficient_tables(
    spark: SparkSession, fits: Mapping[object, CoxFit], by: str
) -> DataFrame:
    """Return the ``build_coefficient_table`` rows for several fits, with each model's key as a string in column ``by``."""
    rows = [
        (str(model), *row)
        for model, fit in fits.items()
        for row in _build_estimate_rows(fit)
    ]
    return _with_hazard_ratios(
        local_table(spark, rows, f"{quoted(by)} string, {_ESTIMATES_SCHEMA}")
    )


def compute_global_tests(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Compute the likelihood-ratio, Wald and score tests of the null hypothesis that all coefficients are 0."""
    dof = int(fit.fitted.sum())
    statistics = {
        "likelihood_ratio": 2 * (fit.loglik - fit.loglik_null),
        "wald": fit.wald_statistic,
        "score": fit.score_statistic,
    }
    rows = [
        (
            name,
            fit.patients,
            fit.deaths,
            fit.loglik_null,
            fit.loglik,
            value if dof else None,
            dof,
        )
        for name, value in statistics.items()
    ]
    schema = (
        "test_name string, patients bigint, deaths bigint, loglik_null double, loglik double,"
        " statistic double, dof int"
    )
    tests_df = local_table(spark, rows, schema)
    return tests_df.withColumn("p_value", chi_squared_p_value("statistic", "dof"))


def summarise_model(patients_df: DataFrame, fit: CoxFit) -> DataFrame:
    """Return a one-row summary with the pivoted ``compute_global_tests`` results and the concordance on ``patients_df``."""
    concordance = compute_concordance(
        patients_df.withColumn("score", F.expr(fit.linear_predictor())), ["score"]
    ).first()
    pivot_exprs = (
        F.expr(
            f"max({metric}) FILTER (WHERE test_name = '{test}') AS {prefix}_{metric}"
        )
        for prefix, test in {
            "lr": "likelihood_ratio",
            "wald": "wald",
            "score": "score",
        }.items()
        for metric in ("statistic", "p_value")
    )
    grouped_tests = compute_global_tests(patients_df.sparkSession, fit).groupBy(
        "patients", "deaths", "dof", "loglik_null", "loglik"
    )
    return grouped_tests.agg(*pivot_exprs).selectExpr(
        "*",
        f"{int(concordance.comparable)}L AS comparable",
        f"double({literal(concordance.c_index)}) AS c_index",
    )


def select_refined_terms(
    coefficients_df: DataFrame, candidates: Collection[str], alpha: float = 0.05
) -> list[str]:
    """Return the terms in a ``build_coefficient_table`` result, excluding non-significant ``candidates``."""
    return [
        term
        for term, p_value in coefficients_df.select("term", "p_value").collect()
        if term not in candidates or (p_value is not None and p_value < alpha)
    ]
