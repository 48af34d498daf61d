"""Cox model predictions for a reference covariate vector and for individual patients."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.distributions import Z_95
from wardstat.functions.sql import literal
from wardstat.operators.survival.fits import CoxFit


def build_reference_covariates(fit: CoxFit, mean_terms: Sequence[str]) -> np.ndarray:
    """Return a covariate vector with ``mean_terms`` set to their means and all other terms set to 0."""
    return np.where(np.isin(fit.terms, mean_terms), fit.center, 0)


def predict_baseline_curves(
    spark: SparkSession, fit: CoxFit, covariates: np.ndarray
) -> DataFrame:
    """Predict the cumulative hazard and survival at ``covariates`` for each stratum and its observed days."""
    curves_df = predict_curves_with_ci(spark, fit, covariates)
    return curves_df.select(
        "stratum", "followup_day", "at_risk", "deaths", "cum_hazard", "survival"
    )


def predict_curves_with_ci(
    spark: SparkSession, fit: CoxFit, covariates: np.ndarray, z: float = Z_95
) -> DataFrame:
    """Return the curves of ``predict_baseline_curves`` with standard errors and confidence intervals.

    The limits are ``z`` standard errors from the estimate on the log-survival scale. The variance is that
    of the hazard increments plus a delta-method term for the uncertainty of the coefficients
    (Tsiatis, 1981). It is 0 before a stratum's first death.
    """
    offset = covariates - fit.center
    risk_sql = literal(np.exp(fit.coef @ offset))
    weighted_slope_sql = (
        f"transform({literal(fit.covariance)}, row -> {_dot('row', 'slope')})"
    )
    return (
        fit.baseline_table(spark)
        .withColumn(
            "slope",
            F.expr(
                f"zip_with(slope, {literal(offset)}, (own, shift) -> own - shift * cum_hazard)"
            ),
        )
        .selectExpr(
            *(
                "stratum",
                "day AS followup_day",
                "at_risk",
                "deaths",
                f"{risk_sql} * cum_hazard AS cum_hazard",
            ),
            f"{risk_sql} * sqrt(variance + {_dot('slope', weighted_slope_sql)}) AS cum_hazard_se",
        )
        .selectExpr(
            *(
                "*",
                "exp(-cum_hazard) AS survival",
                "exp(-cum_hazard) * cum_hazard_se AS survival_se",
            ),
            f"exp(-cum_hazard - {literal(z)} * cum_hazard_se) AS ci_low",
            f"least(exp(-cum_hazard + {literal(z)} * cum_hazard_se), 1) AS ci_high",
        )
    )


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, product) -> total + product)"


def relative_risk(fit: CoxFit, reference_covariates: np.ndarray) -> Column:
    """Return each row's hazard ratio relative to ``reference_covariates``."""
    return F.expr(f"exp({fit.linear_predictor(reference_covariates)})")


def predict_survival_in_stratum(fit: CoxFit, stratum: object, day: int) -> Column:
    """Predict each row's survival through ``day`` as if it were in ``stratum``; null if the stratum is empty."""
    return F.expr(
        f"exp(-double({literal(fit.hazard_through(stratum, day))}) * exp({fit.linear_predictor()}))"
    )
