"""Tail probabilities of the normal, chi-squared and Kolmogorov distributions.

Spark SQL has no error or gamma function, so these call the Commons Math library that ships with
Spark. Spark accepts such calls in projections only: select the result first, then aggregate it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-16
Z_95 = 1.959964

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _erfc(x: str) -> str:
    return f"double(java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.Erf', 'erfc', coalesce(double({x}), 0D)))"


def _clamp_p_value(probability: str, is_defined: str) -> Column:
    return F.expr(
        f"IF({is_defined}, least(greatest({probability}, {MIN_P_VALUE}D), 1D), NULL)"
    )


def normal_cdf(z: str) -> Column:
    """Evaluate the standard normal cumulative distribution function at ``z``."""
    return F.expr(f"IF(({z}) IS NULL, NULL, {_erfc(f'-({z}) / sqrt(2)')} / 2)")


def normal_p_value(z: str) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return _clamp_p_value(_erfc(f"abs({z}) / sqrt(2)"), f"({z}) IS NOT NULL")


def chi_squared_p_value(statistic: str, dof: str) -> Column:
    """Return the upper-tail chi-squared p-value, or null if ``dof`` is not positive."""
    # Beyond this cap the tail probability is far below the smallest reported p-value.
    capped_statistic = f"least(greatest(double({statistic}), 0D), 1000D + 10 * ({dof}))"
    upper_tail = (
        f"double(java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.Gamma', 'regularizedGammaQ',"
        f" greatest({dof}, 1) / 2D, {capped_statistic} / 2))"
    )
    return _clamp_p_value(upper_tail, f"({statistic}) IS NOT NULL AND ({dof}) > 0")


def kolmogorov_p_value(scaled_statistic: str) -> Column:
    """Return the asymptotic Kolmogorov-Smirnov p-value, given ``sqrt(n)`` times the KS statistic.

    Uses one classical series below 1 and the other from 1 up; each reaches double precision in five terms.
    """
    x = f"({scaled_statistic})"
    small_x_series = " + ".join(
        f"exp(-pow(try_divide({k} * pi(), {x}), 2) / 8)" for k in range(1, 11, 2)
    )
    large_x_series = " + ".join(
        f"{(-1) ** (k - 1)} * exp(-2 * pow({k} * {x}, 2))" for k in range(1, 6)
    )
    upper_tail = (
        f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} < 1 THEN 1 - sqrt(2 * pi()) / {x} * ({small_x_series})"
        f" ELSE 2 * ({large_x_series}) END"
    )
    return _clamp_p_value(upper_tail, f"{x} IS NOT NULL")
