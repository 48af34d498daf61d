"""Distribution of the two-sided Kolmogorov-Smirnov (KS) statistic for any sample size.

No single formula is both fast and accurate everywhere, so method selection follows Simard and L'Ecuyer (2011).
The result has a relative error below 1e-6, down to the smallest reported p-value.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.functions.distributions import MIN_P_VALUE

# Once n * gap^2 reaches this value, crossing both boundaries is 1e10 times less likely than crossing one.
_FAR_TAIL_THRESHOLD = 4
_MATRIX_METHOD_MAX_N = 5000
_SUM_METHOD_MAX_N = 2_000_000


def exact_kolmogorov_p_value(gap: str, n: str) -> Column:
    """Apply ``kolmogorov_tail`` as an Arrow UDF; null if ``gap`` is null. Intended for one row per test."""

    def compute_p_values(statistics: pa.Array, sample_sizes: pa.Array) -> pa.Array:
        rows = zip(statistics.to_pylist(), sample_sizes.to_pylist(), strict=True)
        return pa.array(
            [None if row[0] is None else kolmogorov_tail(*row) for row in rows],
            pa.float64(),
        )

    return F.arrow_udf(compute_p_values, "double")(gap, n)


def kolmogorov_tail(gap: float, n: int) -> float:
    """Return the probability that the two-sided KS statistic for a sample of size ``n`` is at least ``gap``."""
    z_squared = n * gap * gap
    if n * gap <= 0.5:
        p_value = 1.0
    elif gap >= 1 or 2 * math.exp(-2 * z_squared) < MIN_P_VALUE:
        p_value = 0.0
    elif gap >= 0.5 or z_squared >= _FAR_TAIL_THRESHOLD:
        p_value = 2 * (
            one_sided_by_sum if n <= _SUM_METHOD_MAX_N else one_sided_by_series
        )(gap, n)
    else:
        p_value = 1 - (
            within_by_matrix if n <= _MATRIX_METHOD_MAX_N else within_by_series
        )(gap, n)
    return min(max(float(p_value), MIN_P_VALUE), 1.0)


def within_by_matrix(gap: float, n: int) -> float:
    """Compute the exact two-sided KS CDF at ``gap`` (Durbin, 1973; Marsaglia, Tsang and Wang, 2003).

    A Poisson process must stay within the boundaries for n steps and end with n events.
    The transition matrix represents one step.
    """
    k = math.ceil(n * gap)
    size, h = 2 * k - 1, k - n * gap
    event_counts = np.subtract.outer(np.arange(1, size + 1), np.arange(size))
    boundary_weights = (event_counts >= 0).astype(float)
    boundary_weights[:, 0] -= h ** event_counts[:, 0]
    boundary_weights[-1] -= h ** event_counts[-1]
    boundary_weights[-1, 0] += max(2 * h - 1, 0) ** size
    poisson_pmf = np.cumprod([1 / math.e, *(1 / np.arange(1, size + 1))])
    n_step_matrix = np.linalg.matrix_power(
        boundary_weights * poisson_pmf[event_counts.clip(0)], n
    )
    return n_step_matrix[k - 1, k - 1] * math.exp(
        math.lgamma(n + 1) + n - n * math.log(n)
    )


def within_by_series(gap: float, n: int) -> float:
    """Approximate the two-sided KS CDF at ``gap`` with O(1/n^2) error (Pelz and Good, 1976)."""
    z = gap * math.sqrt(n)
    odd, even = ((math.pi * (np.arange(1, 40) - shift)) ** 2 for shift in (0.5, 0))
    exp_odd = np.exp(-odd / (2 * z**2))
    exp_even = np.exp(-even / (2 * z**2))
    poly2 = 6 * z**6 + 2 * z**4 + (2 * z**4 - 5 * z**2) * odd + (1 - 2 * z**2) * odd**2
    poly3 = np.polyval(
        [
            5 - 30 * z**2,
            212 * z**4 - 60 * z**2,
            135 * z**4 - 96 * z**6,
            -30 * z**6 - 90 * z**8,
        ],
        odd,
    )
    terms = (
        exp_odd.sum() / z,
        (odd - z**2) @ exp_odd / (6 * z**4),
        poly2 @ exp_odd / (72 * z**7) - even @ exp_even / (36 * z**3),
        poly3 @ exp_odd / (6480 * z**10)
        + ((3 * z**2 - even) * even) @ exp_even / (216 * z**6),
    )
    return math.sqrt(2 * math.pi) * sum(
        term / n ** (order / 2) for order, term in enumerate(terms)
    )


def one_sided_by_sum(gap: float, n: int) -> float:
    """Compute the exact one-sided KS tail probability at ``gap`` (Birnbaum and Tingey, 1951)."""
    j = np.arange(n)
    j = j[gap + j / n < 1]
    log_binomial = np.append(0, np.cumsum(np.log((n - j[:-1]) / j[1:])))
    boundary = gap + j / n
    return (
        gap
        * np.exp(
            log_binomial + (j - 1) * np.log(boundary) + (n - j) * np.log1p(-boundary)
        ).sum()
    )


def one_sided_by_series(gap: float, n: int) -> float:
    """Approximate the one-sided KS tail probability for ``n`` in the millions (Maag and Dicaire, 1971)."""
    exponent = (6 * n * gap + 1) ** 2 / (18 * n)
    return math.exp(-exponent) * (1 - (2 * exponent**2 - 4 * exponent - 1) / (18 * n))
