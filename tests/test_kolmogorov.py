"""Tests for the finite-sample Kolmogorov distribution against published values and exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tests.support import rows_of
from wardstat.functions import kolmogorov
from wardstat.functions.kolmogorov import kolmogorov_tail

# Two-sided critical values at significance levels 0.10, 0.05 and 0.01, by sample size (Miller, 1956).
CRITICAL_VALUES = {
    1: (0.95000, 0.97500, 0.99500),
    2: (0.77639, 0.84189, 0.92929),
    5: (0.50945, 0.56328, 0.66853),
    10: (0.36866, 0.40925, 0.48893),
    20: (0.26473, 0.29408, 0.35241),
    40: (0.18913, 0.21012, 0.25205),
    100: (0.12067, 0.13403, 0.16081),
}


def steck_tail_probability(statistic: float, n: int) -> float:
    """Compute the KS tail probability in rational arithmetic using Steck's (1971) determinant for bounded order statistics."""
    lower_bounds = [max(Fraction(i + 1, n) - Fraction(statistic), 0) for i in range(n)]
    upper_bounds = [min(Fraction(i, n) + Fraction(statistic), 1) for i in range(n)]
    within_probs = [Fraction(1)]
    for m in range(1, n + 1):
        terms = (
            math.comb(m, i)
            * (-max(upper_bounds[i] - lower_bounds[m - 1], 0)) ** (m - i)
            * within_probs[i]
            for i in range(m)
        )
        within_probs.append(-sum(terms))
    return max(float(1 - within_probs[n]), 1e-16)


def normal_ks_statistic(values: np.ndarray) -> float:
    normal_cdf = np.array(
        [math.erfc(-value / math.sqrt(2)) / 2 for value in np.sort(values)]
    )
    empirical_cdf = np.arange(len(values) + 1) / len(values)
    return max(
        (empirical_cdf[1:] - normal_cdf).max(), (normal_cdf - empirical_cdf[:-1]).max()
    )


@pytest.mark.parametrize("n", CRITICAL_VALUES)
def test_matches_published_critical_values(n):
    assert [kolmogorov_tail(d, n) for d in CRITICAL_VALUES[n]] == pytest.approx(
        [0.1, 0.05, 0.01], rel=5e-4
    )


@pytest.mark.parametrize("n", [1, 2, 3, 7, 16, 41, 80])
def test_small_samples_match_exact_arithmetic(n):
    statistics = [0.5 / n, 1 / n, *np.linspace(0.51 / n, 1, 37)]
    assert [kolmogorov_tail(d, n) for d in statistics] == pytest.approx(
        [steck_tail_probability(d, n) for d in statistics], 1e-9, 0
    )


def test_formulas_agree_at_region_boundaries():
    for z in np.linspace(0.2, 2, 19):
        args = z / math.sqrt(5000), 5000
        assert 1 - kolmogorov.within_by_series(*args) == pytest.approx(
            1 - kolmogorov.within_by_matrix(*args), 1e-6
        )
    for z in (2, 3, 4.3):
        args = z / math.sqrt(2_000_000), 2_000_000
        assert kolmogorov.one_sided_by_series(*args) == pytest.approx(
            kolmogorov.one_sided_by_sum(*args), 1e-6, 0
        )
    for n in (17, 5000, 5001, 10**6, 10**12):
        below, above = (
            kolmogorov_tail((2 + offset) / math.sqrt(n), n)
            for offset in (-1e-12, 1e-12)
        )
        assert below == pytest.approx(above, rel=1e-6)
