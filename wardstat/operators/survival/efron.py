"""Efron's partial likelihood (Efron 1977) from daily sums, at a cost independent of cohort size.

On a day with d deaths, Efron's method uses d risk sets: the day's survivors plus the fraction j/d
of the patients who die, for j from 1 to d. Normalised by the mean weight of those who die, the risk
set weights are c + j, where c is the survivors' weight. All sums over j thus reduce to the sums of
ln(c + j), 1/(c + j) and 1/(c + j)^2, and no loop over deaths is needed.
"""

from typing import NamedTuple

import numpy as np

_DIRECT_TERMS = 64


class Likelihood(NamedTuple):
    """A partial log-likelihood, its derivatives, and the per-term magnitude of the sums in its information matrix."""

    loglik: float
    gradient: np.ndarray
    information: np.ndarray
    magnitudes: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all fields into one array so that likelihoods can be added as vectors."""
        return np.concatenate(
            [[self.loglik], self.gradient, self.magnitudes, self.information.ravel()]
        )

    @classmethod
    def from_flat(cls, values: np.ndarray, num_terms: int) -> "Likelihood":
        loglik, gradient, magnitudes, information = np.split(
            values, 1 + num_terms * np.arange(3)
        )
        return cls(
            loglik.item(),
            gradient,
            information.reshape(num_terms, num_terms),
            magnitudes,
        )


class RiskSetContribution(NamedTuple):
    """The contribution of one stratum's risk sets to the likelihood and its derivatives.

    Attributes:
        log_weight: The sum of the log weights of all risk sets.
        exposure: The cumulative hazard per day, for a censored patient and for one who dies that day.
        mean_products: The sum over all risk sets of the outer product of their mean covariates.
    """

    log_weight: float
    exposure: np.ndarray
    mean_products: np.ndarray

    def likelihood(
        self, coef: np.ndarray, event_sums: np.ndarray, cross_products: np.ndarray
    ) -> Likelihood:
        """Compute the partial log-likelihood and its derivatives.

        ``event_sums`` is the sum of x over patients who die. ``cross_products`` is the sum of
        ``exposure * w * vv'`` over all patients, with ``v = [1, *x]``.
        """
        second_moments = cross_products[1:, 1:]
        loglik = float(coef @ event_sums - self.log_weight)
        return Likelihood(
            loglik,
            event_sums - cross_products[0, 1:],
            second_moments - self.mean_products,
            second_moments.diagonal(),
        )


def compute_tie_sums(
    c: np.ndarray, deaths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the sums of ln(c + j), 1/(c + j) and 1/(c + j)^2 over j from 1 to ``deaths``.

    The leading terms are summed directly. The tail is approximated with the Euler-Maclaurin midpoint
    formula, whose error is below 1e-12 in that range.
    """
    j = np.arange(1, min(deaths.max(initial=0), _DIRECT_TERMS) + 1)
    terms, mask = c[:, None] + j, j <= deaths[:, None]
    tail_length = np.maximum(deaths - _DIRECT_TERMS, 0)
    low = c + _DIRECT_TERMS + 0.5
    high = low + tail_length
    log_ratio = np.log1p(tail_length / low)

    def inv_power_diff(power: int) -> np.ndarray:
        return low**-power - high**-power

    log_tail = (
        tail_length * (np.log(high) - 1)
        + low * log_ratio
        + inv_power_diff(1) / 24
        - 7 * inv_power_diff(3) / 2880
    )
    inv_tail = log_ratio - inv_power_diff(2) / 24 + 7 * inv_power_diff(4) / 960
    inv_sq_tail = (
        tail_length / (low * high)
        - inv_power_diff(3) / 12
        + 7 * inv_power_diff(5) / 240
    )
    return (
        np.log(terms).sum(axis=1, where=mask) + log_tail,
        (1 / terms).sum(axis=1, where=mask) + inv_tail,
        (1 / terms**2).sum(axis=1, where=mask) + inv_sq_tail,
    )


def _compute_event_day_stats(
    sums: np.ndarray, deaths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a mask of days with deaths, and their survivor sums, event sums, event counts, mean event risk and c."""
    all_survivor_sums = sums[:, 0].copy()
    all_survivor_sums[:-1] += sums.sum(axis=1)[:0:-1].cumsum(axis=0)[::-1]
    has_events = deaths > 0
    survivor_sums = all_survivor_sums[has_events]
    event_sums = sums[has_events, 1]
    event_counts = deaths[has_events]
    mean_risk = event_sums[:, 0] / event_counts
    return (
        has_events,
        survivor_sums,
        event_sums,
        event_counts,
        mean_risk,
        survivor_sums[:, 0] / mean_risk,
    )


def compute_hazard_increments(
    sums: np.ndarray, deaths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each day's baseline hazard increment, its variance, and its negative gradient in the coefficients.

    For risk sets of weight F and weighted covariates G, these are the sums of 1/F, 1/F^2 and G/F^2.
    """
    has_events, survivor_sums, event_sums, event_counts, mean_risk, c = (
        _compute_event_day_stats(sums, deaths)
    )
    _, inv_sums, inv_sq_sums = compute_tie_sums(c, event_counts)
    hazard = np.zeros(len(sums))
    variance = np.zeros(len(sums))
    slope = np.zeros_like(sums[:, 0, 1:])
    hazard[has_events], variance[has_events] = (
        inv_sums / mean_risk,
        inv_sq_sums / mean_risk**2,
    )
    slope[has_events] = (
        (
            survivor_sums[:, 1:].T * inv_sq_sums
            + event_sums[:, 1:].T * (inv_sums - c * inv_sq_sums) / event_counts
        )
        / mean_risk**2
    ).T
    return hazard, variance, slope


def evaluate_risk_sets(
    sums: np.ndarray, deaths: np.ndarray, weights: np.ndarray | None = None
) -> RiskSetContribution:
    """Evaluate the risk sets of one stratum. Days must be in ascending order.

    ``sums[day, died]`` is the sum of ``w * [1, *covariates]`` over the patients who are censored (0) or
    die (1) on that day, where w is their relative risk. ``weights`` scale each day's contribution.
    """
    has_events, survivor_sums, event_sums, event_counts, mean_risk, c = (
        _compute_event_day_stats(sums, deaths)
    )
    log_sums, inv_sums, inv_sq_sums = compute_tie_sums(c, event_counts)
    # Survivors make up the fraction c/(c + j) of risk set j's weight; sum this fraction and its square over j.
    frac_sums = c * inv_sums
    frac_sq_sums = c * c * inv_sq_sums
    log_weights = event_counts * np.log(mean_risk) + log_sums
    if weights is not None:
        event_counts, inv_sums, frac_sums, frac_sq_sums, log_weights = weights[
            has_events
        ] * np.array([event_counts, inv_sums, frac_sums, frac_sq_sums, log_weights])

    hazard = np.zeros(len(sums))
    hazard[has_events] = inv_sums / mean_risk
    cum_hazard = hazard.cumsum()
    exposure = np.column_stack([cum_hazard, np.append(0, cum_hazard[:-1])])
    exposure[has_events, 1] += (event_counts - frac_sums) / event_sums[:, 0]

    event_means = event_sums[:, 1:] / event_sums[:, :1]
    mean_diff = (
        survivor_sums[:, 1:]
        / np.where(survivor_sums[:, :1] > 0, survivor_sums[:, :1], 1)
        - event_means
    )
    cross_term = (mean_diff.T * frac_sums) @ event_means
    mean_products = (
        (event_means.T * event_counts) @ event_means
        + cross_term
        + cross_term.T
        + (mean_diff.T * frac_sq_sums) @ mean_diff
    )
    return RiskSetContribution(log_weights.sum(), exposure, mean_products)
