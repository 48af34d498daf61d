"""Brute-force, single-machine reference implementations of the iterative estimators on patient-level data."""

from typing import NamedTuple

import numpy as np


class CoxResult(NamedTuple):
    coef: np.ndarray
    se: np.ndarray
    loglik_null: float
    loglik: float
    wald: float
    score: float


def efron_log_likelihood(x, time, event, strata, coef):
    """Return Efron's partial log-likelihood, its gradient and the information matrix."""
    risk = np.exp(x @ coef)
    loglik = (x[event] @ coef).sum()
    gradient = x[event].sum(axis=0)
    information = np.zeros((len(coef), len(coef)))
    for stratum, t in set(zip(strata[event], time[event])):
        at_risk = (strata == stratum) & (time >= t)
        x_at_risk = x[at_risk]
        event_at_t = (event & (time == t))[at_risk]
        # One row of weights per tied event: row k scales the d patients with an event by 1 - k/d.
        weights = risk[at_risk] * (
            1 - np.outer(np.arange(event_at_t.sum()) / event_at_t.sum(), event_at_t)
        )
        norm_weights = weights / weights.sum(axis=1, keepdims=True)
        means = norm_weights @ x_at_risk
        loglik -= np.log(weights.sum(axis=1)).sum()
        gradient -= means.sum(axis=0)
        information += (
            x_at_risk.T * norm_weights.sum(axis=0)
        ) @ x_at_risk - means.T @ means
    return loglik, gradient, information


def fit_cox(x, time, event, strata=None) -> CoxResult:
    """Fit a Cox model by maximising Efron's partial likelihood, building each risk set explicitly."""
    x = np.asarray(x, float)
    strata = np.zeros(len(x)) if strata is None else np.asarray(strata)
    data = (x - x.mean(axis=0), np.asarray(time), np.asarray(event) == 1, strata)
    coef = np.zeros(x.shape[1])
    loglik_null, gradient, information = efron_log_likelihood(*data, coef)
    loglik = loglik_null
    step = np.linalg.solve(information, gradient)
    score = gradient @ step
    while np.abs(step).max() > 1e-11:
        candidate = efron_log_likelihood(*data, coef + step)
        if candidate[0] < loglik - 1e-8:
            step = step / 2
            continue
        coef, (loglik, gradient, information) = coef + step, candidate
        step = np.linalg.solve(information, gradient)
    se = np.sqrt(np.linalg.inv(information).diagonal())
    return CoxResult(coef, se, loglik_null, loglik, coef @ information @ coef, score)


def drift_tests(x, time, event, coef) -> list[float]:
    """Return per-term and global proportional hazards score tests, rebuilding covariates at each event time."""
    x = np.asarray(x, float)
    time = np.asarray(time)
    event = np.asarray(event) == 1
    x, n_terms = x - x.mean(axis=0), len(coef)
    survival, gradient, information = 1.0, 0, 0
    for t in np.unique(time[event]):
        x_extended = np.hstack([x, x * (1 - survival)])
        _, score, info_at_t = efron_log_likelihood(
            x_extended,
            time,
            event & (time == t),
            np.zeros(len(x)),
            np.append(coef, 0 * coef),
        )
        gradient, information = gradient + score, information + info_at_t
        survival *= 1 - (event & (time == t)).sum() / (time >= t).sum()
    index_sets = [[*range(n_terms), n_terms + term] for term in range(n_terms)] + [
        list(range(2 * n_terms))
    ]
    return [
        gradient[idx] @ np.linalg.solve(information[np.ix_(idx, idx)], gradient[idx])
        for idx in index_sets
    ]


def cumulative_hazard(risk, time, event, days) -> np.ndarray:
    """Return Efron's cumulative baseline hazard for a single stratum at each of ``days``."""
    risk = np.asarray(risk)
    time = np.asarray(time)
    event = np.asarray(event) == 1
    increments = {}
    for t in np.unique(time[event]):
        event_risks, total_risk = risk[event & (time == t)], risk[time >= t].sum()
        increments[t] = sum(
            1 / (total_risk - k * event_risks.mean()) for k in range(len(event_risks))
        )
    return np.array(
        [
            sum(increment for t, increment in increments.items() if t <= day)
            for day in days
        ]
    )


def cumulative_hazard_with_se(
    x, time, event, strata, coef
) -> dict[tuple, tuple[float, float]]:
    """Return the cumulative hazard at x = 0 and its standard error by (stratum, time), using explicit risk sets."""
    x = np.asarray(x, float)
    time = np.asarray(time)
    event = np.asarray(event) == 1
    strata = np.asarray(strata)
    risk = np.exp(x @ coef)
    covariance = np.linalg.inv(efron_log_likelihood(x, time, event, strata, coef)[2])
    result = {}
    for stratum in np.unique(strata):
        hazard = 0.0
        variance = 0.0
        gradient = np.zeros(len(coef))
        for t in np.unique(time[strata == stratum]):
            at_risk = (strata == stratum) & (time >= t)
            event_at_t = at_risk & event & (time == t)
            for k in range(event_at_t.sum()):
                weights = risk * (at_risk - k / event_at_t.sum() * event_at_t)
                hazard = hazard + 1 / weights.sum()
                variance = variance + 1 / weights.sum() ** 2
                gradient = gradient + weights @ x / weights.sum() ** 2
            result[stratum, t] = hazard, np.sqrt(
                variance + gradient @ covariance @ gradient
            )
    return result


def kaplan_meier(time, event) -> np.ndarray:
    """Return one row per distinct time: (time, number at risk, survival, Greenwood standard error)."""
    time, event = np.asarray(time), np.asarray(event)
    rows, survival, greenwood = [], 1.0, 0.0
    for t in np.unique(time):
        n_at_risk = (time >= t).sum()
        n_events = event[time == t].sum()
        survival *= 1 - n_events / n_at_risk
        greenwood += (
            n_events / (n_at_risk * (n_at_risk - n_events))
            if n_events < n_at_risk
            else np.nan
        )
        rows.append((t, n_at_risk, survival, survival * np.sqrt(greenwood)))
    return np.array(rows)


def log_rank(stratum, time, event, peers) -> tuple[np.ndarray, float, int]:
    """Return expected events per stratum in sorted order, the log-rank statistic and its degrees of freedom."""
    stratum, time, event, peers = map(np.asarray, (stratum, time, event, peers))
    one_hot = (stratum[:, None] == np.unique(stratum)).astype(float)
    expected = np.zeros(one_hot.shape[1])
    covariance = np.zeros((one_hot.shape[1],) * 2)
    for group, t in set(zip(peers[event == 1], time[event == 1])):
        at_risk = (peers == group) & (time >= t)
        n = at_risk.sum()
        n_events = event[at_risk & (time == t)].sum()
        fractions = one_hot[at_risk].mean(axis=0)
        expected += n_events * fractions
        covariance += (
            n_events
            * (n - n_events)
            / max(n - 1, 1)
            * (np.diag(fractions) - np.outer(fractions, fractions))
        )
    excess = event @ one_hot - expected
    return (
        expected,
        excess @ np.linalg.pinv(covariance, 1e-10) @ excess,
        np.linalg.matrix_rank(covariance, 1e-9),
    )


def concordance_counts(score, time, event) -> tuple[int, int, int]:
    """Count concordant, discordant and tied pairs by exhaustive pairwise comparison."""
    score = np.asarray(score)
    time = np.asarray(time)
    event = np.asarray(event) == 1
    comparable = (time > time[event, None]) | ((time == time[event, None]) & ~event)
    score_diff = (score[event, None] - score)[comparable]
    return (
        int((score_diff > 0).sum()),
        int((score_diff < 0).sum()),
        int((score_diff == 0).sum()),
    )


def concordance_influence(score, time, event) -> tuple[float, np.ndarray]:
    """Return the concordance index and its finite-difference derivative with respect to each patient's weight."""
    score = np.asarray(score)
    time = np.asarray(time)
    event = np.asarray(event) == 1
    comparable = event[:, None] & (
        (time > time[:, None]) | ((time == time[:, None]) & ~event)
    )
    concordant = comparable * (np.sign(score[:, None] - score) + 1) / 2

    def compute_c_index(weights):
        return (weights @ concordant @ weights) / (weights @ comparable @ weights)

    deltas = 1e-3 * np.eye(len(score))
    return compute_c_index(np.ones(len(score))), np.array(
        [(compute_c_index(1 + d) - compute_c_index(1 - d)) / 2e-3 for d in deltas]
    )


def restricted_mean(time, event, horizon) -> tuple[float, float]:
    """Return the restricted mean survival time (Kaplan-Meier area up to ``horizon``) and its standard error."""
    times, n_at_risk, survival, _ = kaplan_meier(time, event).T
    n_events = np.array([np.sum(event[time == t]) for t in times])
    tail_areas = (survival * np.diff(np.minimum(times, horizon), append=horizon))[
        ::-1
    ].cumsum()[::-1]
    return min(times[0], horizon) + tail_areas[0], np.sqrt(
        tail_areas**2 @ (n_events / n_at_risk / np.maximum(n_at_risk - n_events, 1))
    )


def _ridge_predictions(x, y, x_new):
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    gram = x_centred.T @ x_centred
    noise_precision, prior_precision, prev_weights = (
        1 / (y.var() + np.finfo(float).eps),
        1.0,
        None,
    )

    def compute_posterior():
        inverse = np.linalg.pinv(
            gram + prior_precision / noise_precision * np.eye(len(gram))
        )
        return inverse @ x_centred.T @ y_centred, np.trace(inverse @ gram)

    for _ in range(300):
        weights, effective_dof = compute_posterior()
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((y_centred - x_centred @ weights) ** 2).sum() + 2e-6
        )
        if prev_weights is not None and np.abs(weights - prev_weights).sum() < 1e-3:
            break
        prev_weights = weights
    return y.mean() + (x_new - x.mean(axis=0)) @ compute_posterior()[0]


def impute(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Impute columns (given in name order) by chained equations, returning the values and the iteration count."""
    missing = np.isnan(values)
    cols = [j for j in range(values.shape[1]) if 0 < missing[:, j].sum() < len(values)]
    imputed = values.copy()
    imputed[:, cols] = np.where(
        missing[:, cols], np.nanmean(values[:, cols], axis=0), values[:, cols]
    )
    for iteration in range(1, 11):
        previous = imputed[:, cols]
        for j in sorted(cols, key=lambda j: missing[:, j].sum()):
            predictors = imputed[:, [k for k in cols if k != j]]
            mask = missing[:, j]
            imputed[mask, j] = _ridge_predictions(
                predictors[~mask], imputed[~mask, j], predictors[mask]
            ).clip(0)
        if np.abs(imputed[:, cols] - previous).sum(axis=1).max() < 1e-3 * np.nanmax(
            values[:, cols]
        ):
            break
    return imputed, iteration
