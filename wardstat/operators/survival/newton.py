"""Newton-Raphson solver that chooses the next coefficients to evaluate between passes of a Cox fit."""

from typing import NamedTuple

import numpy as np

_COLLINEARITY_TOLERANCE = 1e-10
_STEP_TOLERANCE = 1e-8
_LIKELIHOOD_TOLERANCE = 1e-9


class LikelihoodEvaluation(NamedTuple):
    """The partial log-likelihood at ``coef``, its derivatives, and per-stratum daily sums if available."""

    coef: np.ndarray
    loglik: float
    gradient: np.ndarray
    information: np.ndarray
    day_sums: list[np.ndarray]


def find_identifiable_terms(
    information: np.ndarray, magnitudes: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms that are neither constant nor collinear with earlier terms.

    ``magnitudes`` holds the size of each term's underlying sums and scales the tolerance for rounding error.
    """
    residual = information.copy()
    is_identifiable = np.zeros(len(information), dtype=bool)
    for i in range(len(information)):
        if residual[i, i] > _COLLINEARITY_TOLERANCE * magnitudes[i]:
            is_identifiable[i] = True
            residual -= np.outer(residual[i], residual[i]) / residual[i, i]
    return is_identifiable


class NewtonSolver:
    """Newton-Raphson solver with step halving that advances one evaluation at a time.

    The caller evaluates the likelihood at ``trial`` until it is None. Keeping the loop in the caller
    lets several models share each pass over the data.
    """

    def __init__(
        self, start: LikelihoodEvaluation, fitted: np.ndarray, scales: np.ndarray
    ):
        self.fitted = fitted
        self.start = self.best = start
        self.covariance = self._invert(start.information)
        self.score_statistic = float(start.gradient @ self.covariance @ start.gradient)
        self.converged = False
        self.trial: np.ndarray | None = None
        self._scales = scales
        self._last_step = np.inf
        self._propose(flat=False)

    @property
    def estimate(self) -> np.ndarray:
        """The best coefficients so far, including the final Newton step once converged."""
        return self.best.coef + self.converged * (self.covariance @ self.best.gradient)

    def advance(self, evaluation: LikelihoodEvaluation) -> None:
        """Process the evaluation at ``trial`` and choose the next trial coefficients."""
        gain = evaluation.loglik - self.best.loglik
        tolerance = _LIKELIHOOD_TOLERANCE * abs(self.start.loglik)
        if not (
            np.isfinite(gain)
            and np.isfinite(evaluation.information).all()
            and gain > -tolerance
        ):
            self.trial = (self.best.coef + evaluation.coef) / 2
            return
        try:
            self.covariance = self._invert(evaluation.information)
        except np.linalg.LinAlgError:
            self.trial = None
            return
        self.best = evaluation
        self._propose(flat=gain < tolerance)

    def _invert(self, information: np.ndarray) -> np.ndarray:
        fitted_idx = np.ix_(self.fitted, self.fitted)
        inv_cholesky = np.linalg.inv(np.linalg.cholesky(information[fitted_idx]))
        inverse = np.zeros_like(information)
        inverse[fitted_idx] = inv_cholesky.T @ inv_cholesky
        return inverse

    def _propose(self, flat: bool) -> None:
        step = self.covariance @ self.best.gradient
        step_size = np.abs(step * self._scales).max(initial=0)
        self.converged = bool(step_size < _STEP_TOLERANCE)
        # If steps stay large after the likelihood plateaus, the coefficients are diverging to infinity.
        diverging = flat and step_size > self._last_step / 2
        self.trial = None if self.converged or diverging else self.best.coef + step
        self._last_step = step_size
