"""Daily aggregates needed to evaluate the partial likelihood of one stratum."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wardstat.operators.survival.efron import Likelihood, evaluate_risk_sets


def matmul_by_label(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, num_labels: int
) -> np.ndarray:
    """Compute ``left.T @ right`` over each label's rows. Labels are expected in contiguous runs."""
    products = np.zeros((num_labels, left.shape[1], right.shape[1]))
    run_starts = np.flatnonzero(np.diff(labels, prepend=-1))
    for start, stop in zip(run_starts, [*run_starts[1:], len(labels)], strict=True):
        products[labels[start]] += left[start:stop].T @ right[start:stop]
    return products


class DaySums(NamedTuple):
    """Sums over the patients whose follow-up ends on each of ``days`` (ascending), with ``v = [1, *covariates]``.

    ``totals[day, died]`` is the sum of v, and ``moments[day, died]`` is the sum of vv' weighted by relative risk.
    """

    days: np.ndarray
    totals: np.ndarray
    moments: np.ndarray

    @classmethod
    def of(
        cls, day: np.ndarray, died: np.ndarray, covariates: np.ndarray, coef: np.ndarray
    ) -> "DaySums":
        """Aggregate patient rows into daily sums. The input need not be sorted."""
        days, slots = np.unique(day, return_inverse=True)
        cell_ids = 2 * slots + died.astype(np.intp)
        order = np.argsort(cell_ids, kind="stable")
        cell_ids = cell_ids[order]
        design = np.column_stack([np.ones(len(day)), covariates[order]])
        totals = np.zeros((2 * len(days), design.shape[1]))
        np.add.at(totals, cell_ids, design)
        moments = matmul_by_label(
            cell_ids,
            np.exp(design[:, 1:] @ coef)[:, None] * design,
            design,
            len(totals),
        )
        return cls(
            days,
            totals.reshape(len(days), 2, -1),
            moments.reshape(len(days), 2, *moments.shape[1:]),
        )

    @classmethod
    def merged(cls, *parts: Sequence[np.ndarray]) -> "DaySums":
        """Merge partial aggregates. Also accepts the plain tuples passed between tasks."""
        days = np.unique(np.concatenate([part[0] for part in parts]))
        totals, moments = (
            np.zeros((len(days), *sums.shape[1:])) for sums in parts[0][1:]
        )
        for part_days, part_totals, part_moments in parts:
            slots = np.searchsorted(days, part_days)
            totals[slots] += part_totals
            moments[slots] += part_moments
        return cls(days, totals, moments)

    @property
    def deaths(self) -> np.ndarray:
        return self.totals[:, 1, 0].astype(np.int64)

    @property
    def at_risk(self) -> np.ndarray:
        return self.totals[::-1, :, 0].sum(axis=1).cumsum()[::-1].astype(np.int64)

    def likelihood(self, coef: np.ndarray, weights: np.ndarray) -> Likelihood:
        """Evaluate the likelihood at the ``coef`` used to build these sums; ``weights`` scale each day's contribution."""
        risk_sets = evaluate_risk_sets(self.moments[:, :, 0], self.deaths, weights)
        return risk_sets.likelihood(
            coef,
            weights @ self.totals[:, 1, 1:],
            np.tensordot(risk_sets.exposure, self.moments),
        )
