"""Cox proportional hazards regression (Cox 1972) with Efron tie handling, for cohorts of any size.

The likelihood depends on the patients only through weighted sums of 1, x and xx' per stratum, day
and outcome. Each Newton step is one pass in which executors aggregate these sums from cached blocks.
Patient rows are never collected, and several models can share the same passes. Small aggregates are
evaluated together; for larger ones, ``time_ranges`` builds the risk sets on the executors.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.blocks import RowBlocks, Summary
from wardstat.operators.survival.day_sums import matmul_by_label
from wardstat.operators.survival.design import is_complete
from wardstat.operators.survival.efron import (
    compute_hazard_increments,
    evaluate_risk_sets,
)
from wardstat.operators.survival.fits import Baseline, CoxFit, ModelSampleStats
from wardstat.operators.survival.life_table import EVENT_COLUMN, TIME_COLUMN
from wardstat.operators.survival.newton import (
    LikelihoodEvaluation,
    NewtonSolver,
    find_identifiable_terms,
)
from wardstat.operators.survival.ranged_likelihood import RangePartitionedLikelihood

log = logging.getLogger(__name__)

# Maximum number of elements in a summary of all days. If the daily xx' sums would exceed it, they are
# aggregated per model in a second pass. If even the daily x sums would, no summary is built.
MAX_SUMMARY_NUMBERS = 2_000_000

_MAX_ITERATIONS = 40
_SLOT_KEYS = ["_model", "_stratum", "_day"]


def _collect_daily_counts(rows: DataFrame, terms: Sequence[str]) -> pa.Table | None:
    """Collect patient counts, deaths and term sums per model, stratum and day; None if over the size limit."""
    sum_exprs = ", ".join(f"sum(double({quoted(term)}))" for term in terms)
    counts_df = rows.groupBy(*_SLOT_KEYS).agg(
        F.expr("count(*) AS leaving"),
        F.expr("sum(_died) AS deaths"),
        F.expr(f"array({sum_exprs}) AS totals"),
    )
    max_rows = MAX_SUMMARY_NUMBERS // (2 * (len(terms) + 1))
    table = counts_df.limit(max_rows + 1).toArrow()
    return (
        table.sort_by([(key, "ascending") for key in _SLOT_KEYS])
        if table.num_rows <= max_rows
        else None
    )


class _DayIndex:
    """Maps each observed (model, stratum, day) to a sequential slot number, in sorted key order."""

    def __init__(self, table: pa.Table):
        self.size = table.num_rows
        self.keys = table.select(_SLOT_KEYS).append_column(
            "_slot", pa.array(range(self.size), pa.int32())
        )
        self.days, self.leaving, self.deaths = (
            table[name].to_numpy() for name in ("_day", "leaving", "deaths")
        )
        self.strata: dict[object, dict[object, slice]] = {}
        start = 0
        for (model, stratum), group in groupby(
            zip(*table.select(_SLOT_KEYS[:2]).to_pydict().values())
        ):
            stop = start + len(list(group))
            self.strata.setdefault(model, {})[stratum] = slice(start, stop)
            start = stop
        self.spans = [
            slice(
                min(slots.start for slots in model_strata.values()),
                max(slots.stop for slots in model_strata.values()),
            )
            for model_strata in self.strata.values()
        ]
        self.model_of = np.repeat(
            range(len(self.spans)), [s.stop - s.start for s in self.spans]
        )
        sums = (
            table["totals"].combine_chunks().flatten().to_numpy().reshape(self.size, -1)
        )
        self.centers = np.array(
            [sums[s].sum(axis=0) / self.leaving[s].sum() for s in self.spans]
        )


def _compute_design_and_risks(
    block: np.ndarray, slot_to_model: np.ndarray, centers: np.ndarray, coefs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's cell indices, design matrix ``[1, *centred terms]`` and relative risks."""
    cell_ids = block[:, 0].astype(np.intp)
    model_ids = slot_to_model[cell_ids // 2]
    design = np.column_stack([np.ones(len(block)), block[:, 1:] - centers[model_ids]])
    return (
        cell_ids,
        design,
        np.exp(np.einsum("ij,ij->i", design[:, 1:], coefs[model_ids])),
    )


def _compute_cell_sums(block: np.ndarray, model: tuple, with_squares: bool) -> Summary:
    with np.errstate(all="ignore"):
        cell_ids, design, risks = _compute_design_and_risks(block, *model)
        weighted = risks[:, None] * design if with_squares else risks[:, None]
        return (matmul_by_label(cell_ids, weighted, design, 2 * len(model[0])),)


def _compute_weighted_cross_products(
    block: np.ndarray, model: tuple, exposure: np.ndarray
) -> Summary:
    slot_to_model, centers, _ = model
    with np.errstate(all="ignore"):
        cell_ids, design, risks = _compute_design_and_risks(block, *model)
        weighted = (risks * exposure[cell_ids])[:, None] * design
        return (
            matmul_by_label(
                slot_to_model[cell_ids // 2], weighted, design, len(centers)
            ),
        )


class _PartialLikelihood:
    """Evaluates the partial likelihoods of all models together. The first call must use zero coefficients."""

    def __init__(self, blocks: RowBlocks, index: _DayIndex):
        self._blocks, self._index = blocks, index
        self._death_totals: list[np.ndarray] = []
        self.magnitudes: list[np.ndarray] = []
        self.models = [
            ModelSampleStats(
                name,
                int(index.leaving[span].sum()),
                int(index.deaths[span].sum()),
                center,
            )
            for name, span, center in zip(
                index.strata, index.spans, index.centers, strict=True
            )
        ]

    def baselines(
        self, evaluations: Sequence[LikelihoodEvaluation], stratified: bool
    ) -> list[Mapping[object, Baseline]]:
        """Compute each model's baseline hazards from its likelihood evaluation."""
        index = self._index

        def build_baseline(slots: slice, sums: np.ndarray) -> Baseline:
            with np.errstate(all="ignore"):
                cumulative = [
                    increments.cumsum(axis=0)
                    for increments in compute_hazard_increments(
                        sums, index.deaths[slots]
                    )
                ]
            return Baseline(
                index.days[slots],
                index.leaving[slots][::-1].cumsum()[::-1],
                index.deaths[slots],
                *cumulative,
            )

        return [
            dict(
                zip(
                    strata if stratified else [None],
                    map(build_baseline, strata.values(), evaluation.day_sums),
                    strict=True,
                )
            )
            for strata, evaluation in zip(
                index.strata.values(), evaluations, strict=True
            )
        ]

    def at(self, coefs: np.ndarray) -> list[LikelihoodEvaluation]:
        """Evaluate every model at its row of ``coefs``."""
        index, width = self._index, coefs.shape[1] + 1
        model = (index.model_of, index.centers, coefs)
        single_pass = 2 * index.size * width**2 <= MAX_SUMMARY_NUMBERS
        summary_size = 2 * index.size * (width**2 if single_pass else width)
        (sums,) = self._blocks.reduce(
            partial(_compute_cell_sums, model=model, with_squares=single_pass),
            numbers=summary_size,
        )
        sums = sums.reshape(index.size, 2, -1, width)
        risk_sets = [
            [
                evaluate_risk_sets(sums[slots, :, 0], index.deaths[slots])
                for slots in strata.values()
            ]
            for strata in index.strata.values()
        ]
        exposure = np.concatenate(
            [
                stratum.exposure
                for model_risk_sets in risk_sets
                for stratum in model_risk_sets
            ]
        )
        if single_pass:
            cross_products = [
                np.tensordot(exposure[span], sums[span]) for span in index.spans
            ]
        else:
            second_pass = partial(
                _compute_weighted_cross_products, model=model, exposure=exposure.ravel()
            )
            (cross_products,) = self._blocks.reduce(second_pass)
        if not self._death_totals:
            self._death_totals = [
                sums[span, 1, 0, 1:].sum(axis=0) for span in index.spans
            ]
            self.magnitudes = [products.diagonal()[1:] for products in cross_products]
        return [
            LikelihoodEvaluation(
                coef,
                float(
                    coef @ event_sums
                    - sum(stratum.log_weight for stratum in model_risk_sets)
                ),
                event_sums - products[0, 1:],
                products[1:, 1:]
                - sum(stratum.mean_products for stratum in model_risk_sets),
                [sums[slots, :, 0] for slots in strata.values()],
            )
            for coef, event_sums, products, model_risk_sets, strata in zip(
                coefs,
                self._death_totals,
                cross_products,
                risk_sets,
                index.strata.values(),
            )
        ]


def _maximise_likelihood(
    likelihood: _PartialLikelihood | RangePartitionedLikelihood,
) -> list[NewtonSolver]:
    initial_evaluations = likelihood.at(
        np.zeros_like([model.center for model in likelihood.models])
    )
    solvers = [
        NewtonSolver(
            initial,
            find_identifiable_terms(initial.information, magnitudes),
            np.sqrt(magnitudes / max(model.deaths, 1)),
        )
        for initial, magnitudes, model in zip(
            initial_evaluations, likelihood.magnitudes, likelihood.models, strict=True
        )
    ]
    for _ in range(_MAX_ITERATIONS):
        if all(solver.trial is None for solver in solvers):
            break
        trial_coefs = [
            solver.best.coef if solver.trial is None else solver.trial
            for solver in solvers
        ]
        # A step that overshoots may overflow; the solver detects this and halves the step.
        with np.errstate(all="ignore"):
            evaluations = likelihood.at(np.array(trial_coefs))
        for solver, evaluation in zip(solvers, evaluations, strict=True):
            if solver.trial is not None:
                solver.advance(evaluation)
    return solvers


def _fit_models(
    likelihood: _PartialLikelihood | RangePartitionedLikelihood,
    terms: Sequence[str],
    stratified: bool,
) -> dict[object, CoxFit]:
    solvers = _maximise_likelihood(likelihood)
    fits = {}
    baselines = likelihood.baselines([solver.best for solver in solvers], stratified)
    for model, solver, model_baselines in zip(
        likelihood.models, solvers, baselines, strict=True
    ):
        if not solver.converged:
            log.warning(
                "the Cox model %r on %s did not converge; a coefficient may be infinite",
                model.name,
                terms,
            )
        coef = solver.estimate
        fits[model.name] = CoxFit(
            tuple(terms),
            solver.fitted,
            coef,
            solver.covariance,
            model.center,
            patients=model.patients,
            deaths=model.deaths,
            loglik_null=solver.start.loglik,
            loglik=solver.best.loglik,
            wald_statistic=float(coef @ solver.best.information @ coef),
            score_statistic=solver.score_statistic,
            converged=solver.converged,
            baselines=model_baselines,
        )
    return fits


def fit_cox_models(
    df: DataFrame,
    terms: Sequence[str],
    by: str | None,
    *,
    strata: str | None = None,
    time: str = TIME_COLUMN,
    event: str = EVENT_COLUMN,
) -> dict[object, CoxFit]:
    """Fit a separate Cox model with the same terms for each ``by`` group that has complete rows.

    With ``strata``, each level of that column has its own risk sets and baseline hazard. Rows with
    a null in any required column are dropped. A group that does not converge is logged as a warning
    and does not affect the others.
    """
    required_cols = [
        name for name in (*terms, by, strata, time, event) if name is not None
    ]
    complete_df = df.filter(is_complete(required_cols)).selectExpr(
        f"{quoted(by) if by else 0} AS _model",
        f"{quoted(strata) if strata else 0} AS _stratum",
        f"{quoted(time)} AS _day",
        f"int({quoted(event)} = 1) AS _died",
        *map(quoted, terms),
    )
    daily_counts = _collect_daily_counts(complete_df, terms)
    if daily_counts is None:
        return _fit_models(
            RangePartitionedLikelihood(complete_df, terms), terms, bool(strata)
        )
    if not daily_counts.num_rows:
        return {}
    index = _DayIndex(daily_counts)
    slots_df = F.broadcast(df.sparkSession.createDataFrame(index.keys))
    indexed_df = complete_df.join(slots_df, _SLOT_KEYS).sortWithinPartitions(
        "_slot", "_died"
    )
    with RowBlocks.cached(
        indexed_df, ["2 * _slot + _died", *map(quoted, terms)], index.leaving.sum()
    ) as blocks:
        return _fit_models(_PartialLikelihood(blocks, index), terms, bool(strata))


def fit_cox(
    df: DataFrame,
    terms: Sequence[str],
    *,
    strata: str | None = None,
    time: str = TIME_COLUMN,
    event: str = EVENT_COLUMN,
) -> CoxFit:
    """Fit one Cox model on all complete rows. No term is fitted if there are no such rows or no deaths."""
    fits = fit_cox_models(df, terms, None, strata=strata, time=time, event=event)
    if fits:
        return fits[0]
    zeros = np.zeros(len(terms))
    return CoxFit(tuple(terms), zeros.astype(bool), zeros, np.diag(zeros), zeros)
