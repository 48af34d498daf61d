"""Imputation of missing measurements by chained Bayesian ridge regressions.

Each sweep runs one step per column, regressing it on the current values of the others and replacing
its missing values with the predictions (van Buuren 2007; MacKay 1992). A regression needs only a Gram
matrix (cross products), which executors can sum. However, each step depends on the previous one, so
ten sweeps over 23 columns would take 230 passes over the table.

Instead, one pass runs several sweeps speculatively with estimated coefficients and collects the Gram
matrix of every step. Solving these gives better estimates. A step is settled once the estimates of all
earlier steps match their solutions, at which point its own solution equals that of the sequential
algorithm. Each pass settles at least one step, and about a dozen passes settle them all.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.blocks import RowBlocks, Summary, as_matrix

log = logging.getLogger(__name__)

_LOOKAHEAD_SWEEPS = 3
_CONVERGENCE_TOLERANCE = 1e-6
_GAMMA_PRIOR = 1e-6
_MAX_EVIDENCE_ITERATIONS = 300
_EVIDENCE_TOLERANCE = 1e-3


def fit_bayesian_ridge(gram: np.ndarray, target: int) -> np.ndarray:
    """Regress one variable on the others, given the Gram matrix of ``[*variables, 1]``.

    Returns one weight per variable (0 for the target), followed by the intercept. The noise and weight
    precisions are chosen to maximise the evidence (marginal likelihood).
    """
    n = gram[-1, -1]
    means = gram[-1, :-1] / n
    scatter = gram[:-1, :-1] - n * np.outer(means, means)
    predictors = np.flatnonzero(np.arange(len(means)) != target)
    eigvals, eigvecs = np.linalg.eigh(scatter[np.ix_(predictors, predictors)])
    eigvals = eigvals.clip(min=0)
    projected_xty = eigvecs.T @ scatter[predictors, target]
    total_ss = max(scatter[target, target], 0)

    noise_precision = 1 / (total_ss / n + np.finfo(float).eps)
    weight_precision = 1.0
    prev_coefs = None
    for _ in range(_MAX_EVIDENCE_ITERATIONS):
        regularised_eigvals = eigvals + weight_precision / noise_precision
        coefs = projected_xty / regularised_eigvals
        residual_ss = max(total_ss - coefs @ (2 * projected_xty - eigvals * coefs), 0)
        effective_dof = (eigvals / regularised_eigvals).sum()
        weight_precision = (effective_dof + 2 * _GAMMA_PRIOR) / (
            coefs @ coefs + 2 * _GAMMA_PRIOR
        )
        noise_precision = (max(n - effective_dof, 0) + 2 * _GAMMA_PRIOR) / (
            residual_ss + 2 * _GAMMA_PRIOR
        )
        if (
            prev_coefs is not None
            and np.abs(eigvecs @ (coefs - prev_coefs)).sum() < _EVIDENCE_TOLERANCE
        ):
            break
        prev_coefs = coefs

    weights = np.zeros(len(gram))
    weights[predictors] = eigvecs @ (
        projected_xty / (eigvals + weight_precision / noise_precision)
    )
    weights[-1] = means[target] - weights[:-1] @ means
    return weights


def _initialise_block(
    block: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the centred, mean-imputed block with an intercept column, and each column's missing row indices."""
    values = np.column_stack([np.nan_to_num(block - means), np.ones(len(block))])
    return values, [np.flatnonzero(mask) for mask in np.isnan(block).T]


def _run_imputation_steps(
    block: np.ndarray,
    means: np.ndarray,
    floor: float,
    weights: np.ndarray,
    settled: int,
) -> Summary:
    """Run all imputation steps on a set of rows.

    Returns the Gram matrices of the training rows and of the imputed rows for each unsettled step, and
    the largest total absolute change of any row for each sweep. Only the smaller row set's Gram matrix
    is computed directly; the other is derived by subtracting it from the Gram matrix of all rows.
    """
    num_cols = len(means)
    values, missing_idx = _initialise_block(block, means)
    observed_idx = [
        np.flatnonzero(~mask) if 2 * mask.sum() > len(mask) else None
        for mask in np.isnan(block).T
    ]
    train_grams = np.zeros((len(weights) - settled, num_cols + 1, num_cols + 1))
    imputed_grams = np.zeros_like(train_grams)
    changes = np.zeros((-(-len(weights) // num_cols), len(block)))
    gram = None
    for step, step_weights in enumerate(weights):
        sweep, column = divmod(step, num_cols)
        mostly_missing = observed_idx[column] is not None
        row_idx = slice(None) if mostly_missing else missing_idx[column]
        rows = values if mostly_missing else values.take(row_idx, axis=0)
        change = (
            np.maximum(rows @ step_weights, floor - means[column]) - rows[:, column]
        )
        if mostly_missing:
            change[observed_idx[column]] = 0
        if step >= settled:
            gram = values.T @ values if gram is None else gram
            subset, direct, derived = (
                (rows[observed_idx[column]], train_grams, imputed_grams)
                if mostly_missing
                else (rows, imputed_grams, train_grams)
            )
            direct[step - settled] = subset.T @ subset
            derived[step - settled] = gram - direct[step - settled]
            gram_update = change @ rows
            gram[column] += gram_update
            gram[:, column] += gram_update
            gram[column, column] += change @ change
        values[:, column][row_idx] = rows[:, column] + change
        changes[sweep][row_idx] += np.abs(change)
    return train_grams, imputed_grams, changes.max(axis=1, initial=0)


def _merge_chain_stats(left: Summary, right: Summary) -> Summary:
    return left[0] + right[0], left[1] + right[1], np.maximum(left[2], right[2])


def _compute_chain_stats(
    block: np.ndarray,
    means: np.ndarray,
    floor: float,
    weights: np.ndarray,
    settled: int,
) -> Summary:
    """Run all steps on one block, splitting off mostly missing rows to avoid selecting them at every step."""
    mostly_missing = 2 * np.isnan(block).sum(axis=1) > len(means)
    parts = block[mostly_missing], block[~mostly_missing]
    return _merge_chain_stats(
        *(_run_imputation_steps(part, means, floor, weights, settled) for part in parts)
    )


def _compute_column_stats(block: np.ndarray) -> Summary:
    """Return each column's non-null count, sum, sum of squares and maximum absolute value."""
    missing = np.isnan(block)
    values = np.where(missing, 0, block)
    return np.array([x.sum(axis=0) for x in (~missing, values, values**2)]), np.abs(
        values
    ).max(axis=0)


def _merge_column_stats(left: Summary, right: Summary) -> Summary:
    return left[0] + right[0], np.maximum(left[1], right[1])


def _impute_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    means: np.ndarray,
    floor: float,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = as_matrix(batch.column(name) for name in columns)
        values, missing_idx = _initialise_block(block, means)
        for step, step_weights in enumerate(weights):
            column = step % len(columns)
            predictions = values[missing_idx[column]] @ step_weights
            values[missing_idx[column], column] = np.maximum(
                predictions, floor - means[column]
            )
        imputed_block = np.where(np.isnan(block), values[:, :-1] + means, block)
        imputed_cols = dict(zip(columns, imputed_block.T, strict=True))
        yield pa.record_batch(
            {name: imputed_cols.get(name, batch[name]) for name in batch.schema.names}
        )


@dataclass(frozen=True)
class Imputer:
    """A fitted chained imputer, with ``columns`` in imputation order and one row of ``weights`` per step."""

    columns: tuple[str, ...]
    means: np.ndarray
    weights: np.ndarray
    floor: float

    @property
    def sweeps(self) -> int:
        """The number of sweeps in the fitted model."""
        return len(self.weights) // len(self.columns) if self.columns else 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add ``cells_imputed``. Observed values are left unchanged."""
        null_count_expr = " + ".join(
            f"int({quoted(name)} IS NULL)" for name in self.columns
        )
        counted_df = df.withColumn("cells_imputed", F.expr(null_count_expr or "0"))
        if not self.columns:
            return counted_df
        model_params = (self.columns, self.means, self.floor, self.weights)
        return counted_df.mapInArrow(
            lambda batches: _impute_batches(batches, *model_params), counted_df.schema
        )


def _fit_chain_weights(
    blocks: RowBlocks,
    means: np.ndarray,
    stddevs: np.ndarray,
    floor: float,
    max_sweeps: int,
    stop_threshold: float,
) -> np.ndarray:
    """Fit the weights of each step, stopping once a sweep changes every row by less than ``stop_threshold``."""
    num_cols = len(means)
    weights = np.zeros((max_sweeps * num_cols, num_cols + 1))
    settled = initialised = 0
    while settled < len(weights):
        horizon = min(settled + _LOOKAHEAD_SWEEPS * num_cols, len(weights))
        for step in range(max(initialised, num_cols), horizon):
            weights[step] = weights[step - num_cols]
        initialised = horizon
        compute_stats = partial(
            _compute_chain_stats,
            means=means,
            floor=floor,
            weights=weights[:horizon],
            settled=settled,
        )
        summary_size = 2 * (horizon - settled) * (num_cols + 1) ** 2
        train_grams, imputed_grams, changes = blocks.reduce(
            compute_stats, _merge_chain_stats, summary_size
        )

        converged_steps = horizon
        for step, train_gram, imputed_gram in zip(
            range(settled, horizon), train_grams, imputed_grams
        ):
            solution = fit_bayesian_ridge(train_gram, step % num_cols)
            weight_error = solution - weights[step]
            prediction_mse = (
                weight_error @ imputed_gram @ weight_error / imputed_gram[-1, -1]
            )
            if (
                prediction_mse
                > (_CONVERGENCE_TOLERANCE * stddevs[step % num_cols]) ** 2
            ):
                converged_steps = min(converged_steps, step)
            weights[step] = solution
        converged_sweeps = np.flatnonzero(
            changes[: converged_steps // num_cols] < stop_threshold
        )
        if len(converged_sweeps):
            return weights[: (converged_sweeps[0] + 1) * num_cols]
        settled = min(converged_steps + 1, horizon)
        log.debug("imputation: %d of %d regressions settled", settled, len(weights))
    return weights


def fit_imputer(
    df: DataFrame,
    columns: Sequence[str],
    *,
    floor: float = 0.0,
    max_sweeps: int = 10,
    tolerance: float = 1e-3,
) -> Imputer:
    """Fit an imputer on the double-typed ``columns`` that contain both observed values and nulls.

    Missing values are initialised to the column mean. Each sweep processes the columns with the fewest
    nulls first, and predictions are clipped below at ``floor``. Fitting stops early once every row's total
    absolute change in a sweep is below ``tolerance`` times the largest absolute observed value.
    """
    num_rows = df.count()
    noop_imputer = Imputer((), np.zeros(0), np.zeros((0, 1)), floor)
    if not (num_rows and columns):
        return noop_imputer
    with RowBlocks.cached(df, list(map(quoted, columns)), num_rows) as blocks:
        totals, max_abs = blocks.reduce(_compute_column_stats, _merge_column_stats)
        null_counts = num_rows - totals[0]
        col_idx = sorted(
            np.flatnonzero((0 < null_counts) & (null_counts < num_rows)),
            key=lambda i: (null_counts[i], columns[i]),
        )
        if not col_idx:
            return noop_imputer
        means, mean_squares = totals[1:, col_idx] / totals[0, col_idx]
        stddevs = np.sqrt((mean_squares - means**2).clip(min=0))
        stop_threshold = tolerance * max_abs[col_idx].max()
        weights = _fit_chain_weights(
            blocks.select(col_idx), means, stddevs, floor, max_sweeps, stop_threshold
        )
    return Imputer(tuple(columns[i] for i in col_idx), means, weights, floor)
