"""Tests of a Cox model's proportional hazards assumption (Grambsch and Therneau, 1994)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.distributions import chi_squared_p_value
from wardstat.functions.sql import quoted
from wardstat.operators.blocks import RowBlocks
from wardstat.operators.joins import local_table, salted_join
from wardstat.operators.ranks import Tally
from wardstat.operators.survival import cox
from wardstat.operators.survival.day_sums import DaySums
from wardstat.operators.survival.design import is_complete
from wardstat.operators.survival.efron import Likelihood
from wardstat.operators.survival.fits import CoxFit
from wardstat.operators.survival.life_table import EVENT_COLUMN, TIME_COLUMN
from wardstat.operators.survival.time_ranges import TimeRanges

GLOBAL_TERM = "global"

_POWERS = range(3)


def check_proportional_hazards(
    df: DataFrame,
    fit: CoxFit,
    time_col: str = TIME_COLUMN,
    event_col: str = EVENT_COLUMN,
) -> DataFrame:
    """Run score tests for time-varying coefficients in an unstratified fit, per ``term`` and jointly as ``global``.

    Under the alternative hypothesis, a coefficient changes in proportion to one minus the Kaplan-Meier
    survival just before each day. All tests share one pass, which aggregates patients by day, or by time
    range if there are too many distinct days. ``statistic`` is null for unfitted terms, or if deaths occur
    on fewer than two days.
    """
    fitted_terms = [term for term in fit.terms if term not in fit.unfitted_terms]
    indices_by_term = {term: [index] for index, term in enumerate(fitted_terms)} | {
        GLOBAL_TERM: list(range(len(fitted_terms)))
    }
    drift_score = (
        _compute_drift_score(df, fit, time_col, event_col) if fitted_terms else None
    )

    def compute_test_row(term: str) -> tuple:
        indices = indices_by_term.get(term, [])
        if drift_score is None or not indices:
            return term, len(indices), None
        gradient, information = drift_score
        param_indices = [
            *range(len(fitted_terms)),
            *(len(fitted_terms) + index for index in indices),
        ]
        scale = np.sqrt(np.abs(information.diagonal()[param_indices])).clip(
            np.finfo(float).tiny ** 0.5
        )
        score = gradient[param_indices] / scale
        correlation = information[np.ix_(param_indices, param_indices)] / np.outer(
            scale, scale
        )
        return term, len(indices), float(score @ np.linalg.lstsq(correlation, score)[0])

    results_df = local_table(
        df.sparkSession,
        map(compute_test_row, (*fit.terms, GLOBAL_TERM)),
        "term string, dof int, statistic double",
    )
    return results_df.withColumn("p_value", chi_squared_p_value("statistic", "dof"))


def _compute_drift_score(
    df: DataFrame, fit: CoxFit, time_col: str, event_col: str
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the gradient and information matrix at zero drift, with fitted coefficients before drift terms.

    Both are assembled from three likelihoods, with the day weights raised to the powers 0, 1 and 2.
    """
    terms = [term for term in fit.terms if term not in fit.unfitted_terms]
    center = fit.center[fit.fitted]
    coef = fit.coef[fit.fitted]
    complete_df = df.filter(is_complete([*fit.terms, time_col, event_col])).selectExpr(
        f"{quoted(time_col)} AS _day",
        f"int({quoted(event_col)} = 1) AS _died",
        *map(quoted, terms),
    )
    max_days = cox.MAX_SUMMARY_NUMBERS // (2 * (len(terms) + 1) ** 2)
    within_day_limit = (
        complete_df.select("_day").distinct().limit(max_days + 1).count() <= max_days
    )
    likelihoods = (
        _likelihoods_from_day_sums(complete_df, center, coef)
        if within_day_limit
        else _likelihoods_from_time_ranges(complete_df, center, coef)
    )
    if likelihoods is None:
        return None
    coef_info, cross_info, drift_info = (
        likelihood.information for likelihood in likelihoods
    )
    return np.concatenate([likelihoods[0].gradient, likelihoods[1].gradient]), np.block(
        [[coef_info, cross_info], [cross_info, drift_info]]
    )


def _likelihoods_from_day_sums(
    df: DataFrame, center: np.ndarray, coef: np.ndarray
) -> list[Likelihood] | None:
    summary = RowBlocks.of(df, list(map(quoted, df.columns))).reduce(
        lambda block: tuple(
            DaySums.of(block[:, 0], block[:, 1], block[:, 2:] - center, coef)
        ),
        lambda left, right: tuple(DaySums.merged(left, right)),
    )
    sums = DaySums(*summary)
    if np.count_nonzero(sums.deaths) < 2:
        return None
    day_weights = 1 - np.append(1, np.cumprod(1 - sums.deaths / sums.at_risk)[:-1])
    return [sums.likelihood(coef, day_weights**power) for power in _POWERS]


def _likelihoods_from_time_ranges(
    df: DataFrame, center: np.ndarray, coef: np.ndarray
) -> list[Likelihood] | None:
    """Derive Kaplan-Meier weights from two running totals, join them to the patients and evaluate the likelihoods."""
    grouped_by_time = df.groupBy(F.lit(0).alias("curve"), F.col("_day").alias("value"))
    time_counts = Tally.store(
        grouped_by_time.agg(F.expr("count(*) AS n"), F.expr("sum(_died) AS deaths"))
    )
    patient_count, event_time_count = time_counts.rows.selectExpr(
        "sum(n)", "count_if(deaths > 0)"
    ).first()
    if event_time_count < 2:
        return None
    # The whole risk set can die only at the last time, and no weight depends on that step.
    step_sql = "coalesce(log1p(-deaths / (n_total - n_through + n)), 0) AS step"
    log_survival_steps = Tally.store(
        time_counts.running_totals(["curve"]).selectExpr(
            "curve", "value", "n", step_sql
        )
    )
    weights_df = log_survival_steps.running_totals(["curve"], ["step"]).selectExpr(
        "value AS _day", "n AS _rows", "-expm1(step_through - step) AS _weight"
    )
    weighted_df = salted_join(df, weights_df, ["_day"], "_rows").selectExpr(
        "*", "0 AS _number", "0 AS _stratum"
    )
    (totals,) = TimeRanges(
        weighted_df, df.columns[2:], center[None], patient_count
    ).totals(
        coef[None],
        lambda segment: np.concatenate(
            [segment.likelihood(coef, power).flat() for power in _POWERS]
        ),
    )
    return [
        Likelihood.from_flat(values, len(coef))
        for values in np.split(totals, len(_POWERS))
    ]
