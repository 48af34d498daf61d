"""Adjusted survival curves: the mean of exp(-hazard * risk) over all patients, for every stratum and day.

This is a cross join of patient risks and baseline hazards, computed in blocks. A *block* holds the patients
whose risks lie within about 6% of its central risk r. With u a patient's relative deviation from r and
x = hazard * r, the block's sum is exp(-x) times the sum over k of (-x)^k * sum(u^k) / k!. Thirteen Taylor terms
keep the error below 1e-16 per patient for any x, so thirteen sums summarise a block of any size. Patients are thus
scanned once by a plain aggregation, regardless of the number of strata, and the baselines remain a DataFrame.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted
from wardstat.operators.joins import broadcast_if_small, local_table
from wardstat.operators.shaping import union_tables
from wardstat.operators.survival.design import is_complete
from wardstat.operators.survival.fits import CoxFit, StoredBaselines

_BLOCKS_PER_LOG_UNIT = 8
_TAYLOR_TERMS = 13
_MANY_STRATA_THRESHOLD = 20
_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY number, stratum ORDER BY followup_day ROWS UNBOUNDED PRECEDING)"
)


def compute_adjusted_curves(
    df: DataFrame, fit: CoxFit, days: Sequence[int]
) -> DataFrame:
    """Compute, per stratum and day, the mean survival of all complete cases as if they were in that stratum.

    Every curve is standardised to the same patients, so differences between curves are not due to case mix.
    """
    return compute_adjusted_curves_by_model(df, {None: fit}, None, days).drop("model")


def compute_adjusted_curves_by_model(
    df: DataFrame, fits: Mapping[object, CoxFit], by: str | None, days: Sequence[int]
) -> DataFrame:
    """Compute the curves of ``compute_adjusted_curves`` for each ``by`` group using its own fit, in one pass.

    ``fits`` is the result of ``fit_cox_models``. The ``model`` column holds the group as a string.
    """
    spark = df.sparkSession
    if not fits or not len(days):
        return local_table(
            spark, [], "model string, stratum string, followup_day int, survival double"
        )
    # The explode prevents constant folding of the model number, which would remove the join key.
    baselines = union_tables(
        fit.baseline_table(spark).selectExpr(
            f"explode(array({model_index})) AS number", "stratum", "day", "cum_hazard"
        )
        for model_index, fit in enumerate(fits.values())
    )
    # Cap x: beyond this value survival underflows to 0 in double precision, while powers of x could overflow.
    hazard_risk_products = (
        _get_cumulative_hazards(
            baselines,
            sorted(set(days)),
            spread=any(map(_has_many_strata, fits.values())),
        )
        .join(broadcast_if_small(aggregate_risk_blocks(df, fits, by)), "number")
        .withColumn("x", F.expr("least(cum_hazard * risk, 800)"))
    )
    taylor_series = reduce(
        lambda acc, k: f"sum{k} - x * ({acc})", reversed(range(_TAYLOR_TERMS)), "0"
    )
    mean_survival = F.expr(f"sum(exp(-x) * ({taylor_series})) / sum(sum0) AS survival")
    # The running minimum only removes rounding noise.
    return (
        hazard_risk_products.groupBy("number", "stratum", "followup_day")
        .agg(mean_survival)
        .selectExpr(
            *(f"{literal(map(str, fits))}[number] AS model", "stratum", "followup_day"),
            f"greatest(min(survival) {_CUMULATIVE_WINDOW}, 0) AS survival",
        )
    )


def aggregate_risk_blocks(
    df: DataFrame, fits: Mapping[object, CoxFit], by: str | None
) -> DataFrame:
    """Return the central ``risk`` and the sums of u^k / k! for each model ``number`` and risk block."""
    terms = next(iter(fits.values())).terms
    coefs, centers = (
        literal([getattr(fit, name) for fit in fits.values()])
        for name in ("coef", "center")
    )
    covariates = df.filter(is_complete(terms)).selectExpr(
        (
            f"int(array_position({literal(fits)}, {quoted(by)})) - 1 AS number"
            if by
            else "0 AS number"
        ),
        *(f"{quoted(term)} AS x{i}" for i, term in enumerate(terms)),
    )
    linear_predictor = " + ".join(
        f"coef[{i}] * (x{i} - center[{i}])" for i in range(len(terms))
    )
    taylor_sums = (
        F.expr(f"sum(1D{' * u' * k}) / {math.factorial(k)} AS sum{k}")
        for k in range(_TAYLOR_TERMS)
    )
    return (
        covariates.filter("number >= 0")
        .selectExpr(
            "*", f"get({coefs}, number) AS coef", f"get({centers}, number) AS center"
        )
        .selectExpr("number", f"{linear_predictor} AS score")
        .selectExpr(
            "*",
            f"rint(score * {_BLOCKS_PER_LOG_UNIT}) / {_BLOCKS_PER_LOG_UNIT} AS middle",
        )
        .selectExpr("number", "exp(middle) AS risk", "expm1(score - middle) AS u")
        .groupBy("number", "risk")
        .agg(*taylor_sums)
    )


def _has_many_strata(fit: CoxFit) -> bool:
    return (
        isinstance(fit.baselines, StoredBaselines)
        or len(fit.baselines) > _MANY_STRATA_THRESHOLD
    )


def _get_cumulative_hazards(
    baselines: DataFrame, days: Sequence[int], spread: bool
) -> DataFrame:
    """Return each stratum's ``cum_hazard`` on each of ``days``, which must be ascending.

    Finer-grained times are aggregated before the shuffle.
    """
    day_index = F.expr(
        f"size(filter({literal(days)}, wanted -> wanted < day)) AS place"
    )
    hazard_steps = baselines.groupBy("number", "stratum", day_index).agg(
        F.max("cum_hazard").alias("cum_hazard")
    )
    if spread:
        # Each row is later joined to every risk block, a fan-out Spark cannot infer from the input size.
        hazard_steps = hazard_steps.repartition(
            baselines.sparkSession.sparkContext.defaultParallelism, "number", "stratum"
        )
    return (
        hazard_steps.groupBy("number", "stratum")
        .agg(
            F.expr("map_from_entries(collect_list(struct(place, cum_hazard))) AS steps")
        )
        .selectExpr("*", f"posexplode({literal(days)}) AS (place, followup_day)")
        .selectExpr(
            "number", "stratum", "followup_day", "coalesce(steps[place], 0) AS reached"
        )
        .selectExpr(
            "number",
            "stratum",
            "followup_day",
            f"max(reached) {_CUMULATIVE_WINDOW} AS cum_hazard",
        )
    )
