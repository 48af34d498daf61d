"""The log-rank test for differences in survival between groups.

The test is built from sums over time: each stratum's expected deaths and their covariance. A large life
table can therefore be range-partitioned by time. A partition only needs the per-stratum patient counts of
later partitions, which are added as one extra row per stratum, as if censored at the end of its range.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.distributions import chi_squared_p_value
from wardstat.functions.sql import quoted
from wardstat.operators.joins import get_max_task_rows
from wardstat.session import materialise

_SUM_COLUMNS = ("patients", "observed", "expected", "rivalry")
_STRATUM_SCHEMA = "comparison string, stratum string, patients bigint, observed bigint, expected double"
_MOMENTS_SCHEMA = f"{_STRATUM_SCHEMA}, rival string, rivalry double"
_RESULT_SCHEMA = f"{_STRATUM_SCHEMA}, statistic double, dof int"
# The eigenvalues of the correlation matrix lie between 0 and 2. Values below this are rounding error and count as 0.
_ZERO_TOLERANCE = 1e-12


def run_log_rank_test(
    life_table_df: DataFrame, comparison: str, stratum: str, within: Sequence[str] = ()
) -> DataFrame:
    """Run a log-rank test across the strata of each comparison, given a ``build_life_table`` result.

    Returns one row per comparison and stratum (both as strings) with ``observed`` and ``expected`` deaths.
    ``statistic``, ``dof`` and ``p_value`` repeat within a comparison. Null strata are excluded.

    ``within`` lists additional life table keys for a stratified test: patients are compared only with those who
    match on all of these keys (null-safe). ``dof`` counts only the contrasts identifiable within those groups.
    """
    counts = life_table_df.where(f"{quoted(stratum)} IS NOT NULL").selectExpr(
        f"string({quoted(comparison)}) AS comparison",
        f"to_json(struct({', '.join(map(quoted, within))})) AS peers",
        f"string({quoted(stratum)}) AS stratum",
        *(
            "FALSE AS is_later",
            "followup_day",
            "deaths",
            "deaths + censored AS leaving",
        ),
    )
    num_ranges = math.ceil(
        _estimate_grid_size(counts) / get_max_task_rows(life_table_df.sparkSession)
    )
    if num_ranges <= 1:
        tests_df = counts.groupBy("comparison").applyInPandas(
            lambda pdf: _compute_test_statistic(_moments(pdf)), _RESULT_SCHEMA
        )
    else:
        moments_df = (
            in_time_ranges(counts, num_ranges)
            .groupBy("comparison", "range")
            .applyInPandas(_moments, _MOMENTS_SCHEMA)
        )
        totals_df = moments_df.groupBy("comparison", "stratum", "rival").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        tests_df = totals_df.groupBy("comparison").applyInPandas(
            _compute_test_statistic, _RESULT_SCHEMA
        )
    return tests_df.withColumn("p_value", chi_squared_p_value("statistic", "dof")).toDF(
        comparison, stratum, *tests_df.columns[2:], "p_value"
    )


def _estimate_grid_size(counts: DataFrame) -> int:
    """Return an upper bound on the size of the at-risk grid, which has one cell per time and stratum."""
    sizes_df = counts.groupBy("comparison").agg(
        F.expr("count(*) AS times"), F.expr("count(DISTINCT stratum) AS strata")
    )
    return sizes_df.selectExpr("coalesce(sum(times) * max(strata), 0)").collect()[0][0]


def in_time_ranges(counts: DataFrame, ranges: int) -> DataFrame:
    """Assign each row a time ``range``, adding ``is_later`` rows for patients still at risk after each range."""
    # Range boundaries are sampled, so materialise the partitions to keep both reads consistent.
    repartitioned_df = counts.repartitionByRange(
        ranges, "comparison", "peers", "followup_day"
    )
    ranged_df = materialise(
        repartitioned_df.withColumn("range", F.spark_partition_id())
    )
    totals_df = ranged_df.groupBy("comparison", "peers", "stratum", "range").agg(
        F.expr("min(followup_day) AS followup_day"), F.expr("sum(leaving) AS own")
    )
    stratum_window = "PARTITION BY comparison, peers, stratum ORDER BY range"
    at_risk_df = totals_df.selectExpr(
        "*",
        f"sum(own) OVER ({stratum_window} DESC) AS leaving",
        f"coalesce(lag(range) OVER ({stratum_window}), min(range) OVER (PARTITION BY comparison, peers)) AS since",
    )
    carryover_df = at_risk_df.where("since < range").selectExpr(
        *(
            "comparison",
            "peers",
            "stratum",
            "TRUE AS is_later",
            "followup_day",
            "0L AS deaths",
            "leaving",
        ),
        "explode(sequence(since, range - 1)) AS range",
    )
    return ranged_df.unionByName(carryover_df)


def _moments(counts: pd.DataFrame) -> pd.DataFrame:
    """Compute one comparison's sums over a time range for each pair of strata.

    ``rival`` is the second stratum in the pair, and ``rivalry`` is the pair's negated covariance.
    """
    grid = counts.pivot(
        index=["peers", "is_later", "followup_day"],
        columns="stratum",
        values=["deaths", "leaving"],
    )
    grid = grid.fillna(0).astype(float).sort_index(ascending=False)
    strata = grid["deaths"].columns
    deaths = grid["deaths"].to_numpy()
    at_risk = grid["leaving"].groupby("peers").cumsum().to_numpy()
    total_at_risk = at_risk.sum(axis=1)
    total_deaths = deaths.sum(axis=1)
    risk_fractions = at_risk / total_at_risk[:, None]
    weights = (
        total_deaths * (total_at_risk - total_deaths) / np.maximum(total_at_risk - 1, 1)
    )
    stratum_totals = pd.DataFrame(
        {
            "comparison": counts["comparison"].iloc[0],
            "stratum": strata,
            "patients": grid["leaving"]
            .xs(False, level="is_later")
            .sum()
            .to_numpy(np.int64),
            "observed": deaths.sum(axis=0).astype(np.int64),
            "expected": total_deaths @ risk_fractions,
        }
    )
    pairs = stratum_totals.loc[stratum_totals.index.repeat(len(strata))]
    return pairs.assign(
        rival=np.tile(strata, len(strata)),
        rivalry=((risk_fractions.T * weights) @ risk_fractions).ravel(),
    )


def _compute_test_statistic(moments: pd.DataFrame) -> pd.DataFrame:
    """Compute one comparison's chi-squared statistic from excess deaths and the generalised inverse of their covariance."""
    stratum_totals = moments[moments["stratum"] == moments["rival"]].drop(
        columns=["rival", "rivalry"]
    )
    pairs = moments.pivot(index="stratum", columns="rival", values="rivalry").loc[
        stratum_totals["stratum"], stratum_totals["stratum"]
    ]
    neg_covariance = pairs.fillna(0).to_numpy() * (1 - np.eye(len(stratum_totals)))
    # Excess deaths sum to 0, so the row sums give the variances. Zero-variance strata contribute nothing.
    variance = neg_covariance.sum(axis=1)
    scale = np.sqrt(np.where(variance > 0, variance, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (np.diag(variance) - neg_covariance) / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > _ZERO_TOLERANCE
    excess = (
        (stratum_totals["observed"] - stratum_totals["expected"]).to_numpy()
        / scale
        @ eigenvectors[:, is_nonzero]
    )
    return stratum_totals.assign(
        statistic=(
            excess @ (excess / eigenvalues[is_nonzero]) if is_nonzero.any() else None
        ),
        dof=is_nonzero.sum(),
    )
