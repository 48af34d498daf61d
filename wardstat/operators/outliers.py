"""Outlier handling: trimming rows and winsorising measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted
from wardstat.operators.ranks import Tally, compute_quantiles
from wardstat.operators.shaping import value_counts


def compute_trimming_limit(
    df: DataFrame, days_column: str, probability: float = 0.995
) -> float | None:
    """Return the exact interpolated quantile of a duration in whole days, or None if there are no values.

    Spark's ``percentile`` keeps one counter per distinct value; whole days keep that cardinality low.
    """
    return df.selectExpr(
        f"percentile({quoted(days_column)}, {probability}D)"
    ).collect()[0][0]


def below_limit_condition(days_column: str, limit: float | None) -> str:
    """Return a SQL condition for the rows retained by trimming. All rows equal to the limit are excluded."""
    return f"{quoted(days_column)} < {literal(limit)}"


def compute_winsor_limits(
    tally: Tally, by: Sequence[str], coverage: float = 0.95
) -> DataFrame:
    """Compute per group the ``lower_limit`` and ``upper_limit`` of the central ``coverage`` fraction of values."""
    return compute_quantiles(
        tally,
        by,
        {"lower_limit": (1 - coverage) / 2, "upper_limit": (1 + coverage) / 2},
    )


def clip_to_limits(
    value: str, lower: str = "lower_limit", upper: str = "upper_limit"
) -> Column:
    """Clip a value to its limits, preserving nulls."""
    return F.expr(
        f"IF({value} IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"
    )


def summarise_winsorisation(
    tally: Tally, limits: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's limits, ``raised`` and ``lowered`` counts, and mean before and after clipping."""
    return (
        tally.rows.join(limits, list(by))
        .withColumn("clipped", clip_to_limits("value"))
        .groupBy(*by)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(lower_limit) AS lower_limit"),
            F.expr("max(upper_limit) AS upper_limit"),
            F.expr("sum(IF(value < clipped, n, 0)) AS raised"),
            F.expr("sum(IF(value > clipped, n, 0)) AS lowered"),
            F.expr("sum(n * value) / sum(n) AS mean_before"),
            F.expr("sum(n * clipped) / sum(n) AS mean_after"),
        )
    )


def winsorise_columns(
    population: DataFrame, columns: Sequence[str], coverage: float = 0.95
) -> dict[str, Column]:
    """Return expressions that clip each column to the central ``coverage`` fraction of its ``population`` values.

    Pass the result to ``withColumns`` on the population or any subset of it. The limits of all
    columns are computed in one pass, and one row per column is collected to the driver.
    """
    tally = Tally.store(value_counts(population, columns, "double").dropna())
    limits = compute_winsor_limits(tally, ["variable"], coverage).collect()
    return {
        name: clip_to_limits(quoted(name), literal(low), literal(high))
        for name, low, high in limits
    }
