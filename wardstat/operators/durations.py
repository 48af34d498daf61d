"""Summary statistics and chart data for integer columns such as day counts and ages.

The cardinality of these columns is bounded by the number of calendar days. Every operator here
aggregates to value counts before the shuffle, so a group of any size fits in one task. For
measurements with unbounded cardinality, see ``ranks`` and ``profile``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted


def summary_statistics(value_expr: str) -> dict[str, str]:
    """Return the SQL aggregates for a numeric summary, with exact, linearly interpolated quartiles."""
    quartiles_expr = f"percentile({value_expr}, array(0.25D, 0.5D, 0.75D))"
    return {
        "n": f"count({value_expr})",
        "mean": f"avg({value_expr})",
        "sd": f"stddev_samp({value_expr})",
        "min": f"min({value_expr})",
        "q1": f"{quartiles_expr}[0]",
        "median": f"{quartiles_expr}[1]",
        "q3": f"{quartiles_expr}[2]",
        "max": f"max({value_expr})",
    }


def date_statistics(date_expr: str) -> dict[str, str]:
    """Return the SQL aggregates for a date summary, with the median and mean rounded down to whole days."""
    numeric_stats = summary_statistics(f"unix_date({date_expr})")
    return {
        "first": f"min({date_expr})",
        "median": f"date_from_unix_date(int(floor({numeric_stats['median']})))",
        "mean": f"date_from_unix_date(int(floor({numeric_stats['mean']})))",
        "last": f"max({date_expr})",
    }


def describe(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the ``summary_statistics`` of one column for each group."""
    statistics = summary_statistics(quoted(column))
    return df.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in statistics.items())
    )


def _value_counts(
    df: DataFrame, column: str, by: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return value counts with each group's ``low`` and ``high``, plus the per-group SQL window clause."""
    window = f"OVER (PARTITION BY {', '.join(map(quoted, by))})"
    counts_df = (
        df.filter(f"{quoted(column)} IS NOT NULL")
        .groupBy(*by, F.expr(f"double({quoted(column)}) AS value"))
        .agg(F.expr("count(*) AS n"))
        .selectExpr("*", f"min(value) {window} AS low", f"max(value) {window} AS high")
    )
    return counts_df, window


def histogram(
    df: DataFrame, column: str, by: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    The last bin includes its upper edge. The range of a constant group is padded by 0.5 on each side.
    """
    counts_df, _ = _value_counts(df, column, by)
    bin_count_exprs = ", ".join(f"sum(IF(bin = {i}, n, 0))" for i in range(bins))
    return (
        counts_df.selectExpr(
            "*",
            "IF(low = high, low - 0.5, low) AS start",
            "IF(low = high, 1, high - low) AS span",
            f"least(floor({bins} * (value - start) / span), {bins - 1}) AS bin",
        )
        .groupBy(*by, "start", "span")
        .agg(F.expr(f"array({bin_count_exprs}) AS sizes"))
        .selectExpr("*", "posexplode(sizes) AS (bin, n)")
        .selectExpr(
            *map(quoted, by),
            "bin + 1 AS bin_no",
            f"start + span * bin / {bins} AS bin_low",
            f"start + span * (bin + 1) / {bins} AS bin_high",
            "n",
        )
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    *,
    points: int = 100,
    margin: float = 2,
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` on a uniform grid, using Scott's ``bandwidth``.

    The grid extends ``margin`` bandwidths beyond the data range. Constant groups are omitted.
    """
    counts_df, window = _value_counts(df, column, by)
    variance = f"sum(n * pow(value - mean, 2)) {window} / (total - 1)"
    grid_width = f"(high - low + 2 * {margin} * bandwidth)"
    kernel = "exp(-pow((position - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    return (
        counts_df.filter("low < high")
        .selectExpr(
            "*",
            f"sum(n) {window} AS total",
            f"sum(n * value) {window} / sum(n) {window} AS mean",
        )
        .selectExpr("*", f"sqrt({variance}) * pow(total, -0.2) AS bandwidth")
        .selectExpr("*", f"explode(sequence(1, {points})) AS point_no")
        .selectExpr(
            "*",
            f"low - {margin} * bandwidth + {grid_width} * (point_no - 1) / {points - 1} AS position",
        )
        .groupBy(*by, "point_no", "position", "bandwidth")
        .agg(F.expr(f"sum(n / total * {kernel}) AS density"))
    )
