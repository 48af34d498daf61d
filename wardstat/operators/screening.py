"""Column screening before modelling: histograms, imbalance and pairwise associations."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted
from wardstat.operators.contingency import cramers_v_of_pairs
from wardstat.operators.correlation import spearman
from wardstat.operators.joins import local_table
from wardstat.operators.shaping import union_tables, value_counts

NUM_BINS = 10

# The minimum and maximum of each numeric column; None for a column without values.
Ranges = Mapping[str, tuple[float | None, float | None]]


def assign_bins(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Replace numeric values with their zero-based index among ten equal-width bins. The last bin is closed."""

    def bin_index_expr(name: str, low: float | None, high: float | None) -> str:
        # The epsilon keeps a value on a bin edge in the upper bin despite floating-point error.
        position = (
            f"{NUM_BINS} * ({name} - {literal(low)}) / {literal(high - low)} + 1e-9"
            if low != high
            else "0"
        )
        return (
            f"IF({name} IS NULL, NULL, int(least(floor({position}), {NUM_BINS - 1})))"
        )

    return df.withColumns(
        {
            name: F.expr(bin_index_expr(quoted(name), *bounds))
            for name, bounds in ranges.items()
        }
    )


def compute_histograms(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Compute the count ``n`` of every bin, numbered from 1, for each non-empty ``variable`` in one pass."""
    bin_edges = [
        (
            name,
            i,
            low + (high - low) * i / NUM_BINS,
            low + (high - low) * (i + 1) / NUM_BINS,
        )
        for name, (low, high) in ranges.items()
        if low is not None
        for i in range(NUM_BINS if low < high else 1)
    ]
    bins = local_table(
        df.sparkSession,
        bin_edges,
        "variable string, value int, bin_low double, bin_high double",
    )
    bin_counts = bins.join(
        value_counts(assign_bins(df, ranges), list(ranges), "int"),
        ["variable", "value"],
        "left",
    )
    return bin_counts.selectExpr(
        "variable", "value + 1 AS bin_no", "bin_low", "bin_high", "coalesce(n, 0) AS n"
    )


def compute_imbalance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one minus the normalised entropy of each ``variable``; null with fewer than two distinct values."""
    entropy = "ln(sum(n)) - sum(n * ln(n)) / sum(n)"
    counts = value_counts(df, columns, "string").filter("value IS NOT NULL")
    imbalance = counts.groupBy("variable").agg(
        F.expr(f"1 - try_divide({entropy}, ln(count(*))) AS imbalance")
    )
    return local_table(df.sparkSession, zip(columns), "variable string").join(
        imbalance, "variable", "left"
    )


def compute_associations(
    df: DataFrame, ranges: Ranges, categorical: Sequence[str], key: str = "id"
) -> DataFrame:
    """Compute the association ``strength`` of each column pair over the ``n`` rows where both are non-null.

    The ``method`` is ``spearman`` if both are numeric columns in ``ranges``. Otherwise it is
    ``cramers_v``, with numeric values binned first.
    """
    cramers_v_pairs = [
        pair
        for pair in combinations(sorted([*ranges, *categorical]), 2)
        if not set(pair) <= set(ranges)
    ]
    schema = (
        "variable_a string, variable_b string, n long, method string, strength double"
    )
    results = [local_table(df.sparkSession, [], schema)]
    pair_columns = ("variable_a", "variable_b", "n")
    if len(ranges) > 1:
        results.append(
            spearman(df, list(ranges), key).selectExpr(
                *pair_columns, "'spearman' AS method", "rho AS strength"
            )
        )
    if cramers_v_pairs:
        strengths = cramers_v_of_pairs(assign_bins(df, ranges), cramers_v_pairs)
        results.append(
            strengths.selectExpr(
                *pair_columns, "'cramers_v' AS method", "cramers_v AS strength"
            )
        )
    return union_tables(results)
