"""Pairwise Spearman rank correlation, computed over the rows where both columns are non-null.

With nulls, a value's rank depends on the column it is paired with. Rather than ranking each pair
separately, one aggregation counts every value once per paired column. The running totals give each
distinct value a rank vector, and one more pass sums the rank products for all pairs at once.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.blocks import RowBlocks, Summary
from wardstat.operators.joins import local_table
from wardstat.operators.ranks import Tally
from wardstat.session import scratch_table

# 128 MB of ranks. Above this limit, only frequent values are broadcast and rare ones use a shuffle join.
MAX_BROADCAST_RANKS = 16_000_000

_CHUNK_ROWS = 500


def _unpivot_expr(columns: Sequence[str]) -> str:
    value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    return f"posexplode(array({value_exprs})) AS (variable, value)"


def _compute_rank_vectors(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the count ``n`` and centred mid-``ranks`` per variable and distinct value, plus that table's size."""
    count_cols = [f"with_{i}" for i in range(len(columns))]
    non_null_flags = [
        f"int({quoted(c)} IS NOT NULL) AS {n}"
        for c, n in zip(columns, count_cols, strict=True)
    ]
    tally = Tally.store(
        df.selectExpr(_unpivot_expr(columns), *non_null_flags)
        .filter("value IS NOT NULL")
        .groupBy("variable", "value")
        .agg(*(F.expr(f"sum({n}) AS {n}") for n in count_cols))
    )
    rank_exprs = ", ".join(f"{n}_through - ({n} + {n}_total) / 2" for n in count_cols)
    totals_df = tally.running_totals(["variable"], count_cols)
    count_expr = f"array({', '.join(count_cols)})[variable] AS n"
    return (
        totals_df.selectExpr(
            "variable", "value", count_expr, f"array({rank_exprs}) AS ranks"
        ),
        tally.size,
    )


def _compute_rank_sums(ranks: np.ndarray) -> np.ndarray:
    """Return each pair's row count, sum of rank products and sum of squared ranks of its first variable.

    ``ranks[row, a, b]`` is the rank of variable a among the rows where b is non-null; NaN if a is null.
    """
    observed = ~np.isnan(ranks[:, :, 0])
    masked = np.where(observed[:, :, None] & observed[:, None, :], ranks, 0)
    pair_counts = observed.T.astype(float) @ observed
    return np.stack(
        [
            pair_counts,
            np.einsum("rab,rba->ab", masked, masked),
            np.einsum("rab,rab->ab", masked, masked),
        ]
    )


def _aggregate_rank_sums(
    blocks: RowBlocks, num_cols: int, frequent: DataFrame
) -> Summary | None:
    """Aggregate the rank sums over all rows, broadcasting the rank vectors of ``frequent`` values.

    Each block contains the variable values, followed by any rank vectors already joined to them.
    """
    table = frequent.drop("n").toArrow().sort_by("value")
    variables = table["variable"].to_numpy()
    values = table["value"].to_numpy()
    ranks = table["ranks"].combine_chunks().flatten().to_numpy().reshape(-1, num_cols)
    # NaN sorts last, so looking up a null returns the all-NaN sentinel row at the end.
    lookups = frequent.sparkSession.sparkContext.broadcast(
        [
            (
                np.append(values[variables == i], np.nan),
                np.vstack([ranks[variables == i], np.full(num_cols, np.nan)]),
            )
            for i in range(num_cols)
        ]
    )

    def look_up_ranks(rows: np.ndarray) -> np.ndarray:
        matches = (
            vectors[np.searchsorted(levels, column)]
            for column, (levels, vectors) in zip(rows.T, lookups.value)
        )
        looked_up = np.stack(list(matches), axis=1)
        joined = rows[:, num_cols:].reshape(len(rows), -1, num_cols)
        return (
            np.where(np.isnan(joined), looked_up, joined) if joined.size else looked_up
        )

    def summarise_block(block: np.ndarray) -> Summary:
        offsets = range(0, len(block), _CHUNK_ROWS)
        return (
            sum(
                _compute_rank_sums(look_up_ranks(block[offset : offset + _CHUNK_ROWS]))
                for offset in offsets
            ),
        )

    try:
        return blocks.reduce(summarise_block)
    finally:
        lookups.unpersist()


def _rare_cells(
    df: DataFrame, key: str, columns: Sequence[str], frequent: DataFrame
) -> DataFrame:
    """Return the cells whose value is not in ``frequent``. Shuffling only these avoids hot join keys."""
    cells_df = df.selectExpr(f"{quoted(key)} AS _key", _unpivot_expr(columns)).filter(
        "value IS NOT NULL"
    )
    return cells_df.join(
        F.broadcast(frequent.select("variable", "value")),
        ["variable", "value"],
        "left_anti",
    )


def _aggregate_rank_sums_with_rare_values(
    df: DataFrame, key: str, columns: Sequence[str], vectors_df: DataFrame
) -> Summary | None:
    """Aggregate the rank sums, broadcasting frequent values and shuffle-joining rare ones.

    The frequency threshold is a fraction of all cells, which bounds the number of values broadcast.
    """
    num_cols = len(columns)
    vectors_df = scratch_table(vectors_df)
    (num_cells,) = vectors_df.agg(F.sum("n")).first()
    is_frequent = f"double(n) * {MAX_BROADCAST_RANKS // num_cols} > {num_cells}"
    frequent = vectors_df.filter(is_frequent)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rare_ranks_df = (
        _rare_cells(df, key, columns, frequent)
        .join(
            vectors_df.filter(f"NOT {is_frequent}").hint("merge"), ["variable", "value"]
        )
        .repartition(partitions, "_key")
        .groupBy("_key")
        .agg(
            F.expr("map_from_entries(collect_list(struct(variable, ranks))) AS _ranks")
        )
    )
    rank_exprs = ", ".join(
        f"coalesce(_ranks[{i}], array_repeat(double(NULL), {num_cols}))"
        for i in range(num_cols)
    )
    joined_df = df.join(
        rare_ranks_df.hint("merge"), F.expr(f"{quoted(key)} = _key"), "left"
    )
    return _aggregate_rank_sums(
        RowBlocks.of(
            joined_df, [*map(quoted, columns), f"concat({rank_exprs})"], partitions
        ),
        num_cols,
        frequent,
    )


def spearman(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Return the pairwise-complete row count ``n`` and rank correlation ``rho`` for each column pair.

    Ties get their average rank, and ``rho`` is null if either column is constant. ``key`` uniquely
    identifies a row; it is needed when the columns have too many distinct values to broadcast.
    """
    names = sorted(columns)
    vectors_df, num_vectors = _compute_rank_vectors(df, names)
    if num_vectors * len(names) <= MAX_BROADCAST_RANKS:
        rank_sums = _aggregate_rank_sums(
            RowBlocks.of(df, list(map(quoted, names))), len(names), vectors_df
        )
    else:
        rank_sums = _aggregate_rank_sums_with_rare_values(df, key, names, vectors_df)
    pair_counts, sum_products, sum_squares = (
        rank_sums[0] if rank_sums else np.zeros((3, len(names), len(names)))
    )
    denominators = np.sqrt(sum_squares * sum_squares.T)

    def build_row(a: int, b: int) -> tuple:
        rho = (
            np.clip(sum_products[a, b] / denominators[a, b], -1, 1)
            if denominators[a, b]
            else None
        )
        return names[a], names[b], int(pair_counts[a, b]), rho

    return local_table(
        df.sparkSession,
        [build_row(a, b) for a, b in combinations(range(len(names)), 2)],
        "variable_a string, variable_b string, n bigint, rho double",
    )
