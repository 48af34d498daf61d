"""Measure how the filters of a cleaning pipeline overlap and what each removes under every ordering.

The result for a document depends only on its *mask*, a bitmask of the filters it fails. The corpus is
aggregated by part and mask, giving at most 2^k cells per part regardless of its size. Every ordering is
then simulated on the cells with Spark's higher-order functions, so each document is read only once.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.llm.exchange import get_shuffle_partitions
from wardstat.llm.rows import get_unused_column_name
from wardstat.llm.texts import text_or_empty
from wardstat.llm.workspace import Workspace

# Limits the size of the literal sent to every task: seven filters have 5,040 orderings.
MAX_FILTERS = 7

TEXT_FAILURE_COLUMNS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")


def flag_text_failures(
    documents: DataFrame,
    keep: Sequence[str] = (),
    min_words: int = 200,
    min_distinct_pct: int = 50,
    max_capital_pct: int = 2,
    symbol_pattern: str = "[#$%&*|]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id and ``keep`` columns, plus failure flags for five common filters.

    * ``too_short``: fewer than ``min_words`` words, split on ASCII whitespace only;
    * ``repetitive``: under ``min_distinct_pct`` percent of the words are distinct (case-sensitive);
    * ``shouting``: over ``max_capital_pct`` percent of the code points are A to Z;
    * ``has_symbols``: the text contains a match for ``symbol_pattern``;
    * ``is_copy``: a document with a smaller id has the same text, even if it fails other filters.

    Null text is treated as empty. Null ids sort last, and rows sharing an id are not duplicates of each
    other. A ``keep`` column named after a filter is overwritten. Text is read once and never shuffled.
    """
    text = text_or_empty(text_col)
    passthrough_cols = [
        id_col,
        *(name for name in keep if name not in (id_col, *TEXT_FAILURE_COLUMNS)),
    ]
    tokenized = documents.select(
        F.struct(*map(quoted, passthrough_cols)).alias("row"),
        text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "").alias("words"),
    )
    num_words, num_distinct = (
        F.size(col).cast("long") for col in ("words", F.array_distinct("words"))
    )
    num_capitals = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    digest_col = get_unused_column_name(documents)
    flagged = Workspace(documents.sparkSession).result(
        tokenized.select(
            "row.*",
            (num_words < min_words).alias("too_short"),
            (100 * num_distinct < min_distinct_pct * num_words).alias("repetitive"),
            (
                100 * num_capitals > max_capital_pct * F.length("text").cast("long")
            ).alias("shouting"),
            F.col("text").rlike(symbol_pattern).alias("has_symbols"),
            F.unhex(F.sha2("text", 256)).alias(digest_col),
        )
    )
    return _with_duplicate_flag(flagged, digest_col, id_col)


def _with_duplicate_flag(df: DataFrame, digest_col: str, id_col: str) -> DataFrame:
    """Flag all but the smallest id per digest. Joining on (digest, id) avoids skew from frequent texts."""
    key = get_unused_column_name(df)
    min_ids = (
        df.groupBy(digest_col)
        .agg(F.min(quoted(id_col)).alias(id_col))
        .select(F.struct(digest_col, quoted(id_col)).alias(key))
    )
    joined = df.join(
        min_ids.hint("merge"),
        F.struct(digest_col, quoted(id_col)) == F.col(key),
        "left",
    )
    return joined.withColumn("is_copy", F.col(key).isNull()).drop(digest_col, key)


def audit_filter_orders(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter`` and these counts:

    * ``kept`` and ``removed``: rows remaining after the step, and rows dropped by it;
    * ``redundant``: rows that fail this filter but were removed by an earlier step;
    * ``unique_fails``: rows that fail only this filter;
    * one per entry in ``losses``: rows removed by the step that match that condition, such as a label;
    * ``shapley``: rows removed by this filter, summed over all orderings. Divide by the number of
      orderings to get the filter's Shapley value, its fair share of all removed rows.

    ``failures`` maps each filter name to its rejection condition, and ``filter_order`` joins those names
    with ``separator``. A null condition is treated as false and a null part as the empty string. Duplicate
    rows are all counted, and empty input gives empty output. Only the columns in the conditions are read.
    """
    losses = dict(losses or {})
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(f"give between 1 and {MAX_FILTERS} filters")
    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failures.values())
    )
    cells = df.groupBy(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")
    ).agg(
        F.count("*").alias("size"),
        F.array(*map(F.count_if, losses.values())).cast("array<long>").alias("marked"),
    )
    # Cells are small but expensive to aggregate, so prevent Spark from coalescing partitions by size.
    partitioned = cells.repartition(get_shuffle_partitions(df.sparkSession), "part")
    cells_by_part = partitioned.groupBy("part").agg(
        F.collect_list(F.struct("mask", "size", "marked")).alias("cells")
    )

    aggregator = _FilterOrderAggregator(list(failures), list(losses))
    totals = cells_by_part.select(
        "part", aggregator.total(F.col("cells")).alias("steps")
    )
    steps = totals.select(
        "part", "steps", aggregator.shapley(F.col("steps")).alias("shapley")
    ).select("part", "shapley", F.posexplode("steps").alias("place", "counts"))
    order = aggregator.orders[F.expr(f"int(place DIV {len(failures)})")]
    bit = order[F.col("place") % len(failures)]
    filter_names = F.lit(list(failures))
    return steps.select(
        "part",
        F.array_join(F.transform(order, lambda i: filter_names[i]), separator).alias(
            "filter_order"
        ),
        (F.col("place") % len(failures) + 1).alias("step"),
        "counts.*",
        F.col("shapley")[bit].alias("shapley"),
        filter_names[bit].alias("filter"),
    )


class _FilterOrderAggregator:
    """Builds expressions over flat arrays with one struct of counts per step, grouped by ordering."""

    def __init__(self, filters: Sequence[str], losses: Sequence[str]):
        orders = list(permutations(range(len(filters))))
        self.orders = F.expr(
            f"array({', '.join('array(' + ', '.join(map(str, order)) + ')' for order in orders)})"
        )
        self._filters = len(filters)
        self._steps = len(orders) * len(filters)
        self._losses = len(losses)
        self._names = ("kept", "removed", "redundant", "unique_fails", *losses)
        self._zeros = self._counts([F.lit(0).cast("long")] * len(self._names))

    def _counts(self, values: Sequence[Column]) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, self._names, strict=True)
            )
        )

    def _walk(self, cell: Column, order: Column) -> Column:
        """Return one cell's per-step counts when the filters are applied in the given order."""

        def apply_filter(state: Column, bit: Column) -> Column:
            retained = state["alive"]
            fails = F.bit_get(cell["mask"], bit) == 1
            size = cell["size"]
            weighted_conditions = [
                (retained & ~fails, size),
                (retained & fails, size),
                (~retained & fails, size),
                (fails & (F.bit_count(cell["mask"]) == 1), size),
                *((retained & fails, cell["marked"][i]) for i in range(self._losses)),
            ]
            counts = self._counts(
                [
                    condition.cast("long") * weight
                    for condition, weight in weighted_conditions
                ]
            )
            return F.struct(
                (retained & ~fails).alias("alive"),
                F.array_append(state["steps"], counts).alias("steps"),
            )

        initial_state = F.struct(
            F.lit(True).alias("alive"), F.array_repeat(self._zeros, 0).alias("steps")
        )
        return F.aggregate(
            order, initial_state, apply_filter, lambda state: state["steps"]
        )

    def total(self, cells: Column) -> Column:
        """Sum the counts of all cells elementwise, for every step of every ordering."""

        def add_cell(acc: Column, cell: Column) -> Column:
            cell_counts = F.flatten(
                F.transform(self.orders, lambda order: self._walk(cell, order))
            )
            return F.zip_with(
                acc,
                cell_counts,
                lambda a, b: self._counts([a[name] + b[name] for name in self._names]),
            )

        return F.aggregate(cells, F.array_repeat(self._zeros, self._steps), add_cell)

    def shapley(self, steps: Column) -> Column:
        """Return the number of rows each filter removes, summed over all orderings."""

        def sum_removed(bit: int) -> Column:
            counts = F.zip_with(
                steps,
                F.flatten(self.orders),
                lambda step, i: (i == bit).cast("long") * step["removed"],
            )
            return F.aggregate(
                counts, F.lit(0).cast("long"), lambda acc, removed: acc + removed
            )

        return F.array(*map(sum_removed, range(self._filters)))
