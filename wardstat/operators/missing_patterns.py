"""Missing-data patterns: the sets of columns that are null together.

Rows are counted by *pattern*, the set of their null columns. The number of rows where at least a pattern's columns
are null is then a sum over its supersets, computed without comparing patterns pairwise. Each pattern is encoded as
a bitmask split into digits of six columns. One digit at a time, counts are propagated to the subsets of that digit,
pruned to prefixes of observed patterns. Counts are aggregated after each digit, so all patterns share the work.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted
from wardstat.operators.joins import get_max_broadcast_rows
from wardstat.operators.ranks import Tally

_COLUMNS_PER_DIGIT = 6


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per observed missing-data pattern, however rare.

    ``null_columns`` lists the pattern's columns sorted by name. ``n`` counts the rows with exactly this pattern,
    ``pct`` is their percentage of all rows, and ``null_together`` counts rows where at least these columns are null.
    """
    total_rows, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in columns)
    ).first()
    columns_with_nulls = sorted(
        name
        for name, count in zip(columns, non_null_counts, strict=True)
        if count < total_rows
    )
    columns_by_digit = {
        f"digit{i}": names
        for i, names in enumerate(
            list(batched(columns_with_nulls, _COLUMNS_PER_DIGIT)) or [()]
        )
    }

    def null_bitmask_expr(names: Sequence[str]) -> str:
        return " + ".join(
            [
                "0",
                *(
                    f"IF({quoted(name)} IS NULL, {1 << bit}, 0)"
                    for bit, name in enumerate(names)
                ),
            ]
        )

    bitmasks = df.selectExpr(
        *(
            f"{null_bitmask_expr(names)} AS {digit}"
            for digit, names in columns_by_digit.items()
        )
    )
    patterns = Tally.store(
        bitmasks.groupBy(*columns_by_digit).agg(F.expr("count(*) AS n"))
    )
    null_column_exprs = (
        f"IF(getbit({digit}, {bit}) = 1, {literal(name)}, NULL)"
        for digit, names in columns_by_digit.items()
        for bit, name in enumerate(names)
    )
    return patterns.rows.join(
        _compute_superset_sums(patterns, list(columns_by_digit)), list(columns_by_digit)
    ).selectExpr(
        f"array_compact(CAST(array({', '.join(null_column_exprs)}) AS ARRAY<STRING>)) AS null_columns",
        *("n", f"100D * n / {total_rows} AS pct", "null_together"),
    )


def _compute_superset_sums(patterns: Tally, digits: Sequence[str]) -> DataFrame:
    """Sum the counts of each pattern's supersets, one digit at a time.

    After each iteration, the processed digits form a prefix of an observed pattern, and the remaining digits
    are still those of the counted rows.
    """
    spark = patterns.rows.sparkSession
    sums = patterns.rows.withColumnRenamed("n", "null_together")
    for prefix_length, digit in enumerate(digits, 1):
        prefixes = patterns.rows.select(*digits[:prefix_length]).distinct()
        if min(
            patterns.size, 1 << _COLUMNS_PER_DIGIT * prefix_length
        ) <= get_max_broadcast_rows(spark):
            prefixes = F.broadcast(prefixes)
        # The explode multiplies the row count, so repartition first even if the input is small.
        repartitioned = sums.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *digits
        )
        subsets = repartitioned.selectExpr(
            "*", f"explode(sequence(0, {digit})) AS subset"
        ).filter(f"subset & {digit} = subset")
        matched = subsets.withColumn(digit, F.col("subset")).join(
            prefixes, digits[:prefix_length], "left_semi"
        )
        sums = matched.groupBy(*digits).agg(
            F.sum("null_together").alias("null_together")
        )
    return sums
