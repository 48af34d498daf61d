"""Exact ranks and quantiles at any scale.

All computations start from a tally, the count of each distinct value. It is partially aggregated
before the shuffle, so heavy ties cause no skew. A tally too large for one task is range-partitioned
by value, and a small table of offsets gives the number of values that precede each partition.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.joins import get_max_broadcast_rows, get_max_task_rows
from wardstat.session import materialise


def separate_null_counts(counts: DataFrame) -> DataFrame:
    """Move the count of a null ``value`` from ``n`` to ``missing``, so that nulls are not ranked."""
    return counts.withColumns(
        {
            "n": F.expr("IF(value IS NULL, 0, n)"),
            "missing": F.expr("IF(value IS NULL, n, 0)"),
        }
    )


@dataclass(frozen=True)
class Tally:
    """A materialised frequency table of at most ``size`` rows, with a ``value`` and count columns such as ``n``."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, counts: DataFrame) -> "Tally":
        """Materialise a table of counts and record its row count."""
        observation = Observation()
        materialised = materialise(
            counts.observe(observation, F.expr("count(*) AS size"))
        )
        size = observation.get["size"]
        # Coalesce a small tally to one partition so that later steps need no shuffle.
        return cls(
            (
                materialised.coalesce(1)
                if size <= get_max_broadcast_rows(counts.sparkSession)
                else materialised
            ),
            size,
        )

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], value_column: str = "value"
    ) -> "Tally":
        """Count the occurrences of each non-null value of one column within groups."""
        non_null_rows = df.filter(f"{quoted(value_column)} IS NOT NULL")
        groups = non_null_rows.groupBy(*by, F.expr(f"{quoted(value_column)} AS value"))
        return cls.store(groups.agg(F.expr("count(*) AS n")))

    def running_totals(
        self, by: Sequence[str], count_columns: Sequence[str] = ("n",)
    ) -> DataFrame:
        """Add a running total and a group total of each count column, grouped by ``by``.

        ``<count>_through`` sums up to and including the row's value; ``<count>_total`` sums the whole group.
        """
        num_partitions = math.ceil(
            self.size / get_max_task_rows(self.rows.sparkSession)
        )
        if num_partitions > 1:
            return _compute_sliced_running_totals(
                self.rows, by, count_columns, num_partitions
            )
        partition_clause = f"PARTITION BY {', '.join(map(quoted, by))}"
        return self.rows.selectExpr(
            "*",
            *(
                f"sum({n}) OVER ({partition_clause} ORDER BY value) AS {n}_through"
                for n in count_columns
            ),
            *(
                f"sum({n}) OVER ({partition_clause}) AS {n}_total"
                for n in count_columns
            ),
        )


def _compute_sliced_running_totals(
    df: DataFrame, by: Sequence[str], count_columns: Sequence[str], num_partitions: int
) -> DataFrame:
    # Range boundaries are sampled, so materialise the partitions before reading them twice.
    partitioned = materialise(
        df.repartitionByRange(num_partitions, *by, "value").withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keys = ", ".join(map(quoted, by))
    partition_clause = f"PARTITION BY {keys}"
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(F.expr(f"sum({n}) AS {n}") for n in count_columns))
        .selectExpr(
            f"struct({keys}, _slice) AS _part",
            *(
                f"sum({n}) OVER ({partition_clause} ORDER BY _slice) - {n} AS {n}_through"
                for n in count_columns
            ),
            *(
                f"sum({n}) OVER ({partition_clause}) AS {n}_total"
                for n in count_columns
            ),
        )
    )
    running_total_exprs = {
        f"{n}_through": F.expr(
            f"{n}_through + sum({n}) OVER (PARTITION BY _part ORDER BY value)"
        )
        for n in count_columns
    }
    return (
        partitioned.withColumn("_part", F.expr(f"struct({keys}, _slice)"))
        .join(offsets, "_part")
        .withColumns(running_total_exprs)
        .drop("_part", "_slice")
    )


def interpolated_quantile(probability: float) -> str:
    """Return a SQL aggregate over running totals for the value at position ``probability * (n - 1)``.

    The position is a decimal, so a quantile that falls on a value is exactly that value.
    """
    position = f"{probability:.12f}BD * (n_total - 1)"
    lower = f"min(IF(n_through > floor({position}), double(value), NULL))"
    upper = f"min(IF(n_through > ceil({position}), double(value), NULL))"
    return f"{lower} + ({upper} - {lower}) * max(double(({position}) % 1))"


def compute_quantiles(
    tally: Tally, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column per entry in ``probabilities``."""
    quantile_exprs = [
        F.expr(f"{interpolated_quantile(probability)} AS {quoted(name)}")
        for name, probability in probabilities.items()
    ]
    return tally.running_totals(by).groupBy(*by).agg(*quantile_exprs)
