"""Distributed risk sets, for data with too many strata or distinct times to aggregate on one node.

Patients are sorted once by model, stratum and time, and split into *ranges* of bounded size regardless
of key boundaries. Each range evaluates the times that begin in it. Its only input from other ranges is a
*carry*: the summed moments of the later patients in its last stratum and, separately, of those who die
at its last time. A first scan aggregates each range, a window per matrix cell accumulates those partial
sums from the end of each stratum, and a second scan cogroups them with the ranges. The ranges are
bucketed, so patients are never reshuffled, and neither a stratum nor a tied time has to fit in one task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.blocks import as_matrix
from wardstat.operators.joins import get_max_task_rows
from wardstat.operators.survival.efron import Likelihood, evaluate_risk_sets
from wardstat.session import scratch_table
from wardstat.sources.buckets import Bucketing

_SLOT_KEYS = ("_number", "_stratum", "_day")
# Evaluating a range holds about 20 arrays of its size in memory, so this limits a task to roughly 80 MB.
_VALUES_PER_RANGE = 500_000


class StratumSegment:
    """The ``days`` of one stratum that begin in one range, with ``v = [1, *centred terms]`` for each patient.

    ``sums[day, died]`` is the sum of v weighted by relative risk. Patients in later ranges are treated as
    exiting on the segment's last day, which keeps them in the same risk sets.
    """

    def __init__(
        self,
        patients: pa.RecordBatch,
        rows: np.ndarray,
        risks: np.ndarray,
        carry: np.ndarray,
    ):
        self.number = patients["_number"][0].as_py()
        self.stratum = patients["_stratum"][0]
        day = patients["_day"].to_numpy()
        self._died = patients["_died"].to_numpy()
        self.days, first_indices, self._slot = np.unique(
            day, return_index=True, return_inverse=True
        )
        self.weights = patients["_weight"].to_numpy()[first_indices]
        self._rows = rows
        self._risks = risks
        self._carry = carry

        cells, starts, sizes = np.unique(
            2 * self._slot + self._died, return_index=True, return_counts=True
        )
        self.sums, counts = np.zeros((len(self.days), 2, rows.shape[1])), np.zeros(
            (len(self.days), 2), np.int64
        )
        self.sums[cells // 2, cells % 2] = np.add.reduceat(
            risks[:, None] * rows, starts
        )
        self.sums[-1] += carry[:, 1]
        counts.flat[cells] = sizes
        counts[-1] += carry[:, 0, 0].astype(np.int64)
        self.deaths = counts[:, 1]
        self.at_risk = counts[::-1].sum(axis=1).cumsum()[::-1]

    def likelihood(self, coef: np.ndarray, power: int = 0) -> Likelihood:
        """Return this segment's likelihood contribution, with each day's weight raised to ``power``."""
        weights = self.weights**power
        risk_sets = evaluate_risk_sets(self.sums, self.deaths, weights)
        event_sums = (weights[self._slot] * self._died) @ self._rows + weights[
            -1
        ] * self._carry[1, 0]
        local_moments = (
            self._rows.T * (self._risks * risk_sets.exposure[self._slot, self._died])
        ) @ self._rows
        return risk_sets.likelihood(
            coef,
            event_sums[1:],
            local_moments + np.tensordot(risk_sets.exposure[-1], self._carry[:, 1:], 1),
        )


class TimeRanges:
    """Patients range-partitioned by model, stratum and time.

    Expects ``_number`` (model index), ``_stratum``, ``_day``, ``_died``, ``_weight`` (per day) and term columns.
    """

    def __init__(
        self, rows: DataFrame, terms: Sequence[str], centers: np.ndarray, patients: int
    ):
        spark = rows.sparkSession
        target_size = math.ceil(patients / spark.sparkContext.defaultParallelism / 2)
        range_size = min(
            target_size, get_max_task_rows(spark), _VALUES_PER_RANGE // (len(terms) + 1)
        )
        columns = [*_SLOT_KEYS, "_died", "_weight", *map(quoted, terms)]
        # The partition id key lets even a single time spread over many tasks. Sorting by every column
        # keeps the range boundaries deterministic when a task is retried.
        partitioned_df = rows.select(*columns).repartitionByRange(
            *_SLOT_KEYS, F.spark_partition_id()
        )
        sorted_df = partitioned_df.sortWithinPartitions(*columns).withColumn(
            "_place", F.monotonically_increasing_id()
        )
        ranged_df = sorted_df.withColumn("_range", F.expr(f"_place DIV {range_size}"))
        self._patients = Bucketing.for_rows(spark, "_range", patients).scratch_table(
            ranged_df
        )
        self._edges = scratch_table(_edges(self._patients))
        self._terms, self._centers = list(terms), centers

    def column_type(self, name: str) -> str:
        return dict(self._patients.dtypes)[name]

    def totals(
        self, coefs: np.ndarray, segment_fn: Callable[[StratumSegment], np.ndarray]
    ) -> np.ndarray:
        """Sum the vectors returned by ``segment_fn`` over each model's segments, evaluated at its row of ``coefs``."""

        def sum_by_model(segments: Iterable[StratumSegment]) -> Iterator[dict]:
            for model_index, model_segments in groupby(
                segments, key=attrgetter("number")
            ):
                total = sum(map(segment_fn, model_segments))
                yield {
                    "number": np.full(len(total), model_index),
                    "cell": np.arange(len(total)),
                    "part": total,
                }

        partial_sums_df = self.map(
            coefs, sum_by_model, "number long, cell long, part double"
        )
        totals = (
            partial_sums_df.groupBy("number", "cell")
            .agg(F.sum("part").alias("total"))
            .toArrow()
        )
        sorted_totals = totals.sort_by([("number", "ascending"), ("cell", "ascending")])
        return sorted_totals["total"].to_numpy().reshape(len(coefs), -1)

    def map(
        self,
        coefs: np.ndarray,
        range_fn: Callable[[Iterable[StratumSegment]], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply ``range_fn`` to each range's segments and return the resulting columns as a DataFrame."""
        terms, centers = self._terms, self._centers

        def compute_partial_sums(patients: pa.Table) -> pa.Table:
            with np.errstate(all="ignore"):
                return _RangePartition(patients, terms, centers, coefs).offer()

        def evaluate_range(patients: pa.Table, offsets: pa.Table) -> pa.Table:
            with np.errstate(all="ignore"):
                tables = list(
                    map(
                        pa.table,
                        range_fn(
                            _RangePartition(patients, terms, centers, coefs).stretches(
                                offsets
                            )
                        ),
                    )
                )
            return pa.concat_tables(tables).combine_chunks() if tables else pa.table({})

        grouped_by_range = self._patients.groupBy("_range")
        partial_sums_df = grouped_by_range.applyInArrow(
            compute_partial_sums, "_range long, cell long, later double, tied double"
        )
        return grouped_by_range.cogroup(
            _compute_range_offsets(partial_sums_df, self._edges).groupBy("_range")
        ).applyInArrow(evaluate_range, schema)


def _edges(patients: DataFrame) -> DataFrame:
    """Return two rows per range, holding its first and last (model, stratum, day) keys.

    ``began_earlier`` flags ranges whose first key also occurs in an earlier range.
    """
    sort_key = F.struct(*_SLOT_KEYS)
    bounds_df = patients.groupBy("_range").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    unpivoted_df = bounds_df.selectExpr(
        "_range", "stack(2, FALSE, first, TRUE, last) AS (is_last, slot)"
    )
    flagged_df = unpivoted_df.selectExpr(
        "*", "min(_range) OVER (PARTITION BY slot) < _range AS began_earlier"
    )
    began_earlier_sql = "any(began_earlier) OVER (PARTITION BY _range) AS began_earlier"
    return flagged_df.selectExpr("_range", "is_last", "slot.*", began_earlier_sql)


def _compute_range_offsets(
    partial_sums_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Accumulate the partial sums of later ranges. Each range contributes at its first key and reads at its last."""

    def reverse_cumsum_sql(name: str, *keys: str) -> str:
        window_sql = "ORDER BY _range DESC, is_last DESC ROWS UNBOUNDED PRECEDING"
        return f"sum(IF(is_last, 0, {name})) OVER (PARTITION BY cell, {', '.join(keys)} {window_sql}) AS {name}"

    sum_exprs = reverse_cumsum_sql("later", *_SLOT_KEYS[:2]), reverse_cumsum_sql(
        "tied", *_SLOT_KEYS
    )
    return (
        partial_sums_df.join(edges_df, "_range")
        .selectExpr("_range", "cell", "is_last", "began_earlier", *sum_exprs)
        .filter("is_last")
    )


class _RangePartition:
    """The sorted patients of one range, with their relative risks."""

    def __init__(
        self,
        patients: pa.Table,
        terms: Sequence[str],
        centers: np.ndarray,
        coefs: np.ndarray,
    ):
        (self._patients,) = patients.sort_by("_place").combine_chunks().to_batches()
        model_index, stratum, day = (self._patients[name] for name in _SLOT_KEYS)
        centred = as_matrix(self._patients.select(terms).columns) - centers[model_index]
        self._rows = np.column_stack([np.ones(len(centred)), centred])
        self._risks = np.exp(np.einsum("ij,ij->i", centred, coefs[model_index]))
        is_boundary = pc.or_(
            pc.not_equal(model_index[1:], model_index[:-1]),
            pc.not_equal(stratum[1:], stratum[:-1]),
        )
        self._ends = [*np.flatnonzero(is_boundary) + 1, len(centred)]
        self._first_slot = np.count_nonzero(pc.equal(day[: self._ends[0]], day[0]))

    def _moments(self, indices: np.ndarray | slice) -> np.ndarray:
        """Stack the sum of v on top of the risk-weighted sum of vv' and flatten the result."""
        rows = self._rows[indices]
        return np.vstack(
            [rows.sum(axis=0), (rows.T * self._risks[indices]) @ rows]
        ).ravel()

    def offer(self) -> pa.Table:
        """Return the moments of the first stratum and of the deaths at its first time, one row per matrix cell."""
        later_moments = self._moments(slice(self._ends[0]))
        tied_moments = self._moments(
            np.flatnonzero(self._patients["_died"][: self._first_slot])
        )
        range_ids = pa.repeat(self._patients["_range"][0], len(later_moments))
        return pa.table(
            {
                "_range": range_ids,
                "cell": np.arange(len(later_moments)),
                "later": later_moments,
                "tied": tied_moments,
            }
        )

    def stretches(self, offsets: pa.Table) -> Iterator[StratumSegment]:
        cells = offsets.sort_by("cell")
        later_moments, tied_moments = (
            cells[name].to_numpy().reshape(-1, self._rows.shape[1])
            for name in ("later", "tied")
        )
        carry = np.array([later_moments - tied_moments, tied_moments])
        starts = [
            self._first_slot if cells["began_earlier"][0].as_py() else 0,
            *self._ends[:-1],
        ]
        for row_slice in map(slice, starts, self._ends):
            if row_slice.start < row_slice.stop:
                segment_carry = (
                    carry if row_slice.stop == len(self._rows) else np.zeros_like(carry)
                )
                yield StratumSegment(
                    self._patients[row_slice],
                    self._rows[row_slice],
                    self._risks[row_slice],
                    segment_carry,
                )
