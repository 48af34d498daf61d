"""Result types for fitted Cox models."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted
from wardstat.operators.joins import local_table

_DAY_TYPES = {"int64": "bigint", "float32": "float", "float64": "double"}
# Tables with at most this many rows are coalesced to one partition to avoid downstream shuffles.
_SMALL_BASELINE_MAX_DAYS = 10_000


class ModelSampleStats(NamedTuple):
    """Summary of one model's input rows: group key, patient and death counts, and term means."""

    name: object
    patients: int
    deaths: int
    center: np.ndarray


class Baseline(NamedTuple):
    """One stratum's cumulative baseline hazard by day, for a patient at the model's ``center``.

    ``variance`` is the hazard's variance with the coefficients treated as known. ``slope`` is the
    hazard's negative gradient with respect to the coefficients.
    """

    days: np.ndarray
    at_risk: np.ndarray
    deaths: np.ndarray
    cum_hazard: np.ndarray
    variance: np.ndarray
    slope: np.ndarray

    def through(self, days: np.ndarray | int) -> np.ndarray:
        """Return the cumulative hazard on the given days."""
        return np.append(0, self.cum_hazard)[
            np.searchsorted(self.days, days, side="right")
        ]


class StoredBaselines(Mapping):
    """Baselines backed by a ``table`` with one row per stratum and day. A lookup collects only that stratum."""

    def __init__(self, compute: Callable[[], DataFrame]):
        self._compute = compute

    @cached_property
    def table(self) -> DataFrame:
        return self._compute()

    def rows_of(self, stratum: object) -> DataFrame:
        return self.table.filter(F.col("stratum").eqNullSafe(stratum))

    def __getitem__(self, stratum: object) -> Baseline:
        arrow_table = self.rows_of(stratum).drop("stratum").toArrow().sort_by("day")
        if not arrow_table.num_rows:
            raise KeyError(stratum)
        return Baseline(*map(np.array, arrow_table.to_pydict().values()))

    def __iter__(self) -> Iterator[object]:
        return (
            row.stratum
            for row in self.table.select("stratum")
            .distinct()
            .orderBy("stratum")
            .toLocalIterator()
        )

    def __len__(self) -> int:
        return self.table.select("stratum").distinct().count()


@dataclass(frozen=True)
class CoxFit:
    """A fitted Cox model. Terms that are not ``fitted`` have a coefficient of 0.

    ``center`` holds the term means. ``baselines`` has one entry per stratum, keyed by None for an
    unstratified model. If ``converged`` is false, the likelihood usually has no finite maximum.
    """

    terms: tuple[str, ...]
    fitted: np.ndarray
    coef: np.ndarray
    covariance: np.ndarray
    center: np.ndarray
    patients: int = 0
    deaths: int = 0
    loglik_null: float = 0.0
    loglik: float = 0.0
    wald_statistic: float = 0.0
    score_statistic: float = 0.0
    converged: bool = True
    baselines: Mapping[object, Baseline] = field(default_factory=dict)

    @property
    def unfitted_terms(self) -> list[str]:
        """The terms that are constant or collinear with earlier terms."""
        return [
            term
            for term, fitted in zip(self.terms, self.fitted, strict=True)
            if not fitted
        ]

    def baseline_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``stratum`` (as a string) and ``day``, with the other ``Baseline`` fields."""
        if isinstance(self.baselines, StoredBaselines):
            return self.baselines.table.withColumn(
                "stratum", F.col("stratum").cast("string")
            )
        rows = [
            (None if stratum is None else str(stratum), *day_values)
            for stratum, baseline in self.baselines.items()
            for day_values in zip(
                *(column.tolist() for column in baseline), strict=True
            )
        ]
        day_dtype = next(
            (baseline.days.dtype.name for baseline in self.baselines.values()), "int32"
        )
        schema = (
            f"stratum string, day {_DAY_TYPES.get(day_dtype, 'int')}, at_risk bigint, deaths bigint,"
            " cum_hazard double, variance double, slope array<double>"
        )
        baseline_df = local_table(spark, rows, schema)
        return (
            baseline_df.coalesce(1)
            if len(rows) <= _SMALL_BASELINE_MAX_DAYS
            else baseline_df
        )

    def hazard_through(self, stratum: object, day: float) -> float | None:
        """Return the cumulative hazard at ``center`` on the given day, or None if the stratum had no patients."""
        if isinstance(self.baselines, StoredBaselines):
            cum_hazard_expr = F.expr(f"max(IF(day <= {literal(day)}, cum_hazard, 0))")
            return self.baselines.rows_of(stratum).agg(cum_hazard_expr).first()[0]
        return (
            self.baselines[stratum].through(day) if stratum in self.baselines else None
        )

    def linear_predictor(self, reference: np.ndarray | None = None) -> str:
        """Return a SQL expression for a row's log hazard ratio relative to ``reference`` (default: ``center``)."""
        reference = self.center if reference is None else reference
        return " + ".join(
            f"{literal(coef)} * ({quoted(term)} - {literal(value)})"
            for term, coef, value in zip(self.terms, self.coef, reference, strict=True)
        )
