"""Cox likelihoods and baselines built on ``time_ranges``. The driver collects only one small aggregate per model."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.ranks import Tally
from wardstat.operators.survival.efron import Likelihood, compute_hazard_increments
from wardstat.operators.survival.fits import ModelSampleStats, StoredBaselines
from wardstat.operators.survival.newton import LikelihoodEvaluation
from wardstat.operators.survival.time_ranges import StratumSegment, TimeRanges
from wardstat.session import scratch_table


class RangePartitionedLikelihood:
    """Per-model partial likelihoods over rows with ``_model``, ``_stratum``, ``_day``, ``_died`` and term columns."""

    def __init__(self, rows: DataFrame, terms: Sequence[str]):
        means = F.array(*(F.expr(f"avg(double({quoted(term)}))") for term in terms))
        model_stats = (
            rows.groupBy("_model")
            .agg(F.count("*"), F.sum("_died"), means)
            .toArrow()
            .sort_by("_model")
        )
        self.models = [
            ModelSampleStats(*row[:3], np.array(row[3]))
            for row in zip(*model_stats.to_pydict().values())
        ]
        self.magnitudes: list[np.ndarray] = []
        model_indices = model_stats.select(["_model"]).append_column(
            "_number", pa.array(range(len(model_stats)), pa.int32())
        )
        indexed_df = rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(model_indices)), "_model"
        )
        centers = np.array([model.center for model in self.models])
        patient_count = sum(model.patients for model in self.models)
        self._ranges = TimeRanges(
            indexed_df.withColumn("_weight", F.lit(1.0)), terms, centers, patient_count
        )

    def at(self, coefs: np.ndarray) -> list[LikelihoodEvaluation]:
        """Evaluate every model at its row of ``coefs``. The first call must use all-zero coefficients."""
        totals = self._ranges.totals(
            coefs, lambda segment: segment.likelihood(coefs[segment.number]).flat()
        )
        likelihoods = [Likelihood.from_flat(total, coefs.shape[1]) for total in totals]
        self.magnitudes = self.magnitudes or [
            likelihood.magnitudes for likelihood in likelihoods
        ]
        return [
            LikelihoodEvaluation(coef, *likelihood[:3], [])
            for coef, likelihood in zip(coefs, likelihoods, strict=True)
        ]

    def baselines(
        self, evaluations: Sequence[LikelihoodEvaluation], stratified: bool
    ) -> list[StoredBaselines]:
        """Return each model's baselines at its evaluated coefficients. All are computed together on first access."""
        get_baseline_table = cache(
            lambda: self._baseline_table(
                np.array([evaluation.coef for evaluation in evaluations]), stratified
            )
        )
        return [
            StoredBaselines(
                lambda model_index=model_index: get_baseline_table()
                .filter(f"number = {model_index}")
                .drop("number")
            )
            for model_index in range(len(evaluations))
        ]

    def _baseline_table(self, coefs: np.ndarray, stratified: bool) -> DataFrame:
        slope_cols = [f"slope{index}" for index in range(coefs.shape[1])]
        sum_cols = ["hazard", "variance", *slope_cols]

        def iter_hazard_increments(
            segments: Iterable[StratumSegment],
        ) -> Iterator[dict]:
            for segment in segments:
                keys = {
                    "number": np.full(len(segment.days), segment.number),
                    "stratum": pa.repeat(segment.stratum, len(segment.days)),
                }
                counts = {
                    "value": segment.days,
                    "at_risk": segment.at_risk,
                    "deaths": segment.deaths,
                }
                yield keys | counts | dict(
                    zip(
                        sum_cols,
                        np.column_stack(
                            compute_hazard_increments(segment.sums, segment.deaths)
                        ).T,
                    )
                )

        stratum_type, day_type = map(self._ranges.column_type, ("_stratum", "_day"))
        schema = f"number long, stratum {stratum_type}, value {day_type}, at_risk long, deaths long, "
        increments = Tally.store(
            self._ranges.map(
                coefs,
                iter_hazard_increments,
                schema + ", ".join(f"{name} double" for name in sum_cols),
            )
        )
        return scratch_table(
            increments.running_totals(["number", "stratum"], sum_cols).selectExpr(
                *(
                    "number",
                    "stratum" if stratified else "string(NULL) AS stratum",
                    "value AS day",
                ),
                *(
                    "at_risk",
                    "deaths",
                    "hazard_through AS cum_hazard",
                    "variance_through AS variance",
                ),
                f"array({', '.join(f'{name}_through' for name in slope_cols)}) AS slope",
            )
        )
