"""Clean laboratory results and match them to admissions.

Labs are by far the largest extract, and unidentified samples share one placeholder id, a hot key. The
as-of joins therefore aggregate results to one row per patient and day before any shuffle: a whole
panel is shuffled as one row, and the row count per id is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import parse_registry_date
from wardstat.functions.sql import literal, quoted
from wardstat.functions.text import (
    parse_decimal,
    trim_whitespace,
    valid_measurement_or_null,
)
from wardstat.operators.bloom import apply_bloom_filter
from wardstat.operators.day_ranges import DAY_RANGE_COLUMN, partition_by_day_range
from wardstat.operators.joins import (
    broadcast_lookup_table,
    compute_num_partitions,
    salted_join,
)
from wardstat.operators.shaping import drop_null_rows
from wardstat.session import scratch_table

# Above this many labs, a wide table is mostly null, so results stay in long format.
_PANEL_LABS = 64

_GAP_DAYS_EXPR = "datediff(sample_date, admission_date)"
# Orders days by distance from admission, breaking ties by the earlier day: 0, -1, +1, -2, +2, ...
_PROXIMITY_ORDER_EXPR = f"2 * abs({_GAP_DAYS_EXPR}) + int({_GAP_DAYS_EXPR} > 0)"
_PROXIMITY_RANK_EXPR = (
    f"row_number() OVER (PARTITION BY id ORDER BY {_PROXIMITY_ORDER_EXPR}) AS _place"
)


@dataclass(frozen=True)
class LabHistory:
    """A batch or streaming labs extract with its analyte lookup table.

    ``sample_date`` may still be a raw registry string, in which case panels parse it once per patient
    and day rather than once per result.
    """

    extract: DataFrame
    analyte_names: DataFrame

    def _parsed(self, lookup_df: DataFrame) -> DataFrame:
        # A non-nullable join key avoids an inferred null filter, which would trim each name twice.
        join_key = F.coalesce(trim_whitespace("analyte"), F.lit(""))
        return (
            self.extract.filter("analyte IS NOT NULL")
            .withColumn("analyte", join_key)
            .join(broadcast_lookup_table(lookup_df), "analyte")
            .withColumn("number", parse_decimal("value_text"))
            .withColumn("lab_value", valid_measurement_or_null("number"))
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        if dict(self.extract.dtypes)["sample_date"] == "date":
            return df
        return df.withColumn("sample_date", parse_registry_date("sample_date"))

    def panel_labs(self) -> list[str] | None:
        """Return the sorted lab names from the lookup table, or ``None`` if there are too many to pivot."""
        names = [
            lab
            for (lab,) in self.analyte_names.select("lab")
            .distinct()
            .head(_PANEL_LABS + 1)
        ]
        return sorted(names) if len(names) <= _PANEL_LABS else None

    def days(self) -> DataFrame:
        """Count the ``results`` per patient and non-null sample date, without reading lab values."""
        counts_df = (
            self._parsed(self.analyte_names)
            .groupBy("id", "sample_date")
            .agg(F.expr("count(*) AS results"))
        )
        return drop_null_rows(self._dated(counts_df), ["sample_date"])

    def results(self) -> DataFrame:
        """Return ``id``, ``sample_date``, ``lab`` and ``lab_value`` for analytes in the lookup table.

        Invalid and negative values become null. Duplicates and null dates are kept.
        """
        return self._dated(
            self._parsed(self.analyte_names).select(
                "id", "sample_date", "lab", "lab_value"
            )
        )

    def distinct_results(self, *, usable_only: bool = False) -> DataFrame:
        """Return deduplicated results with a non-null date and, if ``usable_only``, a non-null value."""
        required_cols = ["sample_date", "lab_value"] if usable_only else ["sample_date"]
        results_df = drop_null_rows(self.results(), required_cols)
        if results_df.isStreaming:
            return results_df.dropDuplicates()
        counts_df = self._dated(self.extract.groupBy("sample_date").count())
        rows_per_day = (
            drop_null_rows(counts_df, ["sample_date"])
            .groupBy(F.unix_date("sample_date"))
            .sum("count")
            .collect()
        )
        return (
            partition_by_day_range(
                results_df, "sample_date", dict(rows_per_day), results_df.columns
            )
            .distinct()
            .drop(DAY_RANGE_COLUMN)
        )

    def panels(self, labs: Sequence[str]) -> DataFrame:
        """Pivot to one row per patient and non-null date, with the minimum valid value of each of ``labs``.

        ``results`` is the day's row count. ``first_lab`` is the day's alphabetically first lab, or null if
        that lab is not in ``labs``; ``first_usable_lab`` is the first of ``labs`` with a non-null value.
        """
        names = sorted(labs)
        # Integer ranks sort like the lab names but allow hash aggregation. The requested labs get
        # odd ranks, and the other labs in the lookup table get the even ranks between them.
        position_expr = (
            f"array_position(sort_array({literal(names)} || array(lab)), lab)"
        )
        rank_expr = f"int(2 * {position_expr} - IF(array_contains({literal(names)}, lab), 1, 2)) AS rank"
        min_value_exprs = [
            F.expr(
                f"min(lab_value) FILTER (WHERE rank = {2 * i + 1}) AS {quoted(name)}"
            )
            for i, name in enumerate(names)
        ]
        min_rank_exprs = {
            "first_lab": "min(rank)",
            "first_usable_lab": "min(rank) FILTER (WHERE lab_value IS NOT NULL AND rank % 2 = 1)",
        }
        first_lab_exprs = [
            F.expr(
                f"IF({min_rank} % 2 = 1, get({literal(names)}, int({min_rank} DIV 2)), NULL) AS {name}"
            )
            for name, min_rank in min_rank_exprs.items()
        ]
        panels_df = (
            self._parsed(self.analyte_names.selectExpr("analyte", rank_expr))
            .groupBy("id", "sample_date")
            .agg(F.expr("count(*) AS results"), *first_lab_exprs, *min_value_exprs)
        )
        return drop_null_rows(self._dated(panels_df), ["sample_date"])


def with_baseline_labs(
    patients_df: DataFrame,
    history: LabHistory,
    labs: Sequence[str],
    *,
    days_after: int = 2,
) -> DataFrame:
    """Add one baseline value column per lab, and ``has_labs`` indicating whether any is non-null.

    The baseline is the admission day's panel. If there is none, it falls back to a single result: the
    alphabetically first lab on the nearest day, up to ``days_after`` days after admission and with
    unlimited lookback. ``patients_df`` must have one row per ``id``.
    """
    panels_df = history.panels(labs).withColumnRenamed("id", "_id")
    nearest_df = (
        patients_df.join(
            panels_df, F.expr(f"id = _id AND {_GAP_DAYS_EXPR} <= {days_after}"), "left"
        )
        .selectExpr("*", _PROXIMITY_RANK_EXPR)
        .filter("_place = 1")
    )
    value_exprs = [
        f"IF(sample_date = admission_date OR first_lab = {literal(lab)}, {quoted(lab)}, NULL) AS {quoted(lab)}"
        for lab in labs
    ]
    # Not derived from the value columns: Spark infers exponentially many constraints from a filter on all of them.
    has_labs = "first_usable_lab IS NOT NULL AND (sample_date = admission_date OR first_usable_lab <=> first_lab)"
    return nearest_df.selectExpr(
        *map(quoted, patients_df.columns), *value_exprs, f"{has_labs} AS has_labs"
    )


def get_baseline_results(
    patients_df: DataFrame, history: LabHistory, *, days_after: int = 2
) -> DataFrame:
    """Return the distinct results underlying ``with_baseline_labs`` in long format, including null values.

    The first pass selects each patient's baseline date without reading lab values. The second filters
    out results from other dates before the shuffle.
    """
    dates_df = scratch_table(
        history.days()
        .join(patients_df.select("id", "admission_date"), "id")
        .filter(f"{_GAP_DAYS_EXPR} <= {days_after}")
        .selectExpr("*", _PROXIMITY_RANK_EXPR)
        .filter("_place = 1")
        .selectExpr(
            "id",
            "admission_date",
            "sample_date",
            f"{_GAP_DAYS_EXPR} AS gap_days",
            "results",
        )
    )
    join_keys = ["id", "sample_date"]
    partitions = compute_num_partitions(
        patients_df.sparkSession, dates_df.agg(F.sum("results")).first()[0] or 0
    )
    return (
        salted_join(
            apply_bloom_filter(history.results(), dates_df, join_keys),
            dates_df,
            join_keys,
            "results",
            partitions=partitions,
        )
        .groupBy(
            *join_keys,
            "admission_date",
            "gap_days",
            F.expr("IF(gap_days = 0, struct(lab, lab_value), NULL)"),
        )
        .agg(F.expr("min(struct(lab, lab_value IS NULL, lab_value)) AS first"))
        .select(
            "id",
            "admission_date",
            "sample_date",
            "gap_days",
            "first.lab",
            "first.lab_value",
        )
    )


def get_nearest_lab_results(
    admissions_df: DataFrame,
    history: LabHistory,
    *,
    days_before: int = 30,
    days_after: int = 2,
) -> DataFrame:
    """Return the nearest valid result for each admission and lab, within a window around the admission date.

    ``admissions_df`` must be unique on ``id`` and ``admission_date``. Dates are binned by the window length
    and the bin is added to the join key, so an admission matches at most two bins of a patient's history,
    regardless of its length.
    """
    bin_days = days_before + days_after + 1
    first_bin, last_bin = (
        f"floor((unix_date(admission_date) + {offset}) / {bin_days})"
        for offset in (-days_before, days_after)
    )
    windows_df = admissions_df.selectExpr(
        "id", "admission_date", f"explode(sequence({first_bin}, {last_bin})) AS block"
    )

    def join_within_window(daily_df: DataFrame) -> DataFrame:
        binned_df = daily_df.withColumn(
            "block", F.expr(f"floor(unix_date(sample_date) / {bin_days})")
        )
        matched_df = windows_df.join(binned_df, ["id", "block"]).filter(
            f"{_GAP_DAYS_EXPR} BETWEEN {-days_before} AND {days_after}"
        )
        return matched_df.withColumn("nearness", F.expr(_PROXIMITY_ORDER_EXPR))

    if labs := history.panel_labs():
        nearest_df = _select_nearest_from_panels(
            join_within_window(history.panels(labs)), labs
        )
    else:
        valid_df = drop_null_rows(history.results(), ["sample_date", "lab_value"])
        daily_min_df = valid_df.groupBy("id", "sample_date", "lab").agg(
            F.expr("min(lab_value) AS lab_value")
        )
        per_lab = join_within_window(daily_min_df).groupBy(
            "id", "admission_date", "lab"
        )
        nearest_df = per_lab.agg(
            F.expr("min(nearness) AS nearness"),
            F.expr("min_by(lab_value, nearness) AS lab_value"),
        )
    gap_expr = "IF(nearness % 2 = 1, 1, -1) * int(nearness DIV 2)"
    return nearest_df.selectExpr(
        *("id", "admission_date", "lab"),
        *(
            f"date_add(admission_date, {gap_expr}) AS sample_date",
            f"{gap_expr} AS gap_days",
            "lab_value",
        ),
    )


def _select_nearest_from_panels(panels_df: DataFrame, labs: Sequence[str]) -> DataFrame:
    nearest_exprs = ", ".join(
        f"struct({literal(lab)} AS lab,"
        f" min(nearness) FILTER (WHERE {lab_col} IS NOT NULL) AS nearness,"
        f" min_by({lab_col}, nearness) FILTER (WHERE {lab_col} IS NOT NULL) AS lab_value)"
        for lab, lab_col in zip(labs, map(quoted, labs), strict=True)
    )
    per_admission_df = panels_df.groupBy("id", "admission_date").agg(
        F.expr(f"array({nearest_exprs}) AS picks")
    )
    return per_admission_df.selectExpr("id", "admission_date", "inline(picks)").filter(
        "lab_value IS NOT NULL"
    )
