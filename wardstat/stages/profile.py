"""Write a full data profile of a table, with data quality alerts to review before modelling."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from wardstat.functions.sql import literal
from wardstat.operators.duplicates import find_duplicate_groups, surplus_rows
from wardstat.operators.frequencies import top_values
from wardstat.operators.joins import local_table
from wardstat.operators.missing_patterns import count_missing_patterns
from wardstat.operators.profile import profile
from wardstat.operators.screening import (
    compute_associations,
    compute_histograms,
    compute_imbalance,
)
from wardstat.session import run_concurrently
from wardstat.sources.store import Store

# A measure raises an alert if its absolute value exceeds its threshold.
ALERT_THRESHOLDS = {
    "duplicates": 0.0,
    "missing": 0.01,
    "constant": 0.0,
    "zeros": 0.01,
    "skewness": 20.0,
    "imbalance": 0.5,
    "association": 0.5,
}

_MEASURE_KEY = ("measure", "column_a", "column_b")
_PAIR_COLUMNS = ("variable_a", "variable_b")


def store_repeated_records(
    store: Store, name: str, patients: DataFrame
) -> tuple[DataFrame, int]:
    """Write the groups of duplicate records, ignoring ``id``, and record the duplicate row count and percentage."""
    duplicate_groups = store.save(
        name, find_duplicate_groups(patients, patients.drop("id").columns)
    )
    row_count, duplicate_count = run_concurrently(
        store.spark, patients.count, partial(surplus_rows, duplicate_groups)
    )
    store.note(
        name,
        {
            "rows": row_count,
            "duplicate_rows": duplicate_count,
            "duplicate_pct": 100 * duplicate_count / row_count if row_count else None,
        },
    )
    return duplicate_groups, duplicate_count


def store_profile(
    store: Store,
    patients: DataFrame,
    numeric_cols: Sequence[str],
    thresholds: Mapping[str, float] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Write the profile tables for all columns except ``id``, and return the measures with an ``alert`` flag.

    Non-date columns outside ``numeric_cols`` are treated as categorical. Table-level and single-column
    measures use empty strings for the unused column names. Undefined measures are null and raise no alert.
    """
    df = patients.drop("id")
    categorical_cols = [
        name
        for name, data_type in df.dtypes
        if name not in numeric_cols and data_type != "date"
    ]
    column_stats, (_, duplicate_count), imbalance, *_ = run_concurrently(
        store.spark,
        lambda: _write_profile_part(
            store, "columns", profile(df), ["column_name"]
        ).collect(),
        partial(store_repeated_records, store, "profile_repeated_records", patients),
        lambda: _write_profile_part(
            store, "imbalance", compute_imbalance(df, categorical_cols), ["variable"]
        ),
        lambda: _write_profile_part(
            store, "top_values", top_values(df, df.columns), ["variable", "place_no"]
        ),
        lambda: store.save(
            "profile_missing_patterns", count_missing_patterns(df, df.columns)
        ),
    )
    ranges = {
        row.column_name: (row.min_value, row.max_value)
        for row in column_stats
        if row.column_name in numeric_cols
    }
    overview = local_table(
        store.spark,
        [
            (
                column_stats[0].n + column_stats[0].missing,
                len(column_stats),
                sum(row.missing for row in column_stats),
                duplicate_count,
            )
        ],
        "n_rows long, n_columns int, missing_cells long, duplicate_rows long",
    )
    associations, *_ = run_concurrently(
        store.spark,
        lambda: _write_profile_part(
            store,
            "associations",
            compute_associations(patients, ranges, categorical_cols),
            _PAIR_COLUMNS,
        ),
        lambda: _write_profile_part(
            store, "histograms", compute_histograms(df, ranges), ["variable", "bin_no"]
        ),
        partial(_write_profile_part, store, "overview", overview, []),
    )

    measure_rows = [
        ("duplicates", "", "", duplicate_count),
        *(
            measure_row
            for row in column_stats
            for measure_row in _derive_measures(row, numeric_cols)
        ),
    ]
    measures = (
        local_table(
            store.spark,
            measure_rows,
            "measure string, column_a string, column_b string, value double",
        )
        .union(imbalance.selectExpr("'imbalance'", "variable", "''", "imbalance"))
        .union(
            associations.selectExpr(
                "'association'", "variable_a", "variable_b", "strength"
            )
        )
    )
    threshold_expr = f"map_from_arrays({literal(thresholds)}, {literal(thresholds.values())})[measure]"
    flagged_measures = measures.selectExpr(
        "*", f"(abs(value) > {threshold_expr}) <=> TRUE AS alert"
    )
    stored_measures = store.save_summary("profile_measures", flagged_measures)
    alerts = stored_measures.filter("alert").selectExpr(
        *_MEASURE_KEY, "value", f"{threshold_expr} AS limit"
    )
    store.report("Profile_Alerts", alerts, _MEASURE_KEY)
    return stored_measures


def _write_profile_part(
    store: Store, part: str, summary: DataFrame, order: Sequence[str]
) -> DataFrame:
    stored_summary = store.save(f"profile_{part}", summary)
    store.report(f"profile_{part}".title(), stored_summary, order)
    return stored_summary


def _derive_measures(stats: Row, numeric_cols: Sequence[str]) -> list[tuple]:
    """Derive a column's data quality measures from its ``profile`` row."""

    def fraction_of_rows(count: int) -> float | None:
        return count / row_count if (row_count := stats.n + stats.missing) else None

    measures = {
        "missing": fraction_of_rows(stats.missing),
        "constant": float(stats.n_distinct == 1),
    }
    if stats.column_name in numeric_cols:
        measures |= {"zeros": fraction_of_rows(stats.zeros), "skewness": stats.skewness}
    return [
        (measure, stats.column_name, "", value) for measure, value in measures.items()
    ]
