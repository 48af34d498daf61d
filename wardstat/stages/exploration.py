"""Persist the exploratory analysis that precedes modelling: normality tests and chart data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.durations import describe, histogram, kernel_density
from wardstat.operators.rank_tests import normality_tests
from wardstat.operators.shaping import OVERALL, melt, union_tables, with_overall
from wardstat.plans.analysis import Analysis, with_outcome_stratum
from wardstat.plans.protocol import NUMERIC_COLUMNS, Protocol
from wardstat.session import run_concurrently
from wardstat.sources.store import Store

_STAGES = ("untrimmed", "trimmed")
_GROUP_KEYS = ["stage", "stratum"]


def store_exploration(store: Store, study: DataFrame, protocol: Protocol) -> DataFrame:
    """Save each exploratory result as its own table and return their union in long format."""
    analysis = Analysis(study, protocol)
    untrimmed_df = with_outcome_stratum(analysis.untrimmed)
    by_stage_df = with_outcome_stratum(analysis.by_stage)
    result_dfs = run_concurrently(
        store.spark,
        partial(_store_normality, store, study),
        partial(_store_mortality, store, untrimmed_df),
        partial(_store_summary, store, by_stage_df),
        partial(_store_histogram, store, untrimmed_df),
        partial(_store_densities, store, by_stage_df),
        partial(_store_outliers, store, with_outcome_stratum(analysis.outliers)),
    )
    return union_tables(result_dfs)


def _to_report_rows(
    df: DataFrame,
    report_name: str,
    item_column: str,
    value_column: str,
    at_day: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{report_name}' AS report",
        "stage" if "stage" in df.columns else f"'{_STAGES[0]}' AS stage",
        "stratum" if "stratum" in df.columns else f"'{OVERALL}' AS stratum",
        f"string({item_column}) AS item",
        f"double({at_day}) AS at_day",
        f"double({value_column}) AS value",
    )


def _store_normality(store: Store, study: DataFrame) -> DataFrame:
    stored_df = store.save_summary(
        "normality_screen", normality_tests(study, NUMERIC_COLUMNS)
    )
    store.report("Normality_Screen", stored_df, ["variable", "standardised"])
    unstandardised_df = stored_df.filter("NOT standardised")
    test_results = sorted(unstandardised_df.select("variable", "is_normal").collect())
    outcomes = {"normal": True, "non_normal": False, "untested": None}
    variables_by_outcome = {
        name: [variable for variable, is_normal in test_results if is_normal is outcome]
        for name, outcome in outcomes.items()
    }
    store.note("normality", variables_by_outcome)
    return _to_report_rows(unstandardised_df, "normality", "variable", "statistic")


def _store_mortality(store: Store, patients: DataFrame) -> DataFrame:
    counts_df = patients.groupBy("stratum").agg(F.expr("count(*) AS n"))
    stored_df = store.save_summary(
        "mortality", counts_df.selectExpr("*", "100D * n / sum(n) OVER () AS pct")
    )
    store.report("Chart_Mortality", stored_df, ["stratum"])
    return _to_report_rows(
        melt(stored_df, ["n", "pct"], "double", ["stratum"]),
        "mortality",
        "variable",
        "value",
    )


def _store_summary(store: Store, patients: DataFrame) -> DataFrame:
    summary_df = describe(
        with_overall(patients, "stratum"), "followup_days", _GROUP_KEYS
    )
    stored_df = store.save_summary(
        "followup_summary",
        summary_df.withColumnsRenamed({"min": "min_days", "max": "max_days"}),
    )
    store.report("Followup_Summary", stored_df, _GROUP_KEYS)
    return _to_report_rows(
        melt(stored_df, stored_df.drop(*_GROUP_KEYS).columns, "double", _GROUP_KEYS),
        "summary",
        "variable",
        "value",
    )


def _store_histogram(store: Store, patients: DataFrame) -> DataFrame:
    stored_df = store.save_summary(
        "followup_histogram", histogram(patients, "followup_days", ["stratum"])
    )
    store.report("Chart_Followup_Histogram", stored_df, ["stratum", "bin_no"])
    return _to_report_rows(stored_df, "histogram", "bin_no", "n", at_day="bin_low")


def _store_densities(store: Store, patients: DataFrame) -> DataFrame:
    density_df = kernel_density(
        patients, "followup_days", _GROUP_KEYS
    ).withColumnRenamed("position", "grid_day")
    stored_df = store.save_summary("followup_density", density_df)
    for stage in _STAGES:
        violin_df = stored_df.filter(f"stage = '{stage}'").drop("stage")
        store.report(
            f"Chart_Violin_{stage.title()}", violin_df, ["stratum", "point_no"]
        )
    return _to_report_rows(
        stored_df, "density", "point_no", "density", at_day="grid_day"
    )


def _store_outliers(store: Store, outliers: DataFrame) -> DataFrame:
    stored_df = store.save(
        "followup_outliers",
        outliers.select("id", "stratum", "followup_days", "limit_days"),
    )
    return _to_report_rows(
        stored_df, "outliers", "id", "limit_days", at_day="followup_days"
    )
