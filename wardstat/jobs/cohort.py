"""Jobs that build the cohort, prepare it for analysis and keep it up to date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators.doses import DOSE_HISTORY_COLUMNS
from wardstat.operators.shaping import union_tables
from wardstat.plans.analysis import (
    Analysis,
    assign_age_subcohorts,
    build_attrition_table,
    with_immunisation,
)
from wardstat.plans.cohort import Cohort
from wardstat.plans.protocol import DEFAULT_PROTOCOL, LABS, Protocol
from wardstat.session import run_concurrently
from wardstat.sources.csv_text import read_csv_text
from wardstat.sources.registry import Paths, Registry
from wardstat.sources.store import Store
from wardstat.stages.cohort import (
    delivery_state,
    load_cohort,
    refresh_cohort,
    seal_cohort,
    store_analysis_table,
    store_cohort,
    store_imported_cohort,
    store_imputed_cohort,
    store_study_cohort,
)


def cohort_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    with_labs: bool = False,
    paths: Paths = None,
) -> DataFrame:
    """Build the cohort from the extracts: one row per eligible adult, with their latest stay."""
    store = Store(spark, output_dir).variant(with_labs=with_labs)
    return store_cohort(
        store, Registry(spark, data_dir, paths), protocol, with_labs=with_labs
    )


def cohort_build_with_labs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Build the cohort of patients with baseline labs, winsorising the lab values."""
    return cohort_build(
        spark, data_dir, output_dir, protocol, with_labs=True, paths=paths
    )


def cohort_csv_import(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Import a cohort from CSV and store it as input for ``study_cohort``."""
    return store_imported_cohort(
        Store(spark, output_dir), read_csv_text(spark, csv_path, ",")
    )


def cohort_impute_labs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Impute missing lab values from the other labs, and store the imputed cohort."""
    cohort = Cohort.read(spark, data_dir, protocol, with_labs=True, paths=paths).table
    imputed = store_imputed_cohort(
        Store(spark, output_dir).variant(with_labs=True, imputed=True), cohort
    )
    return imputed.selectExpr("id", "cells_imputed", *LABS)


def study_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Prepare the stored cohort for analysis, building it first if ``output_dir`` has none.

    Drops the pre-vaccination waves and moves hospital and province to a separate table. Rejects a stored
    cohort built with a different protocol or from files other than those currently in ``data_dir``.
    """
    registry = Registry(spark, data_dir, paths)
    store = Store(spark, output_dir)
    if (
        store.completed_at("cohort") is None
        and store.variant(with_labs=True).completed_at("cohort") is not None
    ):
        store = store.variant(with_labs=True)
    if store.completed_at("cohort") is None:
        store.save("cohort", Cohort.read(spark, data_dir, protocol, paths=paths).table)
        seal_cohort(store, protocol, delivery_state(registry, with_labs=False))
    return store_study_cohort(store, load_cohort(store, registry, protocol))


def analysis_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    with_labs: bool = False,
) -> DataFrame:
    """Build the survival model input: censored follow-up times, with upper outliers removed."""
    analysis = Analysis.read(spark, data_dir, protocol, with_labs=with_labs)
    return store_analysis_table(
        Store(spark, output_dir).variant(with_labs=with_labs), analysis
    )


def analysis_table_with_labs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Build the survival model input for patients with labs, using that subset's own outlier threshold."""
    return analysis_table(spark, data_dir, output_dir, protocol, with_labs=True)


def attrition_funnel(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Count the records removed at each exclusion step, for the cohorts with and without labs."""
    candidates = Cohort.read(
        spark, data_dir, protocol, with_labs=True, needing=()
    ).candidates

    def build_funnel(variant: str, with_labs: bool) -> DataFrame:
        attrition = build_attrition_table(candidates, protocol, with_labs=with_labs)
        return attrition.selectExpr(f"'{variant}' AS variant", "*")

    return union_tables(
        run_concurrently(
            spark,
            partial(build_funnel, "labs_off", False),
            partial(build_funnel, "labs_on", True),
        )
    )


def followup_outliers(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the patients excluded as follow-up outliers, with the threshold applied."""
    outliers = Analysis.read(spark, data_dir, protocol, needing=["id"]).outliers
    return outliers.select("id", "hospital_outcome", "followup_days", "limit_days")


def immunisation_strata(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Assign each analysed patient an immunisation stratum based on dose count and recency."""
    patients = Analysis.read(
        spark, data_dir, protocol, needing=["id", *DOSE_HISTORY_COLUMNS]
    ).patients
    return with_immunisation(patients, protocol).selectExpr(
        "id", "num_shots AS valid_doses", "days_since_dose", "immunisation AS stratum"
    )


def age_subcohorts(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Assign each analysed patient to every matching age subcohort eligible for vaccination at admission."""
    patients = Analysis.read(spark, data_dir, protocol, needing=["id"]).patients
    return assign_age_subcohorts(patients, protocol).select(
        "id", "subcohort", "age", "admission_date"
    )


def cohort_refresh_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Upsert a newer delivery into the cohort stored in ``output_dir``, and return the changes."""
    cohort = Cohort.read(spark, data_dir, protocol, paths=paths).table
    return refresh_cohort(Store(spark, output_dir), cohort)
