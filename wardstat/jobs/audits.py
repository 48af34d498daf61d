"""Data quality jobs that audit a registry delivery before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators.keys import missing_records, reconcile_keys
from wardstat.operators.quality import (
    date_audit,
    icu_days_audit,
    lab_value_audit,
    monthly_patients,
    null_profile,
    repeat_stay_share,
)
from wardstat.operators.shaping import union_tables
from wardstat.operators.stays import clean_stays
from wardstat.plans.cohort import Cohort
from wardstat.plans.protocol import DEFAULT_PROTOCOL, Protocol
from wardstat.sources.registry import Registry
from wardstat.sources.schemas import DATE_COLUMNS, EXTRACTS


def date_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date column's range and its counts of valid, missing and malformed values."""
    registry = Registry(spark, data_dir)
    return union_tables(
        date_audit(registry.raw(name), columns).selectExpr(f"'{name}' AS source", "*")
        for name, columns in DATE_COLUMNS.items()
    )


def lab_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each analyte's mapped lab and its counts of usable, negative, missing and unparseable values."""
    registry = Registry(spark, data_dir)
    return lab_value_audit(registry.raw("labs"), registry["analyte_names"])


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched patient IDs for each pair of extracts."""
    registry = Registry(spark, data_dir)
    return reconcile_keys({name: registry.raw(name) for name in EXTRACTS})


def patients_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List admitted patients missing demographics, diagnoses or labs, for follow-up with the registry."""
    registry = Registry(spark, data_dir)
    expected_extracts = {
        name: registry.raw(name) for name in ("persons", "conditions", "labs")
    }
    return missing_records(registry["admissions"], expected_extracts)


def icu_days_missing_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often ICU days are missing for each hospital."""
    return icu_days_audit(clean_stays(Registry(spark, data_dir)["admissions"]))


def repeat_stay_share_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's share of patients with more than one stay across all hospitals."""
    return repeat_stay_share(clean_stays(Registry(spark, data_dir)["admissions"]))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct patients per extract and month, to detect gaps in a delivery."""
    registry = Registry(spark, data_dir)
    events = union_tables(
        registry.raw(name).selectExpr(
            f"'{name}' AS source", "id", f"{DATE_COLUMNS[name][0]} AS date_text"
        )
        for name in ("admissions", "labs", "doses")
    )
    return monthly_patients(events, "date_text", "source")


def cohort_null_profile(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Profile nulls in each column of the cohort with labs, before imputation."""
    return null_profile(Cohort.read(spark, data_dir, protocol, with_labs=True).table)
