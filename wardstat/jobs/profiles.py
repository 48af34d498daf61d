"""Data quality jobs to run before modelling: missing-value patterns, duplicate records and column anomalies."""

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators.duplicates import mark_duplicates
from wardstat.operators.missing_patterns import count_missing_patterns
from wardstat.operators.shaping import select_and_rename_columns
from wardstat.plans.analysis import VACCINE_ERA, select_study_patients
from wardstat.plans.cohort import Cohort
from wardstat.plans.protocol import (
    COHORT_NUMERIC_COLUMNS,
    DEFAULT_PROTOCOL,
    EARLY_WAVE_FLAGS,
    STUDY_COLUMNS,
    Protocol,
)
from wardstat.sources.registry import Paths
from wardstat.sources.store import Store
from wardstat.stages.profile import store_profile, store_repeated_records


def _lab_cohort(
    spark: SparkSession, data_dir: str | None, protocol: Protocol, paths: Paths
) -> DataFrame:
    """Load the lab cohort, restricted to the vaccine-era waves."""
    cohort = Cohort.read(spark, data_dir, protocol, with_labs=True, paths=paths).table
    return cohort.filter(VACCINE_ERA.keep).drop(*EARLY_WAVE_FLAGS)


def cohort_missing_patterns(
    spark: SparkSession,
    data_dir: str,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Count missing-value patterns in the lab cohort, to help choose between imputing and dropping.

    ``patients`` counts rows missing exactly these columns; ``null_together`` counts rows missing at least these.
    """
    cohort = _lab_cohort(spark, data_dir, protocol, paths).drop("id")
    return count_missing_patterns(cohort, cohort.columns).selectExpr(
        *(
            "array_join(null_columns, ',') AS null_columns",
            "size(null_columns) AS n_columns",
        ),
        *("n AS patients", "pct", "null_together"),
    )


def cohort_duplicate_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Flag study records that are identical except for ``id`` as possible duplicate registrations.

    No rows are dropped. Each duplicate group is written once with its count, and the duplicate rate is recorded.
    """
    patients = select_and_rename_columns(
        select_study_patients(
            Cohort.read(spark, data_dir, protocol, paths=paths).patients
        ),
        STUDY_COLUMNS,
    )
    duplicate_groups, _ = store_repeated_records(
        Store(spark, output_dir), "repeated_records", patients
    )
    return mark_duplicates(patients, duplicate_groups)


def profile_report(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Write the full data profile of the lab cohort, and return each metric with an alert flag.

    The metrics cover duplicate rows; missing, constant, zero, skewed and imbalanced columns; and
    pairwise associations between non-date columns.
    """
    store = Store(spark, output_dir).variant(with_labs=True)
    return store_profile(
        store, _lab_cohort(spark, data_dir, protocol, paths), COHORT_NUMERIC_COLUMNS
    )
