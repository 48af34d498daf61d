"""Jobs for hospital-level quality checks and comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.coding import percent
from wardstat.operators.centers import (
    compute_center_coverage,
    compute_center_sizes,
    with_center_type,
    with_province,
)
from wardstat.operators.eligibility import apply_exclusions
from wardstat.operators.joins import with_membership
from wardstat.operators.keys import with_presence
from wardstat.operators.stays import join_persons, clean_stays
from wardstat.plans.cohort import Cohort, build_eligibility_rules, load_latest_stays
from wardstat.plans.protocol import DEFAULT_PROTOCOL, Protocol
from wardstat.session import scratch_table
from wardstat.sources.registry import Registry
from wardstat.sources.store import Store


def center_type_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admitting hospital's stay count and type. The cohort excludes unmatched hospitals."""
    registry = Registry(spark, data_dir)
    stays = clean_stays(registry["admissions"]).filter("center IS NOT NULL")
    stay_counts = stays.groupBy("center").agg(F.expr("count(*) AS stays"))
    return with_center_type(
        stay_counts, registry["center_types"], registry["center_aliases"]
    )


def center_coverage_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Count patients without diagnosis records per hospital; save patients of hospitals with enough coverage."""
    registry = Registry(spark, data_dir)
    patients = scratch_table(
        join_persons(load_latest_stays(registry, protocol), registry["persons"])
        .transform(with_presence, registry["conditions"], "has_conditions")
        .transform(with_province, registry["center_provinces"])
    )
    coverage = compute_center_coverage(patients, max_absent_pct=protocol.max_absent_pct)
    flagged_patients = with_membership(
        patients, coverage.filter("dropped"), "center", "dropped"
    )
    Store(spark, output_dir).save(
        "covered_patients", flagged_patients.filter("NOT dropped").drop("dropped")
    )
    return coverage


def center_size_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Flag hospitals that meet the minimum patient count, and save the cohort filtered to them."""
    cohort = Cohort.read(spark, data_dir, protocol).table
    center_sizes = compute_center_sizes(
        cohort, min_patients=protocol.min_center_patients
    )
    flagged_patients = with_membership(
        cohort, center_sizes.filter("kept"), "center", "kept"
    )
    Store(spark, output_dir).save(
        "large_center_cohort", flagged_patients.filter("kept").drop("kept")
    )
    return center_sizes


def center_scorecard(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Summarise case mix, outcomes, vaccination and lab coverage per hospital."""
    candidates = Cohort.read(
        spark, data_dir, protocol, with_labs=True, needing=["reinfected", "icu"]
    ).candidates
    patients = apply_exclusions(
        candidates, build_eligibility_rules(protocol, with_labs=False)
    )
    predicates = {
        "mortality_pct": "hospital_outcome = 1",
        "vaccinated_pct": "num_shots > 0",
        "reinfected_pct": "reinfected = 1",
        "icu_pct": "icu = 1",
        "no_labs_pct": "NOT has_labs",
    }
    return patients.groupBy("center", "province", "type_center").agg(
        F.expr("count(*) AS patients"),
        *(
            percent(f"count_if({expr})", f"count({expr})").alias(name)
            for name, expr in predicates.items()
        ),
        F.expr("median(age) AS median_age"),
        F.expr("median(inpatient_days) AS median_inpatient_days"),
    )
