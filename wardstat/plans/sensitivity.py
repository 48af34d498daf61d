"""Sensitivity analysis of the cohort under alternative protocol thresholds."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.coding import percent
from wardstat.operators.shaping import union_tables
from wardstat.plans.analysis import select_study_patients
from wardstat.plans.cohort import Cohort
from wardstat.plans.protocol import Protocol
from wardstat.session import run_concurrently
from wardstat.sources.registry import Registry

# Alternative values for the thresholds most likely to be questioned.
DEFAULT_VARIANTS = (
    ("dose_lag_days", 7),
    ("dose_lag_days", 21),
    ("outcome_days", 14),
    ("outcome_days", 60),
)


def run_mortality_sensitivity(
    registry: Registry,
    protocol: Protocol,
    overrides: Sequence[tuple[str, object]] = DEFAULT_VARIANTS,
) -> DataFrame:
    """Count patients and deaths by vaccination status for the base ``protocol`` and one ``variant`` per override.

    Each variant rebuilds the cohort, so use a staged registry to avoid shuffling for every build.
    """

    def compute_mortality(name: str, variant: Protocol) -> DataFrame:
        patients = select_study_patients(
            Cohort.build(registry, variant, needing=()).patients
        )
        return patients.groupBy(F.lit(name).alias("variant"), "vaccinated").agg(
            F.expr("count(*) AS patients"), F.expr("sum(hospital_outcome) AS deaths")
        )

    variants = {"protocol": protocol}
    variants |= {
        f"{name}={value}": replace(protocol, **{name: value})
        for name, value in overrides
    }
    counts = run_concurrently(
        registry.spark,
        *(partial(compute_mortality, *variant) for variant in variants.items()),
    )
    return union_tables(counts).withColumn(
        "mortality_pct", percent("deaths", "patients")
    )
