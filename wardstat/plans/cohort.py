"""Build the cohort from the registry extracts, with one row per eligible adult."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.coding import one_hot
from wardstat.operators.centers import (
    compute_center_coverage,
    with_center_type,
    with_province,
)
from wardstat.operators.comorbidities import expand_history_flags, with_history
from wardstat.operators.doses import with_doses
from wardstat.operators.eligibility import (
    ExclusionRule,
    apply_exclusions,
    compute_attrition,
)
from wardstat.operators.joins import with_membership
from wardstat.operators.labs import LabHistory, with_baseline_labs
from wardstat.operators.outcomes import invalid_death_date_condition, with_outcome
from wardstat.operators.outliers import winsorise_columns
from wardstat.operators.periods import with_wave
from wardstat.operators.shaping import select_and_rename_columns, union_tables
from wardstat.operators.stays import get_latest_stays, join_persons, clean_stays
from wardstat.plans.protocol import (
    COHORT_COLUMNS,
    CONDITION_FLAGS,
    DEFAULT_PROTOCOL,
    LABS,
    WAVES,
    Protocol,
)
from wardstat.session import defaults_in_force, scratch_table
from wardstat.sources.registry import Paths, Registry
from wardstat.sources.store import Store

_CANDIDATES_TABLE = "candidates"

# Candidate columns required for eligibility, the flow chart and follow-up.
_REQUIRED_COLUMNS = (
    *(
        "registered",
        "stay_count",
        "center",
        "province",
        "type_center",
        "matched",
        "has_conditions",
        "has_labs",
    ),
    *("age", "num_shots", "wave", "admission_date", "discharge_date", "death_date"),
    *("gap_days", "hospital_outcome", "inpatient_days", "delta_days_death"),
)


def load_lab_history(registry: Registry) -> LabHistory:
    """Load the delivery's laboratory results."""
    return LabHistory(registry.as_stored("labs"), registry["analyte_names"])


def load_latest_stays(
    registry: Registry, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Load the latest stay for each admitted id, including unregistered ids."""
    stays_df = clean_stays(registry["admissions"])
    return get_latest_stays(stays_df, reinfection_days=protocol.reinfection_days)


def build_candidates(
    registry: Registry,
    protocol: Protocol = DEFAULT_PROTOCOL,
    *,
    with_labs: bool = False,
) -> DataFrame:
    """Build one row per admitted id, with all columns needed by the eligibility rules and analyses.

    This is the only pass over the extracts. Each is reduced to one row per patient and shuffled by
    ``id``, so the joins are co-partitioned and cannot be skewed. Staged extracts already have that
    partitioning, so only the few aggregates for their hot keys are shuffled.
    """
    if registry.parts:
        return union_tables(
            build_candidates(part, protocol, with_labs=with_labs)
            for part in registry.parts
        )
    df = load_latest_stays(registry, protocol)
    if with_labs:
        df = with_baseline_labs(
            df, load_lab_history(registry), LABS, days_after=protocol.lab_days_after
        )
    df = join_persons(df, registry["persons"], keep_unlinked=True)
    df = with_history(
        df, registry["conditions"], registry["condition_groups"], CONDITION_FLAGS
    )
    df = with_doses(df, registry["doses"], lag_days=protocol.dose_lag_days)
    df = with_province(df, registry["center_provinces"])
    df = with_center_type(df, registry["center_types"], registry["center_aliases"])
    df = with_wave(df, registry["periods"])
    return with_outcome(
        df, outcome_days=protocol.outcome_days, tolerated_days=protocol.tolerated_days
    )


def build_eligibility_rules(protocol: Protocol, with_labs: bool) -> list[ExclusionRule]:
    """Return the cohort's eligibility rules in the order of the study's flow chart."""
    return [
        ExclusionRule("no_person", "registered"),
        ExclusionRule("earlier_stay", "is_latest"),
        ExclusionRule("center_coverage", "NOT center_dropped"),
        ExclusionRule("no_labs", "has_labs" if with_labs else "TRUE"),
        ExclusionRule(
            "faulty_death",
            f"NOT {invalid_death_date_condition(protocol.tolerated_days)}",
        ),
        ExclusionRule("age", f"age >= {protocol.min_age}"),
        ExclusionRule("stay_length", "inpatient_days >= 0"),
        ExclusionRule("center_type", "matched"),
    ]


def compute_stay_attrition(
    candidates_df: DataFrame, rules: Sequence[ExclusionRule]
) -> DataFrame:
    """Compute the attrition in admission rows, weighting each candidate to include their earlier stays."""
    stays_df = candidates_df.withColumn("is_latest", F.expr("stack(2, TRUE, FALSE)"))
    return compute_attrition(stays_df, rules, weight="IF(is_latest, 1, stay_count - 1)")


def _get_candidate_settings(protocol: Protocol) -> tuple:
    """Return the thresholds that the candidates table depends on. All others are applied downstream."""
    return (
        protocol.reinfection_days,
        protocol.lab_days_after,
        protocol.dose_lag_days,
        protocol.outcome_days,
        protocol.tolerated_days,
    )


class Cohort:
    """The cohort derived from the stored output of ``build_candidates``. Properties are computed lazily."""

    def __init__(self, candidates_df: DataFrame, protocol: Protocol = DEFAULT_PROTOCOL):
        self._gathered = candidates_df
        self.protocol = protocol
        self.with_labs = "has_labs" in candidates_df.columns
        self.rules = build_eligibility_rules(protocol, self.with_labs)

    @classmethod
    def build(
        cls,
        registry: Registry,
        protocol: Protocol = DEFAULT_PROTOCOL,
        *,
        with_labs: bool = False,
        store: Store | None = None,
        needing: Collection[str] | None = None,
    ) -> "Cohort":
        """Build the cohort from a delivery. If ``store`` is given, save the candidates there for ``read`` to reuse.

        Without a store, ``needing`` optionally lists the only columns to keep besides those required for
        eligibility and follow-up. All others are pruned, so they are never computed, shuffled or written.
        """
        candidates_df = build_candidates(registry, protocol, with_labs=with_labs)
        with defaults_in_force(registry.spark):
            if store is None:
                selected_df = (
                    candidates_df
                    if needing is None
                    else select_and_rename_columns(
                        candidates_df, [*_REQUIRED_COLUMNS, *needing]
                    )
                )
                return cls(scratch_table(selected_df), protocol)
            stored_df = store.save(_CANDIDATES_TABLE, candidates_df)
        store.seal(_CANDIDATES_TABLE, _get_candidate_settings(protocol))
        return cls(stored_df, protocol)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str | None,
        protocol: Protocol = DEFAULT_PROTOCOL,
        *,
        with_labs: bool = False,
        needing: Collection[str] | None = None,
        paths: Paths = None,
    ) -> "Cohort":
        """Load the cohort from ``data_dir``, which holds either a delivery or a previously built cohort.

        If ``paths`` is given for any table, ``data_dir`` is always treated as a delivery.
        """
        main_store = Store(spark, data_dir)
        lab_variants = [
            main_store.variant(with_labs=True, imputed=imputed)
            for imputed in (False, True)
        ]
        stores = (
            [*lab_variants, main_store] if with_labs else [main_store, *lab_variants]
        )
        completed_store = next(
            (
                store
                for store in stores
                if store.completed_at(_CANDIDATES_TABLE) is not None
            ),
            None,
        )
        if completed_store is None or paths:
            return cls.build(
                Registry(spark, data_dir, paths),
                protocol,
                with_labs=with_labs,
                needing=needing,
            )
        if not completed_store.is_sealed(
            _CANDIDATES_TABLE, _get_candidate_settings(protocol), [_CANDIDATES_TABLE]
        ):
            raise ValueError(
                f"the cohort in {data_dir} was built with other thresholds"
            )
        candidates_df = completed_store.load(_CANDIDATES_TABLE)
        if with_labs and "has_labs" not in candidates_df.columns:
            raise ValueError(f"the cohort in {data_dir} was built without labs")
        return cls(
            candidates_df if with_labs else candidates_df.drop("has_labs", *LABS),
            protocol,
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidates, with the result of the hospital coverage check in ``center_dropped``.

        No rows are excluded yet, so the coverage check and the flow chart read the same rows as the cohort.
        """
        df = self._gathered.withColumn("is_latest", F.lit(True))
        coverage_df = compute_center_coverage(
            df.filter("registered"), max_absent_pct=self.protocol.max_absent_pct
        )
        return with_membership(
            df, coverage_df.filter("dropped"), "center", "center_dropped"
        )

    @cached_property
    def patients(self) -> DataFrame:
        """The eligible candidates, with wave and comorbidity flags and winsorised labs."""
        derived_cols = one_hot("wave", WAVES)
        if lab_cols := [lab for lab in LABS if lab in self._gathered.columns]:
            population_df = self.candidates.filter("registered AND NOT center_dropped")
            derived_cols |= winsorise_columns(
                population_df, lab_cols, self.protocol.lab_central_share
            )
        eligible_df = apply_exclusions(self.candidates, self.rules).withColumns(
            derived_cols
        )
        return (
            expand_history_flags(eligible_df, CONDITION_FLAGS)
            if "history" in eligible_df.columns
            else eligible_df
        )

    @property
    def table(self) -> DataFrame:
        """The patients in the schema of the published cohort."""
        return select_and_rename_columns(self.patients, COHORT_COLUMNS)
