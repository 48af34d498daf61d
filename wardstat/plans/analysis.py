"""Transform the cohort into the analysis table used by all descriptive statistics and models."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.coding import from_one_hot, indicator, one_hot, recode
from wardstat.operators.doses import immunisation_stratum
from wardstat.operators.eligibility import (
    ExclusionRule,
    apply_exclusions,
    with_subcohort,
)
from wardstat.operators.imputation import fit_imputer
from wardstat.operators.outcomes import mask_unrelated_deaths, with_followup
from wardstat.operators.outliers import below_limit_condition, compute_trimming_limit
from wardstat.operators.shaping import select_and_rename_columns, round_float_columns
from wardstat.plans.cohort import (
    Cohort,
    build_eligibility_rules,
    compute_stay_attrition,
)
from wardstat.plans.labels import CENTER_TYPES, OUTCOMES, WAVE_LABELS
from wardstat.plans.protocol import (
    ANALYSIS_COLUMNS,
    DEFAULT_PROTOCOL,
    EARLY_WAVE_FLAGS,
    IMPUTED_DECIMALS,
    LABS,
    WAVES,
    Protocol,
)
from wardstat.session import PATIENT_BATCH_DEFAULTS, defaults_in_force, scratch_table

VACCINE_ERA = ExclusionRule(
    "early_waves", " AND ".join(f"{flag} = 0" for flag in EARLY_WAVE_FLAGS)
)

_FOLLOWUP_COLUMNS = (
    "admission_date",
    "discharge_date",
    "death_date",
    "delta_days_death",
    "hospital_outcome",
)


def select_study_patients(cohort_df: DataFrame) -> DataFrame:
    """Exclude the pre-vaccine waves, add ``vaccinated`` and translate the center types to English."""
    return cohort_df.filter(VACCINE_ERA.keep).withColumns(
        {
            "vaccinated": indicator("num_shots > 0"),
            "type_center": recode("type_center", CENTER_TYPES),
        }
    )


def with_outcome_stratum(patients: DataFrame) -> DataFrame:
    """Add ``stratum``: ``Deceased`` or ``Survivor``."""
    return patients.withColumn("stratum", recode("hospital_outcome", OUTCOMES))


def with_wave_label(patients: DataFrame) -> DataFrame:
    """Set ``wave`` to the display label of the patient's wave, defaulting to the first wave's label."""
    return patients.withColumn("wave", from_one_hot(WAVE_LABELS))


def with_immunisation(
    patients: DataFrame, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Add the ``immunisation`` stratum. Requires the dose history columns."""
    stratum = immunisation_stratum(
        full_course=protocol.full_course, recent_days=protocol.recent_days
    )
    return patients.withColumn("immunisation", stratum)


def assign_age_subcohorts(
    patients: DataFrame, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return one row per patient and matching ``subcohort`` of the protocol."""
    return with_subcohort(
        patients, protocol.age_groups, lag_days=protocol.dose_lag_days
    )


class Analysis:
    """Study patients with censored follow-up, before and after trimming long follow-up outliers."""

    def __init__(self, study_df: DataFrame, protocol: Protocol = DEFAULT_PROTOCOL):
        self.protocol = protocol
        self.untrimmed = mask_unrelated_deaths(
            with_followup(study_df, outcome_days=protocol.outcome_days)
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        protocol: Protocol = DEFAULT_PROTOCOL,
        *,
        with_labs: bool = False,
        needing: Collection[str] | None = None,
    ) -> "Analysis":
        """Build the analysis from the cohort that ``Cohort.read`` loads from ``data_dir``."""
        cohort = Cohort.read(
            spark, data_dir, protocol, with_labs=with_labs, needing=needing
        )
        return cls(select_study_patients(cohort.patients), protocol)

    @classmethod
    def read_imputed(
        cls,
        spark: SparkSession,
        data_dir: str,
        protocol: Protocol = DEFAULT_PROTOCOL,
        *,
        needing: Collection[str] | None = None,
    ) -> "Analysis":
        """Build the analysis with imputed labs. The imputer is fitted on the whole cohort, including early waves.

        If given, ``needing`` lists the only columns to keep besides the lab and follow-up columns.
        """
        selected_cols = (
            None if needing is None else (*_FOLLOWUP_COLUMNS, *needing, *LABS)
        )
        cohort_df = Cohort.read(
            spark, data_dir, protocol, with_labs=True, needing=selected_cols
        ).patients
        study_df = select_study_patients(cohort_df)
        with defaults_in_force(spark, PATIENT_BATCH_DEFAULTS):
            imputed_df = fit_imputer(cohort_df, LABS).transform(
                study_df
                if selected_cols is None
                else select_and_rename_columns(study_df, selected_cols)
            )
            return cls(
                scratch_table(round_float_columns(imputed_df, IMPUTED_DECIMALS)),
                protocol,
            )

    @cached_property
    def limit(self) -> float | None:
        """The trimming threshold in follow-up days, or None if there are no patients."""
        return compute_trimming_limit(
            self.untrimmed, "followup_days", self.protocol.followup_quantile
        )

    @property
    def patients(self) -> DataFrame:
        """The patients retained after trimming, with all input columns."""
        return self.untrimmed.filter(below_limit_condition("followup_days", self.limit))

    @property
    def outliers(self) -> DataFrame:
        """The patients removed by trimming, with the threshold in ``limit_days``."""
        outliers_df = self.untrimmed.filter(
            f"NOT {below_limit_condition('followup_days', self.limit)}"
        )
        return outliers_df.withColumn("limit_days", F.lit(self.limit).cast("double"))

    @property
    def by_stage(self) -> DataFrame:
        """One row per patient and ``stage``: ``untrimmed`` for all patients, plus ``trimmed`` for those retained."""
        trimmed_stage_sql = (
            f"IF({below_limit_condition('followup_days', self.limit)}, 'trimmed', NULL)"
        )
        stacked_df = self.untrimmed.selectExpr(
            "*", f"stack(2, 'untrimmed', {trimmed_stage_sql}) AS stage"
        )
        return stacked_df.filter("stage IS NOT NULL")

    @property
    def table(self) -> DataFrame:
        """The patients in the schema of the published analysis table."""
        return select_and_rename_columns(self.patients, ANALYSIS_COLUMNS)

    def trimming_counts(self) -> dict[str, object]:
        """Return the threshold, the row counts before and after trimming, and the number of rows removed."""
        retained_count_sql = (
            f"count_if({below_limit_condition('followup_days', self.limit)})"
        )
        count_before, count_after = self.untrimmed.selectExpr(
            "count(*)", retained_count_sql
        ).collect()[0]
        return {
            "limit_days": self.limit,
            "before": count_before,
            "after": count_after,
            "removed": count_before - count_after,
        }


def build_attrition_table(
    candidates_df: DataFrame, protocol: Protocol, *, with_labs: bool
) -> DataFrame:
    """Compute the attrition at each step from the admission rows to the analysis table.

    If ``Cohort.candidates`` includes labs, the flow chart can be built with or without the lab exclusion rule.
    """
    candidates_df = with_followup(candidates_df, outcome_days=protocol.outcome_days)
    candidates_df = candidates_df.withColumns(one_hot("wave", WAVES))
    rules = [*build_eligibility_rules(protocol, with_labs), VACCINE_ERA]
    limit = compute_trimming_limit(
        apply_exclusions(candidates_df, rules),
        "followup_days",
        protocol.followup_quantile,
    )
    rules.append(
        ExclusionRule("followup_outlier", below_limit_condition("followup_days", limit))
    )
    return compute_stay_attrition(candidates_df, rules)
