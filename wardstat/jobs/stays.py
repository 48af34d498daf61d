"""Jobs for hospital stays and patient characteristics at admission."""

from pyspark.sql import DataFrame, SparkSession

from wardstat.functions.coding import one_hot
from wardstat.operators.centers import with_province
from wardstat.operators.comorbidities import (
    with_flags_as_of,
    expand_history_flags,
    with_history,
)
from wardstat.operators.doses import with_doses
from wardstat.operators.outcomes import (
    invalid_death_date_condition,
    with_followup,
    with_outcome,
)
from wardstat.operators.periods import UNKNOWN_WAVE, with_wave
from wardstat.operators.shaping import drop_null_rows, preview
from wardstat.operators.stays import (
    get_distinct_admission_dates,
    join_persons_skewed,
    join_persons,
    get_repeated_stays,
    clean_stays,
)
from wardstat.operators.transfers import resolve_transfers
from wardstat.plans.cohort import load_latest_stays
from wardstat.plans.protocol import CONDITION_FLAGS, DEFAULT_PROTOCOL, WAVES, Protocol
from wardstat.sources.registry import Registry
from wardstat.sources.store import Store

_LINKED_COLUMNS = (
    *("id", "sex", "birth_date", "death_date", "center", "province"),
    *("admission_date", "discharge_date", "icu", "icu_days"),
)


def linked_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stays of registered patients, with demographics, province and age at admission."""
    registry = Registry(spark, data_dir)
    linked_df = join_persons_skewed(
        clean_stays(registry["admissions"]), registry["persons"]
    )
    return with_province(linked_df, registry["center_provinces"]).selectExpr(
        *_LINKED_COLUMNS, "age"
    )


def latest_stay_per_patient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Return each registered patient's latest stay and reinfection flag, and record reinfection counts."""
    registry = Registry(spark, data_dir)
    store = Store(spark, output_dir)
    linked_df = join_persons(load_latest_stays(registry, protocol), registry["persons"])
    enriched_df = with_province(linked_df, registry["center_provinces"])
    patients = store.save(
        "latest_stay_per_patient",
        enriched_df.selectExpr(*_LINKED_COLUMNS, "reinfected"),
    )
    counts = patients.selectExpr(
        "count(*) AS patients",
        "count_if(reinfected = 1) AS reinfections",
        "100 * avg(reinfected) AS pct",
    )
    store.note("reinfections", counts.collect()[0].asDict())
    return patients


def stay_outcomes(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute outcome, length and censored follow-up for all stays with complete dates, not just the latest."""
    registry = Registry(spark, data_dir)
    key_columns = ("id", "admission_date", "discharge_date")
    complete_stays = drop_null_rows(
        registry["admissions"].select(*key_columns), key_columns[1:]
    ).distinct()
    stays = join_persons(complete_stays, registry["persons"])
    outcomes = with_outcome(
        stays,
        outcome_days=protocol.outcome_days,
        tolerated_days=protocol.tolerated_days,
    )
    valid_outcomes = outcomes.filter(
        f"NOT {invalid_death_date_condition(protocol.tolerated_days)}"
    )
    return with_followup(valid_outcomes, outcome_days=protocol.outcome_days).selectExpr(
        *key_columns,
        "gap_days",
        "hospital_outcome",
        "delta_days_death",
        "inpatient_days",
        "followup_days",
    )


def stay_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epidemic wave of each admission as a label and as one-hot columns."""
    registry = Registry(spark, data_dir)
    waves = with_wave(
        get_distinct_admission_dates(registry["admissions"]), registry["periods"]
    )
    return waves.withColumns(one_hot("wave", [*WAVES, UNKNOWN_WAVE]))


def doses_before_admission(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the number of vaccine doses effective at each admission and the days since the latest one."""
    registry = Registry(spark, data_dir)
    admissions = get_distinct_admission_dates(registry["admissions"])
    return with_doses(
        admissions, registry["doses"], lag_days=protocol.dose_lag_days
    ).selectExpr(
        "id",
        "admission_date",
        "num_shots",
        "int(num_shots > 0) AS vaccinated",
        "last_dose_date",
        "days_since_dose",
    )


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each registered person's diagnosis history as one indicator per comorbidity group."""
    registry = Registry(spark, data_dir)
    persons = registry["persons"].select("id")
    histories = with_history(
        persons, registry["conditions"], registry["condition_groups"], CONDITION_FLAGS
    )
    return expand_history_flags(histories, CONDITION_FLAGS)


def comorbidity_flags_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comorbidity flags as of each admission date to prevent leakage from later diagnoses."""
    registry = Registry(spark, data_dir)
    admissions = get_distinct_admission_dates(registry["admissions"])
    return with_flags_as_of(
        admissions,
        registry["conditions"],
        registry["condition_groups"],
        CONDITION_FLAGS,
    )


def repeat_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all stays of readmitted patients, exporting them for review if a patient has more than two."""
    registry = Registry(spark, data_dir)
    store = Store(spark, output_dir)
    stays = clean_stays(registry["admissions"]).select(
        "id", "center", "admission_date", "discharge_date"
    )
    saved_df = store.save(
        "repeat_stays", get_repeated_stays(stays, registry["persons"])
    )
    store.export("stays_to_review", saved_df.filter("needs_review"))
    return saved_df


def transfer_resolution(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return stays after dropping transfers and merging immediate readmissions."""
    registry = Registry(spark, data_dir)
    stays = clean_stays(registry["admissions"])
    return resolve_transfers(
        stays, registry["persons"], outcome_days=protocol.outcome_days
    )


def stay_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stays, ordered by patient and date, to spot-check an extract."""
    sort_columns = ("id", "admission_date", "discharge_date", "center")
    return preview(
        clean_stays(Registry(spark, data_dir)["admissions"]).select(*sort_columns),
        sort_columns,
    )
