"""Study configuration: thresholds, variable lists and output table columns."""

import datetime
from dataclasses import dataclass

from wardstat.operators.eligibility import AgeGroup

# Vaccination campaign age groups and the date each became eligible.
AGE_GROUPS = (
    AgeGroup("A", 80, datetime.date(2020, 12, 27)),
    AgeGroup("B", 70, datetime.date(2021, 4, 5)),
    AgeGroup("C", 60, datetime.date(2021, 5, 3)),
    AgeGroup("D", 40, datetime.date(2021, 6, 1)),
    AgeGroup("E", 18, datetime.date(2021, 7, 20)),
)


@dataclass(frozen=True)
class Protocol:
    """Study thresholds. Pass a modified instance to run a sensitivity analysis.

    Attributes:
        min_age: Minimum age at admission for inclusion.
        reinfection_days: Admissions at least this many days apart indicate a reinfection.
        outcome_days: Deaths up to this many days after discharge are attributed to the stay.
        tolerated_days: Records with a death more than this many days before discharge are invalid.
        max_absent_pct: Hospitals are excluded if a higher percentage of their patients lack diagnosis records.
        min_center_patients: Minimum patient count for the optional hospital size filter.
        dose_lag_days: A dose takes effect once more than this many days have passed.
        full_course: Number of doses in a full course.
        recent_days: Assumed duration of protection from the latest dose.
        lab_days_before: Lookback window for the nearest result of each individual lab.
        lab_days_after: Baseline labs may be taken up to this many days after admission.
        lab_central_share: Fraction of each lab's values left unchanged by winsorising.
        followup_quantile: Patients with follow-up at or above this quantile are trimmed.
        significance: Laboratory terms with a p-value below this are retained in the refined model.
        horizon_days: Last day of survival curves and risk tables.
        age_groups: Overlapping age subcohorts.
    """

    min_age: int = 18
    reinfection_days: int = 50
    outcome_days: int = 30
    tolerated_days: int = 365
    max_absent_pct: float = 50
    min_center_patients: int = 150
    dose_lag_days: int = 14
    full_course: int = 3
    recent_days: int = 180
    lab_days_before: int = 30
    lab_days_after: int = 2
    lab_central_share: float = 0.95
    followup_quantile: float = 0.995
    significance: float = 0.05
    horizon_days: int = 90
    age_groups: tuple[AgeGroup, ...] = AGE_GROUPS


DEFAULT_PROTOCOL = Protocol()

WAVES = tuple("1234567")
EARLY_WAVE_FLAGS = ("wave_1", "wave_2")
STUDY_WAVE_FLAGS = ("wave_3", "wave_4", "wave_5", "wave_6", "wave_7")

# Comorbidity groups in the diagnosis dictionary. Smoking is recorded too unreliably to analyse.
CONDITION_FLAGS = (
    "pmhx_activecancer",
    "pmhx_asthma",
    "pmhx_chf",
    "pmhx_chronicliver",
    "pmhx_ckd",
    "pmhx_copd",
    "pmhx_dementia",
    "pmhx_diabetes",
    "pmhx_hld",
    "pmhx_htn",
    "pmhx_ihd",
    "pmhx_obesity",
    "pmhx_stroke",
    "pmhx_tobacco",
)
STUDY_CONDITIONS = tuple(flag for flag in CONDITION_FLAGS if flag != "pmhx_tobacco")

# Variables in the lab test dictionary. Prothrombin time is not analysed because it is redundant with the INR.
LABS = (
    "lab_alt",
    "lab_ast",
    "lab_creatinine",
    "lab_crp",
    "lab_ddimer",
    "lab_glucose",
    "lab_hct",
    "lab_hemoglobin",
    "lab_inr",
    "lab_ldh",
    "lab_leukocyte",
    "lab_lymphocyte",
    "lab_lymphocyte_percentage",
    "lab_mch",
    "lab_mcv",
    "lab_neutrophil",
    "lab_neutrophil_percentage",
    "lab_platelet",
    "lab_potassium",
    "lab_prothrombin",
    "lab_rbc",
    "lab_sodium",
    "lab_urea",
)
STUDY_LABS = tuple(lab for lab in LABS if lab != "lab_prothrombin")
IMPUTED_DECIMALS = 2

# Output table columns. Lab columns are present only when lab processing is enabled.
COHORT_COLUMNS = (
    *(
        "id",
        "sex",
        "age",
        "center",
        "province",
        "type_center",
        "num_shots",
        "icu",
        "reinfected",
    ),
    *("inpatient_days", "admission_date", "discharge_date"),
    *("hospital_outcome", "death_date", "delta_days_death"),
    *(EARLY_WAVE_FLAGS + STUDY_WAVE_FLAGS + STUDY_CONDITIONS + LABS),
)
_PATIENT_COLUMNS = (
    *("id", "sex", "age", "num_shots", "type_center", "vaccinated", "icu"),
    *(
        "inpatient_days",
        "admission_date",
        "discharge_date",
        "hospital_outcome",
        "death_date",
    ),
)
_STUDY_FEATURE_COLUMNS = STUDY_WAVE_FLAGS + STUDY_CONDITIONS + STUDY_LABS
STUDY_COLUMNS = (*_PATIENT_COLUMNS, "delta_days_death", *_STUDY_FEATURE_COLUMNS)
ANALYSIS_COLUMNS = (*_PATIENT_COLUMNS, "followup_days", *_STUDY_FEATURE_COLUMNS)
ANNEX_COLUMNS = ("id", "center", "province")

# Variables used in descriptive statistics and hypothesis tests.
CATEGORICAL_COLUMNS = (
    "sex",
    "type_center",
    "vaccinated",
    "icu",
    *STUDY_WAVE_FLAGS,
    *STUDY_CONDITIONS,
)
_BASE_NUMERIC_COLUMNS = ("age", "num_shots", "inpatient_days", "delta_days_death")
NUMERIC_COLUMNS = (*_BASE_NUMERIC_COLUMNS, *STUDY_LABS)
COHORT_NUMERIC_COLUMNS = (*_BASE_NUMERIC_COLUMNS, *LABS)
