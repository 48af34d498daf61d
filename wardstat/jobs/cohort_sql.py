"""DuckDB reference queries for the ``cohort`` jobs and the hospital checks they depend on."""

from wardstat.jobs.common_sql import AGE, DOSES, STAYS, format_each, long_form, wave_of
from wardstat.jobs.labs_sql import ADMISSION_LABS_WIDE, winsor_limits
from wardstat.jobs.stays_sql import COMORBIDITY_FLAGS, LATEST_STAY_PER_PATIENT
from wardstat.plans.protocol import (
    LABS,
    STUDY_CONDITIONS,
    STUDY_LABS,
    STUDY_WAVE_FLAGS,
    WAVES,
)

CENTER_TYPE_MATCH = f"""
    WITH directory AS (
        SELECT coalesce(center, hospital) AS name, type_center
        FROM center_types LEFT JOIN center_aliases USING (hospital)
    )
    SELECT center, count(*) AS stays, center IN (SELECT name FROM directory) AS matched,
        (SELECT min(type_center) FROM directory WHERE name = center) AS type_center
    FROM ({STAYS}) WHERE center IS NOT NULL GROUP BY center"""

CENTER_COVERAGE_GATE = f"""
    SELECT center, province, count(*) AS patients,
        replace(format('{{:,}}', count(*)), ',', '.') AS patients_text,
        count(*) FILTER (id NOT IN (SELECT id FROM conditions)) AS absent,
        100 * count(*) FILTER (id NOT IN (SELECT id FROM conditions)) / count(*) AS absent_pct,
        2 * count(*) FILTER (id NOT IN (SELECT id FROM conditions)) > count(*) AS dropped
    FROM ({LATEST_STAY_PER_PATIENT}) WHERE center IS NOT NULL GROUP BY center, province"""


def _candidates_query(outcome_days: int = 30) -> str:
    return f"""
        SELECT s.*, type_center, matched, dropped, {AGE} AS age, {wave_of("admission_date")} AS wave,
            death_date - discharge_date AS gap,
            coalesce(gap <= {outcome_days}, FALSE)::INT AS hospital_outcome,
            (death_date - admission_date)::INT AS delta_days_death,
            if(hospital_outcome = 1, delta_days_death, discharge_date - admission_date)::INT
                AS inpatient_days
        FROM ({LATEST_STAY_PER_PATIENT}) s
        LEFT JOIN ({CENTER_TYPE_MATCH}) USING (center)
        LEFT JOIN (SELECT center, dropped FROM ({CENTER_COVERAGE_GATE})) USING (center)"""


def build_cohort_query(dose_lag_days: int = 14, outcome_days: int = 30) -> str:
    """Build the cohort query for the given dose lag and outcome window."""
    return f"""
        SELECT id, sex, age, center, province, type_center,
            (SELECT count(*) FROM ({DOSES}) d WHERE d.id = c.id AND admission_date - dose_date > {dose_lag_days})::INT
                AS num_shots,
            icu, reinfected, inpatient_days, admission_date, discharge_date,
            hospital_outcome, death_date, delta_days_death,
            {format_each("(wave = '{0}')::INT AS wave_{0}", WAVES)}, {format_each("{0}", STUDY_CONDITIONS)}
        FROM ({_candidates_query(outcome_days)}) c JOIN ({COMORBIDITY_FLAGS}) USING (id)
        WHERE matched AND NOT dropped AND (gap IS NULL OR gap >= -365)
            AND age >= 18 AND inpatient_days >= 0"""


COHORT = build_cohort_query()

COHORT_WITH_LABS = f"""
    WITH covered AS MATERIALIZED (
        SELECT * FROM ({ADMISSION_LABS_WIDE})
        WHERE id NOT IN (SELECT id FROM ({_candidates_query()}) WHERE dropped)
    ),
    cells AS (SELECT * FROM ({long_form("covered", LABS, "DOUBLE")}) WHERE value IS NOT NULL),
    clipped AS (
        SELECT id, variable, least(greatest(value, lower_limit), upper_limit) AS value
        FROM cells JOIN ({winsor_limits("cells")}) USING (variable)
    ),
    wide AS (
        SELECT id, {format_each("min(value) FILTER (variable = '{0}') AS {0}", LABS)} FROM clipped GROUP BY id
    )
    SELECT * FROM ({COHORT}) JOIN wide USING (id)"""

_FLAGS = (*STUDY_WAVE_FLAGS, *STUDY_CONDITIONS)
_STAY_COLUMNS = "icu, inpatient_days, admission_date, discharge_date, hospital_outcome"


def _study_cohort_query(cohort_query: str, extra_columns: tuple[str, ...]) -> str:
    return f"""
        SELECT id, sex, age, num_shots,
            CASE type_center
                WHEN 'Hospital comarcal' THEN 'County Hospital'
                WHEN 'Hospital de especialidades' THEN 'Specialized Hospital'
                WHEN 'Hospital regional' THEN 'Regional Hospital'
            END AS type_center,
            (num_shots > 0)::INT AS vaccinated, {_STAY_COLUMNS}, death_date, delta_days_death,
            {format_each("{0}", extra_columns)}
        FROM ({cohort_query}) WHERE wave_1 = 0 AND wave_2 = 0"""


def _followup_query(study_query: str) -> str:
    return f"""
        SELECT *, round(quantile_cont(followup_days, 0.995) OVER (), 6) AS limit_days
        FROM (
            SELECT *, if(hospital_outcome = 1, death_date - admission_date,
                discharge_date - admission_date + 30)::INT AS followup_days
            FROM ({study_query})
        )"""


def _analysis_table_query(study_query: str, extra_columns: tuple[str, ...]) -> str:
    return f"""
        SELECT id, sex, age, num_shots, type_center, vaccinated, {_STAY_COLUMNS},
            if(hospital_outcome = 1, death_date, NULL) AS death_date, followup_days,
            {format_each("{0}", extra_columns)}
        FROM ({_followup_query(study_query)}) WHERE followup_days < limit_days"""


STUDY_COHORT = _study_cohort_query(COHORT, _FLAGS)
UNTRIMMED = _followup_query(STUDY_COHORT)
ANALYSIS_TABLE = _analysis_table_query(STUDY_COHORT, _FLAGS)
STUDY_COHORT_WITH_LABS = _study_cohort_query(COHORT_WITH_LABS, _FLAGS + STUDY_LABS)
ANALYSIS_TABLE_WITH_LABS = _analysis_table_query(
    STUDY_COHORT_WITH_LABS, _FLAGS + STUDY_LABS
)

FOLLOWUP_OUTLIERS = f"""
    SELECT id, hospital_outcome, followup_days, limit_days
    FROM ({UNTRIMMED}) WHERE followup_days >= limit_days"""

ATTRITION_FUNNEL = f"""
    WITH variants(variant) AS (VALUES ('labs_off'), ('labs_on')),
    steps(step_no, step_name) AS (
        VALUES (1, 'no_person'), (2, 'earlier_stay'), (3, 'center_coverage'), (4, 'no_labs'),
            (5, 'faulty_death'), (6, 'age'), (7, 'stay_length'), (8, 'center_type'),
            (9, 'early_waves'), (10, 'followup_outlier')
    ),
    screened AS (
        SELECT variant, inpatient_days + 30 * (1 - hospital_outcome) AS followup_days,
            CASE
                WHEN dropped THEN 3
                WHEN variant = 'labs_on' AND id NOT IN (SELECT id FROM ({ADMISSION_LABS_WIDE})) THEN 4
                WHEN gap < -365 THEN 5
                WHEN age IS NULL OR age < 18 THEN 6
                WHEN inpatient_days IS NULL OR inpatient_days < 0 THEN 7
                WHEN center IS NULL OR NOT matched THEN 8
                WHEN wave IN ('1', '2') THEN 9
            END AS step
        FROM ({_candidates_query()}), variants
    ),
    exits AS (
        SELECT variant, coalesce(step, if(followup_days < round(
            quantile_cont(followup_days, 0.995) FILTER (step IS NULL) OVER (PARTITION BY variant), 6
        ), 11, 10)) AS step
        FROM screened
        UNION ALL
        SELECT variant, if(id IN (SELECT id FROM persons), 2, 1) AS step
        FROM (SELECT id, row_number() OVER (PARTITION BY id) AS stay_no FROM admissions), variants
        WHERE stay_no > 1 OR id NOT IN (SELECT id FROM persons)
    )
    SELECT variant, step_no, step_name, count(*) FILTER (step >= step_no) AS entering,
        count(*) FILTER (step = step_no) AS excluded, count(*) FILTER (step > step_no) AS remaining
    FROM (SELECT * FROM variants, steps) LEFT JOIN exits USING (variant)
    GROUP BY variant, step_no, step_name"""

IMMUNISATION_STRATA = f"""
    SELECT id, (count(*) FILTER (admission_date - dose_date > 14))::INT AS valid_doses,
        (min(admission_date - dose_date) FILTER (admission_date - dose_date > 14))::INT
            AS days_since_dose,
        CASE
            WHEN count(dose_date) = 0 THEN 'Unprotected'
            WHEN valid_doses >= 3 AND days_since_dose <= 180 THEN 'Protected'
            WHEN valid_doses IN (1, 2) AND days_since_dose > 180 THEN 'Incomplete'
            ELSE 'Unclassified'
        END AS stratum
    FROM ({ANALYSIS_TABLE}) LEFT JOIN ({DOSES}) USING (id) GROUP BY id"""

AGE_SUBCOHORTS = f"""
    WITH groups(subcohort, min_age, opening_day) AS (
        VALUES ('A', 80, DATE '2020-12-27'), ('B', 70, DATE '2021-04-05'),
            ('C', 60, DATE '2021-05-03'), ('D', 40, DATE '2021-06-01'), ('E', 18, DATE '2021-07-20')
    )
    SELECT id, subcohort, age, admission_date
    FROM ({ANALYSIS_TABLE}) JOIN groups ON age >= min_age AND admission_date >= opening_day + 14"""
