"""DuckDB reference queries for the ``centers`` jobs that read the cohort.

The hospital type and coverage checks that the cohort itself depends on are in ``cohort_sql``.
"""

from wardstat.jobs.cohort_sql import COHORT
from wardstat.jobs.labs_sql import ADMISSION_LABS_WIDE

CENTER_SIZE_GATE = f"""
    SELECT center, count(*) AS patients, count(*) FILTER (hospital_outcome = 1) AS deaths,
        count(*) >= 150 AS kept
    FROM ({COHORT}) GROUP BY center"""

CENTER_SCORECARD = f"""
    SELECT center, province, type_center, count(*) AS patients,
        100 * avg(hospital_outcome) AS mortality_pct,
        100 * avg((num_shots > 0)::INT) AS vaccinated_pct,
        100 * avg(reinfected) AS reinfected_pct,
        100 * avg((icu = 1)::INT) AS icu_pct,
        100 * avg((id NOT IN (SELECT id FROM ({ADMISSION_LABS_WIDE})))::INT) AS no_labs_pct,
        median(age) AS median_age, median(inpatient_days) AS median_inpatient_days
    FROM ({COHORT}) GROUP BY center, province, type_center"""
