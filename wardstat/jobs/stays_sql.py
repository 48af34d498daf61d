"""DuckDB reference queries for the ``stays`` jobs."""

from wardstat.jobs.common_sql import (
    ADMISSION_DAYS,
    AGE,
    DOSES,
    PERSONS,
    STAYS,
    parse_date,
    format_each,
    wave_of,
)
from wardstat.plans.protocol import CONDITION_FLAGS, WAVES

_STAY_ORDER = ("admission_date", "discharge_date", "center", "icu", "icu_days")
_LAST_NON_NULL_TEMPLATE = f"last({{0}} ORDER BY {format_each('{0} NULLS LAST', _STAY_ORDER)}) FILTER ({{0}} IS NOT NULL) AS {{0}}"

LINKED_STAYS = f"""
    SELECT id, sex, birth_date, death_date, center, coalesce(province, center) AS province,
        admission_date, discharge_date, icu, icu_days, {AGE} AS age
    FROM ({STAYS}) JOIN ({PERSONS}) USING (id) LEFT JOIN center_provinces USING (center)"""

LATEST_STAY_PER_PATIENT = f"""
    WITH latest AS (
        SELECT id, {format_each(_LAST_NON_NULL_TEMPLATE, _STAY_ORDER)},
            coalesce(max(admission_date) - min(admission_date) >= 50, FALSE)::INT AS reinfected
        FROM ({STAYS}) GROUP BY id
    )
    SELECT id, sex, birth_date, death_date, center, coalesce(province, center) AS province,
        admission_date, discharge_date, icu, icu_days, reinfected
    FROM latest JOIN ({PERSONS}) USING (id) LEFT JOIN center_provinces USING (center)"""

STAY_OUTCOMES = f"""
    SELECT DISTINCT id, admission_date, discharge_date,
        (death_date - discharge_date)::INT AS gap_days,
        coalesce(gap_days <= 30, FALSE)::INT AS hospital_outcome,
        (death_date - admission_date)::INT AS delta_days_death,
        if(hospital_outcome = 1, delta_days_death, discharge_date - admission_date)::INT
            AS inpatient_days,
        inpatient_days + 30 * (1 - hospital_outcome) AS followup_days
    FROM ({STAYS}) JOIN ({PERSONS}) USING (id)
    WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
        AND (death_date IS NULL OR death_date - discharge_date >= -365)"""

STAY_WAVES = f"""
    SELECT *, {format_each("(wave = '{0}')::INT AS wave_{0}", WAVES)}, (wave = 'Unknown')::INT AS wave_unknown
    FROM (SELECT *, {wave_of("admission_date")} AS wave FROM ({ADMISSION_DAYS}))"""

DOSES_BEFORE_ADMISSION = f"""
    SELECT a.id, admission_date, count(dose_date)::INT AS num_shots,
        (count(dose_date) > 0)::INT AS vaccinated, max(dose_date) AS last_dose_date,
        (admission_date - max(dose_date))::INT AS days_since_dose
    FROM ({ADMISSION_DAYS}) a
    LEFT JOIN ({DOSES}) d ON d.id = a.id AND admission_date - dose_date > 14
    GROUP BY a.id, admission_date"""

COMORBIDITY_FLAGS = f"""
    SELECT p.id, count(c.id) > 0 AS has_conditions,
        {format_each("coalesce(bool_or(flag = '{0}'), FALSE)::INT AS {0}", CONDITION_FLAGS)}
    FROM persons p
    LEFT JOIN conditions c ON c.id = p.id
    LEFT JOIN condition_groups USING (description)
    GROUP BY p.id"""

COMORBIDITY_FLAGS_AS_OF = f"""
    WITH diagnoses AS (
        SELECT id, flag, {parse_date("start_date")} AS onset
        FROM conditions JOIN condition_groups USING (description)
        WHERE flag IN ({format_each("'{0}'", CONDITION_FLAGS)})
    ),
    seen AS (
        SELECT id, admission_date, flag, if(onset <= admission_date, flag, NULL) AS known
        FROM ({ADMISSION_DAYS}) LEFT JOIN diagnoses USING (id)
    )
    SELECT id, admission_date,
        {format_each("coalesce(bool_or(known = '{0}'), FALSE)::INT AS {0}", CONDITION_FLAGS)},
        (count(DISTINCT flag) - count(DISTINCT known))::INT AS flags_withheld
    FROM seen GROUP BY id, admission_date"""

REPEAT_STAYS = f"""
    SELECT *, stay_count > 2 AS needs_review
    FROM (
        SELECT id, center, admission_date, discharge_date,
            count(*) OVER (PARTITION BY id) AS stay_count
        FROM ({STAYS}) WHERE id IN (SELECT id FROM persons)
    )
    WHERE stay_count > 1"""

TRANSFER_RESOLUTION = f"""
    WITH stays AS (
        SELECT DISTINCT id, center, admission_date, discharge_date, death_date
        FROM ({LINKED_STAYS})
        WHERE center IS NOT NULL AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
    ),
    histories AS (
        SELECT id, death_date, min(admission_date) AS a1, max(admission_date) AS a2,
            min(discharge_date) AS d1, max(discharge_date) AS d2,
            list(center ORDER BY admission_date, discharge_date, center) AS centers,
            first(discharge_date ORDER BY admission_date, discharge_date) AS first_end
        FROM stays GROUP BY id, death_date
    ),
    cases AS (
        SELECT *, CASE
            WHEN len(centers) = 1 THEN 'single'
            WHEN a2 = d1 THEN if(centers[1] = centers[2], 'none', 'dropped')
            WHEN a2 - a1 <= 1 THEN if(centers[1] = centers[2], 'merged', 'dropped')
            WHEN death_date - first_end > 30 THEN 'death_cleared'
            ELSE 'none'
        END AS resolution
        FROM histories
    )
    SELECT id, center, admission_date, discharge_date,
        if(resolution = 'death_cleared' AND admission_date = a1, NULL, stays.death_date) AS death_date,
        resolution
    FROM stays JOIN cases USING (id) WHERE resolution NOT IN ('dropped', 'merged')
    UNION ALL
    SELECT id, centers[1], a1, d2, death_date, resolution FROM cases WHERE resolution = 'merged'"""

STAY_PREVIEW = f"""
    SELECT row_number() OVER (
            ORDER BY id, admission_date NULLS LAST, discharge_date NULLS LAST, center NULLS LAST
        )::INT AS row_no,
        id, admission_date, discharge_date, center
    FROM ({STAYS}) QUALIFY row_no <= 10"""
