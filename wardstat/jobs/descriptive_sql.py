"""DuckDB reference queries for the ``descriptive`` jobs."""

from wardstat.jobs.associations_sql import contingency_tables, fisher_p
from wardstat.jobs.cohort_sql import (
    AGE_SUBCOHORTS,
    ANALYSIS_TABLE,
    ANALYSIS_TABLE_WITH_LABS,
    COHORT,
    COHORT_WITH_LABS,
    STUDY_COHORT,
    UNTRIMMED,
)
from wardstat.jobs.common_sql import (
    chi_squared_p,
    format_each,
    long_form,
    with_null_row,
)
from wardstat.jobs.labs_sql import kruskal_wallis
from wardstat.plans.protocol import (
    CATEGORICAL_COLUMNS,
    COHORT_COLUMNS,
    LABS,
    STUDY_COLUMNS,
    STUDY_LABS,
)

_OUTCOME = "if(hospital_outcome = 1, 'Deceased', 'Survivor')"
_INTEGER_COLUMNS = ("age", "num_shots", "inpatient_days", "followup_days")


def _table_one(patients_query: str, continuous_columns: tuple[str, ...]) -> str:
    return f"""
        WITH patients AS MATERIALIZED (
            SELECT *, unnest(['Overall', {_OUTCOME}]) AS stratum FROM ({patients_query})
        ),
        levels AS MATERIALIZED ({long_form("patients", CATEGORICAL_COLUMNS, "VARCHAR", "stratum")}),
        numbers AS MATERIALIZED ({long_form("patients", continuous_columns, "DOUBLE", "stratum")}),
        categories AS (
            SELECT DISTINCT variable,
                if(variable IN ('sex', 'type_center', 'vaccinated'), value, '1') AS category
            FROM levels WHERE category IS NOT NULL
        ),
        lines AS (
            SELECT variable, category, stratum, count(*) FILTER (value = category) AS n,
                count(*) - count(value) AS nulls, 100 * n / nullif(count(value), 0) AS pct
            FROM levels JOIN categories USING (variable) GROUP BY variable, category, stratum
            UNION ALL BY NAME
            SELECT variable, '' AS category, stratum, count(value) AS n,
                count(*) - count(value) AS nulls, quantile_cont(value, 0.5) AS median,
                quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
            FROM numbers GROUP BY variable, stratum
            UNION ALL BY NAME
            SELECT 'n' AS variable, '' AS category, stratum, count(*) AS n FROM patients GROUP BY stratum
        ),
        pairs AS (
            SELECT variable AS a, '' AS b, value AS x, stratum AS y FROM levels WHERE stratum <> 'Overall'
        ),
        compared AS (
            SELECT variable, value, stratum AS grp FROM numbers
            WHERE stratum <> 'Overall' AND value IS NOT NULL
        ),
        p_values AS (
            SELECT a AS variable, CASE WHEN dof = 1 AND min_expected < 5
                THEN {fisher_p("corner[1]", "corner[2]", "corner[3]", "n")}
                ELSE {chi_squared_p("statistic", "dof")} END AS p_value
            FROM ({contingency_tables("pairs")})
            UNION ALL
            SELECT variable, p_value FROM ({kruskal_wallis("compared")})
        )
        SELECT variable, category, stratum, n, max(nulls) OVER (PARTITION BY variable) AS missing,
            pct, median, q1, q3, p_value
        FROM lines LEFT JOIN p_values USING (variable)"""


TABLE_ONE = _table_one(ANALYSIS_TABLE, _INTEGER_COLUMNS)
TABLE_ONE_WITH_LABS = _table_one(
    ANALYSIS_TABLE_WITH_LABS, _INTEGER_COLUMNS + STUDY_LABS
)

_PATIENTS_BY_WAVE = f"""
    SELECT *, unnest(['Overall', 'Wave ' || CASE 1
        WHEN wave_4 THEN 4 WHEN wave_5 THEN 5 WHEN wave_6 THEN 6 WHEN wave_7 THEN 7 ELSE 3
    END]) AS wave
    FROM ({ANALYSIS_TABLE})"""

WAVE_TABLES = f"""
    WITH categories(variable, category, code) AS (
        VALUES ('Mortality', 'Deceased', 1), ('Mortality', 'Survivor', 0),
            ('Vaccinated', 'Vaccinated', 1), ('Vaccinated', 'No vaccinated', 0)
    )
    SELECT variable, category, wave,
        count(*) FILTER (if(variable = 'Mortality', hospital_outcome, vaccinated) = code) AS n,
        count(*) AS wave_total, 100 * n / wave_total AS pct
    FROM ({_PATIENTS_BY_WAVE}), categories GROUP BY variable, category, wave"""

MORTALITY_BY_WAVE_AND_DOSES = f"""
    WITH groups(dose_group, shots) AS (VALUES ('0', 0), ('1', 1), ('2', 2), ('3+', 3))
    SELECT wave, dose_group, count(*) FILTER (least(num_shots, 3) = shots) AS patients,
        count(*) FILTER (least(num_shots, 3) = shots AND hospital_outcome = 1) AS deaths,
        100 * patients / count(*) AS share_pct, 100 * deaths / nullif(patients, 0) AS mortality_pct
    FROM ({_PATIENTS_BY_WAVE}), groups GROUP BY wave, dose_group"""

CENTER_PROVINCE_TABLES = f"""
    WITH kept AS MATERIALIZED (SELECT * FROM ({COHORT}) SEMI JOIN ({ANALYSIS_TABLE}) USING (id))
    SELECT variable AS dimension, value AS place, count(*) AS patients,
        row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value)::INT AS place_no
    FROM ({long_form("kept", ("center", "province"), "VARCHAR")}) GROUP BY variable, value"""

_FREQUENCY_COLUMNS = (
    "center",
    "province",
    "type_center",
    "reinfected",
    "hospital_outcome",
)

COHORT_FREQUENCIES = f"""
    WITH patients AS MATERIALIZED ({COHORT})
    SELECT variable, value AS category, count(*) AS n,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS pct,
        count(*) OVER (PARTITION BY variable) AS n_categories
    FROM ({long_form("patients", _FREQUENCY_COLUMNS, "VARCHAR")})
    WHERE value IS NOT NULL GROUP BY variable, value"""

_TOP_VALUE_COLUMNS = [name for name in STUDY_COLUMNS if name not in ("id", *LABS)]

COHORT_TOP_VALUES = f"""
    WITH patients AS MATERIALIZED ({STUDY_COHORT})
    SELECT variable AS column_name,
        row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value)::INT AS place_no,
        value AS value_text, count(*) AS n,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS pct
    FROM ({long_form("patients", _TOP_VALUE_COLUMNS, "VARCHAR")})
    WHERE value IS NOT NULL GROUP BY variable, value QUALIFY place_no <= 10"""

_NON_NUMERIC_COLUMNS = (
    "center",
    "province",
    "type_center",
    "admission_date",
    "discharge_date",
    "death_date",
)
_PROFILED_COLUMNS = [
    name for name in COHORT_COLUMNS if name not in ("id", "wave_1", "wave_2")
]
_PROFILED_NUMERIC_COLUMNS = [
    name for name in _PROFILED_COLUMNS if name not in _NON_NUMERIC_COLUMNS
]
_COLUMN_COUNTS = """
    SELECT '{0}' AS variable,
        CASE typeof(min({0})) WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(typeof(min({0}))) END AS data_type,
        count({0}) AS n, count(*) - count({0}) AS missing, count(DISTINCT {0}) AS n_distinct
    FROM patients"""

COHORT_PROFILE = f"""
    WITH patients AS MATERIALIZED (SELECT * FROM ({COHORT_WITH_LABS}) WHERE wave_1 = 0 AND wave_2 = 0),
    padded AS MATERIALIZED ({with_null_row("FROM patients")}),
    numbers AS (
        SELECT variable, count(*) FILTER (value = 0) AS zeros, avg(value) AS mean,
            stddev_samp(value) AS sd,
            if(min(value) < max(value), skewness(centred), NULL) AS skewness,
            if(min(value) < max(value), kurtosis(centred), NULL) AS kurtosis,
            min(value) AS min_value, quantile_cont(value, 0.05) AS p05,
            quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
            quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.95) AS p95, max(value) AS max_value
        FROM (
            SELECT *, value - avg(value) OVER (PARTITION BY variable) AS centred
            FROM ({long_form("padded", _PROFILED_NUMERIC_COLUMNS, "DOUBLE")})
        )
        GROUP BY variable
    )
    SELECT variable AS column_name, * EXCLUDE (variable)
    FROM ({format_each(_COLUMN_COUNTS, _PROFILED_COLUMNS, " UNION ALL ")}) LEFT JOIN numbers USING (variable)"""

_STAGES = f"""
    SELECT unnest(if(followup_days < limit_days, ['untrimmed', 'trimmed'], ['untrimmed'])) AS stage,
        {_OUTCOME} AS stratum, followup_days AS days
    FROM ({UNTRIMMED})"""

FOLLOWUP_SUMMARY = f"""
    SELECT stage, stratum, count(*) AS n, avg(days) AS mean, stddev_samp(days) AS sd,
        min(days) AS min_days, quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median,
        quantile_cont(days, 0.75) AS q3, max(days) AS max_days
    FROM (SELECT stage, unnest([stratum, 'Overall']) AS stratum, days FROM ({_STAGES}))
    GROUP BY stage, stratum"""

FOLLOWUP_HISTOGRAM = f"""
    WITH patients AS MATERIALIZED (SELECT * FROM ({_STAGES}) WHERE stage = 'untrimmed'),
    ranges AS (
        SELECT stratum, min(days) - 0.5 * (min(days) = max(days))::INT AS low,
            greatest(max(days) - min(days), 1) AS span
        FROM patients GROUP BY stratum
    ),
    bins AS (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM ranges)
    SELECT stratum, bin_no, low + span * (bin_no - 1) / 30 AS bin_low,
        low + span * bin_no / 30 AS bin_high,
        count(*) FILTER (
            30 * (days - low) >= span * (bin_no - 1) AND (30 * (days - low) < span * bin_no OR bin_no = 30)
        ) AS n
    FROM bins JOIN patients USING (stratum) GROUP BY stratum, bin_no, low, span"""

FOLLOWUP_DENSITY = f"""
    WITH patients AS MATERIALIZED ({_STAGES}),
    groups AS (
        SELECT stage, stratum, stddev_samp(days) * count(*) ** (-0.2) AS bandwidth,
            min(days) - 2 * bandwidth AS low, max(days) + 2 * bandwidth AS high
        FROM patients GROUP BY stage, stratum HAVING count(DISTINCT days) > 1
    ),
    grid AS (
        SELECT *, low + (high - low) * (point_no - 1) / 99 AS grid_day
        FROM (SELECT *, unnest(range(1, 101))::INT AS point_no FROM groups)
    )
    SELECT stage, stratum, point_no, grid_day, bandwidth,
        avg(exp(-0.5 * ((grid_day - days) / bandwidth) ** 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM grid JOIN patients USING (stage, stratum)
    GROUP BY stage, stratum, point_no, grid_day, bandwidth"""

SUBCOHORT_SUMMARY = f"""
    SELECT subcohort, count(*) AS patients, min(age) AS min_age, quantile_cont(age, 0.25) AS q1_age,
        quantile_cont(age, 0.5) AS median_age, avg(age) AS mean_age, quantile_cont(age, 0.75) AS q3_age,
        max(age) AS max_age, min(admission_date) AS first_admission,
        DATE '1970-01-01' + floor(median(admission_date - DATE '1970-01-01'))::INT AS median_admission,
        DATE '1970-01-01' + floor(avg(admission_date - DATE '1970-01-01'))::INT AS mean_admission,
        max(admission_date) AS last_admission
    FROM ({AGE_SUBCOHORTS}) GROUP BY subcohort"""
