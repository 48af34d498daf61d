"""DuckDB reference queries for the ``audits`` jobs."""

from wardstat.jobs.cohort_sql import COHORT_WITH_LABS
from wardstat.jobs.common_sql import STAYS, parse_date, format_each, number, trim
from wardstat.plans.protocol import COHORT_COLUMNS
from wardstat.sources.schemas import DATE_COLUMNS, EXTRACTS

DATE_SANITY_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS row_count,
        count(parsed) AS known, count(*) FILTER (blank) AS missing,
        count(*) FILTER (parsed IS NULL AND NOT blank) AS malformed,
        min(parsed) AS first_date, max(parsed) AS last_date
    FROM (SELECT {parse_date(column)} AS parsed, coalesce({column}, '') IN ('', '-1') AS blank FROM {source})"""
    for source, columns in DATE_COLUMNS.items()
    for column in columns
)

LAB_VALUE_QUALITY = rf"""
    WITH parsed AS (
        SELECT coalesce({trim("analyte")}, '') AS analyte, value_text, {number("value_text")} AS number,
            coalesce({trim("value_text")}, '') IN ('', '.') AS blank
        FROM labs
    )
    SELECT analyte, lab, count(*) AS row_count, count(*) FILTER (number >= 0) AS usable,
        count(*) FILTER (number < 0) AS negative, count(*) FILTER (blank) AS missing,
        count(*) FILTER (number IS NULL AND NOT blank) AS junk,
        count(*) FILTER (regexp_full_match(value_text, '\pN+')) AS digits_only
    FROM parsed LEFT JOIN analyte_names USING (analyte) GROUP BY analyte, lab"""

KEY_RECONCILIATION = " UNION ALL ".join(
    f"""
    SELECT '{left}' AS left_source, '{right}' AS right_source,
        (SELECT count(*) FROM (SELECT id FROM {left} INTERSECT SELECT id FROM {right})) AS in_both,
        (SELECT count(*) FROM (SELECT id FROM {left} EXCEPT SELECT id FROM {right})) AS left_only,
        (SELECT count(*) FROM (SELECT id FROM {right} EXCEPT SELECT id FROM {left})) AS right_only"""
    for left in EXTRACTS
    for right in EXTRACTS
    if left < right
)

_MISSING_RECORDS_TEMPLATE = "SELECT id, '{0}' AS missing_from, last_admission_date FROM admitted ANTI JOIN {0} USING (id)"

PATIENTS_MISSING_RECORDS = f"""
    WITH admitted AS (SELECT id, max(admission_date) AS last_admission_date FROM ({STAYS}) GROUP BY id)
    {format_each(_MISSING_RECORDS_TEMPLATE, ("persons", "conditions", "labs"), " UNION ALL ")}"""

ICU_DAYS_MISSING_BY_CENTER = f"""
    SELECT coalesce(center, '') AS center, count(*) AS stays,
        count(*) FILTER (icu_days IS NULL) AS missing,
        round_even(1000 * missing / stays, 0) / 10 AS missing_pct,
        count(*) FILTER (icu = 1) AS icu_stays,
        count(*) FILTER (icu = 1 AND icu_days IS NULL) AS icu_stays_missing
    FROM ({STAYS}) GROUP BY 1"""

REPEAT_STAY_SHARE_BY_CENTER = f"""
    WITH counted AS (SELECT id, center, count(*) OVER (PARTITION BY id) AS stays FROM ({STAYS}))
    SELECT coalesce(center, '') AS center, count(DISTINCT id) AS patients,
        count(DISTINCT id) FILTER (stays > 1) AS flagged, 100 * flagged / patients AS flagged_pct
    FROM counted GROUP BY 1"""

_NULL_COUNT_TEMPLATE = "SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count FROM c"

COHORT_NULL_PROFILE = f"""
    WITH c AS MATERIALIZED ({COHORT_WITH_LABS})
    SELECT *, 100 * null_count / nullif(row_count, 0) AS null_pct,
        2 * null_count > row_count AS mostly_null
    FROM ({format_each(_NULL_COUNT_TEMPLATE, COHORT_COLUMNS, " UNION ALL ")})"""
