"""DuckDB reference queries for the ``labs`` jobs."""

from wardstat.jobs.common_sql import (
    ADMISSION_DAYS,
    chi_squared_p,
    parse_date,
    format_each,
    number,
    period_of,
    trim,
)
from wardstat.jobs.stays_sql import COMORBIDITY_FLAGS, LATEST_STAY_PER_PATIENT
from wardstat.plans.protocol import LABS

LAB_RESULTS_CLEAN = f"""
    WITH parsed AS (
        SELECT id, {parse_date("sample_date")} AS sample_date, lab, {number("value_text")} AS number
        FROM labs JOIN analyte_names ON analyte_names.analyte = {trim("labs.analyte")}
    )
    SELECT DISTINCT id, sample_date, lab, if(number >= 0, abs(number), NULL) AS lab_value
    FROM parsed WHERE sample_date IS NOT NULL"""

ADMISSION_LABS_NEAREST = f"""
    SELECT id, admission_date, sample_date, (sample_date - admission_date)::INT AS gap_days,
        lab, lab_value
    FROM ({LATEST_STAY_PER_PATIENT}) JOIN ({LAB_RESULTS_CLEAN}) USING (id)
    WHERE sample_date - admission_date <= 2
    QUALIFY gap_days = 0 OR 1 = row_number() OVER (
        PARTITION BY id ORDER BY abs(gap_days), sample_date, lab, lab_value NULLS LAST
    )"""

ADMISSION_LABS_WIDE = f"""
    SELECT id, admission_date, {format_each("min(lab_value) FILTER (lab = '{0}') AS {0}", LABS)}
    FROM ({ADMISSION_LABS_NEAREST})
    WHERE lab_value IS NOT NULL AND lab IN ({format_each("'{0}'", LABS)})
    GROUP BY id, admission_date"""

ADMISSION_LABS_WITH_HISTORY = f"""
    SELECT * FROM ({ADMISSION_LABS_WIDE}) JOIN ({COMORBIDITY_FLAGS}) USING (id)"""

ADMISSION_LABS_PER_ANALYTE = f"""
    SELECT id, admission_date, lab, sample_date, (sample_date - admission_date)::INT AS gap_days,
        lab_value
    FROM ({ADMISSION_DAYS}) JOIN ({LAB_RESULTS_CLEAN}) USING (id)
    WHERE lab_value IS NOT NULL AND sample_date - admission_date BETWEEN -30 AND 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, admission_date, lab ORDER BY abs(gap_days), sample_date, lab_value
    )"""


def winsor_limits(table: str) -> str:
    """Return SQL for the 2.5th and 97.5th percentiles per ``variable``. Values must be non-null."""

    def quantile_sql(numerator: int) -> str:
        index = f"{numerator} * (len(v) - 1) // 40 + 1"
        fraction = f"({numerator} * (len(v) - 1) % 40) / 40"
        return f"v[{index}] + coalesce(v[{index} + 1] - v[{index}], 0) * {fraction}"

    return f"""
        SELECT variable, {quantile_sql(1)} AS lower_limit, {quantile_sql(39)} AS upper_limit
        FROM (SELECT variable, list(value ORDER BY value) AS v FROM {table} GROUP BY variable)"""


def kruskal_wallis(table: str) -> str:
    """Return SQL for the standard Kruskal-Wallis test across ``grp`` per ``variable``. Values must be non-null."""
    return f"""
        WITH ranked AS (
            SELECT variable, grp, count(*) OVER (PARTITION BY variable, value) AS ties,
                rank() OVER (PARTITION BY variable ORDER BY value) + (ties - 1) / 2 AS mid_rank
            FROM {table}
        ),
        groups AS (
            SELECT variable, count(*) AS size, avg(mid_rank) AS mean_rank,
                sum(ties * ties - 1) AS tie_cubes,
                sum(count(*)) OVER (PARTITION BY variable) AS n
            FROM ranked GROUP BY variable, grp
        ),
        tests AS (
            SELECT variable, n::BIGINT AS n, count(*)::INT AS n_groups,
                CASE WHEN count(*) > 1 AND sum(tie_cubes) < n * n * n - n THEN
                    12 * sum(size * (mean_rank - (n + 1) / 2) ** 2) / (n * (n + 1))
                    / (1 - sum(tie_cubes) / (n * n * n - n))
                END AS statistic
            FROM groups GROUP BY variable, groups.n
        )
        SELECT *, {chi_squared_p("statistic", "n_groups - 1")} AS p_value FROM tests"""


LAB_HISTORY_WINSORISED = f"""
    WITH usable AS (
        SELECT lab AS variable, lab_value AS value FROM ({LAB_RESULTS_CLEAN}) WHERE lab_value IS NOT NULL
    )
    SELECT variable AS lab, count(*) AS n, lower_limit, upper_limit,
        count(*) FILTER (value < lower_limit) AS raised,
        count(*) FILTER (value > upper_limit) AS lowered,
        avg(value) AS mean_before,
        avg(least(greatest(value, lower_limit), upper_limit)) AS mean_after
    FROM usable JOIN ({winsor_limits("usable")}) USING (variable)
    GROUP BY variable, lower_limit, upper_limit"""

KRUSKAL_WALLIS_LABS_BY_WAVE = f"""
    WITH dated AS (
        SELECT lab AS variable, lab_value AS value, {period_of("sample_date")} AS grp
        FROM ({LAB_RESULTS_CLEAN})
    ),
    usable AS (SELECT * FROM dated WHERE value IS NOT NULL AND grp IS NOT NULL)
    SELECT variable AS lab, n, n_groups, statistic, p_value FROM ({kruskal_wallis("usable")})"""
