"""DuckDB reference queries for the ``survival`` jobs."""

from wardstat.jobs.cohort_sql import (
    AGE_SUBCOHORTS,
    ANALYSIS_TABLE,
    COHORT,
    IMMUNISATION_STRATA,
)
from wardstat.jobs.common_sql import chi_squared_p


def _kaplan_meier_query(source: str, keys: str) -> str:
    return f"""
        WITH days AS (
            SELECT {keys}, followup_days AS followup_day,
                (sum(count(*)) OVER (PARTITION BY {keys} ORDER BY followup_days DESC))::BIGINT AS at_risk,
                count(*) FILTER (hospital_outcome = 1) AS deaths,
                count(*) FILTER (hospital_outcome = 0) AS censored
            FROM {source} GROUP BY {keys}, followup_days
        ),
        steps AS (
            SELECT *, product(1 - deaths / at_risk) OVER so_far AS survival,
                CASE WHEN deaths < at_risk THEN sqrt(
                    sum(deaths / (at_risk * nullif(at_risk - deaths, 0))) OVER so_far
                ) END AS spread
            FROM days WINDOW so_far AS (PARTITION BY {keys} ORDER BY followup_day)
        )
        SELECT * EXCLUDE (spread), survival * spread AS se,
            survival * exp(-1.959964 * spread) AS ci_low,
            if(spread IS NULL, NULL, least(survival * exp(1.959964 * spread), 1)) AS ci_high
        FROM steps"""


def _log_rank_query(source: str, peers: str = "grouped_by") -> str:
    """Build a log-rank query for each ``grouped_by`` value, with risk sets partitioned by ``peers``.

    Supports up to three strata, as the covariance matrix is inverted in closed form.
    """
    return f"""
        WITH strata AS (
            SELECT grouped_by, stratum, count(*) AS patients,
                count(*) FILTER (hospital_outcome = 1) AS observed
            FROM {source} GROUP BY ALL
        ),
        death_days AS (
            SELECT {peers}, followup_days AS death_day, count(*) AS dying
            FROM {source} WHERE hospital_outcome = 1 GROUP BY ALL
        ),
        risks AS (
            SELECT grouped_by, stratum, dying, count(*) AS at_risk,
                sum(count(*)) OVER (PARTITION BY {peers}, death_day) AS everyone
            FROM {source} JOIN death_days USING ({peers}) WHERE followup_days >= death_day
            GROUP BY {peers}, stratum, death_day, dying
        ),
        moments AS (
            SELECT grouped_by, stratum, patients, observed,
                coalesce(sum(dying * at_risk / everyone), 0) AS expected,
                sum(dying * at_risk * (everyone - at_risk) * (everyone - dying)
                    / (everyone * everyone * greatest(everyone - 1, 1))) AS variance
            FROM strata LEFT JOIN risks USING (grouped_by, stratum) GROUP BY ALL
        ),
        vectors AS (
            SELECT grouped_by, list(observed - expected ORDER BY stratum) AS u,
                list(variance ORDER BY stratum) AS v, (v[3] - v[1] - v[2]) / 2 AS c
            FROM moments WHERE variance > 0 GROUP BY grouped_by
        ),
        tests AS (
            SELECT grouped_by, len(v) - 1 AS dof, if(len(v) = 2, u[1] ** 2 / v[1],
                (u[1] ** 2 * v[2] - 2 * u[1] * u[2] * c + u[2] ** 2 * v[1]) / (v[1] * v[2] - c * c)
            ) AS statistic
            FROM vectors
        )
        SELECT grouped_by, stratum, patients, observed, expected, statistic,
            coalesce(dof, 0)::INT AS dof, {chi_squared_p("statistic", "tests.dof")} AS p_value
        FROM moments LEFT JOIN tests USING (grouped_by)"""


KAPLAN_MEIER_CURVES = _kaplan_meier_query(f"({ANALYSIS_TABLE})", "vaccinated")

SURVIVAL_ON_DAYS = f"""
    WITH patients AS MATERIALIZED ({ANALYSIS_TABLE}),
    landmarks AS (
        SELECT vaccinated, unnest(['day_0', 'day_50', 'last_day']) AS landmark,
            unnest([0, 50, max(followup_days)]) AS followup_day
        FROM patients GROUP BY vaccinated
    ),
    counted AS (
        SELECT vaccinated, landmark, followup_day,
            count(*) FILTER (followup_days >= followup_day) AS at_risk,
            count(*) FILTER (followup_days <= followup_day AND hospital_outcome = 1) AS deaths_so_far
        FROM landmarks JOIN patients USING (vaccinated) GROUP BY ALL
    )
    SELECT counted.*, coalesce(k.survival, 1) AS survival, if(k.survival IS NULL, 0, k.se) AS se,
        if(k.survival IS NULL, 1, k.ci_low) AS ci_low, if(k.survival IS NULL, 1, k.ci_high) AS ci_high
    FROM counted ASOF LEFT JOIN ({_kaplan_meier_query("patients", "vaccinated")}) k
        ON k.vaccinated = counted.vaccinated AND k.followup_day <= counted.followup_day"""

LOG_RANK_TESTS = f"""
    WITH members AS MATERIALIZED (
        SELECT * FROM (
            SELECT unnest(['vaccinated', 'type_center', 'immunisation']) AS grouped_by,
                unnest([vaccinated::VARCHAR, type_center, i.stratum]) AS stratum,
                followup_days, hospital_outcome
            FROM ({ANALYSIS_TABLE}) JOIN ({IMMUNISATION_STRATA}) i USING (id)
        )
        WHERE stratum <> 'Unclassified'
    )
    SELECT * FROM ({_log_rank_query("members")})"""

LOG_RANK_MATCHED = f"""
    WITH members AS MATERIALIZED (
        SELECT * FROM (
            SELECT unnest(['vaccinated', 'immunisation']) AS grouped_by,
                unnest([a.vaccinated::VARCHAR, i.stratum]) AS stratum,
                c.center, date_trunc('week', c.admission_date) AS monday, a.followup_days, a.hospital_outcome
            FROM ({ANALYSIS_TABLE}) a JOIN ({IMMUNISATION_STRATA}) i USING (id) JOIN ({COHORT}) c USING (id)
        )
        WHERE stratum <> 'Unclassified'
    )
    SELECT * FROM ({_log_rank_query("members", peers="grouped_by, center, monday")})"""

KAPLAN_MEIER_BY_SUBCOHORT = f"""
    WITH members AS MATERIALIZED (
        SELECT subcohort, subcohort AS grouped_by, vaccinated, vaccinated AS stratum,
            followup_days, hospital_outcome
        FROM ({ANALYSIS_TABLE}) JOIN ({AGE_SUBCOHORTS}) USING (id)
    )
    SELECT * FROM ({_kaplan_meier_query("members", "subcohort, vaccinated")})
    JOIN (
        SELECT grouped_by AS subcohort, max(p_value) AS log_rank_p
        FROM ({_log_rank_query("members")}) GROUP BY grouped_by
    ) USING (subcohort)"""

_AGE_GROUP_CURVES = _kaplan_meier_query(
    f"(SELECT subcohort, vaccinated, followup_days, hospital_outcome"
    f" FROM ({ANALYSIS_TABLE}) JOIN ({AGE_SUBCOHORTS}) USING (id))",
    "subcohort, vaccinated",
)

RESTRICTED_MEAN_SURVIVAL = f"""
    WITH strips AS (
        SELECT *, survival * greatest(least(lead(followup_day) OVER in_order, horizon) - followup_day, 0) AS area
        FROM (SELECT *, unnest([7, 30, 60]) AS horizon FROM ({_AGE_GROUP_CURVES}))
        WINDOW in_order AS (PARTITION BY subcohort, vaccinated, horizon ORDER BY followup_day)
    ),
    tails AS (
        SELECT *, sum(area) OVER (PARTITION BY subcohort, vaccinated, horizon ORDER BY followup_day DESC) AS tail
        FROM strips
    ),
    means AS (
        SELECT subcohort, vaccinated, horizon, least(min(followup_day), horizon) + sum(area) AS mean_days,
            sqrt(coalesce(sum(tail * tail * deaths / (at_risk * nullif(at_risk - deaths, 0))), 0)) AS se
        FROM tails GROUP BY subcohort, vaccinated, horizon
    )
    SELECT *, mean_days - 1.959964 * se AS ci_low, mean_days + 1.959964 * se AS ci_high FROM means"""


def _quantile_day_sql(curve_column: str) -> str:
    first_at_or_below, first_below = (
        f"min(k.followup_day) FILTER (round(100 * k.{curve_column}, 9) {op} 100 - dead_pct)"
        for op in ("<=", "<")
    )
    return f"({first_at_or_below} + coalesce({first_below}, {first_at_or_below})) / 2"


SURVIVAL_QUANTILES = f"""
    SELECT subcohort, vaccinated, dead_pct, {_quantile_day_sql("survival")} AS followup_day,
        {_quantile_day_sql("ci_low")} AS ci_low, {_quantile_day_sql("ci_high")} AS ci_high
    FROM (SELECT *, unnest([5, 10, 25, 50]) AS dead_pct FROM ({_AGE_GROUP_CURVES})) k
    GROUP BY subcohort, vaccinated, dead_pct"""

RISK_TABLES = f"""
    WITH members AS (
        SELECT unnest(['vaccination', 'immunisation']) AS analysis,
            unnest([if(vaccinated = 1, 'Vaccinated', 'Unvaccinated'), i.stratum]) AS stratum,
            followup_days
        FROM ({ANALYSIS_TABLE}) JOIN ({IMMUNISATION_STRATA}) i USING (id)
        WHERE sex IS NOT NULL AND icu IS NOT NULL AND type_center IS NOT NULL
    )
    SELECT analysis, stratum, followup_day, count(*) FILTER (followup_days >= followup_day) AS at_risk
    FROM (SELECT *, unnest(range(0, 91, 10))::INT AS followup_day FROM members)
    WHERE stratum <> 'Unclassified' GROUP BY ALL"""
