"""DuckDB reference queries for the ``associations`` jobs."""

from wardstat.jobs.cohort_sql import (
    ANALYSIS_TABLE,
    COHORT,
    STUDY_COHORT,
    STUDY_COHORT_WITH_LABS,
)
from wardstat.jobs.common_sql import (
    chi_squared_p,
    long_form,
    upper_gamma,
    with_null_row,
)
from wardstat.plans.protocol import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def contingency_tables(pairs_table: str) -> str:
    """Build SQL for dense contingency table statistics per variable pair ``a``, ``b`` with values ``x``, ``y``."""
    return f"""
        WITH seen AS (
            SELECT a, b, x, y, count(*) AS n FROM {pairs_table}
            WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
        ),
        cells AS (
            SELECT a, b, x, y, coalesce(n, 0) AS observed, row_n, column_n, total,
                row_n * column_n / total AS expected
            FROM (SELECT a, b, x, sum(n) AS row_n FROM seen GROUP BY ALL)
            JOIN (SELECT a, b, y, sum(n) AS column_n FROM seen GROUP BY ALL) USING (a, b)
            JOIN (SELECT a, b, sum(n) AS total FROM seen GROUP BY ALL) USING (a, b)
            LEFT JOIN seen USING (a, b, x, y)
        ),
        tested AS (
            SELECT a, b, ((count(DISTINCT x) - 1) * (count(DISTINCT y) - 1))::INT AS dof,
                least(count(DISTINCT x), count(DISTINCT y)) AS shorter_side,
                min(expected) AS min_expected, sum((observed - expected) ** 2 / expected) AS chi2,
                if(dof = 1, sum(greatest(abs(observed - expected) - 0.5, 0) ** 2 / expected), chi2)
                    AS statistic,
                min([observed, row_n, column_n]::BIGINT[]) AS corner
            FROM cells GROUP BY a, b HAVING dof > 0
        )
        SELECT * FROM (SELECT a, b, count(x || y) AS n FROM {pairs_table} GROUP BY a, b)
        LEFT JOIN tested USING (a, b)"""


def rank_correlations(long_table: str) -> str:
    """Build SQL for pairwise Spearman correlations over a table of ``id``, ``variable`` and ``value``."""
    return f"""
        WITH pairs AS (
            SELECT l.variable AS a, r.variable AS b, l.value AS x, r.value AS y, x + y IS NOT NULL AS known
            FROM {long_table} l JOIN {long_table} r USING (id) WHERE a < b
        ),
        ranked AS (
            SELECT a, b, known,
                2 * rank() OVER (PARTITION BY a, b, known ORDER BY x)
                    + count(*) OVER (PARTITION BY a, b, known, x) AS x_rank,
                2 * rank() OVER (PARTITION BY a, b, known ORDER BY y)
                    + count(*) OVER (PARTITION BY a, b, known, y) AS y_rank
            FROM pairs
        )
        SELECT a AS variable_a, b AS variable_b, count(*) FILTER (known) AS n,
            nullif(corr(x_rank, y_rank) FILTER (known), 'NaN') AS rho
        FROM ranked GROUP BY a, b"""


def fisher_p(observed: str, row_total: str, column_total: str, total: str) -> str:
    """Build SQL for the two-sided Fisher's exact p-value, summing over 2x2 tables with the same margins."""

    def log_choose(n: str, k: str) -> str:
        return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"

    def hypergeom_pmf(k: str) -> str:
        second_row_term = log_choose(
            f"{total} - ({row_total})", f"{column_total} - {k}"
        )
        return f"exp({log_choose(row_total, k)} + {second_row_term} - {log_choose(total, column_total)})"

    support = f"range(greatest({row_total} + {column_total} - ({total}), 0), least({row_total}, {column_total}) + 1)"
    probabilities = f"list_transform({support}, lambda k: {hypergeom_pmf('k')})"
    tail_probabilities = f"list_filter({probabilities}, lambda p: p <= {hypergeom_pmf(observed)} * (1 + 1e-7))"
    return f"least(greatest(list_sum({tail_probabilities}), 1e-16), 1)"


_CATEGORIES = long_form(
    "patients", ("hospital_outcome", *CATEGORICAL_COLUMNS), "VARCHAR"
)

CHI_SQUARED_TESTS = f"""
    WITH patients AS MATERIALIZED ({with_null_row(ANALYSIS_TABLE)}),
    levels AS ({_CATEGORIES}),
    pairs AS (
        SELECT l.variable AS a, r.variable AS b, l.value AS x, r.value AS y
        FROM levels l JOIN levels r USING (id)
        WHERE a IN ('hospital_outcome', 'vaccinated', 'type_center') AND b NOT IN (a, 'hospital_outcome')
    )
    SELECT a AS grouped_by, b AS variable, n, dof, min_expected, statistic,
        {chi_squared_p("statistic", "dof")} AS p_value
    FROM ({contingency_tables("pairs")})"""

CRAMERS_V_MATRIX = f"""
    WITH patients AS MATERIALIZED ({with_null_row(STUDY_COHORT)}),
    levels AS ({_CATEGORIES}),
    pairs AS (
        SELECT l.variable AS a, r.variable AS b, l.value AS x, r.value AS y
        FROM levels l JOIN levels r USING (id) WHERE a < b
    )
    SELECT a AS variable_a, b AS variable_b, n, chi2,
        sqrt(chi2 / (n * (shorter_side - 1))) AS cramers_v
    FROM ({contingency_tables("pairs")})"""

FISHER_EXACT_BY_CENTER = f"""
    WITH counts AS (
        SELECT center,
            count(*) FILTER (vaccinated = 1 AND hospital_outcome = 1) AS a,
            count(*) FILTER (vaccinated = 1 AND hospital_outcome = 0) AS b,
            count(*) FILTER (vaccinated = 0 AND hospital_outcome = 1) AS c,
            count(*) FILTER (vaccinated = 0 AND hospital_outcome = 0) AS d
        FROM ({ANALYSIS_TABLE}) JOIN (SELECT id, center FROM ({COHORT})) USING (id) GROUP BY center
    )
    SELECT center, a AS vaccinated_dead, b AS vaccinated_alive, c AS unvaccinated_dead,
        d AS unvaccinated_alive, a * d / nullif(b * c, 0) AS odds_ratio,
        {fisher_p("a", "a + b", "a + c", "a + b + c + d")} AS p_value
    FROM counts"""

SPEARMAN_MATRIX = f"""
    WITH patients AS MATERIALIZED ({with_null_row(STUDY_COHORT_WITH_LABS)}),
    cells AS ({long_form("patients", NUMERIC_COLUMNS, "DOUBLE")})
    FROM ({rank_correlations("cells")})"""

NORMALITY_SCREEN = f"""
    WITH patients AS MATERIALIZED ({with_null_row(STUDY_COHORT_WITH_LABS)}),
    cells AS ({long_form("patients", NUMERIC_COLUMNS, "DOUBLE")}),
    scores AS (
        SELECT variable, FALSE AS standardised, value, value AS z FROM cells
        UNION ALL
        SELECT variable, TRUE, value, if(varies, (value - mean) / sd, NULL)
        FROM cells JOIN (
            SELECT variable, avg(value) AS mean, stddev_samp(value) AS sd,
                count(DISTINCT value) > 1 AS varies
            FROM cells GROUP BY variable
        ) USING (variable)
    ),
    steps AS (
        SELECT variable, standardised, z, {upper_gamma("0.5", "z * z / 2")} / 2 AS tail,
            count(value) OVER (PARTITION BY variable, standardised) AS n,
            row_number() OVER (PARTITION BY variable, standardised ORDER BY value NULLS LAST) AS i
        FROM scores
    ),
    gaps AS (
        SELECT variable, standardised, n,
            max(greatest(i / n - if(z < 0, tail, 1 - tail), if(z < 0, tail, 1 - tail) - (i - 1) / n))
                AS statistic
        FROM steps GROUP BY ALL
    ),
    tests AS (
        SELECT *, CASE WHEN statistic IS NOT NULL THEN greatest(2 * list_sum(list_transform(
            range(1, 1000), lambda k: (-1) ** (k - 1) * exp(-2 * k * k * n * statistic ** 2)
        )), 1e-16) END AS p_value
        FROM gaps
    )
    SELECT *, p_value > 0.05 AS is_normal FROM tests"""
