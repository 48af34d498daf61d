"""DuckDB reference queries for the ``profiles`` jobs."""

from wardstat.jobs.associations_sql import contingency_tables, rank_correlations
from wardstat.jobs.cohort_sql import COHORT_WITH_LABS, STUDY_COHORT
from wardstat.jobs.common_sql import format_each, long_form, with_null_row
from wardstat.jobs.descriptive_sql import COHORT_PROFILE
from wardstat.plans.protocol import (
    COHORT_COLUMNS,
    COHORT_NUMERIC_COLUMNS,
    STUDY_COLUMNS,
    STUDY_LABS,
)

_LAB_COHORT = f"SELECT * EXCLUDE (wave_1, wave_2) FROM ({COHORT_WITH_LABS}) WHERE wave_1 = 0 AND wave_2 = 0"
_COLUMNS = sorted(set(COHORT_COLUMNS) - {"id", "wave_1", "wave_2"})
_CATEGORICAL = [
    name
    for name in _COLUMNS
    if name not in COHORT_NUMERIC_COLUMNS and not name.endswith("_date")
]

COHORT_MISSING_PATTERNS = f"""
    WITH patterns AS MATERIALIZED (
        SELECT [name FOR name IN [{format_each("if({0} IS NULL, '{0}', '')", _COLUMNS)}] IF name <> ''] AS names,
            count(*) AS patients
        FROM ({_LAB_COHORT}) GROUP BY names
    )
    SELECT coalesce(array_to_string(own.names, ','), '') AS null_columns, len(own.names)::INT AS n_columns,
        own.patients, 100 * own.patients / sum(other.patients) AS pct,
        (sum(other.patients) FILTER (list_has_all(other.names, own.names)))::BIGINT AS null_together
    FROM patterns own, patterns other GROUP BY own.names, own.patients"""

COHORT_DUPLICATE_ROWS = f"""
    SELECT id, min(id) OVER copies AS first_id, count(*) OVER copies AS group_size, id <> first_id AS is_duplicate
    FROM ({STUDY_COHORT})
    WINDOW copies AS (PARTITION BY {", ".join(name for name in STUDY_COLUMNS if name not in ("id", *STUDY_LABS))})"""

PROFILE_MEASURES = f"""
    WITH lab_cohort AS MATERIALIZED ({_LAB_COHORT}),
    profiled AS MATERIALIZED ({COHORT_PROFILE}),
    padded AS MATERIALIZED ({with_null_row("FROM lab_cohort")}),
    numbers AS ({long_form("padded", COHORT_NUMERIC_COLUMNS, "DOUBLE")}),
    categories AS ({long_form("padded", _CATEGORICAL, "VARCHAR")}),
    levels AS (
        SELECT *, FALSE AS is_number FROM categories UNION ALL
        SELECT id, variable, if(place IS NULL, NULL, least(floor(place + 1e-9), 9))::VARCHAR, TRUE
        FROM (
            SELECT id, variable, 10 * (value - min_value) / nullif(max_value - min_value, 0) AS place
            FROM numbers JOIN profiled ON variable = column_name
        )
    ),
    mixed AS (
        SELECT l.variable AS a, r.variable AS b, l.value AS x, r.value AS y
        FROM levels l JOIN levels r USING (id) WHERE a < b AND NOT (l.is_number AND r.is_number)
    ),
    shares AS (
        SELECT variable, nullif(count(value), 0) / sum(count(value)) OVER (PARTITION BY variable) AS share
        FROM categories GROUP BY variable, value
    ),
    measures(measure, column_a, column_b, value, bound) AS (
        SELECT 'duplicates', '', '', (count(*) - count(DISTINCT ({", ".join(_COLUMNS)})))::DOUBLE, 0::DOUBLE
            FROM lab_cohort
        UNION ALL SELECT 'missing', column_name, '', missing / nullif(n + missing, 0), 0.01 FROM profiled
        UNION ALL SELECT 'constant', column_name, '', (n_distinct = 1)::INT, 0 FROM profiled
        UNION ALL SELECT 'zeros', column_name, '', zeros / nullif(n + missing, 0), 0.01
            FROM profiled SEMI JOIN numbers ON variable = column_name
        UNION ALL SELECT 'skewness', column_name, '', skewness, 20
            FROM profiled SEMI JOIN numbers ON variable = column_name
        UNION ALL SELECT 'imbalance', variable, '',
            1 + sum(share * ln(share)) / nullif(ln(nullif(count(share), 0)), 0), 0.5
            FROM shares GROUP BY variable
        UNION ALL SELECT 'association', variable_a, variable_b, rho, 0.5 FROM ({rank_correlations("numbers")})
        UNION ALL SELECT 'association', a, b, sqrt(chi2 / (n * (shorter_side - 1))), 0.5
            FROM ({contingency_tables("mixed")})
    )
    SELECT * EXCLUDE (bound), coalesce(abs(value) > bound, FALSE) AS alert FROM measures"""
