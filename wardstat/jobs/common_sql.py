"""Shared DuckDB expressions and queries for the ``*_sql`` modules.

These definitions favour readability over performance, and use the default
protocol's thresholds.
"""

from collections.abc import Iterable

_WHITE_SPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def parse_date(text: str) -> str:
    """Return SQL that parses a ``YYYYMMDD`` string as a date, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'"
        f" THEN try_strptime({text}, '%Y%m%d')::DATE END"
    )


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITE_SPACE_PATTERN}+|{_WHITE_SPACE_PATTERN}+$', '', 'g')"


def number(text: str) -> str:
    """Return SQL that parses a finite number with a decimal comma or point, or null if it is invalid."""
    normalised = f"replace({trim(text)}, ',', '.')"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({normalised} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({normalised}, '{pattern}') AND isfinite({value}) THEN {value} END"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def with_null_row(query: str) -> str:
    """Append an all-null row and renumber ``id``, so unpivoting an empty result still yields every variable."""
    padded_query = f"FROM ({query}) UNION ALL BY NAME SELECT NULL AS id"
    return f"SELECT * REPLACE (row_number() OVER () AS id) FROM ({padded_query})"


def long_form(
    table: str, columns: Iterable[str], data_type: str, id_columns: str = "id"
) -> str:
    """Return SQL that unpivots the given columns into ``variable`` and ``value``."""
    select_template = f"SELECT {id_columns}, '{{0}}' AS variable, {{0}}::{data_type} AS value FROM {table}"
    return format_each(select_template, columns, " UNION ALL ")


def upper_gamma(a: str, x: str) -> str:
    """Return SQL for the regularised upper incomplete gamma function, using its series or continued fraction."""
    a, x = f"({a})", f"({x})"
    series_term = f"lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))"
    fraction_step = f"lambda rest, k: {x} + 2 * k - 1 - {a} - k * (k - {a}) / rest"
    return f"""
        CASE
            WHEN {x} <= 0 THEN 1
            WHEN {x} < {a} + 2 THEN 1 - list_sum(list_transform(range(200), {series_term}))
            WHEN {x} >= {a} + 2 THEN exp({a} * ln({x}) - {x} - lgamma({a}))
                / list_reduce(range(200, 0, -1)::DOUBLE[], {fraction_step})
        END"""


def chi_squared_p(statistic: str, dof: str) -> str:
    """Return SQL for the upper-tail chi-squared p-value, floored at 1e-16."""
    upper_tail = upper_gamma(f"({dof}) / 2", f"({statistic}) / 2")
    return f"CASE WHEN {statistic} IS NOT NULL THEN greatest({upper_tail}, 1e-16) END"


def period_of(date: str) -> str:
    """Return SQL that looks up the name of the period containing a date."""
    return f"""(
        SELECT period_name FROM periods WHERE {date} BETWEEN start_date AND end_date
        ORDER BY start_date, period_name LIMIT 1
    )"""


def wave_of(date: str) -> str:
    """Return SQL that looks up the wave label for a date."""
    return f"coalesce(string_split({period_of(date)}, ' ')[2], 'Unknown')"


AGE = """
    CASE WHEN birth_date <= admission_date THEN (
        year(admission_date) - year(birth_date)
        - (birth_date + to_years((year(admission_date) - year(birth_date))::INT) > admission_date)::INT
    )::INT END"""

PERSONS = f"""
    SELECT id, sex, {parse_date("birth_date")} AS birth_date, {parse_date("death_date")} AS death_date FROM persons"""

STAYS = f"""
    SELECT id, {trim("center")} AS center, {parse_date("admission_date")} AS admission_date,
        {parse_date("discharge_date")} AS discharge_date, icu,
        CASE WHEN NOT isnan(icu_days) THEN icu_days END AS icu_days
    FROM admissions"""

ADMISSION_DAYS = f"SELECT DISTINCT id, admission_date FROM ({STAYS}) WHERE admission_date IS NOT NULL"

DOSES = f"""
    SELECT DISTINCT * FROM (SELECT id, {parse_date("dose_date")} AS dose_date FROM doses)
    WHERE dose_date IS NOT NULL"""
