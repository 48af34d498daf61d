"""DuckDB reference queries for the ``sensitivity`` jobs that do not fit a model."""

from wardstat.jobs.cohort_sql import build_cohort_query
from wardstat.plans.sensitivity import DEFAULT_VARIANTS

_VARIANTS = {"protocol": {}} | {
    f"{name}={value}": {name: value} for name, value in DEFAULT_VARIANTS
}

PROTOCOL_SENSITIVITY = " UNION ALL ".join(
    f"""
    SELECT '{variant}' AS variant, (num_shots > 0)::INT AS vaccinated, count(*) AS patients,
        count(*) FILTER (hospital_outcome = 1) AS deaths, 100 * deaths / patients AS mortality_pct
    FROM ({build_cohort_query(**overrides)}) WHERE wave_1 = 0 AND wave_2 = 0 GROUP BY vaccinated"""
    for variant, overrides in _VARIANTS.items()
)
