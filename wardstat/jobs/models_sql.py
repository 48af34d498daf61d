"""DuckDB reference query for the design matrix used by the ``models`` jobs.

Model fitting is iterative, so the tests check the fits against per-patient NumPy implementations.
"""

from wardstat.jobs.cohort_sql import ANALYSIS_TABLE
from wardstat.jobs.common_sql import format_each
from wardstat.plans.protocol import STUDY_CONDITIONS

COX_DESIGN_MATRIX = f"""
    SELECT id, followup_days, hospital_outcome, vaccinated, sex, age,
        (type_center = 'Regional Hospital')::INT AS type_regional,
        (type_center = 'Specialized Hospital')::INT AS type_specialized,
        icu, {format_each("{0}", STUDY_CONDITIONS)}
    FROM ({ANALYSIS_TABLE})
    WHERE sex IS NOT NULL AND icu IS NOT NULL AND type_center IS NOT NULL"""
