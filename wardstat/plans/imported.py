"""Import externally built cohorts from CSV."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardstat.operators.shaping import (
    select_and_rename_columns,
    cast_by_pattern,
    fill_nulls_by_pattern,
)
from wardstat.plans.protocol import (
    COHORT_COLUMNS,
    EARLY_WAVE_FLAGS,
    STUDY_CONDITIONS,
    STUDY_WAVE_FLAGS,
    WAVES,
)
from wardstat.sources.csv_text import CsvText
from wardstat.sources.schemas import REGISTRY_HEADERS
from wardstat.sources.store import EXPORTED_NULL, unescape_exported_text

# Maps the headers in older cohort files to the current column names.
LEGACY_HEADERS = {
    "centro": "center",
    "provincia": "province",
    "uci": "icu",
    "admission_datetime": "admission_date",
    "discharge_datetime": "discharge_date",
    "death_datetime": "death_date",
    **{f"periodo_{wave}": f"wave_{wave}" for wave in WAVES},
}

_INTEGER_COLUMNS = (
    *("sex", "age", "num_shots", "icu", "reinfected", "inpatient_days"),
    *("hospital_outcome", "delta_days_death", "wave_*", "pmhx_*"),
)


def normalise_cohort_csv(csv: CsvText) -> DataFrame:
    """Select the known cohort columns under their current names and convert missing values to null.

    This library and R quote their headers and write null as ``NA``. If the headers are unquoted, as
    pandas writes them, an empty value is null and ``NA`` is a literal string.
    """
    header_mapping = REGISTRY_HEADERS | LEGACY_HEADERS
    column_indices = {
        header_mapping.get(header, header): index
        for index, header in enumerate(csv.headers)
    }
    null_marker = EXPORTED_NULL if csv.headers_are_quoted else ""
    text_df = csv.rows.selectExpr(
        *(
            f"nullif(c{column_indices[name]}, '{null_marker}') AS {name}"
            for name in COHORT_COLUMNS
            if name in column_indices
        )
    )
    return unescape_exported_text(text_df) if csv.headers_are_quoted else text_df


def conform_cohort(text_df: DataFrame, cast_failures: Observation) -> DataFrame:
    """Conform the output of ``normalise_cohort_csv`` to the published cohort's column order and types.

    A blank comorbidity is treated as absent, and missing flag columns default to 0. ``cast_failures``
    records the number of values per column that could not be parsed, excluding blanks and ``.``.
    """
    non_blank_sql = ", ".join(
        f"{name} NOT IN ('', '.') AS {name}" for name in text_df.columns
    )
    flagged_df = text_df.selectExpr("*", f"struct({non_blank_sql}) AS _filled")
    # pandas writes integers as floats (3.0) when their column contains nulls, so parse them as doubles first.
    types_by_pattern = dict.fromkeys((*_INTEGER_COLUMNS, "lab_*"), "double") | {
        "*_date": "date"
    }
    typed_df = cast_by_pattern(
        cast_by_pattern(flagged_df, types_by_pattern),
        dict.fromkeys(_INTEGER_COLUMNS, "int"),
    )
    failure_counts = (
        F.expr(f"count_if(_filled.{name} AND {name} IS NULL) AS {name}")
        for name in text_df.columns
    )
    typed_df = typed_df.observe(cast_failures, *failure_counts)
    flag_cols = (*EARLY_WAVE_FLAGS, *STUDY_WAVE_FLAGS, *STUDY_CONDITIONS)
    complete_df = typed_df.withColumns(
        {flag: F.lit(0) for flag in flag_cols if flag not in typed_df.columns}
    )
    return select_and_rename_columns(
        fill_nulls_by_pattern(complete_df, "pmhx_*"), COHORT_COLUMNS
    )
