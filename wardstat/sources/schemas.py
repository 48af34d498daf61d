"""Declared schemas of the registry's tables. Schemas are never inferred from the data."""

EXTRACT_SCHEMAS = {
    "persons": "id string, birth_date string, sex int, sex_label string, death_date string",
    "admissions": (
        "id string, center_code string, center string, admission_date string,"
        " discharge_date string, icu int, icu_days double"
    ),
    "conditions": "id string, code string, description string, start_date string, end_date string",
    "labs": "id string, sample_date string, analyte string, value_text string",
    "doses": "id string, dose_date string",
}

DICTIONARY_SCHEMAS = {
    "periods": "period_name string, start_date date, end_date date",
    "center_types": "hospital string, type_center string",
    "center_aliases": "hospital string, center string",
    "center_provinces": "center string, province string",
    "condition_groups": "description string, flag string",
    "analyte_names": "analyte string, lab string",
}

SCHEMAS = EXTRACT_SCHEMAS | DICTIONARY_SCHEMAS
EXTRACTS = tuple(EXTRACT_SCHEMAS)


def column_types(name: str) -> dict[str, str]:
    """Return a mapping of a table's column names to their SQL types."""
    return dict(field.split() for field in SCHEMAS[name].split(","))


# Date columns that the registry delivers as yyyyMMdd strings.
DATE_COLUMNS = {
    "persons": ("birth_date", "death_date"),
    "admissions": ("admission_date", "discharge_date"),
    "conditions": ("start_date", "end_date"),
    "labs": ("sample_date",),
    "doses": ("dose_date",),
}

# Extracts that are safe to deduplicate, as identical rows represent the same event.
EVENT_EXTRACTS = ("conditions", "labs", "doses")

# Maps the registry's source headers to internal column names.
REGISTRY_HEADERS = {
    "NUHSA_ENCRIPTADO": "id",
    "COD_FEC_NACIMIENTO": "birth_date",
    "COD_SEXO": "sex",
    "DESC_SEXO": "sex_label",
    "COD_FEC_FALLECIMIENTO": "death_date",
    "COD_HOSPITAL_NORMALIZADO": "center_code",
    "DESC_HOSPITAL_NORMALIZADO": "center",
    "COD_FEC_INGRESO": "admission_date",
    "COD_FEC_ALTA": "discharge_date",
    "IND_INGRESO_UCI": "icu",
    "NUM_DIAS_UCI": "icu_days",
    "COD_PATOLOGIA_BPS": "code",
    "DESC_PATOLOGIA_CRONICA": "description",
    "COD_FEC_INI_PATOLOGIA": "start_date",
    "COD_FEC_FIN_PATOLOGIA": "end_date",
    "FEC_EXTRAE": "sample_date",
    "DESC_CLC": "analyte",
    "VALOR_CONVENCIONAL": "value_text",
    "FEC_VACUNACION": "dose_date",
    "nombre_periodo": "period_name",
    "fecha_inicio": "start_date",
    "fecha_fin": "end_date",
    "Hospital": "hospital",
    "Categoría": "type_center",
}
