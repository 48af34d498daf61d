"""Hospital province and type lookups, and hospital-level inclusion criteria."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.coding import percent
from wardstat.functions.formatting import format_thousands
from wardstat.operators.joins import broadcast_lookup_table


def with_province(df: DataFrame, center_provinces: DataFrame) -> DataFrame:
    """Add the ``province`` of each row's ``center``, falling back to the center name for unlisted hospitals."""
    joined = df.join(broadcast_lookup_table(center_provinces), "center", "left")
    return joined.withColumn("province", F.expr("coalesce(province, center)"))


def with_center_type(
    df: DataFrame, center_types: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``type_center`` from the hospital directory, and a ``matched`` flag for hospitals found in it.

    ``aliases`` maps the directory's official names to short names. A hospital listed several
    times takes its minimum type, so the join never duplicates rows.
    """
    directory = (
        center_types.join(aliases, "hospital", "left")
        .groupBy(F.expr("coalesce(center, hospital) AS center"))
        .agg(
            F.expr("count(*) > 0 AS matched"), F.expr("min(type_center) AS type_center")
        )
    )
    joined = df.join(broadcast_lookup_table(directory), "center", "left")
    return joined.withColumn("matched", F.expr("coalesce(matched, FALSE)"))


def compute_center_coverage(
    patients: DataFrame, *, max_absent_pct: float = 50
) -> DataFrame:
    """Count each hospital's patients with no diagnosis record, and flag it as ``dropped`` above ``max_absent_pct``.

    A hospital where most patients lack records is not reporting diagnoses, so its patients would wrongly
    appear healthy. ``patients`` must have ``center``, ``province`` and ``has_conditions`` columns.
    """
    counts = (
        patients.filter("center IS NOT NULL")
        .groupBy("center", "province")
        .agg(
            F.expr("count(*) AS patients"),
            F.expr("count_if(NOT has_conditions) AS absent"),
        )
    )
    return counts.select(
        "center",
        "province",
        "patients",
        format_thousands("patients").alias("patients_text"),
        "absent",
        percent("absent", "patients").alias("absent_pct"),
        F.expr(f"100 * absent > {max_absent_pct} * patients AS dropped"),
    )


def compute_center_sizes(cohort: DataFrame, *, min_patients: int = 150) -> DataFrame:
    """Count each hospital's patients and deaths, and flag it as ``kept`` if it has at least ``min_patients``."""
    return cohort.groupBy("center").agg(
        F.expr("count(*) AS patients"),
        F.expr("count_if(hospital_outcome = 1) AS deaths"),
        F.expr(f"count(*) >= {min_patients} AS kept"),
    )
