"""Resolve transfers and immediate readmissions, which the registry records as separate stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.joins import salted_join
from wardstat.operators.shaping import drop_null_rows

_STAY_COLUMNS = ("center", "admission_date", "discharge_date")


def _summarise_stay_history(stays_df: DataFrame) -> DataFrame:
    """Aggregate stays to one row per patient, with the fields that determine their ``resolution``."""
    summary_df = stays_df.groupBy("id").agg(
        F.expr("count(*) AS stay_count"),
        F.expr("min(struct(admission_date, discharge_date, center)) AS first_stay"),
        F.expr("max(admission_date) AS last_admission"),
        F.expr("min(discharge_date) AS first_discharge"),
        F.expr("max(discharge_date) AS last_discharge"),
    )
    # Spark applies the row_number limit before the shuffle, so a hot key shuffles at most two rows per task.
    row_number_sql = "row_number() OVER (PARTITION BY id ORDER BY admission_date, discharge_date, center)"
    transfer_flags_df = (
        stays_df.selectExpr("id", "center", f"{row_number_sql} AS position")
        .filter("position <= 2")
        .groupBy("id")
        .agg(F.expr("min(center) <> max(center) AS moved"))
    )
    return summary_df.join(transfer_flags_df, "id")


def resolve_transfers(
    stays_df: DataFrame,
    persons_df: DataFrame,
    *,
    readmission_days: int = 1,
    outcome_days: int = 30,
) -> DataFrame:
    """Return the deduplicated, complete stays of registered patients, each with the patient's ``resolution``.

    A patient whose last admission falls on their first discharge date, or within ``readmission_days``
    of their first admission, is dropped if they changed hospital, because the outcome cannot be
    attributed to a single hospital. Otherwise ``resolution`` is one of:

    * ``single``: the patient has only one stay.
    * ``merged``: an immediate readmission, merged into one stay.
    * ``death_cleared``: death occurred too long after the first stay to be attributed to it.
    * ``none``: separate stays, left unchanged.
    """
    complete_df = drop_null_rows(
        stays_df.select("id", *_STAY_COLUMNS), _STAY_COLUMNS
    ).distinct()
    # Join the death date to the per-patient summary so the stays are never shuffled by id alone.
    patients_df = _summarise_stay_history(complete_df).join(
        persons_df.select("id", "death_date"), "id"
    )
    resolution_sql = f"""
        CASE
            WHEN stay_count = 1 THEN 'single'
            WHEN last_admission = first_discharge THEN IF(moved, 'dropped', 'none')
            WHEN datediff(last_admission, first_stay.admission_date) <= {readmission_days}
                THEN IF(moved, 'dropped', 'merged')
            WHEN datediff(death_date, first_stay.discharge_date) > {outcome_days}
                THEN 'death_cleared'
            ELSE 'none'
        END"""
    is_first_stay = "struct(admission_date, discharge_date, center) = first_stay"
    should_clear_death = (
        "resolution = 'death_cleared' AND admission_date = first_stay.admission_date"
    )
    return (
        salted_join(complete_df, patients_df, ["id"], "stay_count")
        .withColumn("resolution", F.expr(resolution_sql))
        .filter(
            f"resolution <> 'dropped' AND (resolution <> 'merged' OR {is_first_stay})"
        )
        .selectExpr(
            "id",
            "center",
            "admission_date",
            "IF(resolution = 'merged', last_discharge, discharge_date) AS discharge_date",
            f"IF({should_clear_death}, NULL, death_date) AS death_date",
            "resolution",
        )
    )
