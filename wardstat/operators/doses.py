"""Vaccination status as of the admission date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNCLASSIFIED = "Unclassified"
DOSE_HISTORY_COLUMNS = ("num_shots", "days_since_dose", "ever_dosed")


def with_doses(
    admissions_df: DataFrame, doses_df: DataFrame, *, lag_days: int = 14
) -> DataFrame:
    """Add ``num_shots``, ``last_dose_date``, ``days_since_dose`` and ``ever_dosed``.

    Each distinct non-null dose date of a patient is one dose. Only effective doses, given more than
    ``lag_days`` before the ``admission_date``, are counted. ``ever_dosed`` also includes later doses.

    Doses are aggregated into one set of dates per patient before the shuffle. Its size is bounded by
    the number of calendar days, regardless of how many rows an id has.
    """
    dose_dates_df = doses_df.groupBy("id").agg(
        F.expr("collect_set(dose_date) AS _days")
    )
    effective_doses_expr = (
        f"filter(_days, day -> datediff(admission_date, day) > {lag_days})"
    )
    return (
        admissions_df.join(dose_dates_df, "id", "left")
        .withColumn("_effective", F.expr(effective_doses_expr))
        .withColumns(
            {
                "num_shots": F.expr("coalesce(array_size(_effective), 0)"),
                "last_dose_date": F.expr("array_max(_effective)"),
                "days_since_dose": F.expr(
                    "datediff(admission_date, array_max(_effective))"
                ),
                "ever_dosed": F.expr("coalesce(array_size(_days), 0) > 0"),
            }
        )
        .drop("_days", "_effective")
    )


def immunisation_stratum(*, full_course: int = 3, recent_days: int = 180) -> Column:
    """Derive the immunisation stratum from the ``DOSE_HISTORY_COLUMNS`` added by ``with_doses``.

    Only unambiguous cases are classified: never vaccinated, a recent full course, or a partial course
    whose protection has waned. All other patients are ``Unclassified``.
    """
    return F.expr(f"""
        CASE
            WHEN NOT ever_dosed THEN 'Unprotected'
            WHEN num_shots >= {full_course} AND days_since_dose <= {recent_days} THEN 'Protected'
            WHEN num_shots < {full_course} AND days_since_dose > {recent_days} THEN 'Incomplete'
            ELSE '{UNCLASSIFIED}'
        END""")
