"""Hospital stay outcomes: death, length of stay and censored follow-up."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.coding import indicator
from wardstat.functions.dates import days_between
from wardstat.functions.sql import quoted


def invalid_death_date_condition(tolerated_days: int = 365) -> str:
    """Return a SQL condition for a death date implausibly long before discharge; false for living patients."""
    return f"coalesce(gap_days < {-tolerated_days}, FALSE)"


def with_outcome(
    stays: DataFrame, *, outcome_days: int = 30, tolerated_days: int = 365
) -> DataFrame:
    """Add ``gap_days``, ``hospital_outcome``, ``delta_days_death`` and ``inpatient_days``.

    A death is attributed to the stay if it occurs at most ``outcome_days`` after discharge, or at
    most ``tolerated_days`` before it, as discharges are often recorded late. Such a stay ends on
    the death date; all others end at discharge.
    """
    death_in_window = f"datediff(death_date, discharge_date) BETWEEN {-tolerated_days} AND {outcome_days}"
    end_date = f"IF({death_in_window}, death_date, discharge_date)"
    return stays.withColumns(
        {
            "gap_days": days_between("discharge_date", "death_date"),
            "hospital_outcome": indicator(death_in_window),
            "delta_days_death": days_between("admission_date", "death_date"),
            "inpatient_days": days_between("admission_date", end_date),
        }
    )


def with_followup(stays: DataFrame, *, outcome_days: int = 30) -> DataFrame:
    """Add ``followup_days``: from admission to death or, for survivors, to the end of the outcome window."""
    end_date = f"IF(hospital_outcome = 1, death_date, date_add(discharge_date, {outcome_days}))"
    return stays.withColumn("followup_days", days_between("admission_date", end_date))


def mask_unrelated_deaths(
    stays: DataFrame, columns: Sequence[str] = ("death_date", "delta_days_death")
) -> DataFrame:
    """Set the death columns to null where the death is not attributed to the stay."""
    return stays.withColumns(
        {
            name: F.expr(f"IF(hospital_outcome = 1, {quoted(name)}, NULL)")
            for name in columns
        }
    )
