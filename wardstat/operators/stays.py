"""Hospital stays: joining them to patients and deduplicating to one stay per patient."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.coding import indicator
from wardstat.functions.dates import age_in_years
from wardstat.functions.sql import quoted
from wardstat.functions.text import trim_whitespace
from wardstat.operators.joins import salted_join, get_max_task_rows
from wardstat.operators.shaping import drop_null_rows

# The columns of a stay, in the sort order used to determine a patient's latest stay.
STAY_COLUMNS = ("admission_date", "discharge_date", "center", "icu", "icu_days")
_DEMOGRAPHICS = ("sex", "birth_date", "death_date")


def clean_stays(admissions: DataFrame) -> DataFrame:
    """Select ``id`` and ``STAY_COLUMNS`` from the typed admissions extract and trim hospital names."""
    return admissions.selectExpr("id", *STAY_COLUMNS).withColumn(
        "center", trim_whitespace("center")
    )


def get_distinct_admission_dates(admissions: DataFrame) -> DataFrame:
    """Return each patient's distinct non-null admission dates, limiting a patient to one row per day."""
    return drop_null_rows(
        admissions.select("id", "admission_date"), ["admission_date"]
    ).distinct()


def join_persons(
    stays: DataFrame, persons: DataFrame, *, keep_unlinked: bool = False
) -> DataFrame:
    """Add ``sex``, ``birth_date``, ``death_date`` and ``age`` at admission to each stay.

    Stays of unregistered patients are dropped unless ``keep_unlinked`` is set, in which case all rows
    are kept and ``registered`` is true for matched rows and null for unmatched ones.
    """
    registered_flag = ["TRUE AS registered"] if keep_unlinked else []
    demographics = persons.selectExpr("id", *_DEMOGRAPHICS, *registered_flag)
    return _with_age(
        stays.join(demographics, "id", "left" if keep_unlinked else "inner")
    )


def join_persons_skewed(stays: DataFrame, persons: DataFrame) -> DataFrame:
    """Join like ``join_persons``, salting skewed keys such as a catch-all id to spread them across tasks."""
    if stays.count() <= get_max_task_rows(stays.sparkSession):
        return join_persons(stays, persons)
    admitted_persons = (
        stays.groupBy("id")
        .agg(F.expr("count(*) AS _stays"))
        .join(persons.select("id", *_DEMOGRAPHICS), "id")
    )
    return _with_age(
        salted_join(stays, admitted_persons, ["id"], "_stays").drop("_stays")
    )


def _with_age(df: DataFrame) -> DataFrame:
    return df.withColumn("age", age_in_years("birth_date", "admission_date"))


def last_non_null_aggs(order_by: Sequence[str]) -> list[Column]:
    """Return aggregates for each column's last non-null value, with rows sorted by ``order_by``, nulls last.

    Unlike a window, they are partially aggregated before the shuffle, so no task receives all of a key's rows.
    """
    aggregates, sort_key = [], []
    for column in map(quoted, order_by):
        sort_struct = f"struct({', '.join([*sort_key, column])})"
        last_value = f"max(IF({column} IS NULL, NULL, {sort_struct})).{column}"
        aggregates.append(F.expr(f"{last_value} AS {column}"))
        sort_key += [f"{column} IS NULL", column]
    return aggregates


def last_row_aggs(order_by: Sequence[str]) -> list[Column]:
    """Return aggregates for the columns of the last row when sorted by ``order_by``, nulls first."""
    columns = list(map(quoted, order_by))
    last_row = f"max(struct({', '.join(columns)}))"
    return [F.expr(f"{last_row}.{column} AS {column}") for column in columns]


def get_latest_stays(
    stays: DataFrame, *, reinfection_days: int = 50, whole_row: bool = False
) -> DataFrame:
    """Return the latest stay for each patient, with ``first_admission_date`` and ``reinfected``.

    Nulls in the latest stay are filled from earlier stays, unless ``whole_row`` is set.
    A patient is reinfected if their admissions span at least ``reinfection_days``. ``stay_count``
    is the number of rows that were aggregated. Also supports streaming DataFrames.
    """
    aggregates = (
        last_row_aggs(STAY_COLUMNS) if whole_row else last_non_null_aggs(STAY_COLUMNS)
    )
    latest = stays.groupBy("id").agg(
        *aggregates,
        F.expr("min(admission_date) AS first_admission_date"),
        F.expr("count(*) AS stay_count"),
    )
    span_days = "datediff(admission_date, first_admission_date)"
    return latest.withColumn(
        "reinfected", indicator(f"{span_days} >= {reinfection_days}")
    )


def get_repeated_stays(
    stays: DataFrame, persons: DataFrame, *, review_threshold: int = 2
) -> DataFrame:
    """Return all stays of registered patients with multiple stays, adding ``stay_count`` and ``needs_review``."""
    counts = (
        stays.groupBy("id")
        .agg(F.expr("count(*) AS stay_count"))
        .filter("stay_count > 1")
        .join(persons, "id", "left_semi")
    )
    repeated = salted_join(stays, counts, ["id"], "stay_count")
    return repeated.selectExpr("*", f"stay_count > {review_threshold} AS needs_review")
