"""Assigning dates to the waves of an epidemic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.functions.text import second_word
from wardstat.operators.joins import broadcast_lookup_table

UNKNOWN_WAVE = "Unknown"

_BLOCK_DAYS = 64


def _day_block_expr(day: str) -> str:
    return f"floor(unix_date({day}) / {_BLOCK_DAYS})"


def _build_disjoint_intervals(periods: DataFrame) -> DataFrame:
    """Split the periods in each block of days into non-overlapping intervals with at most one period each."""
    blocks = f"explode(sequence({_day_block_expr('start_date')}, {_day_block_expr('end_date')})) AS _block"
    boundaries = "array_sort(array_distinct(periods.start_date || transform(periods.end_date, day -> day + 1)))"
    first_match = "get(filter(periods, period -> _from >= period.start_date AND _from <= period.end_date), 0)"
    return (
        periods.filter("start_date <= end_date")
        .selectExpr(blocks, "struct(start_date, period_name, end_date) AS period")
        .groupBy("_block")
        .agg(F.expr("array_sort(collect_list(period)) AS periods"))
        .selectExpr("*", f"{boundaries} AS cuts")
        .selectExpr("*", "posexplode(cuts) AS (place, _from)")
        .selectExpr(
            "_block",
            "_from",
            "get(cuts, place + 1) AS _until",
            f"{first_match}.period_name AS period_name",
        )
    )


def with_period(df: DataFrame, periods: DataFrame, day: str) -> DataFrame:
    """Add the ``period_name`` of the period containing ``day`` (bounds inclusive), or null if none does.

    Overlapping periods are resolved by earliest start date, then by name. Joining on blocks of
    days turns the range join into an equi-join.
    """
    day = quoted(day)
    join_condition = F.expr(
        f"{_day_block_expr(day)} = _block AND {day} >= _from AND {day} < _until"
    )
    return df.join(
        broadcast_lookup_table(_build_disjoint_intervals(periods)),
        join_condition,
        "left",
    ).drop("_block", "_from", "_until")


def with_wave(
    df: DataFrame, periods: DataFrame, day: str = "admission_date"
) -> DataFrame:
    """Add ``wave``: the second word of the period's name, or ``Unknown``."""
    wave = F.coalesce(second_word("period_name"), F.lit(UNKNOWN_WAVE))
    return with_period(df, periods, day).withColumn("wave", wave).drop("period_name")
