"""Derive comorbidity indicators from diagnosis histories.

Each history is aggregated to one fixed-size row per patient before it is shuffled or joined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted
from wardstat.operators.joins import broadcast_lookup_table

_MASK_BITS = 64


def with_history(
    patients: DataFrame, conditions: DataFrame, groups: DataFrame, flags: Sequence[str]
) -> DataFrame:
    """Add ``has_conditions`` and ``history``, an array of 64-bit masks with one bit for each of ``flags``.

    Descriptions must match ``groups`` exactly, and diagnosis dates are ignored.
    """
    bit_positions = groups.selectExpr(
        "description", f"int(array_position({literal(flags)}, flag)) - 1 AS place"
    )
    masks = ", ".join(
        f"bit_or(IF(place DIV {_MASK_BITS} = {mask_index}, shiftleft(1L, place % {_MASK_BITS}), 0L))"
        for mask_index in range(len(flags) // _MASK_BITS + 1)
    )
    histories = (
        conditions.join(
            broadcast_lookup_table(bit_positions.filter("place >= 0")),
            "description",
            "left",
        )
        .groupBy("id")
        .agg(F.expr(f"array({masks}) AS history"), F.expr("TRUE AS has_conditions"))
    )
    return patients.join(histories, "id", "left").fillna({"has_conditions": False})


def expand_history_flags(patients: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Replace the bitmasks from ``with_history`` with one 0/1 column per flag."""
    columns = [
        f"int(getbit(coalesce(history[{position // _MASK_BITS}], 0L), {position % _MASK_BITS})) AS {quoted(flag)}"
        for position, flag in enumerate(flags)
    ]
    return patients.selectExpr("* EXCEPT (history)", *columns)


def with_flags_as_of(
    admissions: DataFrame,
    conditions: DataFrame,
    groups: DataFrame,
    flags: Sequence[str],
) -> DataFrame:
    """Add one 0/1 column per flag, counting only diagnoses made on or before ``admission_date``.

    ``flags_withheld`` counts the flags that only a later or an undated diagnosis would set.
    """
    # Undated diagnoses get a sentinel day after any admission, so they count as withheld but never set a flag.
    day_expr = f"coalesce(unix_date(start_date), {2**31 - 1})"
    flag_columns = list(map(quoted, flags))
    onset_exprs = [
        F.expr(f"min(IF(flag = {literal(flag)}, day, NULL)) AS {quoted(flag)}")
        for flag in flags
    ]
    onsets = (
        conditions.join(broadcast_lookup_table(groups), "description")
        .selectExpr("id", "flag", f"{day_expr} AS day")
        .groupBy("id")
        .agg(*onset_exprs)
    )
    flag_exprs = [
        f"IF({name} <= unix_date(admission_date), 1, 0) AS {name}"
        for name in flag_columns
    ]
    withheld_expr = " + ".join(
        f"IF({name} > unix_date(admission_date), 1, 0)" for name in flag_columns
    )
    return admissions.join(onsets, "id", "left").selectExpr(
        *map(quoted, admissions.columns),
        *flag_exprs,
        f"{withheld_expr} AS flags_withheld",
    )
