"""Conversions between codes, labels and indicator columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted


def recode(code_expr: str, labels: Mapping, *, keep_unmapped: bool = False) -> Column:
    """Map codes to labels. Unmapped codes become null unless ``keep_unmapped`` is set."""
    otherwise = code_expr if keep_unmapped else "NULL"
    cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return F.expr(
        f"CASE {code_expr} {cases} ELSE {otherwise} END" if labels else otherwise
    )


def indicator(condition: str) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.expr(f"IF({condition}, 1, 0)")


def one_hot(column: str, levels: Iterable) -> dict[str, Column]:
    """Return one indicator per level, named ``<column>_<level>`` in lower case, for ``withColumns``.

    The comparison is null-safe, so ``None`` is a valid level.
    """
    return {
        f"{column}_{level}".lower(): indicator(f"{quoted(column)} <=> {literal(level)}")
        for level in levels
    }


def from_one_hot(labels: Mapping[str, str]) -> Column:
    """Return the label of the column with the row's largest value. Ties resolve to the first column."""
    max_expr = f"array_max(array({', '.join(map(quoted, labels))}))"
    cases = " ".join(
        f"WHEN {quoted(name)} THEN {literal(label)}" for name, label in labels.items()
    )
    return F.expr(f"CASE {max_expr} {cases} END")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if the denominator is 0."""
    return F.expr(f"try_divide(100D * ({numerator}), {denominator})")
