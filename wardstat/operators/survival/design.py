"""Helpers for preparing numeric model input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import literal, quoted


def with_dummies(df: DataFrame, factor: str, terms: Mapping[str, object]) -> DataFrame:
    """Add a 0/1 dummy column for each factor level in ``terms``; unlisted levels form the reference category.

    The dummies are null when the factor is null, so those rows count as incomplete.
    """
    return df.withColumns(
        {
            term: F.expr(f"int({quoted(factor)} = {literal(level)})")
            for term, level in terms.items()
        }
    )


def is_complete(columns: Sequence[str]) -> str:
    """Return a SQL predicate matching rows with no nulls in ``columns``, as model fitting requires."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
