"""Cohort eligibility: ordered exclusion rules, attrition counts and overlapping subcohorts."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardstat.functions.sql import literal


class ExclusionRule(NamedTuple):
    """A named rule that excludes rows where the SQL predicate ``keep`` is false or null."""

    name: str
    keep: str


class AgeGroup(NamedTuple):
    """Patients aged ``min_age`` or older, eligible for vaccination from ``opening_day``."""

    name: str
    min_age: int
    opening_day: datetime.date


def apply_exclusions(df: DataFrame, rules: Sequence[ExclusionRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(" AND ".join(f"({rule.keep})" for rule in rules))


def compute_attrition(
    df: DataFrame, rules: Sequence[ExclusionRule], weight: str = "1"
) -> DataFrame:
    """Count the rows ``entering``, ``excluded`` and ``remaining`` at each rule, in a single pass.

    Each row is weighted by the SQL expression ``weight`` and attributed to the first rule that excludes it.
    """
    steps = list(enumerate(rules, start=1))
    exclusion_cases = " ".join(
        f"WHEN ({rule.keep}) IS NOT TRUE THEN {step}" for step, rule in steps
    )
    entering_exprs = [
        f"coalesce(sum(IF(exit >= {step}, weight, 0)), 0) AS reach_{step}"
        for step in range(1, len(steps) + 2)
    ]
    stack_args = ", ".join(
        f"{step}, {literal(rule.name)}, reach_{step}, reach_{step} - reach_{step + 1},"
        f" reach_{step + 1}"
        for step, rule in steps
    )
    return (
        df.selectExpr(
            f"CASE {exclusion_cases} ELSE {len(steps) + 1} END AS exit",
            f"{weight} AS weight",
        )
        .selectExpr(*entering_exprs)
        .selectExpr(
            f"stack({len(steps)}, {stack_args}) AS (step_no, step_name, entering, excluded, remaining)"
        )
    )


def with_subcohort(
    df: DataFrame, groups: Sequence[AgeGroup], *, lag_days: int = 14
) -> DataFrame:
    """Return one row per patient and ``subcohort`` they belong to.

    A group includes admissions starting ``lag_days`` after its opening day, when its first doses could
    take effect.
    """
    membership_exprs = ", ".join(
        f"IF(age >= {group.min_age}"
        f" AND admission_date >= date_add({literal(group.opening_day)}, {lag_days}),"
        f" {literal(group.name)}, NULL)"
        for group in groups
    )
    members_df = df.selectExpr(
        "*", f"stack({len(groups)}, {membership_exprs}) AS subcohort"
    )
    return members_df.filter("subcohort IS NOT NULL")
