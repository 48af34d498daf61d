"""Life tables, Kaplan-Meier curves and numbers at risk.

Numbers at risk and curves are running totals over a group's follow-up times. Every patient may have a
distinct time, so high-cardinality times are summed in range partitions and no task holds a whole group.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.distributions import Z_95
from wardstat.functions.sql import literal, quoted
from wardstat.operators.ranks import Tally

TIME_COLUMN = "followup_days"
EVENT_COLUMN = "hospital_outcome"


def build_life_table(
    df: DataFrame, by: Sequence[str], time: str = TIME_COLUMN, event: str = EVENT_COLUMN
) -> DataFrame:
    """Count ``at_risk``, ``deaths`` and ``censored`` per group and observed ``followup_day``.

    Rows with a missing time or event are dropped. A null key forms its own group, and an empty ``by`` puts
    all rows in one group. The input is scanned only once, even if the result is reused.
    """
    counts_df = (
        df.dropna(subset=[time, event])
        .groupBy(_curve_key(by), F.expr(f"{quoted(time)} AS value"))
        .agg(
            F.expr("count(*) AS n"), F.expr(f"count_if({quoted(event)} = 1) AS deaths")
        )
    )
    return (
        Tally.store(counts_df)
        .running_totals(["curve"])
        .selectExpr(
            "curve.*",
            "value AS followup_day",
            "n_total - n_through + n AS at_risk",
            "deaths",
            "n - deaths AS censored",
        )
    )


def _curve_key(by: Sequence[str]) -> Column:
    return F.struct(*map(quoted, by)).alias("curve")


def kaplan_meier(life_table_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``survival``, Greenwood's ``se`` and the log-scale 95% CI to a ``build_life_table`` result.

    When all patients at risk die, survival is 0 and the standard error and CI are null.
    """
    # Decimal sums are order-independent, so rounding cannot make a curve increase at a partition boundary.
    steps_df = life_table_df.select(
        _curve_key(by),
        F.struct("*").alias("row"),
        F.expr("followup_day AS value"),
        F.expr(
            "CAST(IF(deaths < at_risk, log1p(-deaths / at_risk), 0) AS DECIMAL(28, 26)) AS step"
        ),
        F.expr(
            "IF(deaths < at_risk, deaths / at_risk / (at_risk - deaths), 0) AS greenwood"
        ),
    )
    curves_df = (
        Tally(steps_df, life_table_df.count())
        .running_totals(["curve"], ["step", "greenwood"])
        .selectExpr(
            "row",
            "IF(row.deaths < row.at_risk, exp(step_through), 0) AS survival",
            "IF(row.deaths < row.at_risk, sqrt(greenwood_through), NULL) AS spread",
        )
    )
    return curves_df.selectExpr(
        *("row.*", "survival", "survival * spread AS se"),
        f"survival * exp(-{Z_95}D * spread) AS ci_low",
        f"IF(spread IS NULL, NULL, least(survival * exp({Z_95}D * spread), 1)) AS ci_high",
    )


def get_survival_at_landmarks(
    curves_df: DataFrame, by: Sequence[str], landmarks: Mapping[str, float | None]
) -> DataFrame:
    """Evaluate ``kaplan_meier`` curves on named landmark days; None selects each group's last day."""
    landmark_structs = ", ".join(
        f"struct({literal(name)} AS landmark, {literal(day)} AS _day)"
        for name, day in landmarks.items()
    )
    is_on_or_before = "(_day IS NULL OR followup_day <= _day)"
    latest_estimates = f"max_by(struct(survival, se, ci_low, ci_high), IF({is_on_or_before}, followup_day, NULL))"
    initial_estimates = "struct(1D AS survival, 0D AS se, 1D AS ci_low, 1D AS ci_high)"
    return (
        curves_df.selectExpr("*", f"inline(array({landmark_structs}))")
        .groupBy(*map(quoted, by), "landmark", "_day")
        .agg(
            F.expr("coalesce(_day, max(followup_day)) AS followup_day"),
            F.expr(
                "IF(_day IS NULL, min(at_risk), max(IF(followup_day >= _day, at_risk, 0))) AS at_risk"
            ),
            F.expr(f"sum(IF({is_on_or_before}, deaths, 0)) AS deaths_so_far"),
            F.expr(f"coalesce({latest_estimates}, {initial_estimates}) AS estimates"),
        )
        .selectExpr("* EXCEPT (_day, estimates)", "estimates.*")
    )


def build_risk_table(
    df: DataFrame, by: Sequence[str], days: Iterable[int], time: str = TIME_COLUMN
) -> DataFrame:
    """Count the patients still ``at_risk`` in each group on each of ``days``."""
    count_structs = ", ".join(
        f"struct({day} AS followup_day, count_if({quoted(time)} >= {day}) AS at_risk)"
        for day in days
    )
    counts_df = df.groupBy(*by).agg(F.expr(f"array({count_structs}) AS counts"))
    return counts_df.selectExpr(*map(quoted, by), "inline(counts)")
