"""Restricted mean survival time (RMST) and survival quantiles from Kaplan-Meier curves, in days.

Unlike a hazard ratio, neither assumes that an effect stays constant over follow-up.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.distributions import Z_95
from wardstat.functions.sql import literal, quoted
from wardstat.operators.ranks import Tally

# Floating-point tolerance when comparing a survival probability with a quantile level.
LEVEL_TOLERANCE = 1e-12


def compute_restricted_means(
    curves_df: DataFrame, by: Sequence[str], horizons: Sequence[float]
) -> DataFrame:
    """Compute the RMST (``mean_days``), standard error and 95% CI per ``kaplan_meier`` curve and ``horizon``.

    RMST is the area under the curve from time 0 to the horizon. If a curve ends earlier, its last value is carried forward.
    """
    # A drop to 0 cannot be derived from its own row; its size is 1 minus the sum of all other drops.
    drop_expr = "IF(deaths < at_risk, survival * deaths / (at_risk - deaths), 0)"
    steps_df = (
        curves_df.selectExpr(
            "*", f"explode({literal(sorted(set(horizons)))}) AS horizon"
        )
        .withColumn("_left", F.expr("double(greatest(horizon - followup_day, 0))"))
        .selectExpr(
            f"struct({', '.join([*map(quoted, by), 'horizon'])}) AS curve",
            *(
                "followup_day AS value",
                "survival * _left AS if_level",
                f"{drop_expr} AS fall",
                f"{drop_expr} * _left AS lost",
            ),
            "IF(deaths < at_risk, 0, _left) AS extinct",
            "IF(deaths < at_risk AND _left > 0, deaths / at_risk / (at_risk - deaths), 0) AS greenwood",
        )
    )
    totals_df = Tally(steps_df, steps_df.count()).running_totals(
        ["curve"], ["fall", "lost", "extinct"]
    )
    time_lost_expr = "(lost_total + (1 - fall_total) * extinct_total)"
    remaining_area_expr = f"if_level - ({time_lost_expr} - lost_through)"
    means_df = totals_df.groupBy("curve").agg(
        F.expr(f"max(curve.horizon - {time_lost_expr}) AS mean_days"),
        F.expr(f"sqrt(sum(greenwood * pow({remaining_area_expr}, 2))) AS se"),
    )
    ci_exprs = (
        f"mean_days - {Z_95}D * se AS ci_low",
        f"mean_days + {Z_95}D * se AS ci_high",
    )
    return means_df.selectExpr("curve.*", "mean_days", "se", *ci_exprs)


def compute_survival_quantiles(
    curves_df: DataFrame, by: Sequence[str], percents: Sequence[float] = (50,)
) -> DataFrame:
    """Find the ``followup_day`` by which ``dead_pct`` percent have died, per ``kaplan_meier`` curve; 50 is the median.

    ``ci_low`` and ``ci_high`` are the days on which the confidence bounds reach that level. A day is null if the level
    is never reached. If a curve plateaus exactly at the level before dropping further, the plateau's midpoint is used.
    """

    def build_quantile_expr(curve_col: str) -> str:
        first_reached, first_below = (
            f"min(IF({curve_col} < 1 - double(dead_pct) / 100 {sign} {LEVEL_TOLERANCE}, double(followup_day), NULL))"
            for sign in "+-"
        )
        return f"({first_reached} + coalesce({first_below}, {first_reached})) / 2"

    source_cols = {"followup_day": "survival", "ci_low": "ci_low", "ci_high": "ci_high"}
    return (
        curves_df.selectExpr("*", f"explode({literal(percents)}) AS dead_pct")
        .groupBy(*map(quoted, by), "dead_pct")
        .agg(
            *(
                F.expr(f"{build_quantile_expr(curve_col)} AS {name}")
                for name, curve_col in source_cols.items()
            )
        )
    )
