"""Harrell's concordance index, computed exactly without a pairwise self-join.

Each patient is assigned a level: twice their follow-up day, plus one if censored. A death is comparable
with exactly the patients at a higher level. Two levels have one most significant differing bit, so each
comparable pair belongs to one split: the levels that share the prefix above that bit, with the death on
the 0 side and its partner on the 1 side. Within a split, pairs are counted with a running total by score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardstat.functions.sql import quoted
from wardstat.operators.joins import local_table, salted_join
from wardstat.operators.ranks import Tally
from wardstat.operators.shaping import melt
from wardstat.operators.survival.life_table import EVENT_COLUMN, TIME_COLUMN

PAIR_COUNTS = ("comparable", "concordant", "discordant", "tied")
SPLIT_KEYS = ("variable", "digit", "above")


def compute_concordance(
    df: DataFrame, scores: list[str], time: str = TIME_COLUMN, event: str = EVENT_COLUMN
) -> DataFrame:
    """Count the ``comparable``, ``concordant``, ``discordant`` and ``tied`` pairs for each score column.

    A death is compared with every patient followed longer or censored on the same day, and the pair is
    concordant if the death has the higher score. ``c_index`` counts a tie as half. The counts are
    decimals, since the pairs of billions of patients would overflow a bigint. Times may be fractional.
    """
    grouped_splits = explode_into_splits(df, scores, time, event).groupBy(
        *SPLIT_KEYS, "value"
    )
    counts = grouped_splits.agg(
        F.expr("count_if(NOT is_partner) AS deaths"),
        F.expr("count_if(is_partner) AS n"),
    )
    return count_pairs(Tally.store(counts), scores)


def explode_into_splits(
    df: DataFrame, scores: list[str], time: str, event: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per patient, score and split (``SPLIT_KEYS``) in which the patient is a death or a partner.

    Each row has the ``is_partner`` flag, the score's ``value``, the patient's ``level`` and the ``keep`` columns.
    """
    if not isinstance(df.schema[time].dataType, IntegralType):
        df, time = _with_time_rank(df, time), "_rank"
    time_expr = quoted(time)
    min_time, max_time = df.selectExpr(
        f"coalesce(min({time_expr}), 0)", f"coalesce(max({time_expr}), 0)"
    ).collect()[0]
    num_bits = (2 * (max_time - min_time) + 1).bit_length()
    level = F.expr(
        f"2 * (bigint({time_expr}) - ({min_time})) + int({quoted(event)} <> 1)"
    )
    return (
        melt(df.withColumn("level", level), scores, "double", ["level", *keep])
        .dropna(subset=["level", "value"])
        .selectExpr("*", f"explode(sequence(0, {num_bits - 1})) AS digit")
        .selectExpr(
            "*",
            "shiftright(level, digit + 1) AS above",
            "getbit(level, digit) = 1 AS is_partner",
        )
        .filter("is_partner OR level % 2 = 0")
    )


def _with_time_rank(df: DataFrame, time: str) -> DataFrame:
    """Drop rows without a time and add its dense rank as ``_rank``, since only the order of times matters."""
    non_null_rows = df.dropna(subset=[time])
    counts = non_null_rows.groupBy(
        F.lit(0).alias("curve"), F.expr(f"{quoted(time)} AS value")
    ).count()
    ranks = Tally.store(counts.withColumn("n", F.lit(1))).running_totals(["curve"])
    rank_lookup = ranks.selectExpr(
        f"value AS {quoted(time)}", "n_through AS _rank", "count AS _rows"
    )
    return salted_join(non_null_rows, rank_lookup, [time], "_rows")


def count_pairs(split_counts: Tally, scores: list[str]) -> DataFrame:
    """Build the ``compute_concordance`` result from the ``deaths`` and ``n`` partners per split and score value."""
    pair_counts = (
        split_counts.running_totals(SPLIT_KEYS)
        .groupBy("variable")
        .agg(
            F.expr("sum(CAST(deaths AS DECIMAL(19)) * n_total) AS comparable"),
            F.expr("sum(CAST(deaths AS DECIMAL(19)) * (n_through - n)) AS concordant"),
            F.expr(
                "sum(CAST(deaths AS DECIMAL(19)) * (n_total - n_through)) AS discordant"
            ),
            F.expr("sum(CAST(deaths AS DECIMAL(19)) * n) AS tied"),
        )
    )
    score_names = local_table(
        pair_counts.sparkSession, [(name,) for name in scores], "variable string"
    )
    return score_names.join(pair_counts, "variable", "left").selectExpr(
        "variable AS score_name",
        *(f"coalesce({count}, 0) AS {count}" for count in PAIR_COUNTS),
        "try_divide(double(concordant) + double(tied) / 2, double(comparable)) AS c_index",
    )
