"""Standard errors of the concordance index, and of the difference between two scores' indices.

The pairs behind an index share patients, so they are not independent. Its variance is the sum of squares of each
patient's *influence*, the derivative of the index with respect to that patient's weight (the infinitesimal
jackknife). This requires only each patient's comparable and concordant pair counts. Both come from the running
totals over the splits used by ``compute_concordance``, so no pairs are materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.distributions import Z_95, chi_squared_p_value
from wardstat.functions.sql import literal, quoted
from wardstat.operators.joins import salted_join
from wardstat.operators.ranks import Tally
from wardstat.operators.survival.concordance import SPLIT_KEYS, explode_into_splits
from wardstat.operators.survival.life_table import EVENT_COLUMN, TIME_COLUMN
from wardstat.session import scratch_table


def compute_concordance_errors(
    df: DataFrame, scores: list[str], time: str = TIME_COLUMN, event: str = EVENT_COLUMN
) -> DataFrame:
    """Compute the ``c_index``, ``se``, 95% confidence interval and ``gain`` over the first score per ``score_name``.

    The gain has its own ``gain_se`` and two-sided ``p_value``, which account for both scores ranking the same
    patients. Rows missing the time, event or any score are excluded. Without comparable pairs, all statistics are null.
    """
    pair_counts = scratch_table(_count_pairs_per_patient(df, scores, time, event))
    score_positions = range(len(scores))
    c_index_exprs = (
        f"try_divide(sum(patients * right{i}), sum(patients * pairs))"
        for i in score_positions
    )
    n_pairs, *c_index = pair_counts.selectExpr(
        "sum(patients * pairs) / 2", *c_index_exprs
    ).collect()[0]
    influence = [
        f"(right{i} - {literal(c_index[i])} * pairs) / {literal(n_pairs)}"
        for i in score_positions
    ]
    row_structs = (
        f"struct({literal(scores[i])} AS score_name, double({literal(c_index[i])}) AS c_index,"
        f" sqrt(sum(patients * pow({influence[i]}, 2))) AS se,"
        f" sqrt(sum(patients * pow({influence[i]} - {influence[0]}, 2))) AS gain_se)"
        for i in score_positions
    )
    standard_errors = pair_counts.selectExpr(
        f"array({', '.join(row_structs)}) AS lines"
    ).selectExpr("inline(lines)")
    comparisons = standard_errors.selectExpr(
        *("score_name", "c_index", "se"),
        f"IF(se IS NULL, NULL, greatest(c_index - {Z_95}D * se, 0)) AS ci_low",
        f"IF(se IS NULL, NULL, least(c_index + {Z_95}D * se, 1)) AS ci_high",
        *(f"c_index - {literal(c_index[0])} AS gain", "gain_se"),
    )
    wald_statistics = comparisons.selectExpr(
        "*", "pow(try_divide(gain, gain_se), 2) AS statistic", "1 AS dof"
    )
    return wald_statistics.select(
        *comparisons.columns, chi_squared_p_value("statistic", "dof").alias("p_value")
    )


def _count_pairs_per_patient(
    df: DataFrame, scores: list[str], time: str, event: str
) -> DataFrame:
    """Count each patient's comparable ``pairs`` and, as ``right<n>``, those concordant under score n.

    Returns one row per group of ``patients`` with identical time, event and scores. Ties count as half.
    """
    required_columns = [time, event, *scores]
    patient_counts = (
        df.dropna(subset=required_columns)
        .groupBy(*map(quoted, required_columns))
        .agg(F.expr("count(*) AS _patients"))
    )
    # Materialise the groups: they are read twice and the generated ids must match both times.
    patient_groups = scratch_table(
        patient_counts.withColumn("_set", F.monotonically_increasing_id())
    )
    splits = explode_into_splits(
        patient_groups, scores, time, event, keep=["_set", "_patients"]
    )
    counts = splits.groupBy(*SPLIT_KEYS, "value").agg(
        F.expr("sum(IF(is_partner, 0, _patients)) AS deaths"),
        F.expr("sum(IF(is_partner, _patients, 0)) AS n"),
        F.expr("count(*) AS sets"),
    )
    totals = Tally.store(counts).running_totals(SPLIT_KEYS, ["deaths", "n"])
    comparable_pairs = "IF(is_partner, deaths_total, n_total)"
    concordant_pairs = (
        "IF(is_partner, deaths_total - deaths_through + deaths / 2, n_through - n / 2)"
    )
    score_filters = [f"FILTER (WHERE variable = {literal(score)})" for score in scores]
    return (
        salted_join(splits, totals, [*SPLIT_KEYS, "value"], "sets")
        .groupBy("_set", F.col("_patients").alias("patients"))
        .agg(
            F.expr(f"sum(double({comparable_pairs})) {score_filters[0]} AS pairs"),
            *(
                F.expr(f"sum({concordant_pairs}) {score_filter} AS right{i}")
                for i, score_filter in enumerate(score_filters)
            ),
        )
    )
