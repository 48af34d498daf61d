"""Column-level data profiling with exact distinct counts and quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardstat.operators.joins import local_table
from wardstat.operators.ranks import Tally, interpolated_quantile, separate_null_counts
from wardstat.operators.shaping import union_tables, value_counts

_QUANTILES = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}
_COUNT_AGGREGATES = (
    "sum(n) AS n",
    "sum(missing) AS missing",
    "count(value) AS n_distinct",
)


def _value_counts(df: DataFrame, columns: list[str], data_type: str) -> DataFrame:
    return separate_null_counts(value_counts(df, columns, data_type))


def _profile_numeric_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    tally = Tally.store(_value_counts(df, columns, "double"))
    aggregates = [
        *_COUNT_AGGREGATES,
        "sum(IF(value = 0, n, 0)) AS zeros",
        "max(mean) AS mean",
        *(
            f"try_divide(sum(n * pow(value - mean, {k})), sum(n)) AS m{k}"
            for k in (2, 3, 4)
        ),
        "min(value) AS min_value",
        *(f"{interpolated_quantile(q)} AS {name}" for name, q in _QUANTILES.items()),
        "max(value) AS max_value",
    ]
    # Safe to broadcast: the means have only one row per profiled column.
    means = tally.rows.groupBy("variable").agg(
        F.expr("try_divide(sum(n * value), sum(n)) AS mean")
    )
    return (
        tally.running_totals(["variable"])
        .join(F.broadcast(means), "variable")
        .groupBy("variable")
        .agg(*map(F.expr, aggregates))
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null and distinct counts and, if numeric, distribution statistics.

    ``skewness`` and ``kurtosis`` are the bias-adjusted G1 and G2. A statistic is null if there are
    too few values, or too little variation, to compute it.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_columns = [name for name in df.columns if name not in numeric_columns]
    stats = union_tables(
        [
            _profile_numeric_columns(df, numeric_columns),
            _value_counts(df, non_numeric_columns, "string")
            .groupBy("variable")
            .agg(*map(F.expr, _COUNT_AGGREGATES)),
        ]
    )
    column_metadata = local_table(
        df.sparkSession,
        [(name, data_type, name in numeric_columns) for name, data_type in df.dtypes],
        "variable string, data_type string, is_numeric boolean",
    )
    sample_size = "double(n)"
    skewness = f"m3 / pow(m2, 1.5) * sqrt({sample_size} * (n - 1)) / (n - 2)"
    kurtosis = f"(({sample_size} + 1) * (m4 / pow(m2, 2) - 3) + 6) * (n - 1) / (({sample_size} - 2) * (n - 3))"
    has_variance = "n_distinct > 1 AND pow(m2, 2) > 0"
    return column_metadata.join(stats, "variable", "left").selectExpr(
        "variable AS column_name",
        "data_type",
        *(
            f"coalesce({count}, 0) AS {count}"
            for count in ("n", "missing", "n_distinct")
        ),
        "IF(is_numeric, coalesce(zeros, 0), NULL) AS zeros",
        "mean",
        f"CASE WHEN {has_variance} THEN sqrt(m2 * n / (n - 1)) WHEN is_numeric AND n > 1 THEN 0 END AS sd",
        f"IF(n > 2 AND {has_variance}, {skewness}, NULL) AS skewness",
        f"IF(n > 3 AND {has_variance}, {kurtosis}, NULL) AS kurtosis",
        "min_value",
        *_QUANTILES,
        "max_value",
    )
