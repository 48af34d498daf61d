"""Jobs that process the laboratory extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.sql import literal
from wardstat.operators.comorbidities import expand_history_flags, with_history
from wardstat.operators.joins import broadcast_if_small
from wardstat.operators.keys import missing_keys, restrict_to
from wardstat.operators.labs import (
    get_baseline_results,
    get_nearest_lab_results,
    with_baseline_labs,
)
from wardstat.operators.outliers import (
    clip_to_limits,
    summarise_winsorisation,
    compute_winsor_limits,
)
from wardstat.operators.periods import with_period
from wardstat.operators.rank_tests import kruskal_wallis
from wardstat.operators.ranks import Tally
from wardstat.operators.shaping import drop_null_rows
from wardstat.operators.stays import get_distinct_admission_dates
from wardstat.plans.cohort import load_lab_history, load_latest_stays
from wardstat.plans.protocol import CONDITION_FLAGS, DEFAULT_PROTOCOL, LABS, Protocol
from wardstat.session import run_concurrently, scratch_table
from wardstat.sources.registry import Registry
from wardstat.sources.store import Store

# Per-mille ranks of the winsorisation limits, the quartiles and the trimming limit.
_PERMILLES = (25, 250, 500, 750, 975, 995)
_SKETCH_ACCURACY = 5000


def _last_admissions(registry: Registry) -> DataFrame:
    return restrict_to(
        load_latest_stays(registry).select("id", "admission_date"), registry["persons"]
    )


def lab_results_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, dated results for known analytes, with standardised names and numeric values."""
    return load_lab_history(Registry(spark, data_dir)).distinct_results()


def admission_labs_nearest(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return each patient's baseline labs: all admission-day results, or else the single nearest result."""
    registry = Registry(spark, data_dir)
    return get_baseline_results(
        _last_admissions(registry),
        load_lab_history(registry),
        days_after=protocol.lab_days_after,
    )


def admission_labs_wide(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Pivot baseline results to one row per patient and one column per lab, dropping patients without labs."""
    registry = Registry(spark, data_dir)
    patients = with_baseline_labs(
        _last_admissions(registry),
        load_lab_history(registry),
        LABS,
        days_after=protocol.lab_days_after,
    )
    return patients.filter("has_labs").drop("has_labs")


def admission_labs_with_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Add comorbidities to patients with baseline labs, and record how many have only labs or only diagnoses."""
    registry = Registry(spark, data_dir)
    store = Store(spark, output_dir)
    conditions = registry["conditions"]
    baseline_labs = admission_labs_wide(spark, data_dir, protocol)
    labs_with_history = with_history(
        baseline_labs, conditions, registry["condition_groups"], CONDITION_FLAGS
    )
    saved_table = store.save(
        "labs_with_history", expand_history_flags(labs_with_history, CONDITION_FLAGS)
    )
    labs_only_count, diagnoses_only_count = run_concurrently(
        spark,
        saved_table.filter("NOT has_conditions").count,
        missing_keys(conditions, saved_table).count,
    )
    store.note(
        "labs_with_history",
        {"labs_only": labs_only_count, "diagnoses_only": diagnoses_only_count},
    )
    return saved_table


def admission_labs_per_analyte(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the nearest valid result per admission and lab, within the protocol's window around admission."""
    registry = Registry(spark, data_dir)
    return get_nearest_lab_results(
        get_distinct_admission_dates(registry["admissions"]),
        load_lab_history(registry),
        days_before=protocol.lab_days_before,
        days_after=protocol.lab_days_after,
    )


def lab_history_winsorised(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Write the full lab history winsorised at exact percentiles, and return the limits and their effect."""
    history = scratch_table(lab_results_clean(spark, data_dir))
    value_counts = Tally.of(history, ["lab"], "lab_value")
    limits = broadcast_if_small(
        compute_winsor_limits(value_counts, ["lab"], protocol.lab_central_share)
    )
    winsorised = history.join(limits, "lab", "left").withColumn(
        "lab_value", clip_to_limits("lab_value")
    )
    Store(spark, output_dir).save(
        "winsorised_lab_history", winsorised.select(*history.columns)
    )
    return summarise_winsorisation(value_counts, limits, ["lab"])


def kruskal_wallis_labs_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each lab's distribution differs between waves, using the full lab history."""
    registry = Registry(spark, data_dir)
    valid_results = load_lab_history(registry).distinct_results(usable_only=True)
    period_results = with_period(
        valid_results, registry["periods"], "sample_date"
    ).filter("period_name IS NOT NULL")
    return kruskal_wallis(
        Tally.of(period_results, ["lab", "period_name"], "lab_value"),
        "lab",
        "period_name",
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each lab's outlier limits and quartiles, with a relative rank error of at most 0.001.

    Mergeable sketches over the raw rows need no deduplication and only a minimal shuffle.
    """
    valid_results = drop_null_rows(
        load_lab_history(Registry(spark, data_dir)).results(), ["lab_value"]
    )
    probabilities = literal([permille / 1000 for permille in _PERMILLES])
    quantiles_sql = f"percentile_approx(lab_value, {probabilities}, {_SKETCH_ACCURACY})"
    return (
        valid_results.groupBy("lab")
        .agg(F.expr("count(*) AS n"), F.expr(f"{quantiles_sql} AS estimates"))
        .selectExpr("lab", "n", "posexplode(estimates) AS (place, estimate)")
        .selectExpr("lab", f"{literal(_PERMILLES)}[place] AS permille", "n", "estimate")
    )
