"""Descriptive statistics jobs that produce the paper's tables and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.coding import percent
from wardstat.operators.durations import (
    date_statistics,
    describe,
    histogram,
    kernel_density,
    summary_statistics,
)
from wardstat.operators.frequencies import crosstab, frequencies, top_values
from wardstat.operators.profile import profile
from wardstat.operators.shaping import select_and_rename_columns, with_overall
from wardstat.plans.analysis import (
    VACCINE_ERA,
    Analysis,
    assign_age_subcohorts,
    select_study_patients,
    with_outcome_stratum,
    with_wave_label,
)
from wardstat.plans.cohort import Cohort
from wardstat.plans.protocol import (
    DEFAULT_PROTOCOL,
    EARLY_WAVE_FLAGS,
    STUDY_COLUMNS,
    STUDY_LABS,
    Protocol,
)
from wardstat.sources.store import Store
from wardstat.stages.exploration import store_exploration
from wardstat.stages.tables import (
    store_place_tables,
    store_table_one,
    store_wave_tables,
)

_DOSE_GROUPS = ("0", "1", "2", "3+")


def table_one(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    with_labs: bool = False,
) -> DataFrame:
    """Build the baseline table by mortality, with counts, medians and a significance test per variable."""
    required_fields = ("sex", "icu", "history", *STUDY_LABS)
    patients = Analysis.read(
        spark, data_dir, protocol, with_labs=with_labs, needing=required_fields
    ).patients
    return store_table_one(
        Store(spark, output_dir).variant(with_labs=with_labs), patients
    )


def table_one_with_labs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Build the baseline table for patients with labs, including each lab as an additional variable."""
    return table_one(spark, data_dir, output_dir, protocol, with_labs=True)


def wave_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Compute mortality and vaccination counts and percentages, per epidemic wave and overall."""
    patients = Analysis.read(spark, data_dir, protocol, needing=()).patients
    return store_wave_tables(Store(spark, output_dir), patients)


def center_province_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Rank hospitals and provinces by number of analysed patients."""
    patients = Analysis.read(spark, data_dir, protocol, needing=()).patients
    return store_place_tables(Store(spark, output_dir), patients)


def mortality_by_wave_and_doses(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute mortality by wave and number of effective doses, to show the dose response within each wave."""
    patients = with_wave_label(
        Analysis.read(spark, data_dir, protocol, needing=()).patients
    )
    with_dose_group = patients.withColumn(
        "dose_group", F.expr("IF(num_shots < 3, string(num_shots), '3+')")
    )
    counts = crosstab(
        with_dose_group,
        "dose_group",
        _DOSE_GROUPS,
        "wave",
        also_count={"deaths": "hospital_outcome = 1"},
    )
    return counts.selectExpr(
        "wave", "dose_group", "n AS patients", "deaths", "pct AS share_pct"
    ).withColumn("mortality_pct", percent("deaths", "patients"))


def cohort_frequencies(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Build frequency tables of hospital, province, hospital type, reinfection and outcome for the full cohort."""
    patients = Cohort.read(spark, data_dir, protocol, needing=["reinfected"]).patients
    variables = ["center", "province", "type_center", "reinfected", "hospital_outcome"]
    return frequencies(patients, variables).selectExpr(
        "variable", "value AS category", "n", "pct", "n_categories"
    )


def cohort_top_values(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the ten most frequent values in each column of the study cohort."""
    patients = select_study_patients(Cohort.read(spark, data_dir, protocol).patients)
    study_table = select_and_rename_columns(patients, STUDY_COLUMNS, without=["id"])
    return top_values(study_table, study_table.columns).selectExpr(
        "variable AS column_name", "place_no", "value AS value_text", "n", "pct"
    )


def cohort_profile(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Profile each column of the lab cohort, restricted to the vaccine-era waves."""
    cohort = Cohort.read(spark, data_dir, protocol, with_labs=True).table
    return profile(cohort.filter(VACCINE_ERA.keep).drop("id", *EARLY_WAVE_FLAGS))


def followup_summary(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Summarise follow-up time by outcome and overall, before and after trimming."""
    patients = with_outcome_stratum(
        Analysis.read(spark, data_dir, protocol, needing=()).by_stage
    )
    summary = describe(
        with_overall(patients, "stratum"), "followup_days", ["stage", "stratum"]
    )
    return summary.withColumnsRenamed({"min": "min_days", "max": "max_days"})


def followup_histogram(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute histograms of untrimmed follow-up time for deceased and surviving patients."""
    patients = with_outcome_stratum(
        Analysis.read(spark, data_dir, protocol, needing=()).untrimmed
    )
    return histogram(patients, "followup_days", ["stratum"])


def followup_density(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate the density of follow-up time by outcome, before and after trimming, for violin plots."""
    patients = with_outcome_stratum(
        Analysis.read(spark, data_dir, protocol, needing=()).by_stage
    )
    curves = kernel_density(patients, "followup_days", ["stage", "stratum"])
    return curves.withColumnRenamed("position", "grid_day")


def subcohort_summary(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Summarise each age group's size, ages and admission dates as a sanity check before modelling."""
    subcohorts = assign_age_subcohorts(
        Analysis.read(spark, data_dir, protocol, needing=()).patients, protocol
    )
    age_stats = summary_statistics("age")
    admission_stats = date_statistics("admission_date")
    return subcohorts.groupBy("subcohort").agg(
        F.expr("count(*) AS patients"),
        *(
            F.expr(f"{age_stats[name]} AS {name}_age")
            for name in ("min", "q1", "median", "mean", "q3", "max")
        ),
        *(
            F.expr(f"{sql} AS {name}_admission")
            for name, sql in admission_stats.items()
        ),
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Write the lab cohort's normality checks and the data for its mortality, follow-up and outlier figures."""
    cohort = Cohort.read(
        spark, data_dir, protocol, with_labs=True, needing=("id", *STUDY_LABS)
    )
    store = Store(spark, output_dir).variant(with_labs=True)
    return store_exploration(store, select_study_patients(cohort.patients), protocol)
