"""Non-parametric survival analysis jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.doses import DOSE_HISTORY_COLUMNS, UNCLASSIFIED
from wardstat.operators.shaping import melt
from wardstat.operators.survival.curve_summaries import (
    compute_survival_quantiles,
    compute_restricted_means,
)
from wardstat.operators.survival.life_table import (
    EVENT_COLUMN,
    TIME_COLUMN,
    kaplan_meier,
    build_life_table,
    get_survival_at_landmarks,
)
from wardstat.operators.survival.log_rank import run_log_rank_test
from wardstat.plans.analysis import Analysis, assign_age_subcohorts, with_immunisation
from wardstat.plans.models import Models
from wardstat.plans.protocol import DEFAULT_PROTOCOL, Protocol
from wardstat.sources.store import Store
from wardstat.stages.models import store_risk_tables

_LANDMARKS = {"day_0": 0, "day_50": 50, "last_day": None}
_AGE_AND_VACCINATION = ("subcohort", "vaccinated")
_HORIZONS = (7, 30, 60)
_MORTALITY_PERCENTS = (5, 10, 25, 50)


def kaplan_meier_curves(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute Kaplan-Meier curves by vaccination status, with 95% confidence intervals."""
    patients = Analysis.read(spark, data_dir, protocol, needing=()).patients
    return kaplan_meier(build_life_table(patients, ["vaccinated"]), ["vaccinated"])


def survival_on_days(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return each vaccination group's survival at day 0, day 50 and its last follow-up day."""
    return get_survival_at_landmarks(
        kaplan_meier_curves(spark, data_dir, protocol), ["vaccinated"], _LANDMARKS
    )


def log_rank_tests(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Run log-rank tests by vaccination status, hospital type and immunisation stratum."""
    patients = with_immunisation(
        Analysis.read(spark, data_dir, protocol, needing=DOSE_HISTORY_COLUMNS).patients,
        protocol,
    )
    return _log_rank_by(patients, ["vaccinated", "type_center", "immunisation"])


def log_rank_matched(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Run log-rank tests by vaccination and immunisation, stratified by hospital and admission week.

    Vaccinated patients were admitted later, when the virus and its treatment had changed. Stratifying
    controls for this confounding without fitting a model.
    """
    patients = with_immunisation(
        Analysis.read(spark, data_dir, protocol, needing=DOSE_HISTORY_COLUMNS).patients,
        protocol,
    )
    patients_with_week = patients.withColumn("week", F.trunc("admission_date", "week"))
    return _log_rank_by(
        patients_with_week, ["vaccinated", "immunisation"], within=["center", "week"]
    )


def _log_rank_by(
    patients: DataFrame, variables: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    long_df = melt(patients, variables, "string", [TIME_COLUMN, EVENT_COLUMN, *within])
    classified_df = long_df.toDF(
        TIME_COLUMN, EVENT_COLUMN, *within, "grouped_by", "stratum"
    ).filter(f"stratum <> '{UNCLASSIFIED}'")
    return run_log_rank_test(
        build_life_table(classified_df, ["grouped_by", "stratum", *within]),
        "grouped_by",
        "stratum",
        within,
    )


def kaplan_meier_by_subcohort(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute survival curves by vaccination status within each age group, with the group's log-rank p-value."""
    life_table = _age_group_life_table(spark, data_dir, protocol)
    keys = _AGE_AND_VACCINATION
    p_values = (
        run_log_rank_test(life_table, *keys)
        .groupBy("subcohort")
        .agg(F.expr("max(p_value) AS log_rank_p"))
    )
    # Safe to broadcast: there is only one row per age group in the protocol.
    return kaplan_meier(life_table, keys).join(
        F.broadcast(p_values), "subcohort", "left"
    )


def restricted_mean_survival(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute restricted mean survival time at 7, 30 and 60 days, by age group and vaccination status."""
    return compute_restricted_means(
        _age_group_curves(spark, data_dir, protocol), _AGE_AND_VACCINATION, _HORIZONS
    )


def survival_quantiles(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute days to 5%, 10%, 25% and 50% cumulative mortality, by age group and vaccination status."""
    return compute_survival_quantiles(
        _age_group_curves(spark, data_dir, protocol),
        _AGE_AND_VACCINATION,
        _MORTALITY_PERCENTS,
    )


def _age_group_life_table(
    spark: SparkSession, data_dir: str, protocol: Protocol
) -> DataFrame:
    subcohorts = assign_age_subcohorts(
        Analysis.read(spark, data_dir, protocol, needing=()).patients, protocol
    )
    return build_life_table(subcohorts, _AGE_AND_VACCINATION)


def _age_group_curves(
    spark: SparkSession, data_dir: str, protocol: Protocol
) -> DataFrame:
    return kaplan_meier(
        _age_group_life_table(spark, data_dir, protocol), _AGE_AND_VACCINATION
    )


def risk_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Count modelled patients at risk at ten-day intervals, by vaccination status and by immunisation stratum."""
    return store_risk_tables(
        Store(spark, output_dir), Models.read(spark, data_dir, protocol)
    )
