"""Sensitivity analysis jobs using alternative definitions, comparison groups and time scales."""

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators.survival.inference import build_coefficient_table
from wardstat.plans.models import Models
from wardstat.plans.protocol import DEFAULT_PROTOCOL, Protocol
from wardstat.plans.sensitivity import run_mortality_sensitivity
from wardstat.sources.registry import Paths, Registry
from wardstat.sources.schemas import EXTRACTS
from wardstat.sources.staging import build_staged_registry
from wardstat.sources.store import Store


def protocol_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    paths: Paths = None,
) -> DataFrame:
    """Compute mortality by vaccination status under alternative dose lags and outcome windows.

    The extracts are staged once, or reused from ``output_dir``, and each variant's cohort is
    built from the bucketed staging tables.
    """
    store = Store(spark, output_dir)
    required_extracts = [name for name in EXTRACTS if name != "labs"]
    staged_registry = build_staged_registry(
        Registry(spark, data_dir, paths), store, required_extracts
    )
    saved_df = store.save(
        "protocol_sensitivity", run_mortality_sensitivity(staged_registry, protocol)
    )
    store.report("Protocol_Sensitivity", saved_df, ["variant", "vaccinated"])
    return saved_df


def cox_matched_model(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Fit the vaccination Cox model stratified by hospital and admission week.

    Vaccination coverage rose while the virus, its treatment and hospital load changed. A separate baseline
    hazard for each hospital and week controls for these confounders.
    """
    return build_coefficient_table(
        spark, Models.read(spark, data_dir, protocol).matched_fit()
    )


def cox_untied_model(
    spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Fit the vaccination Cox model with ties between same-day deaths broken arbitrarily.

    Any difference from the standard fit reflects only the daily resolution of the death times.
    """
    return build_coefficient_table(
        spark, Models.read(spark, data_dir, protocol, also=["id"]).untied_fit()
    )


def adjusted_curves_by_center(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Compute adjusted survival curves for each hospital, standardised to the full cohort's case mix."""
    curves = Models.read(spark, data_dir, protocol).center_curves()
    return Store(spark, output_dir).save(
        "adjusted_curves_by_center", curves.withColumnRenamed("stratum", "center")
    )
