"""Streaming jobs that maintain tables derived from incoming admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.centers import with_province
from wardstat.operators.periods import with_wave
from wardstat.operators.stays import get_latest_stays, clean_stays
from wardstat.plans.protocol import DEFAULT_PROTOCOL, Protocol
from wardstat.sources.keyed_table import KeyedTable
from wardstat.sources.registry import Registry, normalise_source
from wardstat.sources.store import Store
from wardstat.streaming.arrivals import read_extract_stream, upsert_stream


def _read_stays_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None
) -> DataFrame:
    raw_admissions = read_extract_stream(spark, inbox, "admissions", files_per_batch)
    return clean_stays(normalise_source(raw_admissions, "admissions"))


def stream_admissions_by_wave(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running counts of hospital stays and ICU stays per wave and province.

    ``data_dir`` holds the period and province lookup tables. Stays without a hospital are counted
    with an empty string as the province.
    """
    registry = Registry(spark, data_dir)
    counts = (
        _read_stays_stream(spark, inbox, files_per_batch)
        .transform(with_wave, registry["periods"])
        .transform(with_province, registry["center_provinces"])
        .groupBy("wave", F.expr("coalesce(province, '') AS province"))
        .agg(
            F.expr("count(*) AS stays"),
            F.expr("count_if(icu = 1) AS icu_stays"),
            F.expr("max(admission_date) AS last_admission"),
        )
    )
    table = KeyedTable(
        Store(spark, output_dir), "admissions_by_wave", ["wave", "province"]
    )
    return upsert_stream(counts, table)


def stream_latest_stay_upsert(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Upsert each patient's latest stay, taken as a whole row, and reinfection flag.

    A late-arriving older stay never overwrites a newer one, but may set the reinfection flag.
    """
    stays = _read_stays_stream(spark, inbox, files_per_batch).filter(
        "admission_date IS NOT NULL"
    )
    latest_stays = get_latest_stays(
        stays, reinfection_days=protocol.reinfection_days, whole_row=True
    ).select(
        *("id", "center", "admission_date", "discharge_date", "icu", "icu_days"),
        *("first_admission_date", "reinfected"),
    )
    return upsert_stream(
        latest_stays, KeyedTable(Store(spark, output_dir), "latest_stays", ["id"])
    )
