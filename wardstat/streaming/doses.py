"""Streaming ingestion of vaccine doses into a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.dates import parse_registry_date
from wardstat.operators.shaping import drop_null_rows
from wardstat.sources.registry import normalise_source
from wardstat.sources.store import Store
from wardstat.streaming.arrivals import run_available_now, read_extract_stream
from wardstat.streaming.ledger import Ledger


def stream_dose_ledger(
    spark: SparkSession, inbox: str, output_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each incoming dose to a ledger exactly once, and return a dose summary per patient.

    Rows with a missing or invalid date are quarantined unchanged in the ``undated_doses`` table.
    """
    store = Store(spark, output_dir)
    raw_doses = read_extract_stream(spark, inbox, "doses", files_per_batch)
    ledger = Ledger(
        store,
        "dose_ledger",
        drop_null_rows(normalise_source(raw_doses, "doses"), ["dose_date"]),
        "dose_date",
    )
    undated_writer = raw_doses.filter(
        parse_registry_date("dose_date").isNull()
    ).writeStream.format("parquet")
    quarantine_writer = undated_writer.option(
        "path", store.path("tables", "undated_doses")
    )
    run_available_now(
        store, {ledger.name: ledger.writer(), "undated_doses": quarantine_writer}
    )
    return (
        ledger.read()
        .groupBy("id")
        .agg(
            F.expr("int(count(*)) AS dose_count"),
            F.expr("min(dose_date) AS first_dose_date"),
            F.expr("max(dose_date) AS last_dose_date"),
        )
    )
