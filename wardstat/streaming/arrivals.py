"""Helpers for streaming incoming extract files and running queries over all available data."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardstat.session import settings_in_force
from wardstat.sources.keyed_table import KeyedTable
from wardstat.sources.schemas import SCHEMAS
from wardstat.sources.store import Store
from wardstat.streaming.ledger import Ledger

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_extract_stream(
    spark: SparkSession,
    inbox: str,
    extract_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``<inbox>/<extract_name>/`` as a stream with the extract's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[extract_name]).option(
        "recursiveFileLookup", True
    )
    # Files may arrive with an old modification time, so raise maxFileAge to avoid skipping them.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{inbox}/{extract_name}")


def run_available_now(store: Store, writers: Mapping[str, DataStreamWriter]) -> None:
    """Run the named streaming queries concurrently until all available data is processed, then stop them."""
    spark = store.spark
    missing_defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    queries = []
    with settings_in_force(spark, missing_defaults):
        try:
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", store.path("checkpoints", name)
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def _read_current_rows(table: KeyedTable, template_df: DataFrame) -> DataFrame:
    if table.version is None:
        return table.store.spark.createDataFrame([], template_df.schema)
    table.compact()
    return table.read()


def upsert_stream(updates: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table and return the table's current rows."""
    run_available_now(
        table.store,
        {
            table.name: updates.writeStream.outputMode("update").foreachBatch(
                table.upsert
            )
        },
    )
    return _read_current_rows(table, updates)


def update_ledger_summary(
    ledger: Ledger, table: KeyedTable, compute_updates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Incrementally update a ledger and its keyed summary table, and return the summary.

    ``compute_updates`` receives all ledger rows for the summary keys affected by a micro-batch, and returns
    recomputed summary rows for every key with at least one row flagged ``new``.
    """
    writer = ledger.writer(
        table.keys,
        lambda ledger_rows, batch_id: table.upsert(
            compute_updates(ledger_rows), batch_id
        ),
    )
    run_available_now(table.store, {ledger.name: writer})
    return _read_current_rows(
        table, compute_updates(ledger.read().withColumn("new", F.lit(False)))
    )
