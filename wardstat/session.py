"""Spark session utilities: configuration, shared scratch storage and concurrent actions."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardstat.sources import files

SQL_DEFAULTS = {
    # Extracts compress well and are costly to parse, so spread even a few megabytes across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Split partitions skewed by a placeholder patient key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let identical stages with different codegen IDs reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile larger methods, which Spark can generate for wide patient rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Defaults for full scans of extracts, in any session.
BULK_DEFAULTS = {
    # Write rows directly to their partition or bucket file without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The small first-level aggregation hash map fills immediately here, then only adds a slow hash per row.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": SQL_DEFAULTS[
        "spark.sql.codegen.hugeMethodLimit"
    ],
}

# Defaults for processing wide rows, in any session.
WIDE_ROW_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": SQL_DEFAULTS[
        "spark.sql.codegen.hugeMethodLimit"
    ]
}

# Defaults for sending patient rows to Python. The row limit already bounds each Arrow batch, and a byte limit
# would make Spark measure every column after every row.
PATIENT_BATCH_DEFAULTS = WIDE_ROW_DEFAULTS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


def session_builder(app_name: str = "wardstat") -> SparkSession.Builder:
    """Return a session builder configured for these jobs, without setting the master."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SQL_DEFAULTS)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def defaults_in_force(
    spark: SparkSession, defaults: Mapping[str, str] = BULK_DEFAULTS
) -> Iterator[None]:
    """Like ``settings_in_force``, but only for keys unset in the session. Blocks may overlap across threads."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardstat-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/wardstat-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a summary to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``materialise``, but for large tables: write Parquet so later scans can prune columns.

    Each table gets its own directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=compression)
    files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this library is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, along with the classes it uses from this library."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
