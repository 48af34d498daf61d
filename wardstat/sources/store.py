"""The output folder of a job: Parquet tables, CSV exports, human-readable reports and run notes."""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstat.functions.sql import literal, quoted
from wardstat.session import WIDE_ROW_DEFAULTS, defaults_in_force, new_scratch_path
from wardstat.sources import files
from wardstat.sources.buckets import Bucketing

log = logging.getLogger(__name__)

STAGED = "staged"
EXPORTED_NULL = "NA"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_CSV_OPTIONS = _CSV_OPTIONS | {"nullValue": EXPORTED_NULL}


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    regexp_args = f"{literal(pattern)}, {literal(replacement)}"
    return df.withColumns(
        {
            name: F.expr(f"regexp_replace({quoted(name)}, {regexp_args})")
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )


def unescape_exported_text(df: DataFrame) -> DataFrame:
    """Remove the backslash that ``Store.export`` adds to escape strings matching the null marker."""
    return _replace_in_string_columns(df, r"^\\(\\*NA)\z", "$1")


class Store:
    """A folder of named results. Writing to an existing name overwrites only that result.

    Without a ``root``, results are written to a new folder in the session's shared scratch space, which
    is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = new_scratch_path(spark) if root is None else str(root).rstrip("/")
        self.main = self
        if root is None:
            files.make_folder(spark, self.root)
            files.delete_on_exit(spark, self.root)

    def variant(self, *, with_labs: bool, imputed: bool = False) -> "Store":
        """Return the store for a study variant, so that variants never overwrite each other's results.

        The base study uses the main folder, and the other variants use its ``labs`` and
        ``imputed_labs`` subfolders. All variants share the staged extracts.
        """
        if not with_labs:
            return self.main
        variant_store = Store(
            self.spark, self.main.path("imputed_labs" if imputed else "labs")
        )
        variant_store.main = self.main
        return variant_store

    def path(self, *parts: str) -> str:
        """Build a path under the store's root."""
        return "/".join((self.root, *parts))

    def _table_folder(self, name: str) -> str:
        return (self.main if name.startswith(f"{STAGED}/") else self).path(
            "tables", name
        )

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        folder = self._table_folder(name)
        with defaults_in_force(df.sparkSession, WIDE_ROW_DEFAULTS):
            df.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).parquet(
                folder, partitionBy=list(partition_by) or None
            )
        log.info("wrote %s", folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def save_in_buckets(
        self, name: str, bucketed_df: DataFrame, bucketing: Bucketing
    ) -> DataFrame:
        """Like ``save``, for a DataFrame already partitioned by ``bucketing``."""
        folder = self._table_folder(name)
        bucketing.write(bucketed_df, folder)
        log.info("wrote %s in %d buckets", folder, bucketing.buckets)
        return self.spark.read.schema(bucketed_df.schema).parquet(folder)

    def open_buckets(
        self, name: str, stored_df: DataFrame, bucketing: Bucketing
    ) -> list[DataFrame]:
        """Read a table returned by ``save_in_buckets``, split into parts by ``Bucketing.open``."""
        return bucketing.open(stored_df, self._table_folder(name))

    def save_summary(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Like ``save``, but write a single file. Use for results whose size does not depend on the data."""
        return self.save(name, summary_df.coalesce(1)).coalesce(1)

    def load(self, name: str) -> DataFrame:
        """Read a stored table, raising ``FileNotFoundError`` if it is missing or partially written."""
        if self.completed_at(name) is None:
            raise FileNotFoundError(f"no complete table {name!r} in {self.root}")
        return self.spark.read.parquet(self._table_folder(name))

    def completed_at(self, name: str) -> int | None:
        """Return a table's commit time, or None if it is missing or partially written."""
        return files.get_modification_time(
            self.spark, f"{self._table_folder(name)}/_SUCCESS"
        )

    def _seal_path(self, step: str, settings: tuple) -> str:
        return self.path(
            "done", f"{step}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:12]}"
        )

    def seal(self, step: str, settings: tuple) -> None:
        """Write a completion marker recording that a step wrote all its output with the given settings."""
        files.write_text(self.spark, self._seal_path(step, settings), f"{settings!r}\n")

    def is_sealed(self, step: str, settings: tuple, table_names: Sequence[str]) -> bool:
        """Check whether a step finished with these settings and its tables are complete and unchanged since."""
        marker_time = files.get_modification_time(
            self.spark, self._seal_path(step, settings)
        )
        timestamps = [marker_time, *map(self.completed_at, table_names)]
        return None not in timestamps and marker_time == max(timestamps)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of any size as quoted CSV files and return a DataFrame that reads them back.

        Null is written as ``NA`` for compatibility with R and pandas. Literal ``NA`` strings are
        escaped with a backslash, so the round trip is lossless.
        """
        folder = self.path("exports", name)
        escaped_df = _replace_in_string_columns(df, r"^(\\*NA)\z", r"\\$1")
        with defaults_in_force(df.sparkSession, WIDE_ROW_DEFAULTS):
            escaped_df.write.mode("overwrite").options(
                **_EXPORT_CSV_OPTIONS, quoteAll=True
            ).csv(folder)
        log.info("wrote %s", folder)
        return self.read_export(name, df.schema)

    def read_export(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the CSV files written by ``export``."""
        reader = self.spark.read.schema(schema).options(
            **_EXPORT_CSV_OPTIONS, multiLine=True
        )
        return unescape_exported_text(
            reader.csv(self.path("exports", name), mode="FAILFAST")
        )

    def report(
        self, name: str, summary_df: DataFrame, order_by: Sequence[str] = ()
    ) -> None:
        """Write an aggregated table as a single human-readable CSV file.

        Columns prefixed with an underscore are used only for ``order_by`` and are dropped from the output.
        """
        folder = self.path("reports", name)
        report_df = summary_df.coalesce(1)
        if order_by:
            report_df = report_df.sortWithinPartitions(*map(quoted, order_by))
        report_df = report_df.drop(
            *(column for column in summary_df.columns if column.startswith("_"))
        )
        report_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)
        log.info("wrote %s", folder)

    def read_reports(self, name_substring: str, schema: str) -> DataFrame:
        """Read all reports whose name contains ``name_substring``, adding the name as a ``report`` column."""
        names = files.list_names(self.spark, self.path("reports"))
        folders = [
            self.path("reports", name) for name in names if name_substring in name
        ]
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False
        )
        folder_name_expr = "split_part(_metadata.file_path, '/', -2)"
        return reader.csv(folders, mode="FAILFAST").selectExpr(
            f"url_decode(replace({folder_name_expr}, '+', '%2B')) AS report", "*"
        )

    def note(self, name: str, metadata: Mapping[str, object]) -> None:
        """Log run metadata and write it to a JSON file."""
        text = json.dumps(metadata, default=str, ensure_ascii=False)
        files.write_text(self.spark, self.path("notes", f"{name}.json"), text + "\n")
        log.info("%s: %s", name, text)
