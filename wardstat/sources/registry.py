"""Access to a health registry delivery: five extracts, a wave calendar and the lookup tables."""

import copy
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.dates import parse_registry_date
from wardstat.sources import files
from wardstat.sources.delimited import (
    get_file_name,
    read_delimited,
    with_declared_types,
)
from wardstat.sources.schemas import DATE_COLUMNS, SCHEMAS

Paths = Mapping[str, str] | None


def normalise_source(raw_df: DataFrame, name: str) -> DataFrame:
    """Parse the date columns of table ``name`` and convert missing-value sentinels to null."""
    conversions = {
        column: parse_registry_date(column) for column in DATE_COLUMNS.get(name, ())
    }
    if name == "admissions":
        conversions["icu_days"] = F.expr("nanvl(icu_days, NULL)")
    return raw_df.withColumns(conversions) if conversions else raw_df


class Registry:
    """Reader for the tables of a delivery; ``registry[name]`` returns a typed DataFrame.

    A table is read from its entry in ``paths``, falling back to ``<name>.parquet`` in the folder and then
    to its delimited file there. Any path that does not end in ``.parquet`` is read as delimited text.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, paths: Paths = None
    ):
        if unknown_tables := sorted(set(paths or ()) - set(SCHEMAS)):
            raise ValueError(
                f"no table is called {', '.join(unknown_tables)}; choose from {', '.join(SCHEMAS)}"
            )
        self.spark = spark
        self.folder = folder and str(folder).rstrip("/")
        self.parts: list[Registry] = []
        self._paths = {
            name: str(path).rstrip("/") for name, path in (paths or {}).items()
        }
        self._fingerprints: dict[str, str | None] = {}
        self._texts: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    @cached_property
    def _file_names(self) -> list[str]:
        return files.list_names(self.spark, self.folder)

    def path(self, name: str) -> str:
        """Resolve a table's source path."""
        if name in self._paths:
            return self._paths[name]
        if self.folder is None:
            raise ValueError(f"give a folder or a path for {name}")
        return f"{self.folder}/{name + '.parquet' if name + '.parquet' in self._file_names else get_file_name(name)}"

    def fingerprint(self, *names: str) -> tuple[str | None, ...]:
        """Return a fingerprint per table that changes when any of its files change (None if it has no files)."""
        return tuple(map(self.pinned(*names)._fingerprints.get, names))

    def pinned(self, *names: str) -> "Registry":
        """Return a copy with the named tables' fingerprints cached, so a job lists their files only once."""
        clone = copy.copy(self)
        uncached_names = [name for name in names if name not in self._fingerprints]
        new_fingerprints = files.fingerprints(
            self.spark, list(map(clone.path, uncached_names))
        )
        clone._fingerprints = self._fingerprints | dict(
            zip(uncached_names, new_fingerprints, strict=True)
        )
        # Invalidate these tables' cached delimited reads, as the files may have changed since the last read.
        clone._texts = {
            name: df for name, df in self._texts.items() if name not in uncached_names
        }
        return clone

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table without type conversion, adding a ``malformed`` flag to each row."""
        path = self.path(name)
        if path.endswith(".parquet"):
            return (
                self.spark.read.schema(SCHEMAS[name])
                .parquet(path)
                .withColumn("malformed", F.lit(False))
            )
        if name not in self._texts:
            self._texts[name] = read_delimited(self.spark, path, name)
        return self._texts[name]

    def checked(self, name: str) -> DataFrame:
        """Return a table in its declared schema, with unparsed dates and a ``malformed`` flag."""
        df = self.as_delivered(name)
        return (
            df
            if self.path(name).endswith(".parquet")
            else with_declared_types(df, name)
        )

    def raw(self, name: str) -> DataFrame:
        """Return a table in its declared schema, with unparsed dates."""
        return self.checked(name).drop("malformed")

    def as_stored(self, name: str) -> DataFrame:
        """Return a table without parsing dates: its staged override if present, otherwise ``raw``."""
        return self._replaced[name] if name in self._replaced else self.raw(name)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._replaced[name]
            if name in self._replaced
            else normalise_source(self.raw(name), name)
        )

    def replacing(
        self,
        overrides: Mapping[str, DataFrame],
        parts: Sequence[Mapping[str, DataFrame]] = (),
    ) -> "Registry":
        """Return a copy with some tables overridden by typed DataFrames, such as staged tables.

        ``parts`` optionally holds the same tables, partitioned by patient for separate processing.
        """
        clone = copy.copy(self)
        clone._replaced = {**self._replaced, **overrides}
        clone.parts = [self.replacing(part) for part in parts]
        return clone
