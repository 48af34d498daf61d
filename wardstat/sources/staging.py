"""Staging: cast and deduplicate the extracts once, so that later runs can reuse the staged tables.

All extracts of one ingest are bucketed identically by ``id``, so the cohort is built from them
without another shuffle.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardstat.functions.dates import is_blank_date
from wardstat.functions.sql import literal
from wardstat.operators.shaping import union_tables
from wardstat.session import defaults_in_force, run_concurrently
from wardstat.sources import files
from wardstat.sources.buckets import Bucketing
from wardstat.sources.registry import Registry, normalise_source
from wardstat.sources.schemas import DATE_COLUMNS, EVENT_EXTRACTS, EXTRACTS
from wardstat.sources.store import STAGED, Store

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("rows_read", "bad_date_rows", "malformed_rows")


class IngestResult(NamedTuple):
    """A staged table with counts of rows read, rows with an invalid date, and otherwise malformed rows."""

    table: DataFrame
    rows_read: int
    bad_date_rows: int
    malformed_rows: int


class StagingResult(NamedTuple):
    """The staged tables by name, and whether they were ``ingested`` or ``reused``."""

    tables: dict[str, DataFrame]
    action: str


def staged_name(source: str) -> str:
    """Return the name of a source's staged table in the store."""
    return f"{STAGED}/{source}"


def prepare_staged_rows(
    checked: DataFrame, name: str, bucketing: Bucketing | None
) -> DataFrame:
    """Parse dates and add source row counts; with ``bucketing``, also bucket the rows and deduplicate events."""
    date_columns = DATE_COLUMNS.get(name, ())
    columns = checked.drop("malformed").columns
    blank_flags = {f"_blank_{column}": is_blank_date(column) for column in date_columns}
    bad_date_expr = " OR ".join(
        f"({column} IS NULL AND NOT _blank_{column})" for column in date_columns
    )
    count_exprs = map(
        "bigint({}) AS {}".format,
        ("1", bad_date_expr or "0", "malformed"),
        _COUNT_COLUMNS,
    )
    df = normalise_source(checked.withColumns(blank_flags), name).selectExpr(
        *columns, *count_exprs
    )
    return (
        bucketing.deal(df, merging=_COUNT_COLUMNS if name in EVENT_EXTRACTS else ())
        if bucketing
        else df
    )


def _ingest_source(
    store: Store, name: str, checked: DataFrame, bucketing: Bucketing | None
) -> IngestResult:
    # Observe the counts after the shuffle, in the write stage, so that retried tasks are not double-counted.
    observation = Observation()
    df = prepare_staged_rows(checked, name, bucketing).observe(
        observation, *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )
    save = (
        partial(store.save_in_buckets, bucketing=bucketing) if bucketing else store.save
    )
    result = IngestResult(
        save(staged_name(name), df.drop(*_COUNT_COLUMNS)),
        *(observation.get[column] or 0 for column in _COUNT_COLUMNS),
    )
    if result.malformed_rows:
        log.warning(
            "%s has %d malformed rows, whose unreadable values are null",
            name,
            result.malformed_rows,
        )
    return result


def _manifest_path(store: Store) -> str:
    return store.main.path("done", "staging.json")


def _read_manifest(store: Store) -> dict:
    """Read the last completed ingest's manifest (``sources`` and ``bucketing``); empty if missing or invalid."""
    try:
        return json.loads(files.read_text(store.spark, _manifest_path(store)) or "{}")
    except json.JSONDecodeError:
        return {}


def _get_source_states(
    registry: Registry, store: Store, names: Sequence[str]
) -> dict[str, list]:
    source_fingerprints = zip(names, registry.fingerprint(*names), strict=True)
    return {
        name: [fingerprint, store.completed_at(staged_name(name))]
        for name, fingerprint in source_fingerprints
    }


def ingest(
    registry: Registry, store: Store, names: Sequence[str]
) -> dict[str, IngestResult]:
    """Stage the named sources, parsing dates and deduplicating events.

    Malformed rows and rows with invalid dates are kept, with unparseable values set to null, and are
    counted in the ``ingest`` note. A manifest linking source files to staged tables is written last.
    """
    # Fingerprint before reading, so that a file modified during the read is not treated as already staged.
    registry = registry.pinned(*names)
    with defaults_in_force(registry.spark):
        checked_dfs = dict(
            zip(
                names,
                run_concurrently(
                    registry.spark, *(partial(registry.checked, name) for name in names)
                ),
            )
        )
        extract_dfs = [df for name, df in checked_dfs.items() if name in EXTRACTS]
        bucketing = Bucketing.for_tables(extract_dfs, "id") if extract_dfs else None
        actions = (
            partial(
                _ingest_source, store, name, df, bucketing if name in EXTRACTS else None
            )
            for name, df in checked_dfs.items()
        )
        results = dict(
            zip(names, run_concurrently(registry.spark, *actions), strict=True)
        )
    store.main.note(
        "ingest",
        {
            name: dict(zip(_COUNT_COLUMNS, result[1:], strict=True))
            for name, result in results.items()
        },
    )
    manifest = {
        "sources": _get_source_states(registry, store, names),
        "bucketing": bucketing and asdict(bucketing),
    }
    files.write_text(store.spark, _manifest_path(store), json.dumps(manifest))
    return results


def stage_extracts(
    registry: Registry, store: Store, names: Sequence[str] = EXTRACTS
) -> StagingResult:
    """Reuse the named extracts if the last ingest, by any job, completed them; otherwise ingest them all.

    Tables from different runs are never mixed, and a table is never reused after its source files change.
    """
    registry, recorded_states = registry.pinned(*names), _read_manifest(store).get(
        "sources", {}
    )
    if all(
        recorded_states.get(name) == state
        for name, state in _get_source_states(registry, store, names).items()
    ):
        return StagingResult(
            {name: store.load(staged_name(name)) for name in names}, "reused"
        )
    return StagingResult(
        {name: result.table for name, result in ingest(registry, store, names).items()},
        "ingested",
    )


def build_staged_registry(
    registry: Registry, store: Store, names: Sequence[str] = EXTRACTS
) -> Registry:
    """Stage the named extracts and return a registry backed by them, split into ``parts`` by bucket."""
    tables = stage_extracts(registry, store, names).tables
    bucketing = Bucketing(**_read_manifest(store)["bucketing"])
    table_parts = (
        store.open_buckets(staged_name(name), df, bucketing)
        for name, df in tables.items()
    )
    return registry.replacing(
        tables, parts=[dict(zip(tables, part)) for part in zip(*table_parts)]
    )


def count_staged_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``rows_staged`` and distinct ``patients`` (null without an ``id`` column) per ``source``."""
    return union_tables(
        df.selectExpr(
            f"{literal(name)} AS source",
            "count(*) AS rows_staged",
            f"{'count(DISTINCT id)' if 'id' in df.columns else 'bigint(NULL)'} AS patients",
        )
        for name, df in tables.items()
    )
