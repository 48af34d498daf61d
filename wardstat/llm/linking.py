"""Shared helpers for the near-duplicate operators: duplicate classes, tiled comparison and clustering.

Identical rows are collapsed into one weighted *representative*. Candidate representatives are
compared in *tiles* of bounded size. A tile never emits its matching pairs, only each member's link
count and one edge per member that preserves connectivity.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import run_start_mask
from wardstat.llm.components import connected_components, find_local_roots
from wardstat.llm.exchange import get_shuffle_partitions
from wardstat.llm.rows import KeyedRows, with_group_summary
from wardstat.llm.workspace import Workspace

LINK_SCHEMA = "key long, parent long, n_links long"


def with_duplicate_classes(df: DataFrame) -> DataFrame:
    """Add the ``representative`` (minimum ``key``) and ``weight`` (row count) of each row's ``fingerprint`` group."""
    aggregates = F.min("key").alias("representative"), F.count("*").alias("weight")
    return with_group_summary(df, ["fingerprint"], *aggregates).drop("fingerprint")


def assign_tiles(
    df: DataFrame,
    by: Sequence[str],
    chunk_size: int,
    row_cost: str = "1",
    settled: str = "FALSE",
) -> DataFrame:
    """Replicate rows to tiles so that each pair in a group is compared exactly once. Singleton groups are dropped.

    A group is split into chunks of about ``chunk_size`` rows, and a ``tile`` holds one or two chunks. A tile
    covers the pairs within ``side`` 0, or those between sides 1 and 2. ``row_cost`` is a SQL expression for
    a row's size relative to a typical row. Rows matching the ``settled`` predicate are not paired with each other.
    """
    return assign_chunk_pair_tiles(
        assign_chunks(df, by, chunk_size, row_cost, settled), by
    ).select("tile", "side", *df.columns)


def assign_chunk_pair_tiles(chunked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``tile`` and ``side``, as described in ``assign_tiles``, to the output of ``assign_chunks``."""
    other_chunk = F.expr(
        "explode(sequence(0, open_chunks + IF(own < open_chunks, settled_chunks, 0) - 1))"
    )
    return (
        chunked_df.filter("open_chunks > 0")
        .withColumn("other", other_chunk)
        .select(
            F.xxhash64(*by, F.least("own", "other"), F.greatest("own", "other")).alias(
                "tile"
            ),
            F.expr(
                "tinyint(CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END)"
            ).alias("side"),
            *chunked_df.columns,
        )
    )


def assign_single_chunk_tiles(chunked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign only single-chunk tiles, so no row is replicated."""
    return chunked_df.select(
        F.xxhash64(*by, "own").alias("tile"), F.expr("0Y AS side"), "*"
    )


def assign_chunks(
    df: DataFrame,
    by: Sequence[str],
    chunk_size: int,
    row_cost: str = "1",
    settled: str = "FALSE",
) -> DataFrame:
    """Add the chunk index ``own`` and drop singleton groups. ``open_chunks`` are numbered before ``settled_chunks``."""

    def count_chunks(predicate: str) -> Column:
        return F.expr(
            f"least(count_if({predicate}), ceil(sum(IF({predicate}, {row_cost}, 0)) / {chunk_size}))"
        )

    chunk_counts = count_chunks(f"NOT ({settled})").alias("open_chunks"), count_chunks(
        settled
    ).alias("settled_chunks")
    sized_df = with_group_summary(
        df, by, F.count("*").alias("members"), *chunk_counts, having="members > 1"
    )
    hash_expr = f"xxhash64(key, {', '.join(by)})"
    chunk_expr = f"IF({settled}, open_chunks + pmod({hash_expr}, settled_chunks), pmod({hash_expr}, open_chunks))"
    return sized_df.withColumn("own", F.expr(chunk_expr))


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on batches of complete tiles, with each tile's members sorted by side and key."""

    def compare_complete_tiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch]) if pending else batch
            tile_ids = batch["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            pending = [batch[last_tile_start:]]
            if last_tile_start:
                yield from compare(batch[:last_tile_start])
        for batch in pending:
            yield from compare(batch)

    partitioned_df = members.repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile", "side", "key").mapInArrow(
        compare_complete_tiles, schema
    )


def get_tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile in the batch, followed by the batch length."""
    return np.append(
        np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)
    )


def summarise_links(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the links between members at indices ``left`` and ``right`` into ``LINK_SCHEMA`` rows."""
    keys, node = np.unique(members["key"].to_numpy(), return_inverse=True)
    weight = members["weight"].to_numpy()
    n_links = np.bincount(node[left], weight[right], len(keys)) + np.bincount(
        node[right], weight[left], len(keys)
    )
    parent = keys[find_local_roots(len(keys), node[left], node[right])]
    return pa.record_batch(
        {"key": keys, "parent": parent, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def with_connected_components(
    rows: KeyedRows,
    classes_df: DataFrame,
    links_df: DataFrame,
    group_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Add ``n_links``, the minimum id in the row's connected component as ``group_col``, and ``kept``.

    ``kept`` is true for exactly one row per component. A row missing from ``classes_df`` is its own component.
    """
    links_df = workspace.step(links_df)
    roots_df = connected_components(
        links_df.filter("parent < key").select("key", "parent"), workspace
    )
    link_counts_df = (
        links_df.groupBy("key")
        .agg(F.sum("n_links").alias("gained"))
        .join(roots_df, "key", "left")
    )
    linked_df = workspace.step(
        link_counts_df.withColumnRenamed("key", "representative")
    )
    components_df = classes_df.join(linked_df, "representative", "left").selectExpr(
        "key",
        "weight - 1 + coalesce(gained, 0) AS n_links",
        "coalesce(root, representative) AS root",
    )
    labels_df = components_df.filter("n_links > 0").withColumn(
        "kept", F.expr("key = root")
    )
    resolved_df = rows.keys_to_ids(labels_df, "root").select(
        "key", "n_links", F.col("root").alias(group_col), "kept"
    )
    labels_df = workspace.result(resolved_df)
    defaults = {"n_links": F.lit(0), group_col: F.col(rows.id), "kept": F.lit(True)}
    return rows.attach(labels_df).withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
