"""A prefix trie over conversations: their shared prefixes, and the tokens saved by deduplicating them.

Each conversation is pivoted to a row with one turn id column per position, and ``ROLLUP`` over those columns
aggregates all its prefixes at once. Longer conversations span multiple rows, called *blocks*, each
keyed by the last node of the previous block. Node ids are additive across blocks, so blocks
at all depths are aggregated together without iteration. No text is shuffled.

Subtree sums need no recursion either. A node is *owned* by its member with the smallest id. A conversation
then shares a prefix of its path and owns the rest, and each node of a subtree is counted by exactly
one member of the subtree's root. One rollup finds the owners, and a second sums their contributions.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.exchange import get_shuffle_partitions
from wardstat.llm.texts import text_or_empty
from wardstat.llm.workspace import Workspace
from wardstat.operators.joins import salted_join
from wardstat.operators.ranks import Tally

# A node id has two halves, each the sum of one hash per block modulo this value.
_MODULUS = 1 << 62
_HASH_HALVES = ("low", "high")
_IDS_PER_PIECE = 4096


class PrefixTrie(NamedTuple):
    """The result of ``build_prefix_trie``.

    Attributes:
        nodes: One row per distinct prefix of ``depth`` turns, with the root at depth 0. A node's members
            are the ``n_convs`` conversations with that prefix, of which ``n_ends`` end there, and ``conv_id``
            is their minimum id. It has a ``node_id``, and ``n_tokens`` in its last turn. ``parent_id`` and
            ``parent_conv_id`` refer to its parent and are null for the root. ``n_children`` counts its children.
            Over its subtree, including itself, ``n_leaves`` counts the leaf nodes and ``saved_tokens``
            sums ``(n_convs - 1) * n_tokens``.
        endings: One row per ``conv_id``, with its ``n_turns``, its terminal ``node_id``, and the length in
            ``shared_turns`` and ``shared_tokens`` of the longest prefix shared with a lower-id conversation.
    """

    nodes: DataFrame
    endings: DataFrame

    def report(self) -> DataFrame:
        """Return the nodes without their ids, each with a digest of the conversations that end there."""
        return self.nodes.join(
            compute_terminal_digests(self.endings).hint("merge"), "node_id", "left"
        ).select(
            *(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
            ),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )


def build_prefix_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = 8,
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text`` in ``turns_df``; other columns are ignored.

    Two turns are equal if their role and text match. ``tokens`` gives a turn's size, by default its text length
    in code points. ``conversations_df`` may list the ``conv_id`` of additional conversations with no turns, which
    end at the root. ``block_turns`` is the number of turn columns per block, and affects only the node ids
    in the result.

    Turn numbers are used only for ordering, with nulls first. Ties are broken by a content hash, and a
    duplicate row counts as an additional turn. A null role or text is treated as empty. Rows with a
    null ``conv_id`` are dropped. With no conversations, the trie has no nodes, not even a root.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("block_turns must be between 1 and 32")
    layout = _BlockLayout(block_turns)
    with Workspace(turns_df.sparkSession) as workspace:
        unkeyed_df = layout.blocks(_index_turns(turns_df, tokens, workspace))
        if conversations_df is not None:
            unkeyed_df = _add_empty_conversations(
                workspace.step(unkeyed_df), conversations_df
            )
        blocks_df = workspace.step(layout.keyed(workspace.step(unkeyed_df)))
        paths_df = workspace.step(_with_ownership(blocks_df, layout))
        nodes_df = workspace.step(_build_nodes(paths_df, layout))
        endings_df = paths_df.filter(
            f"n_turns <= (block + 1) * {block_turns}"
        ).selectExpr(
            "conv_id",
            "n_turns",
            f"{layout.node_id()} AS node_id",
            "shared_turns",
            "shared_tokens",
        )
        return PrefixTrie(
            workspace.result(_with_parents(nodes_df)), workspace.result(endings_df)
        )


def _index_turns(
    turns_df: DataFrame, tokens: Column | None, workspace: Workspace
) -> DataFrame:
    """Return each turn's id, zero-based ``position``, ``tokens``, token offset (``before``) and conversation totals."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    content = F.concat_ws(":", F.length(role), role, text)
    size = F.coalesce(
        (F.length(text) if tokens is None else tokens).cast("long"), F.lit(0)
    )
    turn_struct = F.struct(
        "turn",
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("id"),
        size.alias("tokens"),
    )
    counts_df = (
        turns_df.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id", turn_struct.alias("value"))
        .count()
    )
    sizes_df = workspace.step(
        counts_df.selectExpr(
            "conv_id", "value", "count AS n", "count * value.tokens AS size"
        )
    )
    totals_df = Tally(sizes_df, sizes_df.count()).running_totals(
        ["conv_id"], ["n", "size"]
    )
    return totals_df.selectExpr("*", "explode(sequence(1, n)) AS back").selectExpr(
        *("conv_id", "value.id", "value.tokens", "n_through - back AS position"),
        *(
            "size_through - back * value.tokens AS before",
            "n_total AS n_turns",
            "size_total AS n_tokens",
        ),
    )


def _add_empty_conversations(
    blocks_df: DataFrame, conversations_df: DataFrame
) -> DataFrame:
    conv_ids_df = conversations_df.select("conv_id").dropna().distinct()
    unmatched_df = conv_ids_df.join(
        blocks_df.filter("block = 0").hint("merge"), "conv_id", "left_anti"
    )
    empty_blocks_df = unmatched_df.selectExpr(
        "conv_id", "0L AS block", "0L AS n_turns", "0L AS n_tokens"
    )
    return blocks_df.unionByName(empty_blocks_df, allowMissingColumns=True)


class _BlockLayout:
    """Block layout with turn id columns ``t1``, ``t2`` and so on, which are null past the end of a conversation."""

    def __init__(self, width: int):
        self._width = width
        self._columns = [f"t{level}" for level in range(1, width + 1)]
        # Number of turn columns in a rollup grouping set, which determines the node's depth.
        self.level = f"({width} - bit_count(grouping_id()))"
        self.depth = f"(block * {width} + {self.level})"

    def blocks(self, indexed_turns_df: DataFrame) -> DataFrame:
        """Return one row per conversation and ``block``, with the ``sizes`` of its turns by level."""
        block = F.expr(f"position DIV {self._width} AS block")
        sorted_turns = F.expr(
            "sort_array(collect_list(struct(position, id, struct(before, tokens) AS size))) AS turns"
        )
        id_exprs = (
            f"get(turns, {index}).id AS {name}"
            for index, name in enumerate(self._columns)
        )
        grouped_df = indexed_turns_df.groupBy(
            "conv_id", "n_turns", "n_tokens", block
        ).agg(sorted_turns)
        return grouped_df.selectExpr(
            "* EXCEPT (turns)", "turns.size AS sizes", *id_exprs
        )

    def keyed(self, blocks_df: DataFrame) -> DataFrame:
        """Add both halves of each block's starting node id."""
        hash_exprs = (
            f"decimal(0) + {self._hash(half, self._columns)} AS own_{half}"
            for half in _HASH_HALVES
        )
        multi_block_df = blocks_df.filter(f"n_turns > {self._width}")
        tally = Tally(
            multi_block_df.selectExpr("*", "block AS value", *hash_exprs),
            multi_block_df.count(),
        )
        totals_df = tally.running_totals(
            ["conv_id"], [f"own_{half}" for half in _HASH_HALVES]
        )
        start_id_exprs = (
            f"bigint((own_{half}_through - own_{half}) % {_MODULUS}) AS {half}"
            for half in _HASH_HALVES
        )
        single_block_df = blocks_df.filter(f"n_turns <= {self._width}").selectExpr(
            "*", *(f"0L AS {half}" for half in _HASH_HALVES)
        )
        return single_block_df.union(
            totals_df.selectExpr(*blocks_df.columns, *start_id_exprs)
        )

    def _hash(self, half: str, turn_ids: list[str]) -> str:
        return f"IF({turn_ids[0]} IS NULL, 0, pmod(xxhash64('{half}', block, {', '.join(turn_ids)}), {_MODULUS}))"

    def node_id(self, of_parent: bool = False) -> str:
        """Return a SQL expression for the id of the node identified by a row's turn columns, or of its parent."""
        turn_ids = self._columns
        if of_parent:
            turn_ids = [
                f"IF({next_name} IS NULL, NULL, {name})"
                for name, next_name in zip(turn_ids, [*turn_ids[1:], "NULL"])
            ]
        halves = (
            f"lpad(hex(({half} + {self._hash(half, turn_ids)}) % {_MODULUS}), 16, '0')"
            for half in _HASH_HALVES
        )
        return f"unhex({' || '.join(halves)})"

    def roll_up(self, blocks_df: DataFrame, *columns: str) -> DataFrame:
        """Aggregate to one row per node. Drop groups whose last column is null (past the end of their conversations)
        and groups with no turn columns (a node of the previous block), except for the root.
        """
        turn_ids = ", ".join(self._columns)
        non_null_count = " + ".join(
            f"int({name} IS NOT NULL)" for name in self._columns
        )
        query = f"""
            SELECT {self.level} = {non_null_count} AND ({self.level} > 0 OR block = 0) AS is_node, {", ".join(columns)}
            FROM {{blocks}} GROUP BY block, {", ".join(_HASH_HALVES)}, ROLLUP({turn_ids})"""
        return (
            blocks_df.sparkSession.sql(query, blocks=blocks_df)
            .filter("is_node")
            .drop("is_node")
        )


def _with_ownership(blocks_df: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Add the length of the prefix each conversation shares with lower-id ones, and whether it owns a leaf."""
    nodes_df = layout.roll_up(
        blocks_df,
        "min(conv_id) AS conv_id",
        f"{layout.depth} AS depth",
        f"coalesce(min(get(sizes, {layout.level} - 1).before), 0) AS before",
        f"max(n_turns) = {layout.depth} AS is_leaf",
    )
    owners_df = nodes_df.groupBy("conv_id").agg(
        F.expr("greatest(min(depth) - 1, 0) AS shared_turns"),
        F.expr("min(before) AS shared_tokens"),
        F.expr("any(is_leaf) AS owns_leaf"),
    )
    conv_stats_df = (
        blocks_df.filter("block = 0")
        .join(owners_df.hint("merge"), "conv_id", "left")
        .selectExpr(
            "conv_id",
            "coalesce(shared_turns, n_turns) AS shared_turns",
            "coalesce(shared_tokens, n_tokens) AS shared_tokens",
            "owns_leaf",
            "n_turns + 1 AS most_blocks",
        )
    )
    return salted_join(
        blocks_df.hint("merge"), conv_stats_df, ["conv_id"], "most_blocks"
    ).drop("most_blocks")


def _build_nodes(paths_df: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Aggregate node statistics. Each member contributes its shared tokens from the node down and any child it owns."""
    depth = layout.depth
    size = f"get(sizes, {layout.level} - 1)"
    return layout.roll_up(
        paths_df,
        "min(conv_id) AS conv_id",
        f"{depth} AS depth",
        "count(*) AS n_convs",
        f"count_if(shared_turns <= {depth} AND n_turns > {depth}) AS n_children",
        "count_if(owns_leaf) AS n_leaves",
        f"sum(greatest(shared_tokens - coalesce({size}.before, 0), 0)) AS saved_tokens",
        f"count_if(n_turns = {depth}) AS n_ends",
        f"coalesce(min({size}.tokens), 0) AS n_tokens",
        f"{layout.node_id()} AS node_id",
        f"IF({depth} > 0, {layout.node_id(of_parent=True)}, NULL) AS parent_id",
        f"min(shared_turns) = {depth} - 1 AS forks",
    )


def _with_parents(nodes_df: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Only the first node a conversation owns can have a parent with a different owner."""
    parents_df = nodes_df.filter(
        "n_children > 0 AND (n_convs > 1 OR depth = 0)"
    ).selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id", "n_children AS siblings"
    )
    forks_df = salted_join(
        nodes_df.filter("forks"), parents_df, ["parent_id"], "siblings"
    ).drop("siblings")
    non_forks_df = nodes_df.filter("NOT forks").withColumn(
        "parent_conv_id", F.expr("IF(depth > 0, conv_id, NULL)")
    )
    return non_forks_df.unionByName(forks_df).drop("forks")


def compute_terminal_digests(endings_df: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per terminal ``node_id`` over its ascending, comma-separated integer conversation ids.

    The ids are serialised in parallel, in chunks of bounded size. SHA-256 is sequential, so a node's chunks are
    then streamed through one hash in order, without holding them all in memory.
    """

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
        )
        for node_id, node_rows in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256(next(node_rows)[1].encode())
            for _, ids in node_rows:
                digest.update(f",{ids}".encode())
            yield node_id, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _IDS_PER_PIECE):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), names=["node_id", "ends_sha256"]
            )

    chunk_index = F.expr(f"conv_id DIV {_IDS_PER_PIECE} AS piece")
    serialised_ids = F.expr(
        "array_join(cast(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
    )
    chunks_df = endings_df.groupBy("node_id", chunk_index).agg(serialised_ids)
    partitioned_df = chunks_df.repartition(
        get_shuffle_partitions(endings_df.sparkSession), "node_id"
    )
    return partitioned_df.sortWithinPartitions("node_id", "piece").mapInArrow(
        iter_digest_batches, "node_id binary, ends_sha256 string"
    )
