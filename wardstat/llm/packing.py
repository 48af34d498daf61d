"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are hash-partitioned,
and each partition is packed by best-fit decreasing and checked against a lower bound on its bin count.
A partition that meets its bound is optimal. The underfilled bins of the others are reshuffled
and repacked. Packing uses only the lengths; the tokens are joined to their placements at the end.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    run_start_mask,
)
from wardstat.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from wardstat.llm.rows import KeyedRows
from wardstat.llm.texts import iter_text_blocks, text_or_empty
from wardstat.llm.word_tokenizer import WordTokenizer
from wardstat.llm.workspace import Workspace
from wardstat.session import broadcast_with_code

_PIECE_KEYS = ["key", "piece"]
_PLACEMENT_SCHEMA = "key long, piece int, length long, sequence_id long, offset long, certified boolean, released boolean"
# Bit offsets for encoding the pass, partition and bin in a sequence id.
_PASS_SHIFT, _PARTITION_SHIFT = 56, 28


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    partition_pieces: int = 25_000,
    max_repacks: int = 3,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its placement in a sequence of at most ``capacity`` tokens.

    ``eos_token_id`` is appended to each document's token ids, so a null or empty text yields a one-token piece.
    Duplicate rows are each packed, and null ids are preserved. Other input columns are dropped. The output has:

    * the id, the zero-based ``piece`` index, its ``start`` in the document and its ``length``;
    * ``ids`` as little-endian unsigned 32-bit integers, and their checksum ``ids_crc32``;
    * ``sequence_id`` and the ``offset`` in that sequence, with no gaps between pieces;
    * ``certified``: whether the partition that placed the piece provably used the fewest bins.

    The result does not depend on how the input is partitioned.
    """
    rows = KeyedRows.of(documents_df, id, text)
    texts_df = rows.select(id=F.col(id).cast("long"), text=text_or_empty(text))
    with Workspace(documents_df.sparkSession) as workspace:
        pieces_df = workspace.result(
            _pieces(texts_df, WordTokenizer(tokenizer_path), capacity, eos_token_id)
        )
        lengths_df = pieces_df.select(*_PIECE_KEYS, "length")
        placements_df = workspace.result(
            place_pieces(lengths_df, capacity, partition_pieces, max_repacks, workspace)
        )
    return pieces_df.join(placements_df.hint("merge"), _PIECE_KEYS).select(
        F.col("id").alias(id),
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
        "certified",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece start offsets (``boundaries``)."""
    pieces_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return pieces_df.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.offset").alias("boundaries"),
    )


def place_pieces(
    pieces_df: DataFrame,
    capacity: int,
    partition_pieces: int,
    max_repacks: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute ``sequence_id``, ``offset`` and ``certified`` for each ``key`` and ``piece`` from its ``length``.

    Bins are reshuffled intact, and a partition keeps its incoming bins unless it finds a packing at least
    as good, so repacking never increases the bin count.
    """
    final_dfs = []
    pending_df = pieces_df.withColumn("sequence_id", F.lit(None).cast("long"))
    num_pending = pieces_df.count()
    for pass_index in range(max_repacks + 1):
        num_partitions = max(1, math.ceil(num_pending / partition_pieces))
        shuffle_key = (
            F.xxhash64(F.lit(pass_index), "sequence_id")
            if pass_index
            else F.xxhash64(*_PIECE_KEYS)
        )
        partitioned_df = pending_df.select(
            *_PIECE_KEYS,
            "length",
            "sequence_id",
            F.pmod(shuffle_key, F.lit(num_partitions)).alias("partition"),
        )
        packed_df = workspace.step(
            partitioned_df.groupBy("partition").applyInArrow(
                _make_packer(capacity, pass_index), _PLACEMENT_SCHEMA
            )
        )
        pending_df = packed_df.filter("released")
        if (
            num_partitions == 1
            or pass_index == max_repacks
            or not (num_pending := pending_df.count())
        ):
            final_dfs.append(packed_df)
            break
        final_dfs.append(packed_df.filter("NOT released"))
    return reduce(DataFrame.union, final_dfs).drop("length", "released")


def _make_packer(capacity: int, pass_index: int) -> Callable[[pa.Table], pa.Table]:
    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([(name, "ascending") for name in _PIECE_KEYS])
        lengths = partition["length"].to_numpy()
        bins = best_fit_decreasing(lengths, capacity)
        if pass_index:
            previous_bins = np.unique(
                partition["sequence_id"].to_numpy(), return_inverse=True
            )[1]
            bins = min(bins, previous_bins, key=np.max)
        bin_loads = np.bincount(bins, lengths)
        is_optimal = len(bin_loads) == bin_count_lower_bound(lengths, capacity)
        # Even an optimal partition rounds up to whole bins, so release its least-filled bin for repacking.
        repack_mask = (bin_loads < capacity) & (
            np.arange(len(bin_loads)) == bin_loads.argmin() if is_optimal else True
        )
        base_sequence_id = (
            pass_index << _PASS_SHIFT
            | partition["partition"][0].as_py() << _PARTITION_SHIFT
        )
        placements = {
            "sequence_id": base_sequence_id + bins,
            "offset": _compute_bin_offsets(bins, lengths),
        }
        flags = {
            "certified": np.full(len(bins), is_optimal),
            "released": repack_mask[bins],
        }
        return pa.table(
            {name: partition[name] for name in (*_PIECE_KEYS, "length")}
            | placements
            | flags
        )

    return pack_partition


def _compute_bin_offsets(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    global_offsets = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(global_offsets)
    offsets[order] = (
        global_offsets - global_offsets[run_start_mask(bins[order])][bins[order]]
    )
    return offsets


def _pieces(
    texts_df: DataFrame, tokenizer: WordTokenizer, capacity: int, eos_token_id: int
) -> DataFrame:
    # Workers reuse a broadcast across tasks, which preserves the tokenizer's word cache.
    tokenizer_broadcast = broadcast_with_code(texts_df.sparkSession, tokenizer)

    def tokenise_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            encoded = tokenizer_broadcast.value.encode(block["text"])
            token_ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_token_id
            ).astype("<u4")
            doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            piece_counts = -(-doc_lengths // capacity)
            row = lengths_to_segment_ids(piece_counts)
            piece = ragged_range(np.zeros_like(piece_counts), piece_counts)
            length = np.minimum(doc_lengths[row] - piece * capacity, capacity)
            offsets = lengths_to_offsets(length).tolist()
            payloads = [
                token_ids[start:end].tobytes()
                for start, end in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "key": block["key"].take(row),
                    "id": block["id"].take(row),
                    "piece": piece.astype(np.int32),
                }
                | {
                    "start": piece * capacity,
                    "length": length,
                    "ids": payloads,
                    "ids_crc32": list(map(zlib.crc32, payloads)),
                }
            )

    return texts_df.mapInArrow(
        tokenise_and_split,
        "key long, id long, piece int, start long, length long, ids binary, ids_crc32 long",
    )
