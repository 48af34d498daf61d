"""Distributed merge sort of suffixes that reports the later duplicates of each suffix.

Each task sorts the suffixes of its passages into runs and range-partitions them by sampled splitters.
The partitioned runs are front-coded for the shuffle and merged per key range with a loser tree. With a
large number of ranges the sort is multi-level: runs are partitioned coarsely, merged, and partitioned again.
Only the top-level splitters, fewer than ``spark.wardstat.fanOut``, are sent to every task. The rest
stay in a table and are shuffled to the relay buckets that need them.

A *passage* is a row with its document's ``key`` and ``rank``, its ``start`` offset in that document, and its
bytes in ``text``. A suffix is a *later duplicate* if an equal suffix occurs in a document with a smaller rank.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm import string_merge
from wardstat.llm.arrays import lengths_to_offsets, run_start_mask
from wardstat.llm.exchange import (
    MESSAGE_SCHEMA,
    Channel,
    Inbox,
    Records,
    BucketRouter,
    compute_num_buckets,
    shuffle_messages,
)
from wardstat.llm.rows import total_bytes
from wardstat.llm.spans import SPAN_CHANNEL, merge_spans, send_spans
from wardstat.llm.string_merge import FrontCodedRun, as_strings
from wardstat.llm.suffixes import AllSuffixes, AnchoredSuffixes
from wardstat.llm.texts import iter_text_blocks
from wardstat.operators.ranks import Tally

_RUN_CHANNEL = Channel(
    "runs",
    {"shared": "u1", "key": "i8", "rank_offset": "i8", "start": "i4", "length": "u1"},
)
_SPLITTER_CHANNEL_NAME = "cuts"
_SUFFIXES_PER_RUN = 150_000
_SAMPLES_PER_RANGE = 96
# Approximate memory footprint of a suffix relative to a regular record.
_SUFFIX_WEIGHT = 10

SuffixScheme = AllSuffixes | AnchoredSuffixes


def sort_suffixes(passages: DataFrame, scheme: SuffixScheme) -> DataFrame:
    """Sort the suffixes of passages, and return ``key``, ``rank``, ``start``, ``length`` and ``text``.

    Rows with a null ``text`` are the spans of later duplicates. Anchored suffixes also produce candidate
    passages: the prefix that a segment, if not itself a later duplicate, may share with a different segment.
    """
    spark = passages.sparkSession
    expected_suffixes = scheme.expected(total_bytes(passages))
    num_ranges = compute_num_buckets(spark, expected_suffixes * _SUFFIX_WEIGHT)
    splitters = _sample_splitters(passages, scheme, num_ranges, expected_suffixes)
    router = BucketRouter.to(spark, max(num_ranges, splitters.size + 1))
    indexed_splitters = splitters.running_totals(["sort"]).selectExpr(
        "value", "n_through AS range"
    )
    top_splitters = (
        indexed_splitters.filter(f"range % {router.spread} = 0")
        .toArrow()["value"]
        .to_pylist()
    )

    def partition_run(
        next_router: BucketRouter,
        first_range: int,
        splitter_bytes: bytes,
        strings: np.ndarray,
        records: Records,
    ) -> Iterator[pa.RecordBatch]:
        """Partition a sorted run across the range groups of ``next_router``, starting at ``first_range``."""
        is_duplicate = _flag_later_duplicates(
            string_merge.compute_lcp_array(strings) < scheme.width, records["rank"]
        )
        # Deduplicate within the run first, so a string found in many documents is shuffled once per run.
        yield send_spans(
            router, *(records[name][is_duplicate] for name in SPAN_CHANNEL.columns)
        )
        strings = strings[~is_duplicate]
        group_ids = np.searchsorted(
            np.sort(np.frombuffer(splitter_bytes, f"S{scheme.width}")),
            as_strings(strings),
            "right",
        )
        yield _send_run(
            strings,
            _take(records, ~is_duplicate),
            next_router.towards(first_range + group_ids * next_router.spread),
        )

    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, records in _iter_suffix_blocks(batches, scheme):
            order = np.argsort(as_strings(strings), kind="stable")
            strings = strings[order]
            records = _take(records, order)
            yield from partition_run(
                router, 0, b"".join(top_splitters), strings, records
            )

    def merge_and_repartition(
        next_router: BucketRouter, inbox: Inbox
    ) -> Iterator[pa.RecordBatch]:
        yield inbox.forward(SPAN_CHANNEL)
        if inbox.payloads[_RUN_CHANNEL.name]:
            runs, records = _receive_runs(inbox)
            order, _ = string_merge.merge(runs, scheme.width)
            first_range = inbox.bucket - inbox.bucket % (
                next_router.spread * next_router.fan_out
            )
            strings = string_merge.decode(runs, scheme.width, order)
            yield from partition_run(
                next_router,
                first_range,
                b"".join(inbox.payloads[_SPLITTER_CHANNEL_NAME]),
                strings,
                _take(records, order),
            )

    def merge_range(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        yield _build_span_batch(**inbox.read(SPAN_CHANNEL))
        if inbox.payloads[_RUN_CHANNEL.name]:
            yield from _merge_runs(*_receive_runs(inbox), scheme)

    messages, next_router = passages.mapInArrow(sort_runs, MESSAGE_SCHEMA), router
    while next_router.spread > 1:
        next_router = replace(
            next_router, spread=next_router.spread // next_router.fan_out
        )
        messages = shuffle_messages(
            messages.union(_send_relay_splitters(indexed_splitters, next_router)),
            partial(merge_and_repartition, next_router),
        )
    return shuffle_messages(
        messages,
        merge_range,
        "key long, rank long, start long, length long, text binary",
    )


def _send_relay_splitters(splitters: DataFrame, next_router: BucketRouter) -> DataFrame:
    """Build one message per relay bucket with the splitters it needs to subdivide its group of ranges."""
    group_size = next_router.spread * next_router.fan_out
    inner_splitters = splitters.filter(
        f"range % {next_router.spread} = 0 AND range % {group_size} > 0"
    )
    splitter_bytes = F.expr("unhex(array_join(collect_list(hex(value)), '')) AS cuts")
    groups = inner_splitters.groupBy(
        F.expr(f"int(range - range % {group_size}) AS first")
    ).agg(splitter_bytes)
    bucket_expr = f"explode(sequence(first, least(first + {group_size}, {next_router.buckets}) - 1))"
    return groups.selectExpr(bucket_expr, f"'{_SPLITTER_CHANNEL_NAME}'", "cuts")


def _iter_suffix_blocks(
    batches: Iterable[pa.RecordBatch], scheme: SuffixScheme
) -> Iterator[tuple[np.ndarray, Records]]:
    """Buffer suffixes and their records, flushing when another block would exceed the target run size."""
    pending: list[Records] = []

    def flush() -> tuple[np.ndarray, Records]:
        records = {
            name: np.concatenate([part[name] for part in pending])
            for name in pending[0]
        }
        pending.clear()
        return records.pop("strings"), records

    for block in iter_text_blocks(batches, _SUFFIXES_PER_RUN):
        strings, row, start, length = scheme.of(block["text"])
        key, rank, passage_start = (
            block[name].to_numpy()[row] for name in ("key", "rank", "start")
        )
        pending.append(
            {
                "strings": strings,
                "key": key,
                "rank": rank,
                "start": passage_start + start,
                "length": length,
            }
        )
        if sum(len(part["key"]) for part in pending) + len(key) > _SUFFIXES_PER_RUN:
            yield flush()
    if pending:
        yield flush()


def _sample_splitters(
    passages: DataFrame, scheme: SuffixScheme, num_ranges: int, expected_suffixes: float
) -> Tally:
    """Sample splitters that divide the distinct suffixes into about ``num_ranges`` balanced ranges.

    The sample is sorted in Spark.
    """
    sample_fraction = min(
        1.0, _SAMPLES_PER_RANGE * num_ranges / max(expected_suffixes, 1)
    )

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _SUFFIXES_PER_RUN):
            rng = np.random.default_rng(block["key"].to_numpy()[:1].astype(np.uint64))
            if sample_size := rng.poisson(
                sample_fraction * scheme.expected(block["text"].nbytes)
            ):
                strings = scheme.of(block["text"]).strings
                sampled = strings[rng.permutation(len(strings))[:sample_size]]
                yield pa.record_batch(
                    {"string": pa.array(map(bytes, sampled), pa.binary())}
                )

    sorted_sample = (
        passages.mapInArrow(sample_suffixes, "string binary")
        .distinct()
        .orderBy("string")
    )
    splitters = sorted_sample.filter(
        f"monotonically_increasing_id() % {_SAMPLES_PER_RANGE} = {_SAMPLES_PER_RANGE - 1}"
    )
    return Tally.store(splitters.selectExpr("0 AS sort", "string AS value", "1 AS n"))


def _send_run(
    strings: np.ndarray, records: Records, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize a run into one message per bucket. ``bucket_ids`` must be in ascending order.

    Each payload contains the length-prefixed packed records, followed by the compressed tails.
    """
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    bounds = [*bucket_starts, len(bucket_ids)]
    runs = [
        string_merge.front_code(strings[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    lcps = np.concatenate([np.empty(0, np.uint8), *(run.shared for run in runs)])
    rank_offset = records["rank"] - records["key"]
    packed = _RUN_CHANNEL.send(
        bucket_ids, shared=lcps, rank_offset=rank_offset, **records
    )
    payloads = [
        len(record_bytes).to_bytes(4) + record_bytes + zstandard.compress(run.tails, 1)
        for record_bytes, run in zip(packed["payload"].to_pylist(), runs)
    ]
    return _RUN_CHANNEL.wrap(bucket_ids[bucket_starts], payloads)


def _receive_runs(inbox: Inbox) -> tuple[list[FrontCodedRun], Records]:
    runs, parts = [], []
    for payload in inbox.payloads[_RUN_CHANNEL.name]:
        tails_offset = 4 + int.from_bytes(payload[:4])
        parts.append(_RUN_CHANNEL.unpack(payload[4:tails_offset]))
        runs.append(
            FrontCodedRun(
                parts[-1].pop("shared"), zstandard.decompress(payload[tails_offset:])
            )
        )
    records = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    records["rank"] = records["key"] + records.pop("rank_offset")
    return runs, records


def _merge_runs(
    runs: list[FrontCodedRun], records: Records, scheme: SuffixScheme
) -> Iterator[pa.RecordBatch]:
    order, lcps = string_merge.merge(runs, scheme.width)
    records, is_group_start = _take(records, order), lcps < scheme.width
    is_duplicate = _flag_later_duplicates(is_group_start, records["rank"])
    yield _build_span_batch(
        *(records[name][is_duplicate] for name in SPAN_CHANNEL.columns)
    )
    if isinstance(scheme, AnchoredSuffixes):
        # Suffixes in adjacent ranges are not visible here, so assume the maximum LCP at both boundaries.
        group_lcps = np.concatenate(
            [[scheme.width], lcps[is_group_start][1:], [scheme.width]]
        )
        max_lcps = np.maximum(group_lcps[:-1], group_lcps[1:])[
            np.cumsum(is_group_start) - 1
        ]
        is_candidate = ~is_duplicate & (max_lcps >= scheme.anchor_length)
        data, lengths = scheme.beginnings(
            string_merge.decode(runs, scheme.width, order[is_candidate]),
            max_lcps[is_candidate],
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
            pa.py_buffer(data),
        ]
        text = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
        columns = {
            name: records[name][is_candidate].astype(np.int64)
            for name in ("key", "rank", "start")
        }
        yield pa.record_batch({**columns, "length": lengths, "text": text}).filter(
            lengths >= scheme.length
        )


def _flag_later_duplicates(is_group_start: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Flag sorted suffixes whose rank exceeds the minimum rank in their group of equal suffixes.

    ``is_group_start`` marks the first suffix of each group.
    """
    return (
        rank
        > np.minimum.reduceat(rank, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _build_span_batch(
    key: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    key, start, length = merge_spans(key, start, length)
    rank = pa.nulls(len(key), pa.int64())
    text = pa.nulls(len(key), pa.binary())
    return pa.record_batch(
        {"key": key, "rank": rank, "start": start, "length": length, "text": text}
    )


def _take(records: Records, selection: np.ndarray) -> Records:
    return {name: values[selection] for name, values in records.items()}
