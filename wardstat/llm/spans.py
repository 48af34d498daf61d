"""Find text windows with duplicate hashes in a corpus and merge them into maximal spans per document."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import hash_bucket, run_start_mask
from wardstat.llm.exchange import (
    MESSAGE_SCHEMA,
    Channel,
    Inbox,
    Records,
    BucketRouter,
    shuffle_messages,
)
from wardstat.llm.texts import Windows, iter_text_blocks

SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"
SPAN_CHANNEL = Channel(
    "spans", {"key": "i8", "start": "i4", "length": "i4"}, ascending=["key"]
)

_WINDOW_CHANNEL = Channel(
    "windows", {"hash": "u8", "home": "i4", **SPAN_CHANNEL.columns}, ascending=["key"]
)
_POSITION_MASK = (1 << 32) - 1


def merge_spans(
    key: np.ndarray, start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document. The result is sorted by key and start."""
    key_codes, unique_keys = pd.factorize(key, sort=True)
    packed_start = key_codes << 32 | start
    order = np.argsort(packed_start)
    packed_start = packed_start[order]
    max_end = np.maximum.accumulate(packed_start + length[order])
    is_span_start = np.ones(len(packed_start), bool)
    is_span_start[1:] = packed_start[1:] > max_end[:-1]
    packed_start = packed_start[is_span_start]
    max_end = max_end[np.roll(is_span_start, -1)]
    return (
        unique_keys[packed_start >> 32],
        packed_start & _POSITION_MASK,
        max_end - packed_start,
    )


def send_spans(
    router: BucketRouter, key: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    """Merge spans and pack them into messages, hash-partitioned by document key."""
    key, start, length = merge_spans(key, start, length)
    return SPAN_CHANNEL.send(router.by_hash(key), key=key, start=start, length=length)


def collect_spans(messages: DataFrame, router: BucketRouter) -> DataFrame:
    """Return ``key`` and the sorted, merged ``spans`` for each document with at least one span."""

    def forward_spans(
        next_router: BucketRouter, inbox: Inbox
    ) -> Iterator[pa.RecordBatch]:
        yield send_spans(next_router, **inbox.read(SPAN_CHANNEL))

    def group_by_document(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        key, start, length = merge_spans(**inbox.read(SPAN_CHANNEL))
        doc_starts = np.flatnonzero(run_start_mask(key))
        spans = pa.StructArray.from_arrays(
            [start.astype("i4"), (start + length).astype("i4")], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "key": key[doc_starts],
                "spans": pa.ListArray.from_arrays(
                    np.append(doc_starts, len(key)), spans
                ),
            }
        )

    return shuffle_messages(
        router.relay(messages, forward_spans),
        group_by_document,
        f"key long, spans {SPAN_LIST_TYPE}",
    )


def find_duplicate_spans(
    texts: DataFrame,
    extract_windows: Callable[[pa.Array], Windows],
    router: BucketRouter,
    across_documents: bool = False,
    second_hashes: Callable[[pa.Array], np.ndarray] | None = None,
) -> DataFrame:
    """Return the spans covered by windows with duplicate hashes, optionally only across documents.

    ``texts`` must have a unique ``key`` and a ``text`` column. Duplicates within a block or relay
    bucket are resolved locally and only one representative is forwarded, so even a passage found in
    a third of all documents does not become a hot key. ``second_hashes`` optionally computes an
    independent hash used to assign each window to a bucket. Hash collisions are then limited to
    windows in the same bucket, regardless of corpus size.
    """

    def resolve_duplicates(
        next_router: BucketRouter | None, windows: Records
    ) -> Iterator[pa.RecordBatch]:
        is_duplicate, representatives = find_duplicate_hashes(
            windows["hash"], windows["key"] if across_documents else None
        )
        yield send_spans(
            router, *(windows[name][is_duplicate] for name in SPAN_CHANNEL.columns)
        )
        if next_router:
            should_forward = ~is_duplicate
            should_forward[representatives] = True
            windows = {
                name: windows.pop(name)[should_forward]
                for name in _WINDOW_CHANNEL.columns
            }
            yield _WINDOW_CHANNEL.send(next_router.towards(windows["home"]), **windows)

    def partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            windows = extract_windows(block["text"])._asdict()
            windows["key"] = block["key"].to_numpy()[windows.pop("row")]
            partition_hashes = (
                second_hashes(block["text"]) if second_hashes else windows["hash"]
            )
            windows["home"] = hash_bucket(partition_hashes, router.buckets).astype(
                np.int32
            )
            yield from resolve_duplicates(router, windows)

    def reduce_bucket(
        next_router: BucketRouter | None, inbox: Inbox
    ) -> Iterator[pa.RecordBatch]:
        yield inbox.forward(SPAN_CHANNEL)
        yield from resolve_duplicates(next_router, inbox.read(_WINDOW_CHANNEL))

    messages = router.relay(
        texts.select("key", "text").mapInArrow(partition_windows, MESSAGE_SCHEMA),
        reduce_bucket,
    )
    return collect_spans(
        shuffle_messages(messages, partial(reduce_bucket, None)), router
    )


def find_duplicate_hashes(
    hashes: np.ndarray, doc_keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicate hashes and one representative index per duplicated value.

    If ``doc_keys`` is given, a hash only counts as a duplicate if it occurs under at least two distinct keys.
    """
    order = np.argsort(hashes)
    is_group_start = run_start_mask(hashes[order])
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    order = order[is_repeated]
    is_group_start = is_group_start[is_repeated]
    if doc_keys is not None:
        group_ids = np.cumsum(is_group_start)
        is_cross_document = np.isin(
            group_ids, group_ids[run_start_mask(doc_keys[order]) & ~is_group_start]
        )
        order = order[is_cross_document]
        is_group_start = is_group_start[is_cross_document]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order] = True
    return is_duplicate, order[is_group_start]


def spans_or_empty(column: str) -> Column:
    """Return the span column with nulls replaced by an empty array."""
    return F.coalesce(column, F.array().cast(SPAN_LIST_TYPE))


def total_span_length(spans: str) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the given spans from ``data``. Spans must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
