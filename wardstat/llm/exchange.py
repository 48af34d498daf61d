"""Shuffle billions of small records as a few compressed messages.

Shuffling a Spark row costs about twenty bytes and a microsecond, which is too expensive with one
record per word of a corpus. Instead, each task serializes all its records for a bucket into a single
row, Spark shuffles those rows, and the receiving task deserializes each bucket into NumPy columns.

The bucket count grows with the corpus while the size of a text block is fixed, so at scale a message
would hold a single record. ``BucketRouter`` avoids this with extra shuffle stages, as in a tree aggregation.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wardstat.llm.arrays import hash_bucket, run_start_mask, batch_slices
from wardstat.operators.joins import get_max_task_rows

FAN_OUT_CONFIG_KEY = "spark.wardstat.fanOut"
MESSAGE_SCHEMA = "bucket int, channel string, payload binary"

Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class Channel:
    """A record type: its NumPy column dtypes and the mostly ascending columns to delta-encode."""

    name: str
    columns: Mapping[str, str]
    ascending: Sequence[str] = ()

    def send(self, bucket: np.ndarray, **records: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one message per bucket, preserving their order within each bucket."""
        order = np.argsort(
            bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
        )
        bucket = bucket[order]
        starts = np.flatnonzero(run_start_mask(bucket))
        planes = []
        for name, dtype in self.columns.items():
            values = records[name].astype(dtype, copy=False)[order]
            if name in self.ascending:
                first_values = values[starts]
                values[1:] = np.diff(values)
                values[starts] = first_values
            planes.extend(
                np.ascontiguousarray(
                    values.view(np.uint8).reshape(-1, values.itemsize).T
                )
            )
        compressor = zstandard.ZstdCompressor(level=1)
        bounds = zip(starts, [*starts[1:], len(bucket)])
        return self.wrap(
            bucket[starts],
            [
                _compress(compressor, [plane[a:b] for plane in planes])
                for a, b in bounds
            ],
        )

    def wrap(self, buckets: Sequence[int], payloads: Sequence[bytes]) -> pa.RecordBatch:
        """Build a ``MESSAGE_SCHEMA`` batch from already serialized payloads."""
        columns = (
            pa.array(buckets, pa.int32()),
            pa.repeat(self.name, len(payloads)),
            pa.array(payloads, pa.binary()),
        )
        return pa.record_batch(list(columns), names=["bucket", "channel", "payload"])

    def unpack(self, payload: bytes) -> Records:
        item_sizes = [np.dtype(dtype).itemsize for dtype in self.columns.values()]
        planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            sum(item_sizes), -1
        )
        records = {}
        for (name, dtype), column_planes in zip(
            self.columns.items(), np.split(planes, np.cumsum(item_sizes)[:-1])
        ):
            values = np.stack(column_planes, axis=1).view(dtype).ravel()
            records[name] = (
                np.cumsum(values, dtype=dtype) if name in self.ascending else values
            )
        return records


def _compress(compressor: zstandard.ZstdCompressor, planes: list[np.ndarray]) -> bytes:
    """Compress each byte plane as a separate block, since each has its own value distribution."""
    stream = compressor.compressobj(size=sum(map(len, planes)))
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


class Inbox:
    """The messages received by one bucket, sorted so that their order is deterministic."""

    def __init__(self, bucket: int, messages: Iterable[tuple[int, str, bytes]]):
        self.bucket = bucket
        self.payloads: dict[str, list[bytes]] = defaultdict(list)
        for _, channel, payload in sorted(messages):
            self.payloads[channel].append(payload)

    def read(self, channel: Channel, message_slice: slice = slice(None)) -> Records:
        """Deserialize a channel's messages, or a slice of them, into records."""
        chunks = [
            channel.unpack(payload)
            for payload in self.payloads[channel.name][message_slice]
        ]
        return {
            name: np.concatenate(
                [np.empty(0, dtype), *(records.pop(name) for records in chunks)]
            )
            for name, dtype in channel.columns.items()
        }

    def read_in_parts(self, channel: Channel, batch_bytes: int) -> Iterator[Records]:
        """Iterate over a channel's records in batches of about ``batch_bytes`` compressed bytes."""
        sizes = np.array(
            [len(payload) for payload in self.payloads[channel.name]], np.int64
        )
        return (
            self.read(channel, message_slice)
            for message_slice in batch_slices(sizes, batch_bytes)
        )

    def forward(self, channel: Channel) -> pa.RecordBatch:
        """Forward a channel's messages to the same bucket of the next shuffle without deserializing them."""
        payloads = self.payloads[channel.name]
        return channel.wrap([self.bucket] * len(payloads), payloads)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_buckets(spark: SparkSession, num_records: float) -> int:
    """So many buckets that none gets more than ``spark.wardstat.taskRows`` records, and every task as many."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(
        1, math.ceil(num_records / get_max_task_rows(spark) / num_partitions)
    )


def iter_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, str, bytes]]:
    for batch in batches:
        payloads = (payload.as_py() for payload in batch["payload"])
        yield from zip(
            batch["bucket"].to_pylist(), batch["channel"].to_pylist(), payloads
        )


def shuffle_messages(
    messages: DataFrame,
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages by bucket and call ``handler`` once for each non-empty bucket."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_messages in groupby(
            iter_messages(batches), key=itemgetter(0)
        ):
            yield from handler(Inbox(bucket, bucket_messages))

    partitioned = messages.repartitionById(
        get_shuffle_partitions(messages.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )


@dataclass(frozen=True)
class BucketRouter:
    """Routes records to any number of ``buckets`` with at most ``fan_out`` messages per sender.

    Buckets are split into contiguous groups of ``spread``, and a sender sends all its records for a
    group to one intermediate bucket in it. That bucket merges the records of many senders and forwards
    them to smaller groups, until each group is a single bucket. Senders pick different intermediate
    buckets to balance the load.
    """

    buckets: int
    fan_out: int
    spread: int

    @classmethod
    def to(cls, spark: SparkSession, num_buckets: int) -> Self:
        """Build the router with the fewest shuffles ``spark.wardstat.fanOut`` allows (one for few buckets)."""
        max_fan_out = int(spark.conf.get(FAN_OUT_CONFIG_KEY, "4096"))
        if max_fan_out < 2:
            raise ValueError(f"{FAN_OUT_CONFIG_KEY} must be at least 2")
        num_shuffles = next(n for n in count(1) if max_fan_out**n >= num_buckets)
        fan_out = next(n for n in count(2) if n**num_shuffles >= num_buckets)
        return cls(num_buckets, fan_out, fan_out ** (num_shuffles - 1))

    def towards(self, bucket: np.ndarray) -> np.ndarray:
        """Map one sender's destination buckets to next-hop buckets. Sorted input stays sorted."""
        if self.spread == 1:
            return bucket
        task_context = TaskContext.get()
        salt = xxhash.xxh32_intdigest(
            bucket.tobytes(), seed=task_context.partitionId() if task_context else 0
        )
        group_start = bucket.astype(np.int64) // self.spread * self.spread
        return group_start + salt % np.minimum(self.spread, self.buckets - group_start)

    def by_hash(self, keys: np.ndarray) -> np.ndarray:
        """Return next-hop buckets for hash partitioning, so that equal keys reach the same final bucket."""
        return self.towards(hash_bucket(keys, self.buckets))

    def relay(
        self,
        messages: DataFrame,
        handler: Callable[[Self, Inbox], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Run all intermediate shuffles, passing ``handler`` the router for the remaining hops.

        The returned messages are addressed to their final buckets, ready for ``shuffle_messages``.
        """
        if self.spread == 1:
            return messages
        next_router = replace(self, spread=self.spread // self.fan_out)
        return next_router.relay(
            shuffle_messages(messages, partial(handler, next_router)), handler
        )
