"""Tests for message exchange: round trips, bounded fan-out and load balancing across relay buckets."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import rows_of
from wardstat.llm.arrays import hash_bucket
from wardstat.llm.exchange import (
    FAN_OUT_CONFIG_KEY,
    MESSAGE_SCHEMA,
    Channel,
    Inbox,
    BucketRouter,
    shuffle_messages,
    iter_messages,
)
from wardstat.session import settings_in_force

NUMBERS_CHANNEL = Channel("numbers", {"n": "i8"}, ascending=["n"])


def test_inbox_reads_messages_at_once_or_in_chunks():
    batches = [
        NUMBERS_CHANNEL.send(np.zeros(3, int), n=np.array([n, -1, 1 << 62]))
        for n in range(5)
    ]
    inbox = Inbox(0, iter_messages(batches))
    chunks = [chunk["n"].tolist() for chunk in inbox.read_in_parts(NUMBERS_CHANNEL, 1)]
    assert sorted(chunks) == [[n, -1, 1 << 62] for n in range(5)]
    assert inbox.read(NUMBERS_CHANNEL)["n"].tolist() == sum(chunks, [])


@pytest.mark.parametrize(
    ("buckets", "spread"), [(1, 1), (4096, 1), (4097, 65), (10_000_000, 3163)]
)
def test_sender_fan_out_is_bounded(spark, buckets, spread):
    router = BucketRouter.to(spark, buckets)
    destinations = np.unique(router.by_hash(np.arange(500_000)))
    assert router.spread == spread
    assert len(destinations) <= 4096 and destinations[-1] < buckets


def test_relay_buckets_are_evenly_loaded(spark):
    with settings_in_force(spark, {FAN_OUT_CONFIG_KEY: "10"}):
        router = BucketRouter.to(spark, 95)
    counts = np.bincount(
        np.concatenate(
            [router.by_hash(keys) for keys in np.arange(600_000).reshape(3000, -1)]
        )
    )
    assert len(counts) == 95 and counts.max() < 1.5 * counts.min()


def test_relay_delivers_every_record_to_its_target_bucket(spark):
    with settings_in_force(spark, {FAN_OUT_CONFIG_KEY: "3"}):
        router = BucketRouter.to(spark, 25)
        channel = NUMBERS_CHANNEL

    def send(batches):
        for batch in batches:
            yield channel.send(
                router.by_hash(batch["id"].to_numpy()), n=batch["id"].to_numpy()
            )

    def forward(next_router, inbox):
        numbers = inbox.read(channel)["n"]
        messages = channel.send(next_router.by_hash(numbers), n=numbers)
        assert len(messages) <= 3
        yield messages

    def receive(inbox):
        numbers = inbox.read(channel)["n"]
        yield pa.record_batch(
            {"n": numbers, "bucket": np.full(len(numbers), inbox.bucket)}
        )

    messages_df = router.relay(
        spark.range(1000).mapInArrow(send, MESSAGE_SCHEMA), forward
    )
    expected = list(enumerate(hash_bucket(np.arange(1000), 25).tolist()))
    assert (
        rows_of(shuffle_messages(messages_df, receive, "n long, bucket long"))
        == expected
    )


def test_rejects_fan_out_below_two(spark):
    with settings_in_force(spark, {FAN_OUT_CONFIG_KEY: "1"}), pytest.raises(
        ValueError, match="at least 2"
    ):
        BucketRouter.to(spark, 2)
