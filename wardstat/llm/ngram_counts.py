"""N-gram counts for Kneser-Ney smoothing, computed from a single shuffle of the trigrams.

A shard holds all trigrams ending in a given bigram, so it can compute their counts, the bigram's continuation
count (distinct preceding words) and its frequency as a context. It also counts the trigrams per middle word.
Trigrams are pre-aggregated in each block and relay stage, so frequent ones do not become hot keys.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wardstat.llm.arrays import hash_bucket
from wardstat.llm.exchange import (
    MESSAGE_SCHEMA,
    Channel,
    Inbox,
    Records,
    BucketRouter,
    shuffle_messages,
)
from wardstat.llm.trigrams import (
    WORD_COLUMN_TYPES,
    TrigramPartitioner,
    concat_records,
    hash_bigram,
    hash_trigram,
)
from wardstat.llm.workspace import Workspace

_COLUMNS = (
    "order",
    "language",
    "shard",
    "gram",
    "context",
    "shorter",
    "count",
    "total",
    "is_barred",
)
_SUM_COLUMNS = ("count", "support")
_TRIGRAM_CHANNEL = Channel(
    "trigrams",
    {"language": "i8", **WORD_COLUMN_TYPES, **dict.fromkeys(_SUM_COLUMNS, "i8")},
)
_PACKED_BYTES_PER_BATCH = 12 << 20


def count_ngrams(
    texts_df: DataFrame,
    sharding: TrigramPartitioner,
    min_support: int,
    workspace: Workspace,
) -> DataFrame:
    """Count the n-grams in a DataFrame with ``text``, a ``language`` hash and ``is_original``.

    A row of ``order`` 1, 2 or 3 holds the hashes of the n-gram (``gram``), its ``context`` and its lower-order
    suffix (``shorter``). ``count`` is the occurrence count at order 3 and the continuation count at lower orders.
    ``total`` sums the next-order counts that have this n-gram as their context. Unigram rows are partial
    sums. ``is_barred`` flags the unigrams and bigrams that ``fit_language_model`` excludes. Excluded trigrams
    are omitted, as are bigrams occurring fewer than ``min_support`` times in the original texts. Rows of order
    -2 or -3 hold counts of counts: the ``total`` number of n-grams, stored or not, with each ``count`` from 1 to 4.
    """
    router = BucketRouter.to(texts_df.sparkSession, sharding.shards)

    def send_trigrams(next_router: BucketRouter, trigrams: Records) -> pa.RecordBatch:
        return _TRIGRAM_CHANNEL.send(
            next_router.towards(sharding.shard_of(trigrams)), **trigrams
        )

    def emit_partial_counts(
        pass_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for trigrams in sharding.trigrams(batches, pass_index):
            yield send_trigrams(
                router,
                _aggregate_trigrams(trigrams | {"count": np.ones(len(trigrams["w2"]))}),
            )

    def run_pass(pass_index: int) -> DataFrame:
        input_df = texts_df.selectExpr("language", "is_original AS support", "text")
        messages_df = input_df.mapInArrow(
            partial(emit_partial_counts, pass_index), MESSAGE_SCHEMA
        )
        relayed_df = router.relay(
            messages_df,
            lambda next_router, inbox: [
                send_trigrams(next_router, _receive_trigrams(inbox))
            ],
        )
        schema = ", ".join(f"{name} long" for name in _COLUMNS)
        return workspace.step(
            shuffle_messages(
                relayed_df, partial(_count_shard_ngrams, sharding, min_support), schema
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(sharding.passes)))


class _GroupIndex:
    """A group-by index over an array: its distinct ``keys``, each with the index of one ``member``."""

    def __init__(self, values: np.ndarray):
        self.group, self.keys = pd.factorize(values)
        self.member = np.empty(len(self.keys), np.int64)
        self.member[self.group] = np.arange(len(values))

    def sum(self, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.group, values, len(self.keys)).astype(
            np.int64, copy=False
        )


def _aggregate_trigrams(trigrams: Records) -> Records:
    groups = _GroupIndex(
        hash_trigram(trigrams["w1"], hash_bigram(trigrams["w2"], trigrams["w3"]))
    )
    return {
        name: (
            groups.sum(trigrams.pop(name))
            if name in _SUM_COLUMNS
            else trigrams.pop(name)[groups.member]
        )
        for name in list(trigrams)
    }


def _receive_trigrams(inbox: Inbox) -> Records:
    """Read and aggregate trigrams incrementally, since those of a frequent bigram arrive from every sender."""
    batches = inbox.read_in_parts(_TRIGRAM_CHANNEL, _PACKED_BYTES_PER_BATCH)
    return reduce(
        lambda *records: _aggregate_trigrams(concat_records(records)),
        batches,
        inbox.read(_TRIGRAM_CHANNEL, slice(0)),
    )


def _count_shard_ngrams(
    sharding: TrigramPartitioner, min_support: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    language, w1, w2, w3, count, support = _receive_trigrams(inbox).values()
    suffix_hash = hash_bigram(w2, w3)
    prefix_hash = hash_bigram(w1, w2)
    markup_ids = sharding.markup_ids(language)
    bigrams = _GroupIndex(suffix_hash)
    bigram_rows = bigrams.member
    continuation_count = bigrams.sum()
    total = bigrams.sum(count)
    is_dominant = 2 * count > total[bigrams.group]
    suffix_has_markup = (w2 == markup_ids) | (w3 == markup_ids)
    yield _compute_count_of_counts(3, language, count)
    columns = {
        "gram": hash_trigram(w1, suffix_hash),
        "context": prefix_hash,
        "shorter": suffix_hash,
        "count": count,
    }
    is_stored = (support >= min_support) & ~(
        is_dominant | suffix_has_markup | (w1 == markup_ids)
    )
    yield _rows(3, is_stored, language=language, shard=inbox.bucket, **columns)

    yield _compute_count_of_counts(2, language[bigram_rows], continuation_count)
    columns = {
        "gram": bigrams.keys,
        "context": w2[bigram_rows],
        "shorter": w3[bigram_rows],
        "count": continuation_count,
        "total": total,
    }
    columns["is_barred"] = (
        (bigrams.sum(is_dominant) > 0)
        | suffix_has_markup[bigram_rows]
        | (bigrams.sum(support > 0) < min_support)
    )
    yield _rows(
        2,
        bigrams.sum(support) >= min_support,
        language=language[bigram_rows],
        shard=inbox.bucket,
        **columns,
    )

    # A bigram appears in only one shard as a trigram suffix, and likewise as a prefix if the middle word is not split.
    suffix_rows = bigram_rows[w3[bigram_rows] < sharding.split]
    prefix_mask = w2 >= sharding.split
    prefix_mask[prefix_mask] = (
        ~pd.Series(prefix_hash[prefix_mask]).duplicated().to_numpy()
    )
    unigrams = _GroupIndex(np.append(w2, w3[suffix_rows]))
    yield _rows(
        1,
        np.ones(len(unigrams.keys), bool),
        language=np.append(language, language[suffix_rows])[unigrams.member],
        shard=hash_bucket(unigrams.keys, sharding.shards),
        gram=unigrams.keys,
        count=unigrams.sum(np.append(prefix_mask, np.ones(len(suffix_rows)))),
        total=unigrams.sum(np.arange(len(unigrams.group)) < len(w2)),
        is_barred=unigrams.keys
        == np.append(markup_ids, markup_ids[suffix_rows])[unigrams.member],
    )


def _compute_count_of_counts(
    order: int, language: np.ndarray, count: np.ndarray
) -> pa.RecordBatch:
    languages = _GroupIndex(language)
    histogram = np.bincount(
        (4 * languages.group + count - 1)[count <= 4], minlength=4 * len(languages.keys)
    )
    return _rows(
        -order,
        histogram > 0,
        language=languages.keys.repeat(4),
        count=np.arange(len(histogram)) % 4 + 1,
        total=histogram,
    )


def _rows(order: int, mask: np.ndarray, **columns: np.ndarray | int) -> pa.RecordBatch:
    indices = np.flatnonzero(mask)
    values = {"order": order, **columns}
    arrays = (
        np.broadcast_to(values.get(name, 0), len(mask))[indices].astype(np.int64)
        for name in _COLUMNS
    )
    return pa.record_batch(list(arrays), names=_COLUMNS)
