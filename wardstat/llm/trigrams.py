"""Extract word-id trigrams from texts and partition them into shards.

A word's id is a hash of the word and its language, so any number of languages is supported without building
or joining a vocabulary. The most frequent words use their rank as the id instead, which takes a third of the
bytes. All words that begin or end with one of ``#*$%&|<>`` map to a single *markup* token.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import GOLDEN_RATIO_64, hash_bucket, mix64, lengths_to_offsets
from wardstat.llm.exchange import Records, compute_num_buckets
from wardstat.llm.texts import CACHE_BLOCK_BYTES, Words, iter_text_blocks
from wardstat.operators.joins import get_max_task_rows

WORD_COLUMN_TYPES = {"w1": "u8", "w2": "u8", "w3": "u8"}
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_MARKUP_HASH = GOLDEN_RATIO_64
_TRIGRAMS_PER_BATCH = 400_000
_SAMPLED_WORDS_PER_RANK = 32
_UNRANKED = np.uint64(1 << 47)
# A large corpus is shuffled in passes, each of which frees its disk space for the next.
_MAX_PASSES = 3
_MIN_TASKS_PER_PASS = 16


def hash_bigram(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(mix64(first) ^ second)


def hash_trigram(first: np.ndarray, suffix_hash: np.ndarray) -> np.ndarray:
    return mix64(suffix_hash ^ first)


@dataclass(frozen=True)
class TrigramPartitioner:
    """Partitions trigrams into ``shards`` by their middle word. Affects performance only, not results.

    ``ranked`` holds the hashes of the most frequent words in a sample, by descending frequency. The first
    ``split`` are hot keys that could skew a shard, so their trigrams are partitioned by the last two words.
    """

    ranked: np.ndarray
    shards: int
    passes: int

    @classmethod
    def plan(cls, texts: DataFrame, n_words: int, max_ranked_words: int) -> Self:
        """Build a partitioner for a table of ``text`` and ``language`` hashes with about ``n_words`` words in total."""

        def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                codes, unique_hashes = pd.factorize(_hash_tokens(block)[0])
                yield pa.record_batch(
                    {"word": unique_hashes.view(np.int64), "n": np.bincount(codes)}
                )

        spark = texts.sparkSession
        fraction = min(
            1.0, _SAMPLED_WORDS_PER_RANK * max_ranked_words / max(n_words, 1)
        )
        counts = (
            texts.select("language", "text")
            .sample(fraction, seed=0)
            .mapInArrow(count_words, "word long, n long")
        )
        ranked = (
            counts.groupBy("word")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"))
            .limit(max_ranked_words)
            .toArrow()
        )
        num_passes = min(
            _MAX_PASSES,
            max(1, math.ceil(n_words / get_max_task_rows(spark) / _MIN_TASKS_PER_PASS)),
        )
        return cls(
            ranked["word"].to_numpy().view(np.uint64),
            compute_num_buckets(spark, 2 * n_words / num_passes),
            num_passes,
        )

    @property
    def split(self) -> int:
        """The number of hot keys. Any less frequent word accounts for under a quarter of a shard's rows per pass."""
        return min(len(self.ranked), 4 * self.shards * self.passes)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.ranked)

    def shard_of(self, trigrams: Records) -> np.ndarray:
        middle = trigrams["w2"]
        return hash_bucket(
            np.where(middle < self.split, mix64(middle) ^ trigrams["w3"], middle),
            self.shards,
        )

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        rank = self._ranks.get_indexer(hashes)
        return np.where(rank >= 0, rank.view(np.uint64), hashes >> 17 | _UNRANKED)

    def markup_ids(self, language: np.ndarray) -> np.ndarray:
        """Return the markup token's id for each language hash."""
        return self.ids(language.view(np.uint64) ^ _MARKUP_HASH)

    def trigrams(
        self, batches: Iterable[pa.RecordBatch], pass_index: int | None = None
    ) -> Iterator[Records]:
        """Yield batches of word-id trigrams from ``text``, each with the other columns of its source row.

        If ``pass_index`` is set, only trigrams whose middle word hashes to that pass are included.
        """
        parts: list[Records] = []
        for block in iter_text_blocks(batches, CACHE_BLOCK_BYTES):
            hashes, offsets = _hash_tokens(block)
            is_middle = (
                np.ones(len(hashes), bool)
                if pass_index is None
                else hashes.astype("u1") % self.passes == pass_index
            )
            is_middle[offsets[:-1]] = is_middle[offsets[1:] - 1] = False
            middle = np.flatnonzero(is_middle)
            ids, trigram_counts = self.ids(hashes), np.diff(
                np.searchsorted(middle, offsets)
            )
            passthrough = {
                name: np.asarray(block[name]).repeat(trigram_counts)
                for name in block.schema.names
                if name != "text"
            }
            parts.append(
                passthrough
                | {"w1": ids[middle - 1], "w2": ids[middle], "w3": ids[middle + 1]}
            )
            if sum(len(part["w2"]) for part in parts) >= _TRIGRAMS_PER_BATCH:
                yield concat_records(parts)
                parts = []
        if parts:
            yield concat_records(parts)


def concat_records(parts: Sequence[Records]) -> Records:
    """Concatenate records, emptying each of ``parts`` in place to save memory."""
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def _hash_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the offsets that delimit each text.

    Each text is padded with two boundary tokens on both sides, so every bigram ends as many trigrams as it begins.
    """
    words = Words(block["text"])
    offsets = lengths_to_offsets(words.counts + 4)
    is_word = np.ones(offsets[-1], bool)
    is_word[
        np.concatenate(
            [offsets[:-1], offsets[:-1] + 1, offsets[1:] - 2, offsets[1:] - 1]
        )
    ] = False
    hashes = np.zeros(len(is_word), np.uint64)
    is_markup = (
        IS_SYMBOL[words.data[words.start]] | IS_SYMBOL[words.data[words.end - 1]]
    )
    hashes[is_word] = np.where(is_markup, _MARKUP_HASH, words.hashes)
    hashes ^= np.repeat(block["language"].to_numpy().view(np.uint64), words.counts + 4)
    return hashes, offsets
