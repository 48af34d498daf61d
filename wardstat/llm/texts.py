"""Vectorised word splitting and word n-gram hashing over blocks of texts stored as flat byte arrays."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_segment_ids,
    ragged_range,
    batch_slices,
)

BLOCK_BYTES = 4 << 20
# Small enough that most of a block's arrays fit in the CPU cache.
CACHE_BLOCK_BYTES = 1 << 20
BYTES_PER_WORD = 5

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_HASH_BASE = 0xD1342543DE82EF95


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of non-null texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    yield from batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)
    # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the byte size of their ``text`` column."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], max_bytes):
            yield batch[block_slice]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def octets_at(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Windows(NamedTuple):
    """Text spans, each with its content hash, source row, and start and length within the text."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray


class Words:
    """The words in a block of texts, split on ASCII whitespace.

    Word ``i`` is ``data[start[i]:end[i]]``, and text ``r`` has the words ``first[r]`` to ``first[r + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_text_bytes(texts)
        is_word_byte = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.start = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.end = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        octets = octets_at(self.data)
        length = self.end - self.start
        hashes = mix64(
            length.astype(np.uint64) * GOLDEN_RATIO_64
            ^ octets[self.start] & _BYTE_MASKS[np.minimum(length, 8)]
        )
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            longer_words = np.flatnonzero(length > offset)
            chunk = (
                octets[self.start[longer_words] + offset]
                & _BYTE_MASKS[np.minimum(length[longer_words] - offset, 8)]
            )
            hashes[longer_words] = mix64(hashes[longer_words] ^ chunk)
        for word in np.flatnonzero(length > _SHORT_WORD_BYTES):
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.start[word] : self.end[word]]
            )
        return hashes

    def windows(
        self, width: int, whole_if_shorter: bool = False, base: int = _HASH_BASE
    ) -> Windows:
        """Compute the Rabin-Karp hash of every ``width``-word sliding window in each text. ``base`` must be odd.

        With ``whole_if_shorter``, a text with at least one but fewer than ``width`` words yields a single window.
        """
        widths = (
            np.clip(self.counts, 1, width)
            if whole_if_shorter
            else np.full(len(self.counts), width)
        )
        counts = np.maximum(self.counts - widths + 1, 0)
        row = lengths_to_segment_ids(counts)
        start = ragged_range(self.first[:-1], counts)
        length = widths[row]
        prefix_sums = np.zeros(len(self.start) + 1, np.uint64)
        np.cumsum(
            self.hashes * _compute_powers(base, len(self.start)), out=prefix_sums[1:]
        )
        hashes = (prefix_sums[start + length] - prefix_sums[start]) * _compute_powers(
            pow(base, -1, 1 << 64), len(self.start)
        )[start]
        return Windows(hashes, row, start - self.first[row], length)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
