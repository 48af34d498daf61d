"""Suffix selection schemes and sort keys for finding duplicate windows.

A window is ``length`` consecutive bytes of one text. Its *anchor* (minimizer) is the substring of about
half that length with the smallest hash, the leftmost on a tie (Schleimer et al., 2003). The anchor
depends only on the window's content, so equal windows have equal anchors at equal offsets.
Consecutive windows with the same anchor form a *segment*.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wardstat.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_segment_ids,
    ragged_range,
    run_start_mask,
)
from wardstat.llm.texts import Windows, flatten_text_bytes, octets_at

_CACHE_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)


class Suffixes(NamedTuple):
    """Sort keys as the rows of a byte matrix, with the text span that each key represents."""

    strings: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class AllSuffixes:
    """One suffix per window, truncated to the window length."""

    width: int

    def expected(self, text_bytes: int) -> float:
        return text_bytes

    def of(self, texts: pa.Array) -> Suffixes:
        data, offsets = flatten_text_bytes(texts)
        counts = np.maximum(np.diff(offsets) - self.width + 1, 0)
        row = lengths_to_segment_ids(counts)
        start = ragged_range(offsets[:-1], counts)
        return Suffixes(
            _extract_byte_windows(data, start, self.width),
            row,
            start - offsets[row],
            np.full(len(start), self.width),
        )


@dataclass(frozen=True)
class AnchoredSuffixes:
    """One suffix per segment, from its anchor to its end, with the bytes before the anchor as a tiebreaker.

    Equal keys imply equal segments, and segments that share a window are close in sorted order.
    """

    length: int

    @property
    def anchor_length(self) -> int:
        return max(8, self.length // 16 * 8)

    @property
    def width(self) -> int:
        """Sort key width in bytes: the suffix, two length fields, and the bytes before the anchor."""
        return self.length + 2 + self.length - self.anchor_length

    def expected(self, text_bytes: int) -> float:
        return text_bytes * 2 / (self.length - self.anchor_length + 2)

    def fingerprints(self, texts: pa.Array) -> Windows:
        """Return the span of each segment with the hash of its anchor."""
        data, offsets = flatten_text_bytes(texts)
        row, start, anchor, end = self._segments(data, offsets)
        octets = octets_at(data)
        hashes = _hash_octets(
            [octets[anchor + offset] for offset in range(0, self.anchor_length, 8)]
        )
        return Windows(hashes, row, start - offsets[row], end - start)

    def of(self, texts: pa.Array) -> Suffixes:
        data, offsets = flatten_text_bytes(texts)
        row, start, anchor, end = self._segments(data, offsets)
        sizes = np.stack([end - anchor, anchor - start], axis=1).astype(np.uint8)
        suffix = _extract_byte_windows(data, anchor, self.length)
        prefix = _extract_byte_windows(data, start, self.length - self.anchor_length)
        suffix *= np.arange(suffix.shape[1], dtype=np.uint8) < sizes[:, :1]
        prefix *= np.arange(prefix.shape[1], dtype=np.uint8) < sizes[:, 1:]
        return Suffixes(
            np.hstack([suffix, sizes, prefix]), row, start - offsets[row], end - start
        )

    def beginnings(
        self, strings: np.ndarray, max_lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and lengths of segments, each truncated ``max_lcps`` bytes after its anchor starts."""
        suffix, sizes, prefix = np.split(
            strings, [self.length, self.length + 2], axis=1
        )
        prefix_mask = np.arange(prefix.shape[1]) < sizes[:, 1:]
        byte_mask = np.hstack(
            [
                prefix_mask,
                np.arange(self.length) < np.minimum(sizes[:, 0], max_lcps)[:, None],
            ]
        )
        return np.hstack([prefix, suffix])[byte_mask], byte_mask.sum(axis=1)

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each segment's row index and its start, anchor and end offsets in ``data``."""
        num_windows = max(len(data) - self.length + 1, 0)
        anchors = np.empty(num_windows, np.int64)
        for chunk_start in range(0, num_windows, _CACHE_BYTES):
            chunk = data[chunk_start : chunk_start + _CACHE_BYTES + self.length - 1]
            anchors[chunk_start : chunk_start + _CACHE_BYTES] = (
                chunk_start + self._anchors(chunk)
            )
        is_segment_start = run_start_mask(anchors)
        is_segment_start[offsets[offsets < num_windows]] = True
        start = np.flatnonzero(is_segment_start)
        row = lengths_to_segment_ids(np.diff(np.searchsorted(start, offsets)))
        end = np.minimum(
            start + np.diff(start, append=num_windows) + self.length - 1,
            offsets[row + 1],
        )
        within_text = end - start >= self.length
        return (
            row[within_text],
            start[within_text],
            anchors[start[within_text]],
            end[within_text],
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Find each window's anchor with a sliding minimum over hashes whose low bits encode their position."""
        octets = octets_at(data).copy()
        count = len(data) - self.anchor_length + 1
        hashes = _hash_octets(
            [
                octets[offset : offset + count]
                for offset in range(0, self.anchor_length, 8)
            ]
        )
        min_hashes = hashes & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
        num_covered = 1
        num_candidates = self.length - self.anchor_length + 1
        while step := min(num_covered, num_candidates - num_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered += step
        return (min_hashes & _POSITION_MASK).view(np.int64)


def _hash_octets(octets: list[np.ndarray]) -> np.ndarray:
    hashes = octets[0] * GOLDEN_RATIO_64
    for octet in octets[1:]:
        hashes ^= hashes >> 32
        hashes += octet
        hashes *= GOLDEN_RATIO_64
    return hashes


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
