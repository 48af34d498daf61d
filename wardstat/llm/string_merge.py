"""K-way merge of sorted string runs that avoids comparing known common prefixes again.

Runs are front-coded: each string is stored as the length of its longest common prefix (LCP) with its
predecessor, plus the remaining bytes. An LCP-aware loser tree merges the runs without decoding them
(Bingmann, Eberle and Sanders, 2017). All strings in a merge must have the same width, below 256 bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wardstat.llm.arrays import lengths_to_offsets


class FrontCodedRun(NamedTuple):
    """A sorted run: ``shared`` holds each string's LCP with its predecessor, ``tails`` the remaining bytes."""

    shared: np.ndarray
    tails: bytes


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each matrix row and the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1).astype(np.uint8)


def front_code(strings: np.ndarray) -> FrontCodedRun:
    """Front-code the sorted rows of a byte matrix."""
    lcps = compute_lcp_array(strings)
    return FrontCodedRun(
        lcps,
        strings[np.arange(strings.shape[1], dtype=np.uint8) >= lcps[:, None]].tobytes(),
    )


def decode(
    runs: Sequence[FrontCodedRun], width: int, indices: np.ndarray
) -> np.ndarray:
    """Decode the strings at ``indices`` in the concatenated runs into a byte matrix."""
    lcps, offsets, tails = _concatenate_runs(runs, width)
    tails = np.frombuffer(tails, np.uint8)
    strings = np.empty((len(indices), width), np.uint8)
    for column in range(width):
        source_rows = indices.copy()
        in_prefix = lcps[indices] > column
        literal_rows = np.flatnonzero(lcps <= column)
        source_rows[in_prefix] = literal_rows[
            np.searchsorted(literal_rows, indices[in_prefix]) - 1
        ]
        strings[:, column] = tails[offsets[source_rows] + column]
    return strings


def _concatenate_runs(
    runs: Sequence[FrontCodedRun], width: int
) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Concatenate runs and return ``(lcps, offsets, tails)``.

    Byte ``c`` of string ``i`` is ``tails[offsets[i] + c]`` for every ``c >= lcps[i]``.
    """
    lcps = np.concatenate([run.shared for run in runs])
    offsets = lengths_to_offsets(width - lcps.astype(np.int64))[:-1] - lcps
    return lcps, offsets, b"".join(run.tails for run in runs)


def merge(runs: Sequence[FrontCodedRun], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the concatenated runs, and the LCP array of the merged output.

    Each node stores the loser of its match and the loser's LCP with the winner. The last emitted
    string won every match on its path, so the LCPs on that path and the LCP of the next string in
    its run are all relative to it. The string with the longer LCP therefore wins without any byte
    comparison, and ties are broken by comparing only the bytes after the common prefix.
    """
    lcps, offsets, tails = _concatenate_runs(runs, width)
    bounds = lengths_to_offsets(np.array([len(run.shared) for run in runs])).tolist()
    order = np.empty(len(lcps), np.int64)
    merged_lcps = np.empty(len(lcps), np.uint8)
    out_order, out_lcps, lcps, offsets = map(
        memoryview, (order, merged_lcps, lcps, offsets)
    )
    num_leaves = len(runs)
    cursors = bounds[:-1]
    run_ends = bounds[1:]
    empty, exhausted = width + 1, -1
    losers = [0] * num_leaves
    loser_lcps = [empty] * num_leaves

    def replay_matches(run: int) -> tuple[int, int]:
        """Replay matches from a run's leaf to the root. During initialization, stop at the first empty node."""
        lcp = lcps[cursors[run]] if cursors[run] < run_ends[run] else exhausted
        node = num_leaves + run
        while node := node >> 1:
            other_lcp = loser_lcps[node]
            if other_lcp < lcp:
                continue
            other_run = losers[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
                if lcp == empty:
                    break
            elif exhausted < lcp < width:
                base = offsets[cursors[run]]
                other_base = offsets[cursors[other_run]]
                pos = lcp
                while pos < width and tails[base + pos] == tails[other_base + pos]:
                    pos += 1
                    # Fast path: strings that match four more bytes are usually equal, so compare the rest at once.
                    if (
                        pos == lcp + 4
                        and tails[base + pos : base + width]
                        == tails[other_base + pos : other_base + width]
                    ):
                        pos = width
                loser_lcps[node] = pos
                if pos < width and tails[other_base + pos] < tails[base + pos]:
                    losers[node], run = run, other_run
        return run, lcp

    for run in range(num_leaves):
        winner, lcp = replay_matches(run)
    for i in range(len(order)):
        out_order[i], out_lcps[i] = cursors[winner], lcp
        cursors[winner] += 1
        winner, lcp = replay_matches(winner)
    return order, merged_lcps
