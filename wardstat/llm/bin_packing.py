"""Best-fit decreasing bin packing within a partition, and a lower bound for checking optimality."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_MAX_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id, assigning items largest first to the fullest bin they fit in."""
    bin_ids = np.empty(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bin_ids[item_idx] = bin_id
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function transforms sizes so that any feasible bin stays feasible, so the transformed
    total gives a lower bound. Two families are composed: one drops items below a threshold and rounds
    items above ``capacity - threshold`` up to a full bin; the other rounds down to multiples of ``1 / steps``.
    """
    sizes, counts = np.unique(sizes, return_counts=True)
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    starts = np.searchsorted(sizes, thresholds)
    stops = np.searchsorted(sizes, capacity - thresholds, "right")
    full_bin_counts = counts.sum() - np.append(0, np.cumsum(counts))[stops]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = np.append(0, np.cumsum(scaled_sizes * counts))
        return int(
            (
                full_bin_counts
                - (prefix_sums[starts] - prefix_sums[stops]) // scaled_capacity
            ).max()
        )

    def round_sizes(steps: int) -> np.ndarray:
        quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
        return np.where(remainders == 0, sizes * steps, quotients * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(round_sizes(steps), steps * capacity)
            for steps in range(1, _MAX_STEPS + 1)
        )
    )
