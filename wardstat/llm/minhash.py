"""Word shingles, MinHash signatures, and signature match thresholds for Jaccard similarity."""

import numpy as np
import pyarrow as pa

from wardstat.llm.arrays import mix64, lengths_to_offsets, run_start_mask, batch_slices
from wardstat.llm.texts import Words

_CACHE_SHINGLES = 1 << 15
# Only one byte of each minimum is stored (Li and König, 2010), so unrelated values collide at this rate.
_COLLISION_PROBABILITY = 1 / 256


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the per-text offsets."""
    hashes, row_indices, _, _ = Words(texts).windows(
        shingle_size, whole_if_shorter=True
    )
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes) | run_start_mask(row_indices)
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of ``num_hashes`` one-byte MinHash values per shingle set. Sets must be non-empty."""
    hashes = (mix64(shingles) >> 32).astype(np.uint32)
    multipliers = mix64(np.arange(num_hashes)).astype(np.uint32) | 1
    minima = np.empty((num_hashes, len(offsets) - 1), np.uint32)
    for batch in batch_slices(np.diff(offsets), _CACHE_SHINGLES):
        batch_hashes = hashes[offsets[batch.start] : offsets[batch.stop]]
        starts = offsets[batch] - offsets[batch.start]
        for hash_index, multiplier in enumerate(multipliers):
            minima[hash_index, batch] = np.minimum.reduceat(
                batch_hashes * multiplier, starts
            )
    return np.ascontiguousarray(mix64(minima).astype(np.uint8).T)


def compute_min_matches(num_hashes: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matching values, out of ``num_hashes``, for a pair to remain a candidate.

    Under a uniform prior, the posterior probability that the Jaccard similarity reaches
    ``threshold`` is then at least ``tolerance`` (Satuluri and Parthasarathy, 2012).
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    match_counts = np.arange(num_hashes + 1)[:, None]
    log_likelihood = match_counts * np.log(match_prob) + (
        num_hashes - match_counts
    ) * np.log1p(-match_prob)
    density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    posterior = density[:, similarity >= min(threshold, similarity[-1])].sum(
        axis=1
    ) / density.sum(axis=1)
    return min(num_hashes, int(np.count_nonzero(posterior < tolerance)))
