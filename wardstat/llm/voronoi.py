"""Geometry helpers for a Voronoi k-nearest-neighbour join (Lu, Shen, Chen and Ooi, 2012).

Every point is assigned to the *cell* of its nearest pivot. Per-cell statistics bound the distance from any
query in a cell to its neighbours, which determines the ring of every other cell that must be searched.
Pruning uses only these summaries, whose size depends only on the number of pivots.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances within the unit ball are computed from inner products and are accurate to about 1e-7. Every bound
# is relaxed by a much larger tolerance, so rounding error can add candidates but never prune a valid one.
DISTANCE_TOLERANCE = 1e-5

_LLOYD_ITERATIONS = 4


def lift_candidates(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map candidates onto the unit sphere, reducing maximum inner product search to nearest-neighbour search.

    Vectors are divided by ``max_norm``, and an extra coordinate brings each to unit norm (Bachrach et al., 2014).
    """
    scaled = vectors / (max_norm or 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - _compute_squared_norms(scaled), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    """Normalise queries and append a zero coordinate. Zero vectors stay at the origin, equidistant from all candidates."""
    norms = np.sqrt(_compute_squared_norms(vectors))
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1)[:, None], np.zeros(len(vectors))]
    )


def _compute_squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _compute_squared_norms(points)[:, None]
            + _compute_squared_norms(pivots)
            - 2 * points @ pivots.T,
            0,
        )
    )


def compute_bisector_distances(distances: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a lower bound on each point's distance to every cell, given the point-to-pivot ``distances``.

    A cell lies beyond the hyperplane that bisects the segment between its pivot and the point's nearest pivot.
    """
    pivot_distances = compute_distances(pivots[distances.argmin(axis=1)], pivots)
    return (distances**2 - distances.min(axis=1, keepdims=True) ** 2) / (
        2 * (pivot_distances + DISTANCE_TOLERANCE)
    )


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` distinct pivots by farthest-first traversal, then refine with Lloyd's algorithm."""
    pivot_indices = [0]
    min_distances = compute_distances(sample, sample[:1])[:, 0]
    while len(pivot_indices) < max_pivots and min_distances.max() > DISTANCE_TOLERANCE:
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, compute_distances(sample, sample[pivot_indices[-1:]])[:, 0]
        )
    pivots = sample[pivot_indices]
    for _ in range(_LLOYD_ITERATIONS):
        _, cell, sizes = np.unique(
            compute_distances(sample, pivots).argmin(axis=1),
            return_inverse=True,
            return_counts=True,
        )
        pivots = np.zeros((len(sizes), sample.shape[1]))
        np.add.at(pivots, cell, sample / sizes[cell, None])
    return pivots


class Cells(NamedTuple):
    """The non-empty cells on one side of the join: pivot index, point count, and radii of the bounding ring."""

    cell: np.ndarray
    size: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


def compute_radius_upper_bounds(
    pivot_distances: np.ndarray, cell: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius per pivot guaranteed to contain ``k`` candidates, or infinity if fewer are known.

    ``pivot_distances`` holds the pairwise distances between pivots. The known candidates lie at ``distance``
    from the pivot of ``cell``.
    """
    if len(cell) < k:
        return np.full(len(pivot_distances), np.inf)
    return np.array(
        [np.partition(row[cell] + distance, k - 1)[k - 1] for row in pivot_distances]
    )


def group_neighbouring_cells(
    pivot_distances: np.ndarray, queries: Cells, max_queries: int
) -> Iterator[Cells]:
    """Yield groups of neighbouring cells with at most ``max_queries`` queries. An oversized cell gets its own group."""
    remaining = np.arange(len(queries.cell))
    while len(remaining):
        remaining = remaining[
            np.argsort(
                pivot_distances[queries.cell[remaining[-1]], queries.cell[remaining]],
                kind="stable",
            )
        ]
        num_cells = max(
            1,
            int(
                np.searchsorted(queries.size[remaining].cumsum(), max_queries, "right")
            ),
        )
        yield Cells(*(column[remaining[:num_cells]] for column in queries))
        remaining = remaining[num_cells:]


def find_candidate_rings(
    pivot_distances: np.ndarray, radii: np.ndarray, group: Cells, candidates: Cells
) -> Cells:
    """Return the cells that may contain a neighbour of any query in ``group``, each with the ring to search.

    A query's neighbours lie within ``outer + radius`` of it, and so within ``search_radius = 2 * outer + radius``
    of its pivot. A neighbour's distance to its own pivot is at least ``pivot_distance - search_radius``, and at
    most ``search_radius`` because its own pivot is its nearest.
    """
    search_radius = (2 * group.outer + radii[group.cell] + DISTANCE_TOLERANCE)[:, None]
    inner = np.maximum(
        pivot_distances[np.ix_(group.cell, candidates.cell)] - search_radius,
        candidates.inner,
    )
    outer = np.minimum(search_radius, candidates.outer)
    is_needed = inner <= outer
    rings = candidates._replace(
        inner=inner.min(axis=0, where=is_needed, initial=np.inf),
        outer=outer.max(axis=0, where=is_needed, initial=0),
    )
    return Cells(*(column[is_needed.any(axis=0)] for column in rings))
