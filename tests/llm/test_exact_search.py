"""Tests for the Voronoi search against a brute-force reference that uses exact Python integer arithmetic."""

import math
from operator import mul

import numpy as np
import pytest

from tests.support import rows_of
from wardstat.llm import exact_search, voronoi
from wardstat.llm.exact_search import top_inner_products

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, candidates, k=10, skip_own_id=True):
    def quantize_valid_rows(rows):
        valid = [
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        ]
        return [
            (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in valid
        ]

    results, candidates = [], quantize_valid_rows(candidates)
    for query_id, query in quantize_valid_rows(queries):
        eligible = [row for row in candidates if row[0] != query_id or not skip_own_id]
        top_k = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in eligible
        )[:k]
        for rank, (neg_score, vec_id) in enumerate(top_k, 1):
            results.append(
                (query_id, rank, vec_id, min(max(-neg_score, -(2**63)), 2**63 - 1))
            )
    return sorted(results)


def make_clustered_vectors(rng, n_vectors, n_clusters, cluster_std):
    centers = rng.normal(size=(n_clusters, 8))
    points = centers[
        rng.integers(n_clusters, size=n_vectors)
    ] + cluster_std * rng.normal(size=(n_vectors, 8))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


VECTOR_GENERATORS = {
    "no structure": lambda rng: rng.normal(size=(2500, 8)),
    "tight clusters": lambda rng: make_clustered_vectors(rng, 2500, 25, 0.01),
    "any length": lambda rng: make_clustered_vectors(rng, 2500, 9, 0.1)
    * rng.lognormal(0, 2, size=(2500, 1)),
    "a third alike": lambda rng: np.where(
        rng.random((2500, 1)) < 1 / 3, 0.3, rng.normal(size=(2500, 8)) / 4
    ),
    "many ties": lambda rng: rng.integers(-1, 2, size=(2500, 3)) / 1024,
    "on a line": lambda rng: rng.normal(size=(2500, 1)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_matches_brute_force_across_distributions(table, monkeypatch, shape):
    monkeypatch.setattr(exact_search, "_CHUNK_ROWS", 64)
    rng = np.random.default_rng(5)
    rows = list(
        zip(
            (rng.permutation(2500) - 700).tolist(),
            VECTOR_GENERATORS[shape](rng).tolist(),
        )
    )
    result_df = top_inner_products(
        table(rows[:500], VECTOR_SCHEMA), table(rows, VECTOR_SCHEMA), tile_rows=150
    )
    assert rows_of(result_df) == brute_force_top_k(rows[:500], rows)


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Record (tile id, query count, candidate count) for every tile in a search."""

    def record_tile_sizes(*args):
        assignments_df = deal_to_tiles(*args)
        tile_sizes.extend(
            assignments_df.groupBy("tile")
            .pivot("is_query", [True, False])
            .count()
            .fillna(0)
            .collect()
        )
        return assignments_df

    tile_sizes = []
    deal_to_tiles = exact_search.deal_to_tiles
    monkeypatch.setattr(exact_search, "deal_to_tiles", record_tile_sizes)
    return tile_sizes


def test_prunes_distant_clusters_and_bounds_tile_size(table, tiles):
    points = make_clustered_vectors(np.random.default_rng(8), 3000, 30, 0.01)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        table(rows[:900], VECTOR_SCHEMA), table(rows, VECTOR_SCHEMA), k=3, tile_rows=100
    )
    assert rows_of(result_df) == brute_force_top_k(rows[:900], rows, k=3)
    assert (
        sum(n_queries * n_candidates for _, n_queries, n_candidates in tiles)
        < 900 * 3000 / 4
    )
    assert max(max(tile[1:]) for tile in tiles) < 150


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_comparison_count_is_linear_in_duplicate_vectors(table, tiles, skip_own_id):
    rows = [
        *((vec_id, [0.5, -0.25]) for vec_id in [*range(600, 0, -1), 1, 1, 3]),
        (700, [0.75, 0.0]),
    ]
    embeddings_df = table(rows, VECTOR_SCHEMA)
    result_df = top_inner_products(
        embeddings_df, embeddings_df, k=4, skip_own_id=skip_own_id
    )
    assert rows_of(result_df) == brute_force_top_k(rows, rows, 4, skip_own_id)
    assert sum(
        n_queries * n_candidates for _, n_queries, n_candidates in tiles
    ) < 10 * len(rows)


def test_bisector_distance_is_lower_bound_for_points_in_cell():
    points = make_clustered_vectors(np.random.default_rng(3), 800, 6, 0.3)
    pivots = np.vstack([voronoi.choose_pivots(points, 20), points[0], points[0] + 1e-9])
    distances = voronoi.compute_distances(points, pivots)
    bounds = voronoi.compute_bisector_distances(distances, pivots)
    assert (
        bounds[:, distances.argmin(axis=1)]
        <= voronoi.compute_distances(points, points) + voronoi.DISTANCE_TOLERANCE
    ).all()
    triangle_inequality_bounds = (distances - distances.min(axis=1, keepdims=True)) / 2
    assert bounds.mean() > 1.1 * triangle_inequality_bounds.mean()


@pytest.mark.parametrize(("k", "skip_own_id"), [(2, True), (3, False), (40, True)])
def test_edge_case_vectors_match_brute_force(table, k, skip_own_id):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e-9, -1e-9],
        [2.0],
        [1.0] * 300,
    ]
    vectors += [
        [3e5 + 1 / 1024, 3e5],
        [3e5, 3e5 + 2 / 1024],
        [1e9, -7.0],
        [1e30, 1.0],
        [-1e30, 2.0],
    ]
    rows = [
        *enumerate(vectors),
        (None, [1.0, 1.0]),
        *[(-(2**63), [0.5, 0.25])] * 2,
        (2**63 - 1, [0.5, 0.25]),
    ]
    embeddings_df = table(
        [(*row, "x", "y") for row in rows],
        f"{VECTOR_SCHEMA}, score string, cell string",
    )
    result_df = top_inner_products(
        embeddings_df, embeddings_df, k, skip_own_id=skip_own_id
    )
    assert rows_of(result_df) == brute_force_top_k(rows, rows, k, skip_own_id)


def test_candidates_sharing_query_id_do_not_cause_over_pruning(table):
    rows = [
        *[(1, [1.0, 0.0])] * 30,
        *((vec_id, [-1.0, vec_id / 500]) for vec_id in range(2, 40)),
    ]
    result_df = top_inner_products(
        table(rows[:1], VECTOR_SCHEMA), table(rows, VECTOR_SCHEMA)
    )
    assert rows_of(result_df) == brute_force_top_k(rows[:1], rows)


def test_returns_empty_result_without_queries_or_eligible_candidates(table):
    empty_df = table([], VECTOR_SCHEMA)
    one_row_df = table([(1, [1.0])], VECTOR_SCHEMA)
    for queries_df, candidates_df in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        result_df = top_inner_products(queries_df, candidates_df)
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "bigint"),
        ]
        assert result_df.count() == 0
