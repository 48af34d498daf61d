"""Exact top-k maximum inner product search using a Voronoi join.

Queries and candidates are assigned to the Voronoi cells of shared pivots. Neighbouring query cells are
grouped, and a candidate is replicated only to the groups for which the ``voronoi`` bounds cannot prune it.
Each group is processed in *tiles* of bounded size, so a skewed cell on either side is spread over many tasks.
Bounds cannot distinguish duplicate vectors, so only the few that can win a tie-break are kept as candidates.
On unclustered data the bounds prune little, and the search degrades to a blocked matrix multiplication.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm import voronoi
from wardstat.llm.arrays import run_start_mask
from wardstat.llm.exchange import get_shuffle_partitions
from wardstat.llm.voronoi import DISTANCE_TOLERANCE, Cells
from wardstat.llm.workspace import Workspace
from wardstat.operators.joins import local_table

_SAMPLE_PER_PIVOT = 16
_CHUNK_ROWS = 1024
_INT64_INFO = np.iinfo(np.int64)
_EXACT_DOUBLE_LIMIT = 2**52
# Hits within a tile are sorted by ``rounded`` first, which matters only for scores that overflow a long.
_HIT_DTYPE = np.dtype([("row", "i8"), ("id", "i8"), ("score", "i8"), ("rounded", "f8")])


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    tile_rows: int = 32768,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the ``k`` highest-scoring candidates for each query, or all of them if there are fewer.

    Each component x is quantised to ``floor(scale * x)`` and the score is the integer inner product,
    so results do not depend on rounding or partitioning. Returns ``query_id``, a one-based ``rank``, the candidate's
    ``vec_id`` and the ``score``. Ties go to the smaller id. Ids are integers; other columns are ignored.

    A row is dropped if its id or vector is null, or a component is null or has a non-finite square. Shorter
    vectors are zero-padded. Duplicate rows count as separate queries and candidates, and ``skip_own_id`` excludes
    every candidate with the query's id. Scores are clamped to the range of a long.

    Pivots are fitted to a sample of at most 16 candidates per pivot, which affects only performance. Each task
    holds about ``tile_rows`` queries and as many candidates.
    """
    if min(k, max_pivots, tile_rows) < 1:
        raise ValueError("k, max_pivots and tile_rows must be at least 1")
    spark = candidates.sparkSession
    queries, candidates = (
        _select_valid_vectors(df, id, vector, scale) for df in (queries, candidates)
    )
    with Workspace(spark) as workspace:
        candidates = workspace.step(
            _limit_duplicate_vectors(candidates, k + skip_own_id)
        )
        space = _Space.fit(candidates, scale, max_pivots)
        if space is None:
            return local_table(
                spark, [], "query_id long, rank int, vec_id long, score long"
            )
        queries = workspace.step(space.place(queries, are_queries=True))
        candidates = workspace.step(space.place(candidates, are_queries=False))
        radii = _guaranteed_radii(space, candidates, k + skip_own_id)
        tiled = deal_to_tiles(queries, candidates, space.gaps, radii, tile_rows)
        tiles = tiled.repartitionById(get_shuffle_partitions(spark), "tile").groupBy(
            "tile"
        )
        search = _TileSearch(space, radii, k, skip_own_id)
        schema = "key long, query_id long, vec_id long, score long, rounded double"
        hits = tiles.applyInArrow(lambda tile: search.solve(tile), schema)
        rank = "row_number() OVER (PARTITION BY key ORDER BY rounded DESC, score DESC, vec_id) AS rank"
        return workspace.result(
            hits.selectExpr("query_id", rank, "vec_id", "score").filter(f"rank <= {k}")
        )


def _select_valid_vectors(
    rows: DataFrame, id: str, vector: str, scale: float
) -> DataFrame:
    """Return the ``id``, ``vector`` and quantised L2 norm (``length``) of each valid row."""
    renamed = rows.select(
        F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    # Avoid Spark's floor: it returns a long, which a large component would overflow.
    floor_expr = f"transform(transform(vector, x -> {float(scale)}D * x), x -> rint(x) - int(rint(x) > x))"
    with_norm = renamed.selectExpr(
        "*", f"sqrt(aggregate({floor_expr}, 0D, (sum, x) -> sum + x * x)) AS length"
    )
    return with_norm.filter("id IS NOT NULL AND length < double('inf')")


def _limit_duplicate_vectors(candidates: DataFrame, max_ids: int) -> DataFrame:
    """Keep the rows with the ``max_ids`` smallest ids per vector. Other duplicates rank below them for every query.

    Spark pushes the rank limit down before the shuffle, so each task sends only a few rows of a frequent vector.
    """
    rank = F.expr(
        "dense_rank() OVER (PARTITION BY xxhash64(vector), vector ORDER BY id)"
    )
    return (
        candidates.withColumn("place", rank).filter(f"place <= {max_ids}").drop("place")
    )


@dataclass(frozen=True)
class _Space:
    """Parameters for quantising vectors and lifting them into the search space, plus the pivots in that space."""

    scale: float
    width: int
    longest: float
    pivots: np.ndarray

    @classmethod
    def fit(
        cls, candidates: DataFrame, scale: float, max_pivots: int
    ) -> "_Space | None":
        count, width, max_norm = candidates.selectExpr(
            "count(*)", "max(size(vector))", "max(length)"
        ).first()
        if not count:
            return None
        n_pivots = min(max_pivots, math.isqrt(count))
        sample = (
            candidates.orderBy(F.xxhash64("id"))
            .limit(_SAMPLE_PER_PIVOT * n_pivots)
            .select("vector")
            .toArrow()
        )
        points = voronoi.lift_candidates(
            _quantise_vectors(sample["vector"], scale, width), max_norm
        )
        return cls(scale, width, max_norm, voronoi.choose_pivots(points, n_pivots))

    @property
    def gaps(self) -> np.ndarray:
        return voronoi.compute_distances(self.pivots, self.pivots)

    def integers(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _quantise_vectors(vectors, self.scale, self.width)

    def place(self, rows: DataFrame, are_queries: bool) -> DataFrame:
        """Assign each row its Voronoi ``cell``, its ``distance`` to that cell's pivot, and a unique ``key``."""

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _CHUNK_ROWS):
                    chunk = batch.slice(start, _CHUNK_ROWS)
                    matrix = self.integers(chunk["vector"])
                    points = (
                        voronoi.lift_queries(matrix)
                        if are_queries
                        else voronoi.lift_candidates(matrix, self.longest)
                    )
                    pivot_dists = voronoi.compute_distances(points, self.pivots)
                    with_cell = chunk.append_column(
                        "cell", pa.array(pivot_dists.argmin(axis=1))
                    )
                    yield with_cell.append_column(
                        "distance", pa.array(pivot_dists.min(axis=1))
                    )

        schema = f"id long, vector {rows.schema['vector'].dataType.simpleString()}, cell long, distance double"
        assigned = rows.select("id", "vector").mapInArrow(assign_cells, schema)
        return assigned.withColumn("key", F.monotonically_increasing_id())


def _quantise_vectors(
    vectors: pa.Array | pa.ChunkedArray, scale: float, width: int
) -> np.ndarray:
    """Quantise vectors to integer-valued doubles, truncated or zero-padded to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.floor(scale * matrix[:, :width])


def _collect_cell_stats(df: DataFrame) -> Cells:
    summary = df.groupBy("cell").agg(F.count("*"), F.min("distance"), F.max("distance"))
    return Cells(
        *(column.to_numpy() for column in summary.toArrow().sort_by("cell").columns)
    )


def _guaranteed_radii(
    space: _Space, candidates: DataFrame, n_nearest: int
) -> np.ndarray:
    """Bound search radii using each cell's candidates nearest its pivot. Each id counts once, as a query may skip it."""
    rank = F.expr("row_number() OVER (PARTITION BY cell ORDER BY distance)")
    nearest = (
        candidates.select("id", "cell", "distance", rank.alias("place"))
        .filter(f"place <= {n_nearest}")
        .toArrow()
    )
    deduped = nearest.take(np.unique(nearest["id"].to_numpy(), return_index=True)[1])
    return voronoi.compute_radius_upper_bounds(
        space.gaps,
        deduped["cell"].to_numpy(),
        deduped["distance"].to_numpy(),
        n_nearest,
    )


def deal_to_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    gaps: np.ndarray,
    radii: np.ndarray,
    tile_rows: int,
) -> DataFrame:
    """Replicate cell-assigned rows to tiles, pairing each query exactly once with each of its group's candidates.

    A group's queries are split into blocks and its candidates into slices, and each (block, slice) pair is
    a ``tile``. The routing table has at most one row per pair of pivots, which bounds the broadcast size.
    """
    spark = queries.sparkSession
    candidate_cells = _collect_cell_stats(candidates)
    groups = list(
        voronoi.group_neighbouring_cells(gaps, _collect_cell_stats(queries), tile_rows)
    )
    query_routes, candidate_routes, first_tile = [], [], 0
    for group in groups:
        rings = voronoi.find_candidate_rings(gaps, radii, group, candidate_cells)
        n_blocks = math.ceil(group.size.sum() / tile_rows)
        min_parallel_slices = min(
            get_shuffle_partitions(spark) / len(groups) / n_blocks,
            rings.size.sum() / _CHUNK_ROWS,
        )
        n_slices = math.ceil(max(rings.size.sum() / tile_rows, min_parallel_slices))
        query_routes += [(cell, first_tile, n_blocks, n_slices) for cell in group.cell]
        candidate_routes += [
            (cell, first_tile, n_blocks, n_slices, inner, outer)
            for cell, _, inner, outer in zip(*rings)
        ]
        first_tile += n_blocks * n_slices

    schema = "cell long, first_tile int, blocks int, slices int"
    tiled_queries = queries.join(
        F.broadcast(local_table(spark, query_routes, schema)), "cell"
    ).selectExpr(
        "*",
        "TRUE AS is_query",
        "pmod(hash(key), blocks) AS block",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    routed = candidates.join(
        F.broadcast(
            local_table(spark, candidate_routes, f"{schema}, low double, high double")
        ),
        "cell",
    )
    tiled_candidates = routed.filter("distance BETWEEN low AND high").selectExpr(
        "*",
        "FALSE AS is_query",
        "explode(sequence(0, blocks - 1)) AS block",
        "pmod(hash(key), slices) AS slice",
    )
    columns = (
        "first_tile + block * slices + slice AS tile",
        "is_query",
        *queries.columns,
    )
    return tiled_queries.selectExpr(*columns).union(
        tiled_candidates.selectExpr(*columns)
    )


@dataclass(frozen=True)
class _TileSearch:
    """Finds the top ``k`` candidates for each query within a tile."""

    space: _Space
    radii: np.ndarray
    k: int
    skip_own_id: bool

    def solve(self, tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["is_query"]).sort_by("cell")
        candidates = tile.filter(pc.invert(tile["is_query"])).sort_by(
            [("cell", "ascending"), ("distance", "ascending")]
        )
        chunks = [
            _Chunk(candidates.slice(start, _CHUNK_ROWS), self.space)
            for start in range(0, len(candidates), _CHUNK_ROWS)
        ]
        hit_batches = [np.empty(0, _HIT_DTYPE)]
        for start in range(0, len(queries), _CHUNK_ROWS):
            hit_batches.append(self._best(queries.slice(start, _CHUNK_ROWS), chunks))
            hit_batches[-1]["row"] += start
        hits = np.concatenate(hit_batches)
        hit_queries = queries.select(["key", "id"]).take(hits["row"])
        columns = [*hit_queries.columns, hits["id"], hits["score"], hits["rounded"]]
        return pa.table(
            columns, names=["key", "query_id", "vec_id", "score", "rounded"]
        )

    def _best(self, queries: pa.Table, chunks: list["_Chunk"]) -> np.ndarray:
        """Return each query's top ``k`` hits, scanning chunks nearest first and pruning by a shrinking search radius."""
        matrix = self.space.integers(queries["vector"])
        ids = queries["id"].to_numpy()
        pivot_dists = voronoi.compute_distances(
            voronoi.lift_queries(matrix), self.space.pivots
        )
        radius = (pivot_dists + self.radii).min(axis=1)
        max_scores = np.maximum(np.linalg.norm(matrix, axis=1) * self.space.longest, 1)
        top_hits = np.empty(0, _HIT_DTYPE)
        min_scores = np.full(len(matrix), -np.inf)
        bisector_dists = voronoi.compute_bisector_distances(
            pivot_dists, self.space.pivots
        )
        lower_bounds = [
            chunk.least_distances(pivot_dists, bisector_dists) for chunk in chunks
        ]
        for i in np.argsort([bound.mean() for bound in lower_bounds]):
            rows = np.flatnonzero(lower_bounds[i] <= radius + DISTANCE_TOLERANCE)
            hits = chunks[i].hits(
                matrix[rows],
                ids[rows] if self.skip_own_id else None,
                min_scores[rows],
                self.k,
            )
            hits["row"] = rows[hits["row"]]
            top_hits = np.concatenate([top_hits, hits])
            top_hits = top_hits[
                np.lexsort(
                    (
                        top_hits["id"],
                        ~top_hits["score"],
                        -top_hits["rounded"],
                        top_hits["row"],
                    )
                )
            ]
            rank = np.arange(len(top_hits)) - np.searchsorted(
                top_hits["row"], top_hits["row"]
            )
            kth_hits = top_hits[rank == self.k - 1]
            top_hits = top_hits[rank < self.k]
            min_scores[kth_hits["row"]] = kth_hits["rounded"]
            radius = np.minimum(
                radius, np.sqrt(np.maximum(2 - 2 * min_scores / max_scores, 0))
            )
        return top_hits


class _Chunk:
    """Candidates from a few neighbouring rings, sorted by id."""

    def __init__(self, sorted_by_cell: pa.Table, space: _Space):
        cell = sorted_by_cell["cell"].to_numpy()
        distance = sorted_by_cell["distance"].to_numpy()
        starts = np.flatnonzero(run_start_mask(cell))
        self._cell = cell[starts]
        self._inner = distance[starts]
        self._outer = np.maximum.reduceat(distance, starts)
        sorted_by_id = sorted_by_cell.sort_by("id")
        self._ids = sorted_by_id["id"].to_numpy()
        self._grid = space.integers(sorted_by_id["vector"])
        self._lengths = np.linalg.norm(self._grid, axis=1)

    def least_distances(
        self, pivot_dists: np.ndarray, bisector_dists: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each query's distance to this chunk's candidates, using ring and bisector bounds."""
        dists = pivot_dists[:, self._cell]
        return np.maximum(
            np.maximum(dists - self._outer, self._inner - dists),
            bisector_dists[:, self._cell],
        ).min(axis=1)

    def hits(
        self,
        queries: np.ndarray,
        skipped_ids: np.ndarray | None,
        min_scores: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return fewer than ``2 * k`` hits per query, including its top ``k`` that score at least ``min_scores``."""
        scores = self._scores(queries)
        if skipped_ids is not None:
            scores[skipped_ids[:, None] == self._ids] = -np.inf
        rounded = scores.astype(float, copy=False)
        selected = rounded >= np.maximum(min_scores, np.finfo(float).min)[:, None]
        rows_over_k = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
        if len(rows_over_k):
            row_scores = scores[rows_over_k]
            kth_scores = np.partition(row_scores, -k, axis=1)[:, -k, None]
            tied = row_scores == kth_scores
            selected[rows_over_k] = (row_scores > kth_scores) | tied & (
                tied.cumsum(axis=1, dtype=np.int32) <= k
            )
        rows, columns = np.nonzero(selected)
        hits = np.empty(len(rows), _HIT_DTYPE)
        hits["row"], hits["id"], hits["rounded"] = (
            rows,
            self._ids[columns],
            rounded[rows, columns],
        )
        hits["score"] = np.clip(scores[rows, columns], _INT64_INFO.min, _INT64_INFO.max)
        return hits

    def _scores(self, queries: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Doubles are exact up to 2^53; only pairs that may exceed it use Python ints."""
        scores = queries @ self._grid.T
        norms = np.linalg.norm(queries, axis=1)
        inexact_rows = np.flatnonzero(
            norms * self._lengths.max() >= _EXACT_DOUBLE_LIMIT
        )
        if len(inexact_rows):
            to_int = np.frompyfunc(int, 1, 1)
            scores = scores.astype(object)
            int_matrix = to_int(self._grid)
            for row in inexact_rows:
                exceeds_limit = norms[row] * self._lengths >= _EXACT_DOUBLE_LIMIT
                scores[row, exceeds_limit] = int_matrix[exceeds_limit] @ to_int(
                    queries[row]
                )
        return scores
