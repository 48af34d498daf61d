"""Near-duplicate document detection using a self-join on the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets, so thousands of copies cost no more than one.
2. Generate candidate pairs from documents that match on an LSH band of their MinHash signatures.
3. Compare each candidate pair's signatures incrementally, pruning the pair once the posterior
   probability that it reaches the threshold falls below a tolerance.
4. Shuffle only the texts of the remaining pairs and compute their exact similarity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm import minhash
from wardstat.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    run_start_mask,
    batch_slices,
)
from wardstat.llm.cliques import find_cliques
from wardstat.llm.components import connected_components
from wardstat.llm.linking import (
    LINK_SCHEMA,
    with_duplicate_classes,
    assign_tiles,
    assign_chunks,
    map_tiles,
    assign_chunk_pair_tiles,
    assign_single_chunk_tiles,
    summarise_links,
    get_tile_offsets,
    with_connected_components,
)
from wardstat.llm.rows import KeyedRows, with_group_summary
from wardstat.llm.texts import (
    BLOCK_BYTES,
    iter_block_slices,
    flatten_text_bytes,
    iter_text_blocks,
    text_or_empty,
)
from wardstat.llm.workspace import Workspace

_BUCKET_KEYS = ("band", "bucket")
_MEMBER_COLUMN_TYPES = {
    "tile": "long",
    "side": "byte",
    "band": "int",
    "key": "long",
    "root": "long",
}
_CHUNK_ROWS = 512
# Up to this many chunks per bucket, comparing all chunk pairs is faster than clique detection.
_CHUNKS_WORTH_A_CLIQUE = 8
# Texts longer than this count as multiple rows of a chunk, which also bounds tile size in bytes.
_ROW_BYTES = 4096
_PAIRS_PER_BATCH = 1 << 18
_MAX_MATRIX_CELLS = 1 << 22
_HASHES_PER_PRUNING_STEP = 32


@dataclass(frozen=True)
class JaccardSearchConfig:
    """Similarity threshold and MinHash LSH search parameters.

    With the defaults, banding and pruning have a combined false negative rate of about 1 in 200,000 for
    pairs exactly at the threshold, and far less for more similar pairs. A lower threshold needs shorter bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6


def link_near_duplicates(
    documents: DataFrame,
    search: JaccardSearchConfig = JaccardSearchConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity at or above the threshold.

    Words are not normalized. A text shorter than one shingle is treated as a single shingle, and a text
    that is null or has no words is never linked. Duplicate rows link to each other. Adds these columns:

    * ``n_links``: the number of other directly linked documents, including exact duplicates;
    * ``class_id``: the smallest id in the document's connected component, including its own;
    * ``kept``: true for exactly one row per class, which has that id. Null ids sort last.

    In a large class, links within a clique (see ``cliques``) are counted without pairwise comparisons.
    Only texts outside the clique are compared with the whole class, in bounded tiles spread across all tasks.
    Pairs are never stored or shuffled. Use ``group_near_duplicates`` to skip that work if counts are not needed.
    """
    with Workspace(documents.sparkSession) as workspace:
        self_join = _MinHashSelfJoin(
            KeyedRows.of(documents, id, text), text, search, workspace
        )
        chunks = workspace.step(
            assign_chunks(self_join.buckets, _BUCKET_KEYS, _CHUNK_ROWS, "bulk")
        )
        hot_buckets = chunks.where(f"open_chunks > {_CHUNKS_WORTH_A_CLIQUE}")
        if hot_buckets.isEmpty():
            return self_join.classes(
                self_join.links(assign_chunk_pair_tiles(chunks, _BUCKET_KEYS))
            )
        cliques = find_cliques(
            hot_buckets,
            _BUCKET_KEYS,
            self_join.texts,
            search.threshold,
            search.shingle_words,
            workspace,
        )
        clique_links = cliques.selectExpr(
            "key", "clique AS parent", "clique_weight - weight AS n_links"
        )
        return self_join.classes(
            clique_links.union(
                self_join.links_across(
                    chunks, cliques.selectExpr("key", "clique AS root")
                )
            )
        )


def group_near_duplicates(
    documents: DataFrame,
    search: JaccardSearchConfig = JaccardSearchConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id`` and ``kept`` as in ``link_near_duplicates``, at a cost linear in class size.

    Hot buckets are first compared only within each chunk, which connects nearly all of a large class.
    The remaining pairs are then compared, skipping those that are already connected.
    """
    with Workspace(documents.sparkSession) as workspace:
        self_join = _MinHashSelfJoin(
            KeyedRows.of(documents, id, text), text, search, workspace
        )
        chunks = workspace.step(
            assign_chunks(self_join.buckets, _BUCKET_KEYS, _CHUNK_ROWS, "bulk")
        )
        links, hot_buckets = self_join.links(
            assign_single_chunk_tiles(chunks, _BUCKET_KEYS)
        ), chunks.where("open_chunks > 1")
        if not hot_buckets.isEmpty():
            links = workspace.step(links)
            roots = connected_components(
                links.where("parent < key").select("key", "parent"), workspace
            )
            links = links.union(self_join.links_across(hot_buckets, roots))
        return self_join.classes(links).drop("n_links")


class _MinHashSelfJoin:
    """MinHash LSH self-join. ``buckets`` holds the ``bucket`` of each distinct text for each ``band``."""

    def __init__(
        self,
        rows: KeyedRows,
        text: str,
        search: JaccardSearchConfig,
        workspace: Workspace,
    ):
        self._rows = rows
        self.texts = rows.select(text=text_or_empty(text))
        self._comparison = _TileComparator(search)
        self._workspace = workspace
        self._copies = workspace.step(
            with_duplicate_classes(
                workspace.step(_compute_sketches(self.texts, search))
            )
        )
        self._different = self._copies.where("key = representative")
        bands = self._different.withColumn(
            "band", F.explode(F.lit(list(range(search.bands))))
        )
        band_signature = F.substring(
            "signature", F.col("band") * search.band_values + 1, search.band_values
        )
        self.buckets = bands.select(
            "key", "weight", "band", "bulk", F.xxhash64(band_signature).alias("bucket")
        )

    def links(self, tiles: DataFrame, root: str = "key") -> DataFrame:
        """Find links within the given tiles, skipping pairs with the same ``root``."""
        signatures = self._different.select("key", "weight", "signature")
        schema = ", ".join(map(" ".join, _MEMBER_COLUMN_TYPES.items()))
        candidates = (
            tiles.withColumn("root", F.col(root))
            .select(*_MEMBER_COLUMN_TYPES)
            .join(signatures.drop("weight"), "key")
        )
        filtered_candidates = self._workspace.step(
            map_tiles(candidates, self._comparison.prune, schema)
        )
        with_texts = filtered_candidates.join(signatures.hint("merge"), "key").join(
            self.texts.hint("merge"), "key"
        )
        return map_tiles(with_texts, self._comparison.verify, LINK_SCHEMA)

    def links_across(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Find links between texts with different ``roots`` across whole buckets.

        A text missing from ``roots`` is its own root. Tiling skips pairs within a bucket's most frequent root.
        """
        with_roots = members.select(*self.buckets.columns).join(
            roots.hint("merge"), "key", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "key"))
        with_sizes = self._workspace.step(
            with_group_summary(
                with_roots, [*_BUCKET_KEYS, "root"], F.count("*").alias("size")
            )
        )
        with_top_root = self._workspace.step(
            with_group_summary(
                with_sizes, _BUCKET_KEYS, F.max(F.struct("size", "root")).alias("most")
            )
        )
        return self.links(
            assign_tiles(
                with_top_root,
                _BUCKET_KEYS,
                _CHUNK_ROWS,
                "bulk",
                settled="root = most.root",
            ),
            "root",
        )

    def classes(self, links: DataFrame) -> DataFrame:
        return with_connected_components(
            self._rows, self._copies, links, "class_id", self._workspace
        )


def _compute_sketches(texts: DataFrame, search: JaccardSearchConfig) -> DataFrame:
    """Compute a 128-bit shingle ``fingerprint``, MinHash ``signature`` and ``bulk`` for each text that has words."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = minhash.compute_shingle_sets(
                block["text"], search.shingle_words
            )
            non_empty, offsets = (
                block.select(["key", "bulk"]).filter(np.diff(offsets) > 0),
                offsets[run_start_mask(offsets)],
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            signatures = map(
                bytes,
                minhash.compute_signatures(
                    shingles, offsets, search.bands * search.band_values
                ),
            )
            non_empty = non_empty.append_column(
                "fingerprint", pa.array(fingerprints, pa.binary())
            )
            yield non_empty.append_column(
                "signature", pa.array(signatures, pa.binary())
            )

    with_sizes = texts.withColumn("bulk", F.ceil(F.octet_length("text") / _ROW_BYTES))
    return with_sizes.mapInArrow(
        sketch_batches, "key long, bulk long, fingerprint binary, signature binary"
    )


class _TileComparator:
    """Compares candidate pairs in a batch of tiles, first by signature and then by exact text similarity."""

    def __init__(self, search: JaccardSearchConfig):
        self._search = search
        n_hashes = search.bands * search.band_values
        hash_slices = [
            slice(start, min(start + _HASHES_PER_PRUNING_STEP, n_hashes))
            for start in range(0, n_hashes, _HASHES_PER_PRUNING_STEP)
        ]
        self._looks = [
            (
                hash_slice,
                minhash.compute_min_matches(
                    hash_slice.stop, search.threshold, search.tolerance
                ),
            )
            for hash_slice in hash_slices
        ]

    def prune(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the rows that belong to at least one pair that passes signature pruning."""
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in self._surviving_pairs(tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.select(list(_MEMBER_COLUMN_TYPES)).filter(is_candidate)

    def verify(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield links for candidate pairs that meet the threshold, processing a few megabytes of text at a time."""
        tile_offsets = get_tile_offsets(tiles)
        for tile_slice in batch_slices(
            np.diff(flatten_text_bytes(tiles["text"])[1][tile_offsets]),
            BLOCK_BYTES // 4,
        ):
            members = tiles[
                tile_offsets[tile_slice.start] : tile_offsets[tile_slice.stop]
            ]
            left, right = map(np.concatenate, zip(*self._surviving_pairs(members)))
            is_similar = (
                self._similarity(members, left, right) >= self._search.threshold
            )
            yield summarise_links(members, left[is_similar], right[is_similar])

    def _surviving_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        signatures = flatten_text_bytes(tiles["signature"])[0].reshape(len(tiles), -1)
        root = tiles["root"].to_numpy()
        band_codes = [
            pd.factorize(_encode_row_keys(band_values))[0]
            for band_values in np.split(signatures, self._search.bands, axis=1)
        ]
        for left, right in _iter_tile_pairs(tiles):
            roots_differ = root[left] != root[right]
            left, right = _deduplicate_band_pairs(
                left[roots_differ],
                right[roots_differ],
                tiles["band"].to_numpy(),
                band_codes,
            )
            n_matches = np.zeros(len(left), np.int32)
            for hash_slice, min_matches in self._looks:
                n_matches += (
                    signatures[left, hash_slice] == signatures[right, hash_slice]
                ).sum(axis=1, dtype=np.uint8)
                is_candidate = n_matches >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                n_matches = n_matches[is_candidate]
            yield left, right

    def _similarity(
        self, tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        texts = tiles["text"]
        shingle_blocks = [
            minhash.compute_shingle_sets(texts[block], self._search.shingle_words)
            for block in iter_block_slices(texts)
        ]
        shingles = np.concatenate([hashes for hashes, _ in shingle_blocks])
        sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_blocks])
        offsets = lengths_to_offsets(sizes)
        tile_offsets = get_tile_offsets(tiles)
        pair_offsets = np.searchsorted(left, tile_offsets)
        n_shared = np.empty(len(left), np.int64)
        for row_start, row_end, pair_start, pair_end in zip(
            tile_offsets, tile_offsets[1:], pair_offsets, pair_offsets[1:]
        ):
            intersections = _compute_intersection_sizes(
                shingles[offsets[row_start] : offsets[row_end]],
                sizes[row_start:row_end],
            )
            n_shared[pair_start:pair_end] = intersections[
                left[pair_start:pair_end] - row_start,
                right[pair_start:pair_end] - row_start,
            ]
        return n_shared / (sizes[left] + sizes[right] - n_shared)


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's pairs in bounded batches, ordered by left index."""
    tile_offsets = get_tile_offsets(tiles)
    side = tiles["side"].to_numpy()
    tile_ids = lengths_to_segment_ids(np.diff(tile_offsets))
    row_indices = np.arange(len(tiles))
    tile_end = tile_offsets[tile_ids + 1]
    second_side_start = (
        tile_end
        - np.bincount(tile_ids[side == 2], minlength=len(tile_offsets))[tile_ids]
    )
    right_start = np.choose(side, [row_indices + 1, second_side_start, tile_end])
    n_pairs = tile_end - right_start
    for row_slice in batch_slices(n_pairs, _PAIRS_PER_BATCH):
        yield np.repeat(row_indices[row_slice], n_pairs[row_slice]), ragged_range(
            right_start[row_slice], n_pairs[row_slice]
        )


def _encode_row_keys(matrix: np.ndarray) -> np.ndarray:
    """Encode each row of bytes as an integer key. Collision-free for rows of up to seven bytes."""
    return matrix @ np.cumprod(np.full(matrix.shape[1], 257, np.uint64))


def _deduplicate_band_pairs(
    left: np.ndarray, right: np.ndarray, band: np.ndarray, band_codes: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that match on a band earlier than their tile's band, so each pair is processed once."""
    for earlier_band, codes in enumerate(band_codes[: band.max()]):
        codes = np.where(band > earlier_band, codes, -1 - np.arange(len(band)))
        is_unseen = codes[left] != codes[right]
        left, right = left[is_unseen], right[is_unseen]
    return left, right


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, as the incidence matrix times its transpose."""
    column, _ = pd.factorize(shingles)
    is_shared = np.bincount(column) > 1
    row = lengths_to_segment_ids(sizes)[is_shared[column]]
    column = lengths_to_offsets(is_shared)[column[is_shared[column]]]
    intersections = np.zeros((len(sizes), len(sizes)))
    n_columns = int(is_shared.sum())
    block_width = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, block_width):
        in_block = (column >= start) & (column < start + block_width)
        incidence = np.zeros(
            (len(sizes), min(block_width, n_columns - start)), np.float32
        )
        incidence[row[in_block], column[in_block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
