"""Near-duplicate detection for embeddings.

Pairs are screened using the compact codes from ``sign_codes``. Full vectors are shuffled only for
candidate pairs, whose cosine similarity is then computed exactly. Large label groups are first
partitioned into LSH buckets by ``sign_bands``, so that most of their pairs are never compared.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.linking import (
    LINK_SCHEMA,
    with_duplicate_classes,
    assign_tiles,
    map_tiles,
    summarise_links,
    get_tile_offsets,
    with_connected_components,
)
from wardstat.llm.rows import KeyedRows, with_group_summary
from wardstat.llm.sign_bands import MAX_BITS, SignBands
from wardstat.llm.sign_codes import Codes, SignQuantiser
from wardstat.llm.texts import flatten_text_bytes
from wardstat.llm.workspace import Workspace
from wardstat.operators.joins import broadcast_if_small

_EXACT_CELLS = 1 << 18
_GROUP_KEYS = ["label", "size"]


def link_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    quantiser: SignQuantiser = SignQuantiser(),
    chunk_rows: int = 1024,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Link vectors with the same label whose double-precision cosine similarity is at least ``threshold``.

    A row is never linked if its label is null, or its vector is null, empty or zero, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other. Adds these columns:

    * ``n_links``: the number of other vectors linked directly;
    * ``component_id``: the smallest id in the row's connected component, including its own;
    * ``kept``: true for exactly one row per component, which has that id. Null ids sort last.

    Identical vectors are deduplicated first. The rest are screened in ``chunk_rows`` by ``chunk_rows``
    tiles distributed across all tasks. Tiles cover the whole label group or, when cheaper, its LSH
    buckets. Buckets and codes have the same false negative rate for a pair at the threshold: one in a
    billion. With bucketing at the default threshold, the cost is O(n^1.2) in the size of the label group.
    """
    if not 0 <= threshold < 1:
        raise ValueError("the threshold must be at least 0 and below 1")
    rows = KeyedRows.of(embeddings, id, vector)
    vectors = rows.select(label=F.col(label), vector=F.col(vector)).filter(
        "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )
    comparator = _TileComparator(
        threshold, quantiser, SignBands(threshold, seed=quantiser.seed)
    )
    with Workspace(embeddings.sparkSession) as workspace:
        classes = workspace.step(
            with_duplicate_classes(workspace.step(_encode_vectors(vectors, quantiser)))
        )
        representatives = classes.filter("key = representative").drop("representative")
        bucketed = _assign_lsh_buckets(
            representatives.drop("weight"), comparator.bands, chunk_rows, workspace
        )
        tiled = assign_tiles(
            bucketed, [*_GROUP_KEYS, "band", "bucket"], chunk_rows
        ).drop("label", "bucket")
        screened = map_tiles(
            tiled,
            comparator.screen,
            "tile long, side byte, key long, bits int, band int",
        )
        candidates = workspace.step(screened)
        with_vectors = candidates.join(representatives.hint("merge"), "key").join(
            vectors.hint("merge"), "key"
        )
        links = map_tiles(with_vectors.drop("label"), comparator.verify, LINK_SCHEMA)
        return with_connected_components(
            rows, classes, links, "component_id", workspace
        )


def _encode_vectors(vectors: DataFrame, quantiser: SignQuantiser) -> DataFrame:
    """Compute each vector's ``size``, its codes, and a ``fingerprint`` of the normalised vector and label."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(sizes == size)
                normalised = _normalise_vectors(rows["vector"])
                columns = {name: rows[name] for name in ("key", "label", "size")}
                for name, values in quantiser.encode(normalised)._asdict().items():
                    columns[name] = (
                        values if values.ndim == 1 else list(map(bytes, values))
                    )
                labels = (repr(label).encode() for label in rows["label"].to_pylist())
                columns["fingerprint"] = [
                    xxhash.xxh3_128_digest(vec) + label
                    for vec, label in zip(normalised, labels)
                ]
                yield pa.record_batch(columns)

    schema = (
        f"key long, label {vectors.schema['label'].dataType.simpleString()}, size int,"
        " signs binary, factor double, probe binary, low double, step double, fingerprint binary"
    )
    return vectors.withColumn("size", F.size("vector")).mapInArrow(
        encode_batches, schema
    )


def _assign_lsh_buckets(
    codes: DataFrame, bands: SignBands, chunk_rows: int, workspace: Workspace
) -> DataFrame:
    """Return one row per vector and ``band``, with its ``bucket`` and the ``bits`` per band for its label."""

    def compute_buckets(rows: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(rows)
        groups, group_ids = np.unique(
            np.stack([batch["size"], batch["bits"]], axis=1),
            axis=0,
            return_inverse=True,
        )
        parts = []
        for group_id, bits in enumerate(groups[:, 1].tolist()):
            buckets = bands.buckets(
                _extract_codes(batch.filter(group_ids == group_id)),
                bits,
                bands.needed(bits),
            )
            parts.append(
                pa.ListArray.from_arrays(
                    np.arange(len(buckets) + 1) * buckets.shape[1], buckets.ravel()
                )
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(group_ids, kind="stable"))
        )

    labels_to_bucket = workspace.step(
        _select_labels_to_bucket(codes, bands, chunk_rows)
    )
    if labels_to_bucket.isEmpty():
        return codes.withColumns(dict.fromkeys(("bits", "band", "bucket"), F.lit(0)))
    with_bits = codes.join(
        broadcast_if_small(labels_to_bucket), _GROUP_KEYS, "left"
    ).fillna(0, "bits")
    # Mark the UDF non-deterministic so that the optimiser does not re-evaluate it in a filter before the explode.
    buckets = F.arrow_udf(compute_buckets, "array<int>").asNondeterministic()(
        F.struct("size", "bits", *Codes._fields)
    )
    exploded = F.posexplode("buckets").alias("band", "bucket")
    return with_bits.withColumn("buckets", buckets).select(*with_bits.columns, exploded)


def _select_labels_to_bucket(
    codes: DataFrame, bands: SignBands, chunk_rows: int
) -> DataFrame:
    """Select the labels for which bucketing on ``bits`` hyperplanes replicates vectors to fewer tiles.

    The leading sign bits of the codes serve as a trial band for estimating bucket sizes. A tight
    cluster falls into the same bucket in every band, so it is cheaper to screen it once.
    """
    n_chunks = F.ceil(F.count("*") / chunk_rows).alias("chunks")
    sized = with_group_summary(
        codes.select("key", *_GROUP_KEYS, "signs"),
        _GROUP_KEYS,
        n_chunks,
        having="chunks > 1",
    )
    sized = sized.withColumn(
        "bits", F.expr(f"int(least(ceil(log2(chunks)), {MAX_BITS}))")
    )
    trial_bucket = F.expr(
        "shiftright(bigint(conv(rpad(hex(substr(signs, 1, 4)), 8, '0'), 16, 10)), 32 - bits)"
    )
    counts = (
        sized.groupBy(*_GROUP_KEYS, "chunks", "bits", trial_bucket)
        .count()
        .groupBy(*_GROUP_KEYS, "chunks", "bits")
    )
    costs = counts.agg(
        F.expr(
            f"sum(count * ceil(count / {chunk_rows})) / sum(count) AS tiles_per_band"
        )
    )
    n_bands = F.lit([bands.needed(bits) for bits in range(MAX_BITS + 1)])[F.col("bits")]
    return costs.filter(n_bands * F.col("tiles_per_band") < F.col("chunks")).select(
        *_GROUP_KEYS, "bits"
    )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return same-dimension vectors as L2-normalised matrix rows, rescaling first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _TileComparator:
    """Compares pairs in a batch of tiles, screening on codes and then verifying with the full vectors."""

    threshold: float
    quantiser: SignQuantiser
    bands: SignBands

    def screen(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the rows of each tile that belong to at least one candidate pair."""
        for tile, left, right in self._doubtful_pairs(tiles):
            candidate_idx = np.flatnonzero(np.bincount(np.append(left, right)))
            yield tile.select(["tile", "side", "key", "bits", "band"]).take(
                candidate_idx
            )

    def verify(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield links for the candidate pairs whose exact cosine similarity meets the threshold."""
        for tile, left, right in self._doubtful_pairs(tiles):
            vectors = _normalise_vectors(tile["vector"])
            is_similar = np.empty(len(left), bool)
            batch_size = _EXACT_CELLS // vectors.shape[1] + 1
            for start in range(0, len(left), batch_size):
                batch = slice(start, start + batch_size)
                is_similar[batch] = (
                    np.einsum("ij,ij->i", vectors[left[batch]], vectors[right[batch]])
                    >= self.threshold
                )
            yield summarise_links(tile, left[is_similar], right[is_similar])

    def _doubtful_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each tile with the indices of pairs that first collide in its band and are not pruned by a bound."""
        offsets = get_tile_offsets(tiles)
        for tile in (tiles[start:end] for start, end in zip(offsets, offsets[1:])):
            side = tile["side"].to_numpy()
            size, bits, band = (
                tile[name][0].as_py() for name in ("size", "bits", "band")
            )
            left_rows = np.flatnonzero(side != 2)
            right_rows = np.flatnonzero(side != 1)
            if not (len(left_rows) and len(right_rows)):
                continue
            codes = _extract_codes(tile)
            estimate_args = codes.take(left_rows), codes.take(right_rows), size
            cutoffs = self.quantiser.lowest_estimate(self.threshold, *estimate_args)
            rows, columns = np.nonzero(
                self.quantiser.estimate(*estimate_args) >= cutoffs[:, None]
            )
            left, right = left_rows[rows], right_rows[columns]
            left, right = left[left < right], right[left < right]
            is_first_collision = self.bands.meet_first(codes, left, right, bits, band)
            yield tile, left[is_first_collision], right[is_first_collision]


def _extract_codes(rows: pa.RecordBatch) -> Codes:
    return Codes(*(_as_numpy(rows[name]) for name in Codes._fields))


def _as_numpy(column: pa.Array) -> np.ndarray:
    """Convert a floating-point column to a 1-D array, or equal-length byte strings to the rows of a matrix."""
    return (
        column.to_numpy()
        if pa.types.is_floating(column.type)
        else flatten_text_bytes(column)[0].reshape(len(column), -1)
    )
