"""Find cliques of provably similar texts, so that their links can be counted without pairwise comparison.

Jaccard distance is a metric. By the triangle inequality, texts within half the maximum distance of one shingle
set are within the maximum distance of each other. Near-duplicates of a text all lie close to their *consensus*,
the shingles that occur in a majority of them.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm import minhash
from wardstat.llm.components import connected_components
from wardstat.llm.rows import with_group_summary
from wardstat.llm.texts import iter_text_blocks
from wardstat.llm.workspace import Workspace
from wardstat.operators.joins import salted_join

# Texts sampled per component to build its consensus. A poor consensus shrinks the clique but does not affect results.
_CONSENSUS_SAMPLE_SIZE = 15


def find_cliques(
    bucketed: DataFrame,
    by: Sequence[str],
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each clique member's ``key``, ``weight``, ``clique`` (its smallest key) and total ``clique_weight``.

    ``bucketed`` holds the ``key`` and ``weight`` of the texts in large buckets, identified by the ``by`` columns.
    Buckets that share a text form a connected component (the ``crowd`` column), which yields at most one clique.
    """

    def iter_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for block in iter_text_blocks(batches):
            shingles, offsets = minhash.compute_shingle_sets(
                block["text"], shingle_words
            )
            yield block, np.split(shingles, offsets[1:-1])

    def compute_consensus(sample: pa.Table) -> pa.Table:
        sample_sets = [
            shingle_set
            for _, sets in iter_shingle_sets(sample.to_batches())
            for shingle_set in sets
        ]
        shingles, counts = np.unique(np.concatenate(sample_sets), return_counts=True)
        majority = pa.array(
            [shingles[2 * counts > len(sample_sets)].tobytes()], pa.binary()
        )
        return sample[:1].select(["crowd", "size"]).append_column("consensus", majority)

    def filter_near_consensus(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, sets in iter_shingle_sets(batches):
            centers = (
                np.frombuffer(center, np.uint64)
                for center in block["consensus"].to_pylist()
            )
            distances = np.fromiter(map(_distance, sets, centers), float)
            yield block.select(["key", "weight", "crowd"]).filter(
                2 * distances < 1 - threshold - 1e-12
            )

    edges = with_group_summary(bucketed, by, F.min("key").alias("parent")).filter(
        "parent < key"
    )
    roots = connected_components(
        workspace.step(edges.select("key", "parent").distinct()), workspace
    )
    with_roots = (
        bucketed.select("key", "weight")
        .distinct()
        .join(roots.hint("merge"), "key", "left")
    )
    components = with_roots.select(
        "key", "weight", F.coalesce("root", "key").alias("crowd")
    )
    members = with_group_summary(
        components, ["crowd"], F.count("*").alias("size")
    ).join(texts.hint("merge"), "key")
    members = workspace.step(members)
    ranked = members.withColumn(
        "turn", F.expr("row_number() OVER (PARTITION BY crowd ORDER BY xxhash64(key))")
    )
    samples = ranked.filter(f"turn <= {_CONSENSUS_SAMPLE_SIZE}").groupBy("crowd")
    consensus = samples.applyInArrow(
        compute_consensus, "crowd long, size long, consensus binary"
    )
    with_consensus = salted_join(members.drop("size"), consensus, ["crowd"], "size")
    matched = workspace.step(
        with_consensus.mapInArrow(
            filter_near_consensus, "key long, weight long, crowd long"
        )
    )
    agg_exprs = F.min("key").alias("clique"), F.sum("weight").alias("clique_weight")
    return workspace.step(
        with_group_summary(matched, ["crowd"], *agg_exprs).drop("crowd")
    )


def _distance(left: np.ndarray, right: np.ndarray) -> float:
    n_common = len(np.intersect1d(left, right, assume_unique=True))
    return 1 - n_common / (len(left) + len(right) - n_common)
