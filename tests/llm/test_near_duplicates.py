"""Test the text and embedding similarity joins against all-pairs references, and their connected components step."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    replace_random_words,
    expected_components,
    prose,
    make_corpus_with_duplicates,
    split_words,
)
from tests.support import rows_of
from wardstat.llm import embedding_dedup, jaccard_join, minhash
from wardstat.llm.components import connected_components
from wardstat.llm.embedding_dedup import link_similar_embeddings
from wardstat.llm.jaccard_join import group_near_duplicates, link_near_duplicates
from wardstat.llm.sign_bands import SignBands
from wardstat.llm.sign_codes import SignQuantiser
from wardstat.llm.workspace import Workspace

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_text_components(rows):
    shingles = {}
    for doc_id, text in rows:
        if words := split_words(text):
            shingles[doc_id] = {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return expected_components([doc_id for doc_id, _ in rows], edges)


def classes(df):
    return rows_of(link_near_duplicates(df), "doc_id", "n_links", "class_id", "kept")


def collect_embedding_components(df, **options):
    return rows_of(
        link_similar_embeddings(df, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def test_large_text_cluster_matches_brute_force_across_tiles(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CHUNK_ROWS", 16)
    monkeypatch.setattr(jaccard_join, "_CHUNKS_WORTH_A_CLIQUE", 2)
    rng = random.Random(6)
    template = prose(rng, 150)
    chain = [prose(rng, 100)]
    long_text = prose(rng, 30_000)
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        *chain,
        *(replace_random_words(rng, template, rng.randint(0, 3)) for _ in range(120)),
    ]
    rows = make_corpus_with_duplicates(7) + list(
        enumerate([*texts, long_text, replace_random_words(rng, long_text, 50)], 10**13)
    )
    expected = brute_force_text_components(rows)
    assert classes(documents(rows)) == expected
    grouped_rows = rows_of(
        group_near_duplicates(documents(rows)), "doc_id", "class_id", "kept"
    )
    assert grouped_rows == [(doc_id, root, kept) for doc_id, _, root, kept in expected]


@pytest.mark.parametrize("operator", [group_near_duplicates, link_near_duplicates])
def test_tile_row_count_scales_linearly_with_cluster_size(
    documents, monkeypatch, operator
):
    def map_tiles_spy(members_df, *args):
        row_counts[-1] += members_df.count()
        return map_tiles(members_df, *args)

    row_counts = []
    map_tiles = jaccard_join.map_tiles
    rng = random.Random(9)
    monkeypatch.setattr(jaccard_join, "_CHUNK_ROWS", 16)
    monkeypatch.setattr(jaccard_join, "map_tiles", map_tiles_spy)
    template = prose(rng, 200)
    for size in (300, 600):
        row_counts.append(0)
        grouped_df = operator(
            documents(
                [
                    (n, replace_random_words(rng, template, 1 if n > 3 else 3))
                    for n in range(size)
                ]
            )
        )
        assert rows_of(grouped_df, "class_id") == [(0,)] * size
    assert 0 < row_counts[1] < 2.3 * row_counts[0]


def test_jaccard_threshold_is_inclusive(documents):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    rows = [
        (1, make_text("a", 104)),
        (2, make_text("a", 84)),
        (3, make_text("b", 104)),
        (4, make_text("b", 83)),
    ]
    assert classes(documents(rows)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_text_join_handles_duplicate_and_null_ids_and_column_collisions(table):
    rows = [
        (7, "a b", 0),
        (7, "a b", 0),
        (None, "a  b", 0),
        (7, "c", 0),
        (None, "d", 0),
    ]
    actual = classes(
        table(rows, "doc_id long, text string, kept int").selectExpr(
            "*", "1 AS key", "2 AS weight"
        )
    )
    assert actual == [
        (7, 0, 7, True),
        (7, 2, 7, False),
        (7, 2, 7, True),
        (None, 0, None, True),
        (None, 2, 7, False),
    ]


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(start, start + 90))
        for pair in range(500)
        for start in (0, 10)
    ]
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_sets(pa.array(texts), 1), 160
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(160 * 0.8, abs=1)
    assert match_counts.std() == pytest.approx((160 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert (
        160 * 0.55 < minhash.compute_min_matches(160, 0.8, 1e-6) <= match_counts.min()
    )


def test_vectors_near_threshold_match_brute_force_across_tiles(table):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 32))
    vectors = centres[rng.integers(12, size=400)] + rng.normal(
        scale=0.3, size=(400, 32)
    )
    vectors[300:340] = vectors[0]
    vectors[340:350] *= 1e200
    ids = rng.permutation(400).tolist()
    labels = rng.integers(2, size=400).tolist()
    unit_vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    edges = [
        (ids[a], ids[b])
        for a, b in combinations(range(400), 2)
        if is_similar[a, b] and labels[a] == labels[b]
    ]
    assert collect_embedding_components(
        table(zip(ids, vectors.tolist(), labels), VECTOR_SCHEMA), chunk_rows=50
    ) == expected_components(ids, edges)


def test_buckets_only_large_dispersed_labels(table):
    rng = np.random.default_rng(23)
    dispersed = rng.normal(size=(400, 32))[rng.integers(400, size=1500)] + rng.normal(
        0, 0.27, (1500, 32)
    )
    clustered = rng.normal(size=32) + rng.normal(0, 0.27, (300, 32))
    vectors = np.vstack([dispersed, clustered, dispersed[:20]])
    labels = np.repeat([0, 1, 2], [1500, 300, 20])
    embeddings_df = table(
        zip(range(len(labels)), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    codes_df = embedding_dedup._encode_vectors(
        embeddings_df.toDF("key", "vector", "label"), SignQuantiser()
    )
    assert rows_of(
        embedding_dedup._select_labels_to_bucket(codes_df, SignBands(0.93), 4), "label"
    ) == [(0,)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None]), 1
        )
    ).tolist()
    assert collect_embedding_components(
        embeddings_df, chunk_rows=4
    ) == expected_components(range(len(labels)), edges)


def test_bucket_collision_rate_at_threshold_matches_expected_rate():
    pair = SignQuantiser().encode(
        np.array([[1, *[0] * 63], [0.93, (1 - 0.93**2) ** 0.5, *[0] * 62]])
    )
    bands = SignBands(0.93)
    collision_rate = np.equal(*bands.buckets(pair, 10, 20_000)).mean()
    assert np.log10(1 - collision_rate) * bands.needed(10) == pytest.approx(-9, abs=0.5)


def test_invalid_and_incomparable_vectors_have_no_links(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        (vector, 1) for vector in [*invalid_vectors, [1.0], [1.0, 0.0], [1.0, 0.0, 0.0]]
    ] + [([1.0], None)] * 2
    actual = collect_embedding_components(
        table([(n, *row) for n, row in enumerate(rows)], VECTOR_SCHEMA)
    )
    assert actual == [(n, 0, n, True) for n in range(len(rows))]


def test_embedding_join_handles_duplicate_and_null_ids_and_column_collisions(table):
    rows = [(4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (None, [9.0, 1.0], 1)]
    actual = collect_embedding_components(
        table(rows, VECTOR_SCHEMA).selectExpr("*", "'?' AS n_links", "'?' AS vector")
    )
    assert actual == [(4, 2, 4, False), (4, 2, 4, True), (None, 2, 4, False)]


def test_similarity_estimates_are_unbiased_and_above_lower_bound():
    stored = np.eye(64)[:1]
    probe = np.array([[0.93, (1 - 0.93**2) ** 0.5, *[0] * 62]])
    estimates = []
    for quantiser in (SignQuantiser(seed=seed) for seed in range(400)):
        estimate_args = quantiser.encode(stored), quantiser.encode(probe), 64
        estimates.append(quantiser.estimate(*estimate_args).item())
        assert (
            0.6 < quantiser.lowest_estimate(0.93, *estimate_args).item() < estimates[-1]
        )
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.006)


def test_empty_input_returns_no_rows(table, documents):
    assert (
        classes(documents([]))
        == collect_embedding_components(table([], VECTOR_SCHEMA))
        == []
    )


def test_long_chain_and_star_graph_form_two_components(spark, table):
    chain = random.Random(9).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(300, 400)
    ]
    with Workspace(spark) as workspace:
        roots = rows_of(
            connected_components(table(edges, "key long, parent long"), workspace)
        )
    assert roots == [(key, 0) for key in range(1, 200)] + [
        (key, 300) for key in [*range(301, 400), 999]
    ]
