"""Test best-fit packing: the bin count lower bound, tokenization and sequence layout."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import rows_of
from wardstat.llm import word_tokenizer
from wardstat.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from wardstat.llm.inputs import WORD_TOKENIZER_FILE, get_tokenizer_path
from wardstat.llm.packing import assemble_sequences, pack_documents, place_pieces
from wardstat.llm.workspace import Workspace


@cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    placements = [
        (*rooms[:n], free_space - sizes[0], *rooms[n + 1 :])
        for n, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(placement)))
        for placement in [*placements, (*rooms, 30 - sizes[0])]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes):
    bin_loads = np.bincount(best_fit_decreasing(np.array(sizes), 30), sizes)
    assert bin_loads.max() <= 30
    assert (
        -(-sum(sizes) // 30)
        <= bin_count_lower_bound(np.array(sizes), 30)
        <= fewest_bins(tuple(sizes))
        <= len(bin_loads)
    )


def test_lower_bound_is_tighter_than_total_size_bound():
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 6 + [35] * 6), 100) == 9


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(word_tokenizer, "_REMEMBERED_WORDS", 300)
    rng = random.Random(10)
    parts = [*"aeΣİß's 1\n\t\u00a0\x1c\x85\u0301漢🙂!", "<|endoftext|>"]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        *("".join(rng.choices(parts, k=30)) for _ in range(300)),
    ]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    cached_tokenizer = word_tokenizer.WordTokenizer(get_tokenizer_path(name))
    for batch in (rng.sample(texts, 40) for _ in range(20)):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert cached_tokenizer.encode(pa.array(batch)).to_pylist() == expected


def test_sequences_contain_each_token_exactly_once(documents):
    rng = random.Random(11)
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(rng, 5000)]
    texts += [prose(rng, rng.randrange(30)) for _ in range(200)]
    packed_df = pack_documents(
        documents(list(enumerate(texts))), path, capacity=64, partition_pieces=100
    )
    sequences = {
        key: np.frombuffer(ids, "<u4")
        for key, ids, _ in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.start == 64 * piece.piece == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(ids.tobytes())
        tokens_by_doc[piece.doc_id] += ids.tolist()
    assert tokens_by_doc == {
        n: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for n, t in enumerate(texts)
    }
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 64 and sum(sizes) == sum(map(len, tokens_by_doc.values()))
    assert len(sizes) <= 1.02 * sum(sizes) / 64


def test_exchanges_reduce_bin_count_regardless_of_partitioning(spark, table):
    sizes = np.random.default_rng(12).integers(15, 70, 600)
    pieces_df = table(
        [(n, 0, size) for n, size in enumerate(sizes.tolist())],
        "key long, piece int, length long",
    )

    def collect_placements(df, exchanges):
        with Workspace(spark) as workspace:
            return rows_of(
                place_pieces(df, 100, 60, exchanges, workspace), "key", "sequence_id"
            )

    baseline = collect_placements(pieces_df, 0)
    with_exchanges = collect_placements(pieces_df, 2)
    assert (
        bin_count_lower_bound(sizes, 100)
        <= len({bin_id for _, bin_id in with_exchanges})
        < len({bin_id for _, bin_id in baseline})
    )
    assert with_exchanges == collect_placements(pieces_df.repartition(2), 2)


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(
    table, documents
):
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    docs_df = table(
        [(1, "a b", "?"), (1, "a b", "?"), (None, None, "?")],
        "doc_id long, text string, length string",
    )
    assert rows_of(pack_documents(docs_df, path), "doc_id", "length", "offset") == [
        (1, 3, 0),
        (1, 3, 3),
        (None, 1, 6),
    ]
    assert rows_of(pack_documents(documents([]), path)) == []
