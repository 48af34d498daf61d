"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import rows_of
from wardstat.llm import byte_bpe, jobs
from wardstat.llm.inputs import BYTE_RANKS_FILE, read_table, get_tokenizer_path

BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))


def assert_matches_tiktoken(documents, texts, ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    round_trip_df = byte_bpe.decode(
        byte_bpe.encode(documents(list(enumerate(texts))), ranks), ranks
    )
    expected = [
        (i, reference.encode_ordinary(text or ""), (text or "").encode())
        for i, text in enumerate(texts)
    ]
    assert rows_of(round_trip_df, "doc_id", "ids", "decoded") == expected


def test_prose_and_edge_cases_match_tiktoken(documents, ranks):
    rng = random.Random(4)
    alphabet = "aeinst 'A1٣²\n\t\u00a0\u2028\x1c\x85é\u0301ж漢🙂!-"
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "It's <|endoftext|>, they'LL say   \n\n 12345",
        prose(rng, 100_000),
        "=" * 20_000,
        *("".join(rng.choices("aeinst", k=length)) for length in range(1, 300)),
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
    ]
    assert_matches_tiktoken(documents, texts, ranks)


def test_job_token_counts_and_digests_match_tiktoken(spark, small_delivery, ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in rows_of(
        read_table(spark, small_delivery, "documents"), "doc_id", "text"
    ):
        ids = reference.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            )
        )
    assert (
        rows_of(
            jobs.byte_bpe_round_trip(spark, small_delivery),
            "doc_id",
            "n_tokens",
            "ids_sha256",
        )
        == expected
    )


def test_unicode_pretokenization_matches_tiktoken(documents):
    # These merges apply only if a character's first byte is in the same pre-token as the preceding letter or digit.
    merges = [bytes([first, second]) for first in b"a1" for second in range(256)]
    ranks = BYTES | {token: rank for rank, token in enumerate(merges, 256)}
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{char}1{char}" for char in characters[i : i + 8])
        for i in range(0, len(characters), 8)
    ]
    assert_matches_tiktoken(documents, texts, ranks)


def test_ties_merge_leftmost_and_full_pretoken_match_takes_precedence(documents):
    ranks = BYTES | {b"aa": 256, b"bc": 257, b"ab": 258, b"aab": 259, b"xyz": 260}
    assert_matches_tiktoken(
        documents, ["aaa", "aaaab", "abc", "xyz", "xyzz", "a" * 301 + "b"], ranks
    )


def test_decode_handles_null_and_invalid_token_ids(table):
    rows = [
        (1, [104, 105]),
        (2, None),
        (3, [104, 256]),
        (4, [-1]),
        (5, [None]),
        (6, [10**6]),
    ]
    decoded_df = byte_bpe.decode(table(rows, "n int, ids array<int>"), BYTES)
    assert rows_of(decoded_df, "n", "decoded") == [
        (1, b"hi"),
        (2, b""),
        (3, None),
        (4, None),
        (5, None),
        (6, None),
    ]


def test_handles_column_collisions_null_ids_and_empty_input(table, documents):
    encoded_df = byte_bpe.encode(
        table([(None, "hi", "old")], "doc_id long, text string, ids string"), BYTES
    )
    assert rows_of(encoded_df) == [(None, "hi", [104, 105])]
    assert rows_of(byte_bpe.decode(byte_bpe.encode(documents([]), BYTES), BYTES)) == []


def test_rejects_vocabulary_with_missing_bytes(documents):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(documents([]), {b"a": 0})
