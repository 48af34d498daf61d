"""Test suffix-array deduplication against a brute-force lookup of all byte windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, make_corpus_with_duplicates
from tests.support import rows_of
from wardstat.llm import string_merge
from wardstat.llm.exchange import FAN_OUT_CONFIG_KEY
from wardstat.llm.suffix_dedup import remove_repeated_bytes
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.session import settings_in_force


def brute_force_dedup(rows, length):
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + length] = True
        seen.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        expected.append(
            (
                doc_id,
                int(removed.sum()),
                list(zip(boundaries[::2], boundaries[1::2])),
                kept_bytes,
            )
        )
    return expected


def collect_results(df):
    return rows_of(df, "doc_id", "n_removed", "removed_spans", "kept_bytes")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=7, max_size=7), min_size=1
        ),
        min_size=1,
    )
)
def test_loser_tree_merges_front_coded_runs(runs):
    matrices = [np.array(sorted(run), np.uint8) for run in runs]
    encoded_runs = [string_merge.front_code(matrix) for matrix in matrices]
    order, lcp = string_merge.merge(encoded_runs, 7)
    merged = np.concatenate(matrices)[order]
    assert sorted(order) == list(range(len(merged)))
    assert merged.tolist() == sorted(string for run in runs for string in run)
    assert lcp.tolist() == string_merge.compute_lcp_array(merged).tolist()
    assert string_merge.decode(encoded_runs, 7, order).tolist() == merged.tolist()


def test_matches_brute_force_on_duplicates_and_edge_cases(documents):
    rows = make_corpus_with_duplicates(1)
    assert collect_results(remove_repeated_bytes(documents(rows))) == brute_force_dedup(
        rows, 50
    )


@pytest.mark.parametrize("length", [13, 50])
def test_small_alphabet_matches_brute_force_across_key_ranges(spark, documents, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("a\x00é", [length, 2, 1], k=rng.randrange(300))))
        for n in range(80)
    ]
    with settings_in_force(spark, {TASK_ROWS_CONFIG_KEY: "500"}):
        assert collect_results(
            remove_repeated_bytes(documents(rows), length)
        ) == brute_force_dedup(rows, length)


def test_matches_brute_force_with_multi_level_sort(spark, documents):
    rows = make_corpus_with_duplicates(22)
    with settings_in_force(
        spark, {TASK_ROWS_CONFIG_KEY: "500", FAN_OUT_CONFIG_KEY: "6"}
    ):
        assert collect_results(
            remove_repeated_bytes(documents(rows))
        ) == brute_force_dedup(rows, 50)


def test_handles_long_document_and_minimum_match_length(documents):
    long_text = prose(random.Random(2), 60_000)
    digits = "".join(map(str, range(100, 140)))
    rows = [
        (1, long_text),
        (2, f"<{long_text[9:-9]}>"),
        (3, digits),
        (4, f"<{digits[:50]}>"),
        (5, digits[60:109]),
    ]
    rows += [(6, digits[50:75]), (7, digits[75:])]
    result = collect_results(remove_repeated_bytes(documents(rows)))
    assert result == brute_force_dedup(rows, 50)
    assert [row[1] for row in result[2:]] == [0, 50, 0, 0, 0]


def test_handles_duplicate_and_null_ids_and_column_collisions(table):
    shared = "".join(map(str, range(100, 120)))
    rows = [
        (1, f"é{shared}é", "a", 0),
        (1, f"é{shared}é", "b", 0),
        (1, shared, "c", 0),
        (None, f"ũ{shared}è!", "d", 0),
    ]
    deduped_df = remove_repeated_bytes(
        table(rows, "doc_id int, text string, key string, kept_text int")
    )
    assert rows_of(deduped_df, "key", "doc_id", "n_removed", "kept_text") == [
        ("a", 1, 0, f"é{shared}é"),
        ("b", 1, 0, f"é{shared}é"),
        ("c", 1, 0, shared),
        ("d", None, 62, "!"),
    ]


def test_empty_input_returns_no_rows(documents):
    assert collect_results(remove_repeated_bytes(documents([]))) == []
