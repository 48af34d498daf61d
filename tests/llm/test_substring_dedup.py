"""Test sliding-window deduplication against a brute-force count of all windows."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import prose, make_corpus_with_duplicates, split_words
from tests.support import rows_of
from wardstat.llm.exchange import FAN_OUT_CONFIG_KEY
from wardstat.llm.substring_dedup import remove_repeated_windows
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.session import settings_in_force


def brute_force_dedup(rows, window_size):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    windows = {
        key: list(zip(*(words[offset:] for offset in range(window_size))))
        for key, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = []
    for key, words in sorted(words_by_doc.items()):
        removed = {
            start + n
            for start, window in enumerate(windows[key])
            if counts[window] > 1
            for n in range(window_size)
        }
        expected.append(
            (
                key,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return expected


def collect_results(df):
    return [
        (*row, split_words(kept_text))
        for *row, kept_text in rows_of(
            df, "doc_id", "n_words", "n_removed", "kept_text"
        )
    ]


@pytest.mark.parametrize("window", [3, 35])
def test_matches_brute_force_on_duplicates_and_edge_cases(spark, documents, window):
    rows = make_corpus_with_duplicates(window)
    with settings_in_force(spark, {TASK_ROWS_CONFIG_KEY: "2000"}):
        assert collect_results(
            remove_repeated_windows(documents(rows), window)
        ) == brute_force_dedup(rows, window)


def test_matches_brute_force_with_multi_stage_shuffle(spark, documents):
    rows = make_corpus_with_duplicates(21)
    with settings_in_force(
        spark, {TASK_ROWS_CONFIG_KEY: "1000", FAN_OUT_CONFIG_KEY: "3"}
    ):
        assert collect_results(
            remove_repeated_windows(documents(rows), 5)
        ) == brute_force_dedup(rows, 5)


def test_removes_repeated_passage_within_long_document(documents):
    rng = random.Random(3)
    passage = prose(rng, 50)
    rows = [(1, f"{passage} {prose(rng, 100_000)} {passage}")]
    assert collect_results(
        remove_repeated_windows(documents(rows))
    ) == brute_force_dedup(rows, 35)


def test_preserves_whitespace_and_merges_adjacent_spans(documents):
    deduped_df = remove_repeated_windows(
        documents([(1, " x\ty\na b c d\n\nz "), (2, "a b"), (3, "c  d")]), window=2
    )
    assert rows_of(deduped_df, "doc_id", "removed_spans", "kept_text")[0] == (
        1,
        [(2, 6)],
        " x\ty\nz ",
    )


def test_handles_duplicate_and_null_ids_and_column_collisions(table):
    rows = [
        (1, "a b c", "p", "?"),
        (1, "a b c", "q", "?"),
        (1, "d e f", "r", "?"),
        (None, "z b c", "s", "?"),
    ]
    deduped_df = remove_repeated_windows(
        table(rows, "doc_id long, text string, _work0 string, n_words string"), window=2
    )
    assert rows_of(deduped_df, "_work0", "doc_id", "n_words", "kept_text") == [
        ("p", 1, 3, ""),
        ("q", 1, 3, ""),
        ("r", 1, 3, "d e f"),
        ("s", None, 3, "z "),
    ]


def test_empty_input_returns_no_rows(documents):
    assert collect_results(remove_repeated_windows(documents([]))) == []
