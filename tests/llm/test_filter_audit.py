"""Tests for the filter audit against a brute-force simulation of every filter order. All texts are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_corpus_with_duplicates, split_words
from tests.support import rows_of
from wardstat.llm.filter_audit import (
    TEXT_FAILURE_COLUMNS,
    audit_filter_orders,
    flag_text_failures,
)
from wardstat.session import settings_in_force


def make_audit_input(documents, filters):
    """Compute the expected audit rows for ``documents``, given as (part, failed filter names, marked) tuples."""
    rows, shapley = [], Counter()
    for part in {part for part, _, _ in documents}:
        part_docs = [
            (failed, marked)
            for doc_part, failed, marked in documents
            if doc_part == part
        ]
        for order in permutations(filters):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [marked for failed, marked in remaining if name in failed]
                remaining = [
                    document for document in remaining if name not in document[0]
                ]
                failing = [failed for failed, _ in part_docs if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                    sum(removed),
                )
                rows.append((part, ">".join(order), step, *counts, name))
                shapley[part, name] += len(removed)
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in rows)


@pytest.mark.parametrize(
    "filters",
    [["mask"], ["mask", "size", "cells"], ["mask", "size", "cells", "kept", "step"]],
)
def test_all_filter_orders_match_brute_force(table, filters):
    rng = random.Random(len(filters))
    flag_values = [True, False, False, None]
    rows = [
        (rng.choice(["hot"] * 5 + ["b", "", None]), *rng.choices(flag_values, k=6))
        for _ in range(300)
    ]
    rows.append(("clean", *[False] * 6))
    schema = "part string, marked boolean, mask boolean, size boolean, cells boolean, kept boolean, step boolean"
    audit_df = audit_filter_orders(
        table(rows, schema),
        {name: F.col(name) for name in filters},
        F.col("part"),
        {"lost": F.col("marked")},
    )
    documents = [
        (
            part or "",
            {name for name, fails in zip(filters, failures) if fails},
            bool(marked),
        )
        for part, marked, *failures in rows
    ]
    assert rows_of(audit_df) == make_audit_input(documents, filters)


def test_evaluates_filter_orders_without_joins_or_python_udfs(table):
    df = table([("a", True, False)], "source string, x boolean, y boolean")
    audit_df = audit_filter_orders(
        df, {"x": F.col("x"), "y": F.col("y")}, F.col("source")
    )
    assert rows_of(audit_df, "filter_order", "step", "kept", "shapley") == [
        ("x>y", 1, 0, 2),
        ("x>y", 2, 0, 0),
        ("y>x", 1, 1, 0),
        ("y>x", 2, 0, 2),
    ]
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Join", "Cartesian", "Python", "Arrow")
    )


def test_handles_empty_input_and_rejects_too_many_filters(documents):
    flagged_df = flag_text_failures(documents([]))
    assert (
        audit_filter_orders(
            flagged_df,
            {name: F.col(name) for name in TEXT_FAILURE_COLUMNS},
            F.lit("all"),
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 7"):
        audit_filter_orders(
            flagged_df, {str(i): F.lit(True) for i in range(8)}, F.lit("all")
        )


def test_text_failure_flags_match_reference(documents):
    distinct = [f"w{i}" for i in range(200)]
    boundary_cases = [
        distinct,
        distinct[1:],
        distinct[:100] * 2,
        [*distinct[:100] * 2, "w0"],
        ["w", "W", "w", "W"],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "A" + "🙂" * 49,
        "A" + "🙂" * 48,
        "É" * 9,
        "a|b",
        "a<b",
        "many words " * 300_000,
    ]
    corpus = [*make_corpus_with_duplicates(3), *enumerate(texts, 10**13)]
    min_id_by_text = {}
    for doc_id, text in sorted(corpus):
        min_id_by_text.setdefault(text or "", doc_id)

    def compute_flags(doc_id, text):
        words = split_words(text)
        n_upper = sum("A" <= char <= "Z" for char in text)
        word_flags = len(words) < 200, 2 * len(set(words)) < len(words)
        return (
            doc_id,
            *word_flags,
            50 * n_upper > len(text),
            bool(set(text) & set("#$%&*|")),
            min_id_by_text[text] < doc_id,
        )

    assert rows_of(flag_text_failures(documents(corpus))) == sorted(
        compute_flags(doc_id, text or "") for doc_id, text in corpus
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(table):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b")]
    schema = "doc_id long, text string, words string, is_copy string, _work0 string"
    flagged_df = flag_text_failures(
        table([(*row, "x", "y", "z") for row in rows], schema),
        keep=["words", "is_copy", "_work0"],
    )
    assert flagged_df.columns == ["doc_id", "words", "_work0", *TEXT_FAILURE_COLUMNS]
    expected = [
        (1, False),
        (1, False),
        (2, True),
        (None, False),
        (None, False),
        (None, True),
    ]
    assert rows_of(flagged_df, "doc_id", "is_copy", "words", "_work0") == [
        (*row, "x", "z") for row in expected
    ]


def test_distributes_audit_groups_across_partitions(spark):
    id_col = F.col("id")
    failures = {"even": id_col % 2 == 0, "large": id_col > 500}
    with settings_in_force(spark, {"spark.sql.shuffle.partitions": "8"}):
        audit_df = audit_filter_orders(spark.range(1000), failures, part=id_col % 101)
        parts_by_task = (
            audit_df.groupBy(F.spark_partition_id())
            .agg(F.count_distinct("part").alias("parts"))
            .toPandas()
        )
    assert parts_by_task["parts"].sum() == 101 and parts_by_task["parts"].max() < 30
