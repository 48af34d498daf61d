"""Test the jobs on the sample corpus and the pipeline on synthetic cases."""

import hashlib
import random
from itertools import batched
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, prose
from tests.support import assert_same_rows, rows_of
from wardstat.llm import jobs, jobs_sql
from wardstat.llm.inputs import WORD_TOKENIZER_FILE, read_table, get_tokenizer_path
from wardstat.llm.workspace import Workspace

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.suffix_array_dedup, jobs_sql.BYTES_REPEATED_FROM_EARLIER_DOCUMENTS),
        (jobs.repeated_window_dedup, jobs_sql.WORDS_IN_REPEATED_WINDOWS),
        (jobs.near_duplicate_classes, jobs_sql.NEAR_DUPLICATE_CLASSES),
        (jobs.embedding_components, jobs_sql.EMBEDDING_COMPONENTS),
        (jobs.filter_interactions, jobs_sql.FILTER_INTERACTIONS),
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
        (jobs.conversation_prefixes, jobs_sql.CONVERSATION_PREFIXES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_reference_sql(spark, small_delivery, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "labels", "conversations"):
            conn.read_parquet(f"{small_delivery}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert_same_rows(job(spark, small_delivery).toArrow(), expected)


def test_tokens_decode_to_original_text(spark, small_delivery):
    texts = rows_of(read_table(spark, small_delivery, "documents"), "doc_id", "text")
    digests = rows_of(
        jobs.byte_bpe_round_trip(spark, small_delivery), "doc_id", "decoded_sha256"
    )
    assert digests == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    ("job", "source", "id"),
    [
        (jobs.url_verdicts, "pages", "page_id"),
        (jobs.page_main_texts, "pages", "page_id"),
        (jobs.quality_verdicts, "documents", "doc_id"),
        (jobs.packed_pieces, "documents", "doc_id"),
        (jobs.maximal_chats, "conversations", "conv_id"),
    ],
)
def test_jobs_preserve_all_source_ids(spark, small_delivery, job, source, id):
    assert {row[id] for row in job(spark, small_delivery).collect()} == {
        row[id] for row in read_table(spark, small_delivery, source).collect()
    }


def test_each_stage_filters_expected_documents(spark, table):
    rng = random.Random(17)
    clean_texts = [prose(rng, 200) for _ in range(40)]
    passage = prose(rng, 60)
    texts = dict(enumerate(clean_texts)) | dict(enumerate(EDGE_CASE_TEXTS, 100))
    texts |= {
        200: clean_texts[0],
        201: replace_random_words(rng, clean_texts[1], 1),
        300: f"{prose(rng, 99)} {passage}",
    }
    texts |= {
        301: f"{passage} {(unique_text := prose(rng, 99))}",
        302: clean_texts[2][:700],
    }
    docs_df = table(
        [(n, text, "aa", len(text or ""), "mine") for n, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    retained_ids_by_stage = []
    with Workspace(spark) as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = workspace.step(stage(spark, docs_df, ""))
            retained_ids_by_stage.append(
                [n for (n,) in rows_of(docs_df, "doc_id")][len(clean_texts) :]
            )
        assert retained_ids_by_stage == [
            [200, 201, 300, 301, 302],
            [300, 301, 302],
            [300, 301],
        ]
        expected = dict(enumerate(clean_texts)) | {
            300: texts[300],
            301: f" {unique_text}",
        }
        assert docs_df.dtypes == table([], DOCUMENT_SCHEMA).dtypes
        assert rows_of(docs_df) == [
            (n, text, "aa", len(text), "mine") for n, text in expected.items()
        ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_nulls_and_duplicate_rows(spark, table, stage):
    text = " ".join(f"w{n}" for n in range(60))
    docs_df = table(
        [(None, None, None, None, None), *[(1, text, None, 0, None)] * 2],
        DOCUMENT_SCHEMA,
    )
    expected = {"drop_low_quality": [1, 1], "drop_near_duplicates": [1, None]}.get(
        stage.__name__, [1, 1, None]
    )
    assert [n for (n,) in rows_of(stage(spark, docs_df, ""), "doc_id")] == expected


def test_pipeline_packs_only_retained_documents(spark, table, tmp_path):
    rng = random.Random(18)
    valid_texts = dict(
        enumerate([*(prose(rng, 200) for _ in range(40)), prose(rng, 3000)])
    )
    # A very long synthetic text with enough distinct words to avoid being flagged as repetitive.
    long_text = " ".join(f"w{rng.randrange(5000)}" for _ in range(200_000))
    rows = [
        (n, text, "aa")
        for n, text in (valid_texts | {50: valid_texts[3], 51: "too short"}).items()
    ] + [(60, long_text, "bb")]
    table([(*row, 0, None) for row in rows], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    expected = []
    for doc_id, text in (valid_texts | {60: long_text}).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, n, np.array(piece, "<u4").tobytes())
            for n, piece in enumerate(batched(ids, 2048))
        ]
    assert rows_of(pieces_df, "doc_id", "piece", "ids") == expected
    assert (
        pieces_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 2048")
        .isEmpty()
    )


def test_stages_reject_non_integer_ids(spark, table):
    for _, stage in corpus_pipeline.STAGES:
        with pytest.raises(TypeError, match="must hold integers"):
            stage(
                spark,
                table([("a", "text", "aa")], "doc_id string, text string, lang string"),
                "",
            )


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    table([], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        rows_of(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id")
        == []
    )


def test_workspace_deletes_intermediate_files_and_keeps_results(spark):
    with Workspace(spark) as workspace:
        intermediate_df = workspace.step(spark.range(5))
        result_df = workspace.result(intermediate_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 5
