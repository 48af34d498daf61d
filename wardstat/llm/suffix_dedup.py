"""Exact deduplication of byte sequences that also occur in an earlier document (Lee et al., 2022).

A full suffix array would shuffle dozens of bytes for every byte of the corpus. Three stages prune
the suffixes without missing a match; see ``suffixes`` for the definitions of anchors and segments.

1. Filter out segments whose anchor occurs in no other document, since they cannot share a window.
2. Sort one suffix per remaining segment to detect segments that are duplicated in full.
3. Sort all suffixes where distinct segments share a prefix, as they do at the boundaries of a duplicate.

Hash collisions can only add candidates. Every removal is verified by an exact byte comparison.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.exchange import MESSAGE_SCHEMA, BucketRouter, compute_num_buckets
from wardstat.llm.rows import KeyedRows, total_bytes, with_struct_fields
from wardstat.llm.spans import (
    collect_spans,
    total_span_length,
    find_duplicate_spans,
    send_spans,
    spans_or_empty,
    remove_spans,
)
from wardstat.llm.suffix_sort import sort_suffixes
from wardstat.llm.suffixes import AllSuffixes, AnchoredSuffixes
from wardstat.llm.texts import iter_block_slices, text_or_empty
from wardstat.llm.workspace import Workspace

_PASSAGE_BYTES = 1 << 17
_MAX_RANK = (1 << 63) - 1


def remove_repeated_bytes(
    documents: DataFrame, length: int = 50, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. The earliest document
    keeps its occurrences, as do rows with the same id, so repeats within a text and duplicate rows are
    preserved. Null ids sort last. Null texts, empty texts and texts shorter than ``length`` have nothing
    removed. Adds:

    * ``removed_spans``: the maximal removed intervals, as byte positions with an exclusive end;
    * ``n_removed`` and ``kept_bytes``: the number of bytes removed and the exact remaining bytes;
    * ``kept_text``: the remaining text, excluding any partially removed characters.
    """
    if not 9 <= length <= 160:
        raise ValueError("matches must be 9 to 160 bytes long")
    spark = documents.sparkSession
    rows = KeyedRows.of(documents, id, text)
    rank = F.coalesce(F.col(id).cast("long"), F.lit(_MAX_RANK))
    texts = rows.select(rank=rank, text=text_or_empty(text).cast("binary"))
    anchored = AnchoredSuffixes(length)
    router = BucketRouter.to(
        spark, compute_num_buckets(spark, anchored.expected(total_bytes(texts)))
    )
    with Workspace(spark) as workspace:
        candidates = workspace.step(
            find_duplicate_spans(
                texts, anchored.fingerprints, router, across_documents=True
            )
        )
        passages = workspace.step(
            _extract_passages(texts.join(candidates, "key"), length)
        )
        segments = workspace.step(sort_suffixes(passages, anchored))
        boundary_spans = workspace.step(
            sort_suffixes(segments.filter("text IS NOT NULL"), AllSuffixes(length))
        )
        removed_spans = workspace.result(
            _group_spans_by_document(
                segments.filter("text IS NULL").union(boundary_spans), router
            )
        )
    docs_with_spans = rows.attach(
        removed_spans.withColumnRenamed("spans", "removed_spans")
    )
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", spans_or_empty("removed_spans")
    )
    # Only texts with spans to remove are sent to Python. The UDF is marked non-deterministic so
    # that a filter on its result does not evaluate it again.
    text_bytes = text_or_empty(text).cast("binary")
    affected_text = F.when(F.size("removed_spans") > 0, text_bytes)
    remove_spans_udf = F.arrow_udf(
        _remove_byte_spans, "kept_bytes binary, kept_text binary"
    ).asNondeterministic()
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(affected_text, "removed_spans")
    ).withColumns(
        {
            "kept_bytes": F.coalesce("kept_bytes", text_bytes),
            "kept_text": F.coalesce("kept_text", "kept_bytes", text_bytes).cast(
                "string"
            ),
            "n_removed": total_span_length("removed_spans"),
        }
    )


def _extract_passages(texts_with_spans: DataFrame, length: int) -> DataFrame:
    """Extract the text of each span, splitting long spans into chunks that overlap by ``length - 1`` bytes."""
    schema = pa.schema(
        [("key", "i8"), ("rank", "i8"), ("start", "i8"), ("text", "binary")]
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(batch["text"]):
                chunks = [
                    row
                    | {
                        "start": start,
                        "text": row["text"][
                            start : min(
                                start + _PASSAGE_BYTES + length - 1, span["end"]
                            )
                        ],
                    }
                    for row in batch[block_slice].to_pylist()
                    for span in row["spans"]
                    for start in range(
                        span["start"], span["end"] - length + 1, _PASSAGE_BYTES
                    )
                ]
                yield pa.RecordBatch.from_pylist(chunks, schema)

    return texts_with_spans.mapInArrow(
        extract, "key long, rank long, start long, text binary"
    )


def _group_spans_by_document(spans: DataFrame, router: BucketRouter) -> DataFrame:
    def partition_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield send_spans(router, *(column.to_numpy() for column in batch.columns))

    return collect_spans(
        spans.select("key", "start", "length").mapInArrow(
            partition_spans, MESSAGE_SCHEMA
        ),
        router,
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the remaining bytes of each text, plus a valid UTF-8 version only if a span splits a character."""

    def remove_from_text(
        text: pa.Scalar, row_spans: pa.Scalar
    ) -> tuple[bytes | None, bytes | None]:
        if not text.is_valid:
            return None, None
        data = text.as_py()
        intervals = [(span["start"], span["end"]) for span in row_spans.as_py()]
        kept_bytes = remove_spans(data, intervals)
        kept_text = remove_spans(
            data,
            (_expand_to_utf8_boundaries(data, *interval) for interval in intervals),
        )
        return kept_bytes, None if kept_text == kept_bytes else kept_text

    return pa.array(
        map(remove_from_text, texts, spans),
        pa.struct([("kept_bytes", pa.binary()), ("kept_text", pa.binary())]),
    )


def _expand_to_utf8_boundaries(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Expand a span until both ends fall on UTF-8 character boundaries."""
    while start > 0 and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end
