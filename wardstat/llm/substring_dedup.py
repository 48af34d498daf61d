"""Substring deduplication: remove word sequences that occur more than once in the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import GOLDEN_RATIO_64
from wardstat.llm.exchange import BucketRouter, compute_num_buckets
from wardstat.llm.rows import KeyedRows, total_bytes, with_struct_fields
from wardstat.llm.spans import (
    total_span_length,
    find_duplicate_spans,
    spans_or_empty,
    remove_spans,
)
from wardstat.llm.texts import BYTES_PER_WORD, Words, iter_block_slices, text_or_empty
from wardstat.llm.workspace import Workspace


def remove_repeated_windows(
    documents: DataFrame, window: int = 35, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a document, so duplicate rows
    all end up empty. Null texts, empty texts and texts shorter than the window have nothing removed. Adds:

    * ``n_words`` and ``n_removed``;
    * ``removed_spans``: the maximal removed intervals, as word positions with an exclusive end;
    * ``kept_text``: the text without the removed words and their trailing whitespace.

    Windows are partitioned by one 64-bit Rabin-Karp hash and compared by another, giving a false positive
    rate of about one in 10**13 regardless of corpus size. Each window takes about 11 bytes and is shuffled
    once, or twice for a corpus larger than 40 GB. Texts are shuffled once, for the join with their spans.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    spark = documents.sparkSession
    rows = KeyedRows.of(documents, id, text)
    texts = rows.select(text=text_or_empty(text))
    router = BucketRouter.to(
        spark, compute_num_buckets(spark, total_bytes(texts) / BYTES_PER_WORD)
    )
    duplicate_spans = find_duplicate_spans(
        texts,
        lambda block: Words(block).windows(window),
        router,
        second_hashes=lambda block: Words(block)
        .windows(window, base=int(GOLDEN_RATIO_64))
        .hash,
    )
    spans = Workspace(spark).result(duplicate_spans)
    docs_with_spans = rows.attach(spans.withColumnRenamed("spans", "removed_spans"))
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", spans_or_empty("removed_spans")
    )
    dedup_struct = F.arrow_udf(_remove_word_spans, "n_words long, kept_text string")(
        text_or_empty(text), "removed_spans"
    )
    return with_struct_fields(docs_with_spans, dedup_struct).withColumn(
        "n_removed", total_span_length("removed_spans")
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for block_slice in iter_block_slices(texts):
        words = Words(texts[block_slice])
        kept_texts = texts[block_slice].cast(pa.binary()).to_pylist()
        for row, row_spans in enumerate(spans[block_slice].to_pylist()):
            if row_spans:
                starts = (
                    words.start[words.first[row] : words.first[row + 1]]
                    - words.offsets[row]
                )
                starts = np.append(starts, len(kept_texts[row]))
                kept_texts[row] = remove_spans(
                    kept_texts[row],
                    (
                        (starts[span["start"]], starts[span["end"]])
                        for span in row_spans
                    ),
                )
        columns = words.counts, pa.array(kept_texts, pa.string())
        results.append(pa.StructArray.from_arrays(columns, ["n_words", "kept_text"]))
    return pa.concat_arrays(results)
