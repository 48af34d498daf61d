"""Evaluate document quality using count-based heuristics and per-language perplexity bounds."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import mix64, lengths_to_offsets
from wardstat.llm.copies import SKETCH_SCHEMA, deduplicate_texts, sketch
from wardstat.llm.kneser_ney import fit_language_model, score_texts
from wardstat.llm.rows import KeyedRows
from wardstat.llm.texts import CACHE_BLOCK_BYTES, Words, iter_text_blocks, text_or_empty
from wardstat.llm.trigrams import IS_SYMBOL
from wardstat.llm.workspace import Workspace
from wardstat.operators.joins import (
    broadcast_if_small,
    get_max_broadcast_rows,
    salted_join,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PERPLEXITY_COLUMNS = ("perplexity", "lower_perplexity", "upper_perplexity")

_REPEAT_NGRAM_SIZE = 3
# Z-score of the 75th percentile of a normal distribution.
_QUARTILE_Z_SCORE = 0.6745


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The accepted band for a language extends ``band_deviations`` robust standard deviations, and at
    least ``min_band`` nats, on either side of its median log perplexity. For short documents it is
    widened by a factor of up to ``max_widening``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    band_deviations: float = 4.0
    min_band: float = 1.0
    max_widening: float = 2.0


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add text metrics, perplexity and a ``kept`` flag to each document. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and of code points in those words;
    * ``n_symbols``: the number of characters from ``#*$%&|<>``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by a trigram that repeats within the text;
    * ``base_failed``: too few words, or too many repeated words. Null and empty texts have zero counts and fail;
    * ``perplexity``: computed over all words, using a Kneser-Ney trigram model fitted per language on its
      distinct texts. Null and empty language values are treated as one language;
    * ``lower_perplexity`` and ``upper_perplexity``: the bounds for the language, null if all its texts fail the
      base rules. A mean over few words has higher variance, so they widen for documents shorter than the median;
    * ``kept``: the document passes the base rules and its perplexity is within the bounds.

    Every row is evaluated, including duplicates, but identical texts count only once. Near-duplicates do not
    make an n-gram known to the model or affect the bounds, so results do not depend on how often a text was copied.
    """
    rows = KeyedRows.of(documents, id, text)
    texts = rows.select(language=text_or_empty(language), text=text_or_empty(text))
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    schema = f"key long, language string, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, {SKETCH_SCHEMA}"
    with Workspace(documents.sparkSession) as workspace:
        metrics = workspace.step(
            texts.mapInArrow(_compute_text_metrics, schema).withColumn(
                "base_failed", base_failed
            )
        )
        dedup_status = workspace.step(deduplicate_texts(metrics))
        metrics_with_status = metrics.join(
            dedup_status.drop("language", "digest").hint("merge"), "key", "left"
        )
        distinct_texts = _deduplicate_texts(texts, metrics_with_status, workspace)
        model = fit_language_model(
            distinct_texts,
            workspace,
            n_words=metrics.agg(F.sum("n_words")).first()[0] or 0,
        )
        scores = workspace.step(
            score_texts(distinct_texts, model).join(
                metrics_with_status.drop("minima"), "key"
            )
        )
        scored_docs = salted_join(
            metrics,
            _with_perplexity_bounds(scores, rules).hint("merge"),
            ["language", "digest"],
            "n_rows",
        )
        is_kept = F.expr(
            "NOT base_failed AND perplexity BETWEEN lower_perplexity AND upper_perplexity AS kept"
        )
        return rows.attach(
            workspace.result(
                scored_docs.select(
                    "key", *COUNT_COLUMNS, "base_failed", *PERPLEXITY_COLUMNS, is_kept
                )
            )
        )


def _deduplicate_texts(
    texts: DataFrame, metrics_with_status: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the distinct texts with an ``is_original`` flag.

    The result is read in several passes, so it is materialized if the join requires a shuffle.
    """
    duplicates = metrics_with_status.where("NOT is_original <=> TRUE").select(
        "key", F.isnull("is_original").alias("is_copy")
    )
    duplicates = workspace.step(duplicates)
    can_broadcast = duplicates.count() <= get_max_broadcast_rows(texts.sparkSession)
    flagged_texts = texts.join(
        duplicates.hint("broadcast" if can_broadcast else "merge"), "key", "left"
    )
    distinct_texts = flagged_texts.where("NOT is_copy <=> TRUE").selectExpr(
        "* EXCEPT (is_copy)", "is_copy IS NULL AS is_original"
    )
    return distinct_texts if can_broadcast else workspace.step(distinct_texts)


def _with_perplexity_bounds(scores: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the perplexity of each text with its lower and upper bounds.

    Spread is estimated from the upper half of each language's distribution, since shared passages can
    only lower perplexity. Quartiles are computed exactly on values rounded to three decimals, which bounds
    their cardinality per language. Near-duplicates are used only if no original in the language passes
    the base rules.
    """
    summary = F.struct(
        F.exp(F.median(F.round(F.log(F.greatest("n_words", F.lit(1))), 3))).alias(
            "median_words"
        ),
        F.percentile(F.round("log_perplexity", 3), [0.5, 0.75]).alias("quartiles"),
    )
    summaries = (
        scores.where("NOT base_failed")
        .groupBy("language", "is_original")
        .agg(summary.alias("band"))
    )
    language_stats = summaries.groupBy("language").agg(
        F.max_by("band", "is_original").alias("band")
    )

    median, upper_quartile = (F.col("band.quartiles")[i] for i in range(2))
    widening_factor = F.sqrt(
        F.greatest(
            F.lit(1), F.col("band.median_words") / F.greatest("n_words", F.lit(1))
        )
    )
    robust_stddev = (upper_quartile - median) / _QUARTILE_Z_SCORE
    half_width = F.greatest(
        rules.band_deviations * robust_stddev, F.lit(rules.min_band)
    )
    half_width *= F.least(widening_factor, F.lit(rules.max_widening))
    log_values = F.col("log_perplexity"), median - half_width, median + half_width
    perplexities = (
        F.exp(value).alias(name)
        for value, name in zip(log_values, PERPLEXITY_COLUMNS, strict=True)
    )
    scores_with_stats = scores.join(
        broadcast_if_small(language_stats), "language", "left"
    )
    return scores_with_stats.select("language", "digest", "n_rows", *perplexities)


def _compute_text_metrics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, CACHE_BLOCK_BYTES):
        words = Words(block["text"])
        counts = dict(zip(COUNT_COLUMNS, _counts(block["text"], words), strict=True))
        yield pa.record_batch(
            {
                "key": block["key"],
                "language": block["language"],
                **counts,
                **sketch(words),
            }
        )


def _counts(texts: pa.Array, words: Words) -> tuple[np.ndarray, ...]:
    def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    word_bytes = np.diff(lengths_to_offsets(words.end - words.start)[words.first])
    hashes, row, start, _ = words.windows(_REPEAT_NGRAM_SIZE)
    repeat_starts = (words.first[row] + start)[
        pd.Index(hashes ^ mix64(np.arange(len(texts)))[row]).duplicated(False)
    ]
    in_repeat = np.zeros(len(words.start), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    line_lists = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return (
        words.counts,
        word_bytes - count_per_text(words.data & 0xC0 == 0x80, words.offsets),
        count_per_text(IS_SYMBOL[words.data], words.offsets),
        np.array([len(lines) - len(set(lines)) for lines in line_lists]),
        count_per_text(in_repeat, words.first),
    )
