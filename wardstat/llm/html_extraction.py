"""Extract the main text of web pages by classifying each block with a decision tree."""

from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.decision_tree import Split, fit_tree, predict
from wardstat.llm.html_blocks import Page, parse_page
from wardstat.llm.html_features import FEATURES, extract_block_features
from wardstat.llm.texts import iter_block_slices, text_or_empty


def fit_block_classifier(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_depth: int = 12,
    min_samples_leaf: int = 20,
) -> Split | bool:
    """Train a block classifier on pages with ``html`` and ``main_text`` (one block per line) columns.

    At most ``max_pages`` pages, sampled by content hash, are collected to the driver. Each leaf needs at
    least ``min_samples_leaf`` blocks. Nulls are treated as empty, and with no training blocks the tree
    keeps everything.
    """
    sample = labelled_pages.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    pages, labels = [], []
    for html, main_text in (
        sample.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    ):
        pages.append(parse_page(html))
        content_lines = set(main_text.split("\n"))
        labels.extend(block.text in content_lines for block in pages[-1].blocks)
    return fit_tree(
        _build_feature_matrix(pages),
        np.array(labels, bool),
        max_depth,
        min_samples_leaf,
    )


def extract_main_text(
    pages: DataFrame, classifier: Split | bool, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main content, one per line in document order.

    The features are the word count and link density of a block and its two neighbours, plus the markup
    hints from ``html_features``. Scripts, styles, controls and hidden elements never form blocks. Unclosed
    and unmatched tags are tolerated. A null or empty page, or one with no main content, gives an empty
    string. Rows are processed independently, so no shuffle is needed.
    """

    def extract_texts(markup: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_main_text_batch(markup[batch], classifier)
                for batch in iter_block_slices(markup)
            ]
        )

    return pages.withColumn(
        "text", F.arrow_udf(extract_texts, "string")(text_or_empty(html_col))
    )


def _extract_main_text_batch(markup: pa.Array, classifier: Split | bool) -> pa.Array:
    pages = [parse_page(html) for html in markup.to_pylist()]
    predictions = iter(predict(classifier, _build_feature_matrix(pages)).tolist())
    content_blocks = (
        compress(blocks, list(islice(predictions, len(blocks)))) for blocks, _ in pages
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in content_blocks],
        pa.string(),
    )


def _build_feature_matrix(pages: list[Page]) -> np.ndarray:
    return np.array(
        [row for page in pages for row in extract_block_features(page)], float
    ).reshape(-1, len(FEATURES))
