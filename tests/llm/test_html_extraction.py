"""Tests for HTML main-text extraction. All pages are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from wardstat.llm.decision_tree import fit_tree, predict
from wardstat.llm.html_blocks import parse_page
from wardstat.llm.html_examples import generate_example_pages
from wardstat.llm.html_extraction import extract_main_text, fit_block_classifier
from wardstat.llm.inputs import read_table
from wardstat.llm.jobs import page_main_texts

FIRST_PARAGRAPH = "The river rose overnight and the town council met at dawn to decide which of the three bridges should close."
SECOND_PARAGRAPH = "By noon the water had fallen again, and the engineers found that none of the piers had moved by any amount."
UNRELATED_PARAGRAPH = "This is a long remark that has nothing to do with the story but is written in whole sentences all the same."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
BODY = f"<h1>Floods</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Floods\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
WIDGET = "<div class='elementor-widget-container'><p>{}</p></div>"

PAGES = {
    f"{MENU}<div class='content-sidebar-wrap'><article>{BODY}</article><div class='sidebar'><p>{UNRELATED_PARAGRAPH}": TEXT,
    f"<div class='site right-sidebar'><nav>{MENU}</nav><article>{BODY}</article></div>": TEXT,
    f"<div class='widget Blog'><div class='post'>{BODY}</div></div><div class='widget Profile'><p>{UNRELATED_PARAGRAPH}</div>": TEXT,
    f"<form id='page'><div>{MENU}</div><div>{BODY}</div></form>": TEXT,
    f"<main><article><h1>Floods</h1>{WIDGET.format(FIRST_PARAGRAPH)}{WIDGET.format(SECOND_PARAGRAPH)}</article></main>": TEXT,
    f"<main>{BODY}</main><article><h3>Also read</h3><p>{UNRELATED_PARAGRAPH}</p></article>": TEXT,
    f"<article><h1>Floods</h1><p>{FIRST_PARAGRAPH}</p><section id='social-impact'><p>{SECOND_PARAGRAPH}</p></section></article>": TEXT,
    f"<article>{BODY}<div id='disqus_thread'>{f'<p>{UNRELATED_PARAGRAPH}</p>' * 9}</div></article>": TEXT,
    f"<div>{BODY}<h2>Comments</h2>{f'<p>{UNRELATED_PARAGRAPH}</p>' * 9}</div>": TEXT,
    "<div>" * 20_000 + BODY: TEXT,
    f"<html><head><title>Floods</title><style>p{{}}</style><script>x='</p>'</script></head><body><header><h1>Daily</h1>"
    f"</header><nav>{MENU}</nav><!-- <p>no</p> --><div class='ad'>{UNRELATED_PARAGRAPH}</div><article><h1>Floods &amp; bridges</h1>"
    f"<p><b>{FIRST_PARAGRAPH}<br><p>Why?</p><div class='adSlot'>{UNRELATED_PARAGRAPH}</div><p>See <a href='/m'>the map</a>.</p></article>"
    f"<section id='comments'><article><p>{UNRELATED_PARAGRAPH}</p></article></section><footer>&copy; {UNRELATED_PARAGRAPH}</footer>": (
        f"Floods & bridges\n{FIRST_PARAGRAPH}\nWhy?\nSee the map."
    ),
    f"<body class='sidebar'><div class='cookie-banner'>{UNRELATED_PARAGRAPH}</div><div class='wrap has-sidebar'><div id='content'>"
    f"<h2>Floods</h2><p>{FIRST_PARAGRAPH}</p><form><p>{UNRELATED_PARAGRAPH}</p><input><button>Go</button></form><p>{SECOND_PARAGRAPH}</p></div>"
    f"<aside><p>{UNRELATED_PARAGRAPH}</p></aside></div>": f"Floods\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    f"<div>{MENU}</div><div><h1>Floods</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>{MENU}</div>"
    "<div>All rights kept</div>": (f"Floods\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"),
    f"<form><nav>{MENU}</nav><main><article><header><h1><a href='/f'>Floods</a></h1></header><p>{FIRST_PARAGRAPH}</p></article>"
    f"<div><p>{UNRELATED_PARAGRAPH}</p></div></main></form>": f"Floods\n{FIRST_PARAGRAPH}",
    f"<div class='sidebar-left'><main><article class='post comments-open'><header><h2>Floods</h2></header>{FIRST_PARAGRAPH}": (
        f"Floods\n{FIRST_PARAGRAPH}"
    ),
    f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 5000}": "\n".join(
        [FIRST_PARAGRAPH] * 5000
    ),
    f"<nav>{MENU}</nav>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(generate_example_pages(spark))


def test_extracts_main_text_from_unseen_layouts(table, classifier):
    extracted_df = extract_main_text(
        table(list(enumerate(PAGES)), "n int, html string"), classifier
    )
    assert [text for _, text in rows_of(extracted_df, "n", "text")] == list(
        PAGES.values()
    )


def error_rate(pages_df, classifier):
    """Return the fraction of blocks that are misclassified (incorrectly kept or dropped)."""
    extracted = extract_main_text(pages_df, classifier).collect()
    n_errors = sum(
        len(set(page.text.split("\n")) ^ set(page.main_text.split("\n")))
        for page in extracted
    )
    return n_errors / sum(len(parse_page(page.html).blocks) for page in extracted)


def test_held_out_accuracy(spark):
    pages_df = generate_example_pages(spark, per_layout=60)
    held_out = "xxhash64(html) % 2 = 0"
    assert (
        error_rate(
            pages_df.filter(held_out),
            fit_block_classifier(pages_df.filter(f"NOT {held_out}")),
        )
        < 0.02
    )


def test_held_out_layout_accuracy_with_and_without_class_and_id_attributes(spark):
    pages_df = generate_example_pages(spark)
    error_rates = []
    for fold in (f"layout % 6 = {i}" for i in range(6)):
        test_df = pages_df.filter(fold)
        tree = fit_block_classifier(pages_df.filter(f"NOT {fold}"))
        stripped_df = test_df.withColumn(
            "html", F.regexp_replace("html", " (class|id)='[^']*'", "")
        )
        error_rates.append((error_rate(test_df, tree), error_rate(stripped_df, tree)))
    assert (np.mean(error_rates, axis=0) < 0.08).all(), np.mean(error_rates, axis=0)


def test_uses_word_count_and_link_density_without_semantic_markup(table, classifier):
    links = "<a href='/'>Home</a> <a href='/n'>News</a>"
    html = "".join(
        f"<div>{block}</div>"
        for block in (
            links,
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            links,
            "All rights kept",
        )
    )
    assert (
        extract_main_text(table([(html,)], "html string"), classifier).first().text
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_sample_page_text_matches_article_element(spark, medium_delivery):
    def extract_article_text(html):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        lines = (
            " ".join(unescape(re.sub(r"</?b>|<br>", " ", part)).split())
            for part in parts
        )
        return "\n".join(filter(None, lines))

    pages = rows_of(read_table(spark, medium_delivery, "pages"), "page_id", "html")
    actual = rows_of(page_main_texts(spark, medium_delivery), "page_id", "text")
    assert actual == [(page_id, extract_article_text(html)) for page_id, html in pages]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a\n  b&nbsp;&lt;i&gt; &#233;&amp;amp; un<i>broken</i>",
            ["a b <i> é&amp; unbroken"],
        ),
        ("a<br>b<br> <br/>c</div></p>d", ["a b", "c", "d"]),
        (
            "<p>a<script>1<2</script>b<span hidden>c</span><svg><title>d</title></svg>",
            ["ab"],
        ),
        ("<![weird[ x ]]>a < b<![if IE]>", ["a < b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
    ],
    ids=["references", "breaks", "unseen", "malformed", "nested", "long references"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_link_density_counts_words():
    (block,) = parse_page(
        "<p>one <a href='/'>two three</a> <a name='x'>four</a>"
    ).blocks
    assert (block.words, block.link_density) == (4, 0.5)


def test_decision_tree_learns_feature_interaction():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert (
        predict(fit_tree(features[:1000], labels[:1000], 3), features[1000:])
        == labels[1000:]
    ).mean() > 0.98


def test_handles_duplicate_rows_column_collisions_and_empty_input(table, classifier):
    schema = "page_id long, html string, text int"
    pages_df = table([(None, f"<article><p>{FIRST_PARAGRAPH}", 1)] * 2, schema)
    assert (
        rows_of(extract_main_text(pages_df, classifier), "page_id", "text")
        == [(None, FIRST_PARAGRAPH)] * 2
    )
    assert rows_of(extract_main_text(table([], schema), classifier)) == []
    assert (
        fit_block_classifier(table([(None, None)], "html string, main_text string"))
        is True
    )
