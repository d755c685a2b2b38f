"""Tests for HTML parsing, decoding of node scores, and main text extraction on held-out pages."""

import random
import re
from html import unescape
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.llm import queries
from meterflow.llm.html_examples import generate_synthetic_pages
from meterflow.llm.html_extraction import decode_tree, fit_extractor
from meterflow.llm.html_tree import parse_page
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text, values

LEAD = generate_text(1, 40)
BODY = generate_text(2, 70)
REMARK = generate_text(3, 120)
ARTICLE_HTML = (
    f"<h1>Grid &amp; load</h1><p>{LEAD}</p><h2>Why</h2><p>{BODY}</p><p>So it is.</p>"
)
ARTICLE_TEXT = f"Grid & load\n{LEAD}\nWhy\n{BODY}\nSo it is."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About us</a></ul>"
)

# Synthetic test pages with handwritten layouts.
PAGE_LAYOUTS = [
    f"""<header><h2>Daily Site</h2><nav>{MENU_HTML}</nav></header><div id="cookieBanner">We use cookies. Accept them.</div>
    <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>2 comments</h2><article><p>{REMARK}</p></article>
    <article><p>{generate_text(4, 90)}</p></article></section></main><aside><p>{generate_text(5, 60)}</p></aside>
    <footer>© Site</footer>""",
    f"""<div class="page has-sidebar"><div id="top-menu">{MENU_HTML}</div><div class="post-content">{ARTICLE_HTML}</div>
    <div class="comment-list"><div class="comment"><p>{REMARK}</p></div></div>
    <div class="sidebar"><h3>Popular</h3>{MENU_HTML}</div></div><div class="site-footer"><p>All rights kept.</p></div>""",
    f"""<article>{ARTICLE_HTML.replace("<h2>", '<div class="ad-slot">Buy it now, half price</div><h2>')}
    <div class="share"><a href=/>Share</a></div><form><p>Get our letter</p><button>Go</button></form></article>""",
    f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div><div>© 2025 Site</div>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (None, []),
        ("plain  text", ["plain text"]),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c --><P>a<B>b</b> c",
            ["ab c"],
        ),
        (
            "<p><b>one<br><p>two</div></span> 1 < 2<li>x<li>y",
            ["one", "two 1 < 2", "x", "y"],
        ),
        (
            "<p title='a>b'>&lt;i&gt; &amp;amp;&nbsp;&#233;&#x1F600;\n\t&bogus;</p>",
            ["<i> &amp; é😀 &bogus;"],
        ),
        (
            "<p>a<span hidden>x<div>y</div></span><svg/>b</p><div style='display: none'><p>z</div>c",
            ["ab", "c"],
        ),
        ("<p hidden>a<p>b", ["b"]),
        (f"<p>&#{'9' * 5000};<a href='never closed", ["�"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parse_page_returns_visible_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_decode_tree_finds_highest_scoring_consistent_labelling():
    rng = random.Random(0)
    for _ in range(100):
        parents, scores = [0, *(rng.randrange(node) for node in range(1, 8))], [
            rng.gauss(0, 2) for _ in range(8)
        ]
        children = [
            [child for child in range(1, 8) if parents[child] == node]
            for node in range(8)
        ]
        consistent_masks = (
            mask
            for mask in product([False, True], repeat=8)
            if all(
                mask[node] == any(mask[child] for child in child_ids)
                for node, child_ids in enumerate(children)
                if child_ids
            )
        )
        best_mask = max(
            consistent_masks,
            key=lambda mask: sum(
                score for score, is_selected in zip(scores, mask) if is_selected
            ),
        )
        assert decode_tree(parents, scores) == list(best_mask)


def test_extracts_main_text_from_handwritten_layouts_and_edge_cases(spark, extractor):
    paragraphs = [generate_text(seed, 30) for seed in range(5000)] + [LEAD, LEAD]
    long_page = f"<nav>{MENU_HTML}</nav><article><h1>Long</h1><p>{'<p>'.join(paragraphs)}</article>"
    pages = documents(
        spark,
        [
            *PAGE_LAYOUTS,
            long_page,
            None,
            "",
            "<html><body></body></html>",
            f"<nav>{MENU_HTML}</nav>",
        ],
    )
    expected = (
        [ARTICLE_TEXT] * len(PAGE_LAYOUTS)
        + ["\n".join(["Long", *paragraphs])]
        + [""] * 4
    )
    assert values(pages, extractor.main_text(F.col("text"))) == expected


def test_precision_and_recall_on_held_out_layouts(spark, extractor):
    rows = (
        generate_synthetic_pages(spark, 300, first_seed=10_000)
        .select("text", extractor.main_text(F.col("html")))
        .collect()
    )
    pairs = [
        (set(expected.split("\n")), set(actual.split("\n")))
        for expected, actual in rows
    ]
    true_positives = sum(len(expected & actual) for expected, actual in pairs)
    assert true_positives > 0.98 * sum(len(expected) for expected, _ in pairs)
    assert true_positives > 0.98 * sum(len(actual) for _, actual in pairs)


def test_page_texts_query_returns_article_text_for_every_page(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)
