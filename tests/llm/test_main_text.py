"""Tests for main text extraction from HTML pages, with and without semantic markup."""

import html
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyetl.llm import queries
from skyetl.llm.main_text import BlockRules, extract_main_text, extract_page_text
from tests.llm.corpus import (
    assert_preserves_other_columns,
    create_df,
    with_conflicting_columns,
)

GOOD = (
    "The storm was over the airport for most of the day, and a lot of the flights had to wait. "
    * 3
).strip()
NEAR_GOOD = "It is not yet known when all of the runways will be open to traffic again this week"
KEYWORDS = "cheap flights hotels rental cars holidays cruises insurance parking lounges transfers deals"
LINKS = '<p><a href="/">Home</a> | <a href="/news">All the news</a></p>'


def extract_main_lines(page: str) -> list[str]:
    return extract_page_text(page, BlockRules()).splitlines()


def to_html_blocks(*texts: str) -> str:
    return "".join(f"<div>{text}</div>" for text in texts)


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([LINKS, GOOD, KEYWORDS, f"© {GOOD}"], [GOOD]),
        ([GOOD, "Short", "Again", GOOD], [GOOD, "Short", "Again", GOOD]),
        (["Short", GOOD, "Short", LINKS], [GOOD]),
        ([GOOD, "Short", NEAR_GOOD, "Last", LINKS], [GOOD, "Short", NEAR_GOOD]),
        ([LINKS, NEAR_GOOD, LINKS, GOOD], [GOOD]),
        ([LINKS, "<h1>Title</h1>", GOOD, "<h2>More</h2>", LINKS], ["Title", GOOD]),
        (
            [LINKS, NEAR_GOOD, f"{NEAR_GOOD}.", LINKS, NEAR_GOOD],
            [NEAR_GOOD, f"{NEAR_GOOD}."],
        ),
        ([f'<a href="/x">{GOOD}</a>', "Short"], []),
    ],
)
def test_uses_two_pass_classification_without_semantic_markup(blocks, kept):
    assert extract_main_lines(to_html_blocks(*blocks)) == kept


def test_extracts_untagged_article_from_headline_to_end_of_div():
    article = f"<h1>Title</h1><p>{KEYWORDS}<p>{GOOD}<p>That was all.<p>© The writer."
    page = to_html_blocks(LINKS, NEAR_GOOD, article, "Nice post!", KEYWORDS)
    assert extract_main_lines(page) == ["Title", KEYWORDS, GOOD, "That was all."]


def test_precision_and_recall_on_sample_pages_without_semantic_markup(sample_corpus):
    overlap_count = expected_count = actual_count = 0
    for page in pq.read_table(f"{sample_corpus}/pages.parquet")["html"].to_pylist():
        stripped_page = re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*", r"<\1div", page
        )
        expected, actual = (
            Counter(" ".join(extract_main_lines(markup)).split())
            for markup in (page, stripped_page)
        )
        overlap_count = overlap_count + (expected & actual).total()
        expected_count = expected_count + expected.total()
        actual_count = actual_count + actual.total()
    assert overlap_count / expected_count > 0.97 and overlap_count / actual_count > 0.99


def test_removes_boilerplate_inside_and_around_article():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p > b {{}}</style></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{GOOD}</div>
        <main><article class="post tag-ads"><header><h1><a href="/1">Headline</a></h1><p>By a writer.</p></header>
        <p title="a > b">Fish &amp; <b>chi</b>ps &#8364;5,<br>said\n  <a href="/x">one</a>&nbsp;of them.
        <p class="ad-slot">Buy now.<p>{KEYWORDS}<script>if (a < b) write("<p>no</p>")</script><!-- <p>no</p> -->
        <ul><li>One<li>Two <button>Like</button></ul><p>Above<br> <br>Below <span hidden>no</span>it.</p>
        <form><p>{GOOD}</p></form><p>Read next</p>{LINKS}
        <section id="comments"><article><p>{GOOD}</p></article></section></article>
        <p>{GOOD}</p></main><aside>{GOOD}</aside><footer>{GOOD}"""
    first_paragraph = "Fish & chips €5, said one of them."
    assert extract_main_lines(page) == [
        "Headline",
        first_paragraph,
        KEYWORDS,
        "One",
        "Two",
        "Above",
        "Below it.",
    ]


def test_treats_class_names_as_semantic_markup():
    body = f'<div class="postBody"><p>{KEYWORDS}</p><p>End <span class="ad">Buy</span></p></div>'
    page = f'<div id="header"><h1>Site</h1></div><h1>Title</h1>{body}<div class="post-comments">{GOOD}</div>'
    assert extract_main_lines(page) == ["Title", KEYWORDS, "End"]


def test_extracts_main_text_despite_wrappers_and_teasers():
    page = f'<form><div class="with-sidebar"><h1>Title</h1><p>{GOOD}</p>{LINKS}<article>Teaser</article></div></form>'
    assert extract_main_lines(page) == ["Title", GOOD]


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=&#;!- \nx1",
                "<p",
                "<a href",
                "<article>",
                "<script",
                "<!--",
                "</p>",
            ]
        )
    )
)
@settings(deadline=None, database=None)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_lines("".join(parts))
    )


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<!--", '<a b="', "<div>x", "<b></i>", "<nav>x", "<script>", "9"],
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_main_lines("&#" + unit * 50_000)
    assert time.process_time() - start_time < 10


def test_extracts_article_text_from_sample_pages(spark, sample_corpus):
    expected = {}
    for page in spark.read.parquet(f"{sample_corpus}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:h1|p|b|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page.page_id] = (page.page_id, page.url, text, len(text))
    assert {
        row.page_id: tuple(row)
        for row in queries.page_texts(spark, sample_corpus).collect()
    } == expected


def test_handles_edge_case_rows(spark, empty_corpus):
    rows = [
        (None, None),
        (1, ""),
        *[(2, "<article>😀</article>")] * 2,
        (3, to_html_blocks(GOOD) * 5000),
    ]
    extracted = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, "n_chars long, html string"))
    )
    long_text = "\n".join([GOOD] * 5000)
    actual = sorted((row.n_chars, row.text) for row in extracted.collect())
    assert actual == [
        (0, ""),
        (0, ""),
        (1, "😀"),
        (1, "😀"),
        (len(long_text), long_text),
    ]
    assert_preserves_other_columns(extracted)
    assert queries.page_texts(spark, empty_corpus).isEmpty()
