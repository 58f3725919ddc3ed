"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import jobs
from quotemill.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
)
from tests.llm.corpus import make_df, generate_words
from tests.support import read_rows, physical_plan, collect_rows

ONE, TWO, OTHER = (" ".join(generate_words(seed, 60)) for seed in range(3))
STORY = f"""<h1>Title</h1><p>{ONE}</p><p>Short.</p><ul><li>a</li><li>b</li></ul>
    <p>{TWO}</p><p>End.</p>"""
STORY_TEXT = f"Title {ONE} Short. a b {TWO} End."
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{word}'>{word}</a></li>" for word in generate_words(9, 8))
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><article>{STORY}</article>
        <aside><p>{OTHER * 3}</p></aside><footer>{OTHER}</footer>""",
    "telling classes": f"""<div id="topNav">{MENU}</div><div class="page has-sidebar">
        <div class="entry">{STORY}</div><div class="left-sidebar"><p>{OTHER * 3}</p></div></div>
        <div id="comments"><p>{OTHER * 3}</p></div><div class="cookie_notice">{OTHER}</div>""",
    "no hints at all": f"""<div>{MENU}</div><div>Buy now!</div><div>{STORY}</div>
        <div><h3>More</h3>{MENU}</div><div><div><a href=u>Ann</a></div><div>Nice post</div></div>
        <div>All rights reserved.</div>""",
    "table layout": f"<table><tr><td>{MENU}<td>{STORY}<td>Buy now!<tr><td>Imprint</table>",
    "form around all": f"<form><nav>{MENU}</nav><main>{STORY}<form>Search</form></main></form>",
    "furniture within": f"""<article><header><h1>Title</h1><p>By someone</p></header>
        <p>{ONE}<span class=ad>Buy</span></p><div class="ad-slot">{OTHER}</div><p>Short.</p>
        <p hidden>no</p><p style="display: none">no</p><ul><li>a<li>b</ul>
        <script>x = "</p>"</script>
        <p>{TWO}<button>Like</button><p>End.<section class=comments><article>{OTHER * 3}</article>
        </section><footer>Tags</footer></article><article><h2><a href=n>Next</a></h2></article>""",
    "flat body": f"{MENU}<div>This site uses cookies.</div>{STORY}<div>All rights reserved.</div>",
    "longer comments without hints": f"""<div>{MENU}</div><div>{STORY}</div>
        <div><h3>Replies</h3>{f"<div>{OTHER}</div>" * 4}</div>""",
    "comments as articles": f"""<div>{STORY}</div>
        {f"<article><a href=u>Ann</a><p>{OTHER}</p></article>" * 3}""",
    "comments within the article": f"<article>{STORY}<article>{OTHER}</article></article>",
    "misleading wrapper": f'<div class="page sidebar-left"><nav>{MENU}</nav>{STORY}</div>',
    "nameless halves": f"""<div>{MENU}</div><div><div><h1>Title</h1><p>{ONE}</p></div>
        <div><p>Short. a b {TWO}</p><p>End.</p></div></div><div><p>Imprint</p><p>2024</p></div>""",
    "boxes as paragraphs": f"""<div>{MENU}</div><div><h1>Title</h1><div>{ONE}</div>
        <div>Short. a b</div><div>{TWO}</div><div>End.</div></div><div>Imprint</div>""",
    "line breaks": f"""<div>{MENU}</div><div>Title<br>{ONE}<br><br>Short.<br>a<br>b<br>{TWO}
        <br>End.</div><div>Imprint</div>""",
    "sections": f"""<div>{MENU}</div><div><h1>Title</h1><section><p>{ONE}</p><p>Short.</p></section>
        <section><ul><li>a<li>b</ul><p>{TWO}</p><p>End.</p></section></div><div>Imprint</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page) == STORY_TEXT


@pytest.mark.parametrize("lead", ["In short.", OTHER], ids=["short", "long"])
def test_keeps_text_dense_body_after_title_and_lead(lead):
    page = f"""<div>{MENU}</div><article><h1>Title</h1><p>{lead}</p></article>
        <div><p>{ONE}</p><p>{TWO}</p></div><div>Imprint</div>"""
    assert extract_page_text(page) == f"Title {lead} {ONE} {TWO}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &#x1F600; &eacute;\n\t c<b>d</b>e<br>f", "a&b 😀 é cde f"),
        ("no markup", "no markup"),
        ("<nav><a href=x>Home</a></nav><script>var a</script><!-- note -->", ""),
        ("<![odd[ x ]]><p>kept</p>", "kept"),
        ("<p>a&#" + "9" * 5_000 + ";b", "a\ufffdb"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><pre>x <span class=comment># why</span></pre></article>", "x # why"),
    ],
    ids=range(7),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


TAGS = "p div b a li td nav article main h1 button script br table header".split()


@given(
    st.lists(
        st.sampled_from(
            ["x ", "<", "&", *(f"<{s}{t}>" for t in TAGS for s in ("", "/"))]
        )
    )
)
def test_malformed_html_yields_normalised_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = gaussian_smooth(np.array([2.0, 1, 0, 0, 300, 3, 300, 0, 0, 4]), 1.0)
    assert np.flatnonzero(smoothed > cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_handles_null_empty_large_and_duplicate_pages(spark):
    long_html = f"<p>{ONE}</p>" * 3_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀"),
        (3, "u", long_html),
        (3, "u", long_html),
    ]
    pages = make_df(spark, rows, "page_id bigint, url string, html string")
    result = collect_rows(extract_main_text(pages))
    assert sorted((row["n_chars"], row["page_id"]) for row in result) == [
        (0, 1),
        (0, 2),
        (1, None),
        *[(3_000 * (len(ONE) + 1) - 1, 3)] * 2,
    ]


def test_extracts_sample_articles_without_shuffle(spark, sample):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]+>", " ", inner_html)).split())

    result = jobs.page_texts(spark, sample)
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample, "pages")
    }
    assert {row["page_id"]: row["text"] for row in collect_rows(result)} == expected
    assert "Exchange" not in physical_plan(result)
