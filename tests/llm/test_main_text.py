"""Tests for main-text extraction from synthetic HTML pages."""

import html
import math
import re

import pytest
from pyspark.sql.functions import lit

from cohortlens.llm.main_text import (
    ElementStats,
    ParsedPage,
    composite_density,
    extract_main_text,
)
from cohortlens.llm.queries import page_texts
from cohortlens.sources.readers import create_literal_df
from tests.llm.support import (
    column_by_id,
    physical_plan,
    read_rows,
    random_concatenations,
)
from tests.support import collect_records, values

TITLE = "The ferry"
FIRST_PARAGRAPH = (
    "The river rose overnight, and the ferry stayed on the far bank until noon. " * 3
    + "Odd."
)
SECOND_PARAGRAPH = (
    "By then a line of carts reached back to the mill, and nobody was in a hurry. " * 2
    + "No."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = "\n\n".join([TITLE, FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH])

NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = (
    "<p>I took that ferry once and have much to say about it, all of it dull.</p>" * 30
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>
        <header><h1>{TITLE}</h1></header>{ARTICLE_HTML}<footer>Filed under boats</footer></article>
        <aside>{COMMENTS_HTML}</aside></main><footer>Imprint</footer>""",
    "nameless": f"""<div>{NAV_LINKS_HTML}</div><div><div>Cheap boats for sale, today only.</div>
        <div><h1>{TITLE}</h1>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div>Made by us. <a href="/">Imprint</a></div>""",
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div><h1>{TITLE}</h1><div>{ARTICLE_HTML}</div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}<tr><td>Imprint</table>",
    "line breaks": f"""<div>{NAV_LINKS_HTML}</div>
        <div><h2>{TITLE}</h2>{FIRST_PARAGRAPH}<br><br>Yes.<br> <br>{SECOND_PARAGRAPH}</div>""",
    "long comments": f"""<div class="post"><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
        <div id="userComments"><article>{COMMENTS_HTML}</article></div>""",
    "furniture inside": f"""<div class="cookie-notice">{COMMENTS_HTML}</div><article><h1>{TITLE}</h1>
        <p>{FIRST_PARAGRAPH}</p><div class="ad">Buy boats.</div><p>Yes.</p><form><p>Your name</p></form>
        <div>{NAV_LINKS_HTML}</div><p hidden>Unseen</p><p>{SECOND_PARAGRAPH}</p></article>""",
    "split in parts": f"""{NAV_LINKS_HTML}<div><div class="part"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div class="part"><p>Yes.</p></div><div>{NAV_LINKS_HTML}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "misleading wrappers": f"""<form><div class="has-sidebar"><div><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
        <div class="sidebar">About us</div></div></form>""",
    "main only": f"""<div>Cheap boats for sale.</div><main><h1>{TITLE}</h1><div><p>{FIRST_PARAGRAPH}</p></div>
        <p>Yes.</p>{NAV_LINKS_HTML}<p>{SECOND_PARAGRAPH}</p></main><p>Made by us.</p>""",
    "nested comment": f"<article><h1>{TITLE}</h1>{ARTICLE_HTML}<article>{COMMENTS_HTML}</article></article>",
    "teaser articles": f"""<div><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
        <div><article><a href="/">Next story</a> A short teaser.</article></div>""",
    "names run together": f"""<div class="cookiebar">{COMMENTS_HTML}</div><div><h1>{TITLE}</h1>{ARTICLE_HTML}
        <div class="adbox">Buy boats.</div><ol class="commentlist"><li>{COMMENTS_HTML}</ol></div>
        <div id="rightsidebar">{COMMENTS_HTML}</div>""",
    "comments known by their heading": f"""<main><h1>{TITLE}</h1>{ARTICLE_HTML}
        <section> <h2>30 <b>Comments</b></h2>{COMMENTS_HTML}</section></main>""",
    "comments without a wrapper": f"""<div><h1>{TITLE}</h1>{ARTICLE_HTML}<h2>Reader comments (31)</h2>
        Loose words.<h3>A reader</h3>{COMMENTS_HTML}</div>""",
    "topics among the classes": f"""{NAV_LINKS_HTML}<div class="commentary tag-cookies category-social">
        <h2>{TITLE}</h2>{ARTICLE_HTML}</div>""",
    "states among the classes": f"""<div class="page has-sidebar comments-open">
        <div><h2>{TITLE}</h2>{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div></div>""",
    "whole page in a form": f"""<form><nav>{NAV_LINKS_HTML}</nav><div><h2>{TITLE}</h2>{ARTICLE_HTML}</div>
        <footer>Imprint</footer></form>""",
}


def main_text(source):
    return ParsedPage(source).main_text()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Site</title><style>p{}</style><script>var t="</p><p>x";</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a&amp;b\n\t&lt;p&gt; &#233;&#x1F600;&nbsp;&am </p>", "a&b <p> é😀 &am"),
        (
            "<p>un<b>bro</b>ken <a href=/>link</a><br>on<p>next",
            "unbroken link on\n\nnext",
        ),
        ("<p><b>open<p>two<!-- <p>no --><![endif]></i></div>", "open\n\ntwo"),
        (
            "<article>a<ul><li>b<li>c</ul><blockquote><p>d</blockquote>e",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        ('<p title="a>b">1 < 2</p><p>cut <a href="', "1 < 2\n\ncut"),
        (
            "<p>seen<svg><text>no</text></svg><span style='display: none'>no</span>",
            "seen",
        ),
        ("just text &amp", "just text &"),
        (f"<nav>Menu</nav>{NAV_LINKS_HTML}<footer>Imprint</footer>", ""),
        ("<script>never closed <p>text", ""),
        ("<form><h2>Sign in</h2><p>Give us your name.</p></form>", ""),
        ("<article><h1>Comments</h1><p>On style.", "Comments\n\nOn style."),
        (
            "<article><p>a<h2>Comments</h2><p>b<h2>Loops</h2>",
            "a\n\nComments\n\nb\n\nLoops",
        ),
        ("<article><p>a<h2>Comments on tides</h2><p>b", "a\n\nComments on tides\n\nb"),
    ],
)
def test_handles_markup_edge_cases(source, text):
    assert main_text(source) == text


def test_composite_density_matches_formula():
    node = ElementStats(chars=90, link_chars=10, tags=4, link_tags=1)
    body = ElementStats(200, 50)
    base = math.log(90 / 80 * 10 + 50 / 200 * 90 + math.e)
    assert composite_density(node, body) == pytest.approx(
        90 / 4 * math.log(90 / 10 * 4, base)
    )


def test_handles_deeply_nested_long_and_malformed_pages():
    assert main_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert main_text("<p>Again.</p>" * 30_000) == "\n\n".join(["Again."] * 30_000)
    parts = [
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<a href=x>",
        "</a>",
        "<h1>",
        "<li>",
        "<td>",
    ]
    parts += ["<nav>", "</nav>", "<table>", "<script>", "</script>", "<b>", "</b>"]
    parts += [
        "<article>",
        "<main>",
        "<br>",
        "<!",
        "<![",
        "<",
        ">",
        "&#",
        "&#0;",
        "word ",
        "\x00",
    ]
    for source in random_concatenations(1, parts, 3_000, 25):
        assert not re.search(r"^\s|\s$|  |\n\n\n", main_text(source))


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(page_texts(spark, sample)) == sorted(expected)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [(0, None), (1, ""), (2, "<p>a"), (2, "<p>a")]
    pages = create_literal_df(spark, "page_id bigint, html string", rows).withColumn(
        "text", lit(1)
    )
    assert column_by_id(extract_main_text(pages), "text", "page_id") == [
        "",
        "",
        "a",
        "a",
    ]
    assert "Exchange" not in physical_plan(extract_main_text(pages))
    assert collect_records(extract_main_text(pages.limit(0))) == []
