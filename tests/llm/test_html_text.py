"""Tests for HTML main-text extraction. All pages are synthetic, some with deliberately malformed markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwise.llm import queries
from basketwise.llm.html_text import (
    extract_main_text,
    parse_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, table, with_clashing_columns

BLOCKS = ["A title", prose(80, 1), "Short.", prose(50, 2), prose(60, 3), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(2, n)}</a>' for n in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><div><a href="/u">reader</a></div><p>{prose(40, n)}</p></div>'
    for n in range(4)
)
HEADLINE, LEAD, *REST = re.findall("<.*?</.*?>", ARTICLE_HTML)
BODY = "".join(REST)
LONG = f"<p>{prose(300, 7)}</p><p>{prose(300, 8)}</p>"
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<aside>{prose(200, 4)}"
    f"</aside></article><section>{COMMENTS_HTML}</section></main><footer>{prose(30, 5)}</footer>",
    "class names": f'<div class="cookie-notice">{prose(90, 4)}</div><div class="post">{ARTICLE_HTML}<div class="topAd">Buy'
    f'</div></div><div id="comments"><article><p>{prose(400, 5)}</article></div><form><p>{prose(20, 6)}</form>',
    "no hints": f"<div>{MENU_HTML}</div><div>{prose(8, 4)}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>{COMMENTS_HTML}</div>"
    f"<div><span>&copy;</span> <span>{prose(5, 5)}</span></div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}<tr><td><small>{prose(9, 4)}</small></table>",
    "wrapped whole": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{prose(50, 4)}</div>',
    "a block each": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{MENU_HTML}</div>",
    "links inside": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}{MENU_HTML}</article>",
    "longer remarks in a list": f"<div>{ARTICLE_HTML}</div><div><ol>{f'<li><i>reader</i><p>{prose(70, 4)}' * 8}</ol></div>",
    "one longer remark": f'<div>{ARTICLE_HTML}</div><div><div><a href="/u">reader</a></div><div>{LONG}</div></div>',
    "a longer legal text": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>{LONG}</div>",
    "remarks as articles": f"<article>{ARTICLE_HTML}</article><section>{f'<article>{LONG}</article>' * 3}</section>",
    "nested articles": f"<article>{ARTICLE_HTML}{f'<article><p>{prose(30, 4)}</article>' * 3}</article>",
    "remarks under a heading": f"<article>{ARTICLE_HTML}<section><h2>2 Comments</h2>{LONG}</section></article>",
    "teasers beside it": f"<main><article>{ARTICLE_HTML}</article><article><h2>Next</h2><p>{prose(90, 4)}</article></main>",
    "parted by an advert": f'<div><div class="a1">{HEADLINE}{LEAD}</div><div class="q7"><a href="/b">Buy this</a></div>'
    f'<div class="a1">{BODY}</div></div>',
    "adverts inside": f'<article>{HEADLINE}{LEAD}<div class="adslot">Buy this</div>{BODY}</article>',
    "in plain parts": f"<div>{MENU_HTML}</div><div><div>{HEADLINE}{LEAD}{REST[0]}</div><div>{''.join(REST[1:])}</div></div>",
    "a standfirst": f'<div>{MENU_HTML}</div><div class="a">{HEADLINE}{LEAD}</div><div class="b">{BODY}</div>',
    "a body within": f"<div>{MENU_HTML}</div><div>{HEADLINE}{LEAD}<div>{BODY}</div></div><div>{MENU_HTML}</div>",
    "descriptive classes": f'{HEADLINE}<div class="post has-comments category-social tag-cookies">{LEAD}{BODY}</div>',
    "a header by class": f'<header>{MENU_HTML}</header><div class="post-header">{HEADLINE}</div><div>{LEAD}{BODY}</div>',
    "a header by tag": f"<header><h1>Site</h1></header><div><header>{HEADLINE}</header>{LEAD}{BODY}</div>",
    "an unmarked masthead": f"<div><h1>Site</h1></div><div>{ARTICLE_HTML}</div>",
    "a plain sidebar": f"<div><div>{ARTICLE_HTML}</div><div><h3>About us</h3>{LONG}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Not this</title><script>a = "<p>nor this</p>"</script><body>'
    assert parse_main_text(head + LAYOUTS[layout]) == " ".join(BLOCKS)


def test_uses_subheading_matching_page_title_as_headline():
    page = f"<title>A title | Me</title><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>{MENU_HTML}</div><div>{LONG}</div>"
    assert parse_main_text(page) == " ".join(BLOCKS)


def test_prefers_single_paragraph_article_over_longer_comments():
    page = f"<div>{MENU_HTML}</div><div>{HEADLINE}<p>{prose(15, 1)}</div><div>{COMMENTS_HTML}</div><div>{prose(30, 4)}</div>"
    assert parse_main_text(page) == f"{BLOCKS[0]} {prose(15, 1)}"


@pytest.mark.parametrize("words", [10, 400])
def test_extracts_introduction_and_sections_regardless_of_length(words):
    sections = [
        ("First", prose(words, 4), prose(40, 5)),
        ("Second", prose(words, 6), prose(40, 7)),
    ]
    sections_html = "".join(
        "<section><h2>{}</h2><p>{}<p>{}</section>".format(*section)
        for section in sections
    )
    page = f"<div>{MENU_HTML}</div><div>{HEADLINE}{LEAD}{sections_html}</div><div>{MENU_HTML}</div>"
    assert parse_main_text(page) == " ".join([*BLOCKS[:2], *sections[0], *sections[1]])


def test_falls_back_to_threshold_for_page_without_containers():
    body = [prose(70, seed) for seed in range(3)]
    page = f"<p><i><b>Hi</b></i>{MENU_HTML}{''.join(f'<p>{block}' for block in body)}{MENU_HTML}<p><i>Bye</i>"
    assert parse_main_text(page) == " ".join(body)


def test_handles_entities_inline_markup_and_whitespace():
    page = "<article><p>A&amp;B&nbsp;&#x41;<b>o</i>ld\n\t &lt;p&gt;<br>x<!-- no --><span hidden>no</span><p><a href=x>y"
    assert parse_main_text(page) == "A&B Aold <p> x y"


def test_boilerplate_filter_ignores_heading_ids():
    assert (
        parse_main_text(
            '<article><p>One</p><h2 id="related-work">Two</h2><p id="related">No</article>'
        )
        == "One Two"
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.eye(7)[3], 1.0).round(2).tolist() == [
        0,
        0.05,
        0.24,
        0.4,
        0.24,
        0.05,
        0,
    ]
    assert two_means_threshold(np.array([9, 0, 1, 7, 2, 8.0])) == 7


TAGS = "<p> </p> <div> </div> <b> </b> <li> <td> <tr> </tr> <article> <main> <nav> <h1> <svg> </svg> <br> <![x <!-- <"
TAGS += " <header> </header> <section> </section> <h2> Comments <title> </title>"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*TAGS.split(), "<a href=x>", "<i role=main>", "word ", "&#x110000;"]
        ),
        max_size=30,
    )
)
def test_handles_malformed_markup(fragments):
    text = parse_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_full_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in queries.read_corpus_table(spark, data_dir, "pages").collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_handles_edge_case_rows_and_empty_table(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article>" + "<p><b>word" * 20_000, " ".join(["word"] * 20_000)),
    ]
    pages = with_clashing_columns(
        table(spark, "html string, text string", [(page, "old") for page, _ in cases])
    )
    assert_same_rows(extract_main_text(pages).select("html", "text"), cases)
    assert extract_main_text(pages.limit(0)).collect() == []
