"""Article extraction on small pages written for these tests."""

import pytest

from geoweft.llm.html import extract_pages, main_text

LONG = "The keeper of the old lighthouse wrote in his book that the ships had all come home before the storm reached the coast."
OTHER = "In the morning the people of the village went down to the harbour to see what was left of the boats and the nets."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad 1 --><div class="ad">Buy now, it is cheap.</div>
    <article><header><h1>The storm</h1></header><p><b>{LONG}<br><p>Short one.</p><p>{OTHER} &amp; more&nbsp;&lt;b&gt;
    text</p><form>Your name <button>Send</button></form><div class="comments"><p>{LONG}</p></div></article>
    <aside>{OTHER}</aside><div id="cookie-notice">{LONG}</div><footer>&copy; {OTHER}</footer></body></html>"""
    assert main_text(page) == f"The storm\n\n{LONG}\n\nShort one.\n\n{OTHER} & more <b> text"


def test_page_without_an_article_element():
    page = f"""<div class="menu"><a href="/">Start</a> | <a href="/x">More</a></div><div><h1>Title</h1><p>{LONG}</p><p>A short line.</p>
    <p>{OTHER}</p></div><div><a href="/1">One link to another page of this site</a></div><div class="footer">Imprint</div>"""
    assert main_text(page) == f"Title\n\n{LONG}\n\nA short line.\n\n{OTHER}"


@pytest.mark.parametrize(
    "element",
    [
        'article class="post category-social"',
        'article class="share"',
        'div class="content has-sidebar"',
        'div class="post comments-open" id="post-12"',
        'main class="no-comments"',
        'main id="search"',
    ],
)
def test_names_that_only_describe_an_article(element):
    tag = element.split()[0]
    page = f"""<div class="site-header">{OTHER}</div><{element}><p>{LONG}</p><ol class="comment-list"><li>{OTHER}</li></ol></{tag}>
    <div class="sidebar widget-area">{OTHER}</div><div id="site-footer">{OTHER}</div>"""
    assert main_text(page) == LONG
    assert main_text(f'<div class="widget"><main><p>{LONG}</p></main></div>') == LONG
    assert main_text(f'<article><p>{LONG}</p></article><div class="comments"><article class="comment">{OTHER}</article></div>') == LONG


def test_low_stop_word_density_and_broken_markup():
    junk = "THTHER!! ONERSTAN!! ONING!! " * 8
    assert main_text(f"<nav><a href='/x'>x</a></nav><article><h1>T</h1><p>{junk}") == f"T\n\n{junk.strip()}"
    assert main_text("a < b <article><p>5 < 6 and 7 > 3</p><!-- open") == "5 < 6 and 7 > 3"
    assert main_text("Only a few words") == "Only a few words"
    assert main_text(None) == main_text("") == main_text("<script>x") == ""


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<h1 class="main-title">The storm</h1><div><p>{LONG}</p><p>{OTHER}</p></div>', f"The storm\n\n{LONG}\n\n{OTHER}"),
        (f'<div><p class="promo">Buy now<p>{LONG}<p>{OTHER}</div>', f"{LONG}\n\n{OTHER}"),
        (f'<ul><li class="share">Send<li>{LONG}<li><b>{OTHER}</ul>', f"{LONG}\n\n{OTHER}"),
        (f'<div class="share"><span>Send</span> it <ul><li>on</li></ul> now</div><p>{LONG}</p>', LONG),
        (f"<table><tr><td class=ad>Buy<td>{LONG}<tr><td>{OTHER}</table>", f"{LONG}\n\n{OTHER}"),
        (f"<p title=it's>{LONG}</p><p title='it is'>{OTHER}</p>", f"{LONG}\n\n{OTHER}"),
        (f'<p title="a > b">{LONG}</p><p data-x="never closed>{OTHER}</p>', f"{LONG}\n\n{OTHER}"),
        (f'<div id="main"><p>{LONG}</p></div><div>{OTHER}</div>', LONG),
        (f'<div id="main">A short introduction</div><div><p>{LONG}</p><p>{OTHER}</p></div>', f"A short introduction\n\n{LONG}\n\n{OTHER}"),
    ],
)
def test_articles_are_not_lost(page, text):
    assert main_text(page) == text


def test_unclosed_tags_take_linear_time():
    assert main_text("<p " + "a=\"b\" " * 50_000) is not None
    assert main_text(("<div><b>" + LONG) * 2_000).count(LONG) == 2_000


def test_table_with_odd_rows(spark):
    rows = [(1, None, None, "clash"), (1, "u", "", None), (None, "u", f"<p>{LONG}é😀</p>", None), (2, "v", f"<p>{LONG}</p>" * 2000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.n_chars, len(r.text)) for r in extract_pages(pages).collect())
    assert got == [(0, len(LONG) + 2, len(LONG) + 2), (1, 0, 0), (1, 0, 0), (2, 2000 * len(LONG) + 3998, 2000 * len(LONG) + 3998)]
    assert extract_pages(pages.limit(0)).count() == 0
