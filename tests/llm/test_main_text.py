"""Main text of pages that don't mark their article."""

from __future__ import annotations

import time

from swaplake.llm.main_text import main_text

LONG = "A sentence of the article, long enough to count; it goes on for a while. " * 5


def test_lists_quotes_tables_and_sections_of_a_plain_page_stay():
    page = f"""<html><body><div class="menu"><a href=/>Home</a></div>
    <div><ul><li><a href=/a>First topic</a><li><a href=/b>Second topic</a></ul></div>
    <div class="text"><h1>Title</h1>{f"<p>{LONG}</p>" * 20}
    <ul><li>One</li><li><a href=/c>Two, linked</a></li><li>Three, plain</li></ul>
    <blockquote><p>Quoted.</p></blockquote><table><tr><td>Cell</td></tr></table>
    <div class="part"><h2>Section</h2><p>Short end.</p></div><p><a href=/d>A reference</a></p></div>
    <div>Made with care</div></body></html>"""
    assert main_text(page).split("\n") == [
        "Title", *[LONG.strip()] * 20, "One", "Two, linked", "Three, plain", "Quoted.", "Cell",
        "Section", "Short end.", "A reference"]


def test_sections_of_unequal_length_share_a_root():
    page = f"""<body><div class="text"><div class="a">{f"<p>{LONG}</p>" * 20}</div>
    <div class="b"><p>{LONG}</p></div><section><p>Short end.</p></section></div></body>"""
    assert main_text(page).split("\n") == [*[LONG.strip()] * 21, "Short end."]


def test_linked_items_of_an_article_stay():
    page = f"""<body><article><p>{LONG}</p><p><a href=/a>A reference</a></p>
    <ul><li><a href=/b>Linked</a></li><li>An item without a link</li></ul></article></body>"""
    assert main_text(page).split("\n") == [
        LONG.strip(), "A reference", "Linked", "An item without a link"]


def test_names_that_mention_furniture_do_not_decide_alone():
    page = f"""<body><nav>Menu</nav><div class="content has-sidebar"><div class="article-header"><h1>Title</h1></div>
    {f"<p>{LONG}</p>" * 3}<section class="legal-history"><p>{LONG}</p></section>
    <div class="social-links"><p>Follow us</p></div><div class="user-comments"><p>{LONG}</p></div></div>
    <div class="site-header">Name</div></body>"""
    assert main_text(page).split("\n") == ["Title", *[LONG.strip()] * 4]


def test_deep_pages_take_time_in_proportion():
    started = time.process_time()
    found = main_text("".join(f"<div>Line {k}, of many.</x>" for k in range(20_000)))
    assert time.process_time() - started < 5 and "Line 19999, of many." in found
