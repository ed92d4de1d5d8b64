"""Main text of pages whose wrappers are named after furniture."""

from __future__ import annotations

import time

import pytest

from waterline.llm import html_text

BODY = "The report of the year is in and it was good for all of us, as the board said on the day."


@pytest.mark.parametrize("wrapper", ["class='layout has-sidebar'", "id=content-sidebar-wrap"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_an_article_in_a_wrapper_named_after_its_sidebar_is_text(wrapper, tag):
    page = f"<div {wrapper}><{tag}><p>{BODY}</p></{tag}><div class=sidebar><p>{BODY} Aside.</p></div></div>"
    assert html_text.main_text(page) == BODY


def test_articles_in_comments_and_furniture_stay_out():
    reply = f"<article><p>{BODY} Reply.</p></article>"
    page = (f"<article><p>{BODY}</p><div class=related>{reply}</div></article>"
            f"<div id=comments>{reply}</div><aside>{reply}</aside>")
    assert html_text.main_text(page) == BODY


def test_a_page_without_an_article_in_a_wrapper_named_after_its_sidebar_is_text():
    page = (f'<div class="layout has-sidebar"><div class="content"><h1>Title</h1><p>{BODY}</p></div>'
            f'<div class="sidebar"><p>{BODY} Aside.</p></div></div><div class="site-footer">Imprint</div>')
    assert html_text.main_text(page) == f"Title\n\n{BODY}"


def test_sections_that_only_sound_like_furniture_stay():
    page = (f'<article><p>{BODY}</p><div class="social-history"><h2>Social history</h2><p>{BODY} One.</p></div>'
            f'<section id="search-for-truth"><p>{BODY} Two.</p></section><div class="share-buttons">Send</div></article>')
    assert html_text.main_text(page) == f"{BODY}\n\nSocial history\n\n{BODY} One.\n\n{BODY} Two."


def test_a_linked_paragraph_stays_and_a_list_of_links_goes():
    link = "<a href='/x'>The whole paragraph is one link to the report</a>"
    page = f"<article><p>{BODY}</p><p>{link}</p><p>{BODY} End.</p><ul><li>{link}</li><li>{link}</li></ul></article>"
    assert html_text.main_text(page) == f"{BODY}\n\nThe whole paragraph is one link to the report\n\n{BODY} End."


def test_broken_tags_leave_no_markup_and_cost_little():
    page = f'<article><p class="x>{BODY}</p><p title="a > b">Short &amp; sweet</p></article>'
    assert html_text.main_text(page) == f"{BODY}\n\nShort & sweet"
    start = time.process_time()
    for part in ("<a ", "<div>", "</section><div>", "<p title='", '<b "', "<script ", "<!x "):
        html_text.main_text(f"<article><p>{BODY}</p>{part * 80_000}")
    assert time.process_time() - start < 20


def test_odd_rows(spark):
    rows = [(1, "u", f"<p>{BODY}</p>", 5), (1, "u", f"<p>{BODY}</p>", 5), (None, None, None, 0), (2, "u", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long")
    got = html_text.extract_main_text(pages).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "u", BODY, len(BODY))] * 2 + [(None, None, "", 0), (2, "u", "", 0)], key=str)
    assert html_text.extract_main_text(pages.limit(0)).collect() == []
