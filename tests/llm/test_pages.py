"""Main text of pages with faulty markup, comments and misleading names."""

from __future__ import annotations

import time

import pytest

from incidentlens.llm.html import extract_text, main_text
from tests.conftest import rows

ARTICLE = "<p>One sentence, with a comma.</p><p>Another one, here.</p>"
TEXT = "One sentence, with a comma. Another one, here."
# Made-up reader comments, longer than the article.
COMMENTS = "".join(f"<p>Comment {i}: I like this article a lot, thanks to you and to everybody "
                   "else who wrote it, really.</p>" for i in range(9))


@pytest.mark.parametrize("inside, text", [
    ("<p data-x=it's>Hi, you.</p>", "Hi, you."),
    ('<img alt="5" tall">', ""),
    ('<p title="a > b">Hi, you.</p>', "Hi, you."),
    ("<!--><p>Hi, you.</p><!-- <p>gone</p> -->", "Hi, you."),
    ("<svg/><p>Hi, you.</p>", "Hi, you."),
    ("<div class='related-work'>Others did this, too.</div>", "Others did this, too."),
    ("<p id=share-price>It fell.</p>", "It fell."),
    ("<p data-id=menu>Soup.</p>", "Soup."),
    ("<div class=ad>Buy this, now.</div>", ""),
    ("<div class=relatedPosts>Read this, too.</div>", ""),
])
def test_faulty_markup_and_names_inside_an_article(inside, text):
    page = f"<nav><a href=x>Home</a></nav><article>{inside}{ARTICLE}</article><p>it's</p>"
    assert main_text(page) == f"{text} {TEXT}".strip()


@pytest.mark.parametrize("page", [
    "<article>{0}</article><div class=comments>{1}</div>",
    "<div>{0}</div><div id=comments>{1}</div>",
    "<article>{0}</article><ol class=comment-list><li><article class=comment>{1}</article></ol>",
    "<article>{0}</article><article class='comment-body'>{1}</article>",
    "<form><div>{0}</div><section id=comments>{1}</section></form>",
    "<div>{0}</div><footer>{1}</footer>",
    "<div>{0}</div><aside>{1}</aside>",
])
def test_furniture_longer_than_the_article_goes(page):
    assert main_text(page.format(ARTICLE, COMMENTS)) == TEXT


def test_page_wide_forms_keep_their_article():
    notice = "<p>All rights reserved.</p>"
    assert TEXT in main_text(f"<form><article>{ARTICLE}</article></form>{notice}")
    assert TEXT in main_text(f"<form><div>{ARTICLE * 9}</div></form>{notice}")


@pytest.mark.parametrize("part", [
    "<div>", "<b>", "<div></x>", '<p a="b>', "<ul><li>", "<header>", "<div class=menu>", '<p =" ',
    "<font><p>", "<form>x", "<!--", "<", "<a b="])
def test_time_is_linear_in_broken_pages(part):
    started = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20


def test_tied_and_missing_pages(spark):
    tie = f"<div>{ARTICLE}</div><div>{ARTICLE}</div>"
    pages = spark.createDataFrame([(1, tie, "old"), (1, tie, "old")], "n int, html string, text string")
    assert rows(extract_text(pages)) == [(1, f"{TEXT} {TEXT}")] * 2
    assert rows(extract_text(pages.limit(0))) == []
