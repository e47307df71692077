"""Main texts of small pages, made up for these tests, and of example pages the classifier has not seen."""

import pytest

from wearspark.llm import page_text
from wearspark.llm.example_pages import example_pages

LONG = "A paragraph of the article that has more than enough words to be read as running text by anyone."


@pytest.fixture(scope="module")
def tree():
    return page_text.train()


@pytest.mark.parametrize(("page", "text"), [
    ("Only a short line here.", ["Only a short line here."]),
    ("<nav><a href='/'>home</a></nav><p>Only a short line here.</p><footer>us</footer>", ["Only a short line here."]),
    (f"<body class='has-sidebar'><p>{LONG}</p><p>Short.</p></body>", [LONG, "Short."]),
    (f"<article><p>{LONG}</p><article class='comment-body'><p>I agree. {LONG}</p></article></article>", [LONG]),
    (f"<article><p>{LONG}</p></article><aside><article><p>Buy it. {LONG}</p></article></aside>", [LONG]),
    (f"<div class='entry-header'><h1>Title</h1></div><p>{LONG}</p>", ["Title", LONG]),
    (f"<html><head><title>t</title><meta charset='utf-8'><p>{LONG}</p><p>Yes.</p>", [LONG, "Yes."]),
    (f"<body><form><div><p>{LONG}</p><p>So be it.</p><p>{LONG}</p></div></form></body>", [LONG, "So be it.", LONG]),
    (f"<article><div>By me</div><p>{LONG}</p><div>The end.</div></article>", ["By me", LONG, "The end."]),
    (f"<article><p>one <button>press<p>it</p></button>&amp; two</p><div><select>no end</div>{LONG}</article>", ["one & two", LONG]),
    (f"<nav><a href='/'>never closed</a><article><p>{LONG}</p></article>", [LONG]),
    ("<title>no end", []),
])
def test_pages_of_many_shapes(tree, page, text):
    assert page_text.main_text(page, tree) == "\n\n".join(text)


def test_the_same_short_line_is_judged_by_its_neighbours(tree):
    links = "<ul>" + "<li><a href='/'>go there</a></li>" * 4 + "</ul>"
    among_links = f"{links}<p>Follow us</p>{links}<h1>Title</h1><p>{LONG}</p>"
    assert page_text.main_text(among_links, tree) == f"Title\n\n{LONG}"
    assert "Follow us" in page_text.main_text(f"<p>{LONG}</p><p>Follow us</p><p>{LONG}</p>", tree)


def test_unseen_example_pages(tree):
    blocks = [page_text.read_blocks(page) for page in example_pages(200, seed=5)]
    found = [(b.keep, page_text.predict(tree, row))
             for page in blocks for b, row in zip(page, page_text.describe(page).tolist(), strict=True)]
    assert sum(keep == said for keep, said in found) >= 0.99 * len(found)


def test_a_very_long_page_and_deep_nesting(tree):
    assert page_text.main_text(f"<article>{f'<p>{LONG}</p>' * 20000}</article>", tree).count(LONG) == 20000
    assert page_text.main_text(f"{'<div>' * 5000}{LONG}", tree) == LONG
