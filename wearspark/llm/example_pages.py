"""Labelled example pages, made up by rule for training the block classifier.

Blocks inside an element with the attribute ``keep`` belong to the main text.
Only lengths, links and elements matter to the classifier, so every word is "word".
"""

from __future__ import annotations

from random import Random


def _words(count: int) -> str:
    return " ".join(["word"] * count)


def _links(random: Random, element: str) -> str:
    """A row of links, each a block of its own unless the element is empty."""
    opened, closed = (f"<{element}>", f"</{element}>") if element else ("", " ")
    return "".join(f"{opened}<a href='/'>{_words(random.randint(1, 9))}</a>{closed}" for _ in range(random.randint(3, 8)))


def _menu(random: Random) -> str:
    return random.choice([
        "", f"<nav><ul>{_links(random, 'li')}</ul></nav>", f"<div>{_links(random, '')}</div>", f"<ul>{_links(random, 'li')}</ul>",
        f"<header><p>{_words(4)}</p>{_links(random, '')}</header>",
        f"<ul>{_links(random, 'li')}</ul><p>{_words(random.randint(1, 7))}</p><ul>{_links(random, 'li')}</ul>", f"<table><tr>{_links(random, 'td')}</tr></table>",
    ])


def _beside(random: Random) -> str:
    """Adverts, notices, sidebars and reader comments, which can be as long as an article."""
    name = random.choice(["ad", "cookie-notice", "sidebar", "comments", "newsletter"])
    text = f"<p>{_words(random.randint(2, 90))}</p>" * random.randint(1, 3)
    return random.choice(["", f"<div class='{name}'>{text}</div>", f"<aside>{text}</aside>"])


def _article(random: Random) -> str:
    """Headings, paragraphs of every length, lists and quoted links; sometimes one short line alone."""
    if random.random() < 0.1:
        return f"<div>{_words(random.randint(2, 12))}</div>"
    parts = [f"<h1>{_words(random.randint(1, 14))}</h1>"] if random.random() < 0.7 else []
    for _ in range(random.choice([1, 1, 2, 4, 7, 10])):
        words = random.choice([random.randint(1, 7), random.randint(8, 30), random.randint(20, 120), random.randint(20, 120)])
        parts.append(random.choice([
            f"<p>{_words(words)}</p>", f"<p>{_words(words)}</p>", f"<p>{_words(words)} <a href='/'>{_words(3)}</a></p>",
            f"<div>{_words(words + 12)}</div>", f"<h2>{_words(random.randint(1, 8))}</h2><p>{_words(words)}</p>",
            f"<ul><li>{_words(words)}</li><li>{_words(random.randint(1, 12))}</li></ul>",
        ]))
    return "".join(parts)


def _end(random: Random) -> str:
    """What follows an article: more links, buttons without links, lines about the site."""
    return random.choice([
        "", f"<footer><p>{_words(random.randint(2, 40))}</p></footer>", f"<ul>{_links(random, 'li')}</ul>",
        f"<div>{_links(random, '')}</div><div>{_words(random.randint(1, 6))}</div>", f"<div>{_words(random.randint(1, 8))}</div>",
        f"<p>{_words(random.randint(1, 4))}</p><ul>{_links(random, 'li')}</ul><p>{_words(random.randint(1, 7))}</p>",
        f"<div>{_words(2)} <a href='/'>{_words(random.randint(3, 6))}</a></div>",
    ])


def example_pages(count: int = 400, seed: int = 11) -> list[str]:
    """Pages whose article has a landmark or none, between other parts of a page; the same pages for the same arguments."""
    random = Random(seed)
    pages = []
    for _ in range(count):
        text = _article(random)
        last = random.choice(["", f"<p><a href='/'>{_words(5)}</a></p>", f"<div>{_words(random.randint(1, 9))}</div>"])
        body = random.choice([
            f"<article keep>{text}{last}</article>", f"<article keep>{last}{text}{last}</article>",
            f"<main><div keep>{text}</div>{random.choice(['', '<ul>' + _links(random, 'li') + '</ul>'])}</main>",
            f"<div keep>{text}</div>", f"<div keep>{text}</div>", f"<table><tr><td keep>{text}</td></tr></table>",
        ])
        pages.append(_menu(random) + _beside(random) + body + _beside(random) + _end(random))
    return pages
