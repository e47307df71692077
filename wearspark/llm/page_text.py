"""Main text of web pages from flat text blocks and a small decision tree.

A page is read as a flat list of text blocks.  Each block is described by its word
count and link density, those of the blocks around it, its element, and the nearest
landmark.  A decision tree, trained on a table of labelled example pages, says which
blocks belong to the main text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from wearspark.llm.batches import add_column
from wearspark.llm.example_pages import example_pages

#: Elements whose content is never text of the page.
HIDDEN = frozenset("title script style noscript template svg iframe object canvas button select textarea".split())
#: Elements that end a text block where they begin and where they end.
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that end when another block of their kind begins without an end tag.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())
#: Elements that an end tag inside them doesn't reach beyond, unless it is their own.
ENCLOSING = frozenset("table td th template object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = frozenset("p li blockquote pre dd dt figcaption".split())

#: Landmarks around a block, from beside the article to inside it.
BESIDE, UNKNOWN, MAIN, ARTICLE = -1, 0, 1, 2
SIDE_ELEMENTS = frozenset("nav aside footer header form menu dialog".split())
#: Side elements that never hold an article; one that begins inside them shows a missing end tag.
WITHOUT_ARTICLES = frozenset("nav header form menu".split())
#: Words in class, id or role that mark text beside the article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that turn a name into a remark on the page or its subject: has-sidebar, comments-open, tag-cookies.
REMARKS = frozenset("has with without no open closed category tag type format status layout".split())
#: Words of the article itself, whose header holds its title and whose sidebar stands next to it.
ARTICLE_WORDS = frozenset("article content entry page post story".split())
_NAME_PARTS = re.compile(r"[a-z]+")


def names_side(name: str) -> bool:
    """Whether one class, id or role names something beside the article."""
    parts = _NAME_PARTS.findall(name.lower())
    found = SIDE_WORDS.intersection(parts)
    if not found or REMARKS.intersection(parts):
        return False
    return not (found <= {"header", "sidebar"} and parts[0] in ARTICLE_WORDS)


@dataclass
class Element:
    tag: str
    region: int
    hidden: bool
    keep: bool


@dataclass
class Block:
    text: str
    words: int
    link_words: int
    kind: int
    region: int
    keep: bool


class BlockReader(HTMLParser):
    """Collects the text blocks of a page with the landmark around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", UNKNOWN, False, False)]
        self.pieces: list[str] = []
        self.links = self.link_words = 0

    def end_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            inside = next((e for e in reversed(self.open) if not e.hidden), self.open[0])
            kind = 2 if inside.tag in HEADINGS else int(inside.tag in PROSE)
            self.blocks.append(
                Block(" ".join(words), len(words), min(self.link_words, len(words)), kind, inside.region, inside.keep))
        self.pieces, self.link_words = [], 0

    def _region(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        around = self.open[-1].region
        if tag in ("html", "body"):
            return around
        if tag == "main":
            return MAIN
        read = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        names = [part for name, value in attrs if name in read for part in (value or "").split()]
        if any(map(names_side, names)):
            return BESIDE
        if tag == "article":
            missed_end = next((e.tag for e in self.open if e.region == BESIDE), "") in WITHOUT_ARTICLES
            return ARTICLE if around != BESIDE or missed_end else BESIDE
        if tag == "header" and (around > UNKNOWN or any("header" in name.lower() for name in names)):
            return around
        if tag == "form" and self.open[-1].tag in ("", "html", "body"):  # may hold the whole page
            return around
        return BESIDE if tag in SIDE_ELEMENTS else around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inside = self.open[-1]
        if tag in HIDDEN or inside.hidden:
            if tag in HIDDEN or tag in BLOCKS and tag not in VOID:
                self.open.append(Element(tag, inside.region, True, False))
            return
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.pieces.append("\n")
        if tag not in BLOCKS:
            return
        self.end_block()
        if tag in VOID:
            return
        if inside.tag == "p" or tag in SELF_CLOSING and inside.tag == tag:
            self.open.pop()
        keep = self.open[-1].keep or any(name == "keep" for name, _ in attrs)
        self.open.append(Element(tag, self._region(tag, attrs), False, keep))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" and not self.open[-1].hidden:
            self.links = max(0, self.links - 1)
        if tag not in BLOCKS and tag not in HIDDEN:
            return
        if not self.open[-1].hidden and tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                if self.open[-1].hidden and not self.open[at].hidden:  # a hidden element was never closed
                    self.end_block()
                del self.open[at:]
                break
            if self.open[at].tag in ENCLOSING and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.pieces.append(data)
            if self.links:
                self.link_words += len(data.split())


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


#: How many blocks on either side are searched for running text.
NEAR = 3


def describe(blocks: list[Block]) -> np.ndarray:
    """One row a block: landmark, element, words and link density, then those of its neighbours.

    The neighbours are the blocks before and after it that no landmark puts beside the
    article (0 where there is none), and the longest run of unlinked words in the ``NEAR``
    blocks on either side.
    """
    own = np.array([(b.region, b.kind, b.words, b.link_words / b.words) for b in blocks], dtype=float).reshape(-1, 4)
    inner = np.flatnonzero(own[:, 0] != BESIDE)
    texts = np.vstack([np.zeros((NEAR, 2)), own[inner, 2:], np.zeros((NEAR, 2))])
    unlinked = texts[:, 0] * (1 - texts[:, 1])
    before = np.searchsorted(inner, np.arange(len(own))) + NEAR - 1
    after = np.searchsorted(inner, np.arange(len(own)), side="right") + NEAR
    near = np.max([unlinked[at + step] for at, way in ((before, -1), (after, 1)) for step in range(0, way * NEAR, way)], axis=0)
    return np.column_stack([own, texts[before], texts[after], near])


Tree = tuple[int, float, "Tree", "Tree"] | bool


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> Tree:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it) or a leaf."""
    if depth == 0 or labels.all() or not labels.any():
        return bool(labels.mean() >= 0.5)
    best: tuple[float, int, float] | None = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            score = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or score < best[0] - 1e-12:
                best = score, feature, float(threshold)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold = best
    low = rows[:, feature] <= threshold
    return (feature, threshold, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def predict(tree: Tree, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def train(pages: list[str] | None = None) -> Tree:
    """The block classifier of labelled pages, by default of the built-in examples."""
    found = [read_blocks(page) for page in (example_pages() if pages is None else pages)]
    return grow_tree(np.vstack([describe(b) for b in found]), np.array([b.keep for blocks in found for b in blocks]))


def main_text(html: str | None, tree: Tree) -> str:
    """Blocks of the main text in page order, with an empty line between them."""
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    return "\n\n".join(b.text for b, row in zip(blocks, describe(blocks).tolist(), strict=True) if predict(tree, row))


def extract(pages: DataFrame, html: str = "html", text: str = "text", examples: list[str] | None = None) -> DataFrame:
    """Add the main text of each page.

    Null, empty and text-free pages give an empty text.  Pages cut off anywhere are
    read as far as they go.  A column already named like ``text`` is replaced.
    """
    tree = train(examples)

    return add_column(pages, html, text, StringType(), lambda values: [main_text(page, tree) for page in values])
