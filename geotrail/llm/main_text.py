"""The main text of web pages, from flat text blocks and a small decision tree.

A page is cut into blocks at its block-level elements. Each block is described
by its number of words, the share of them inside links, the same of the blocks
before and after it, and the kind of the nearest element around it that tells
what it is for: an article, or a menu, advert, form, comment and the like. A
decision tree learned from the labelled blocks below says which blocks are
article text. Where no element tells, long blocks and those between other text
are kept, and short ones over a list of links are taken for its heading.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import pieces

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|svg|title|iframe|select|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>[^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*)>
    | </?[a-z!?][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are no part of an article and hold none.
CLOSED = frozenset("nav footer aside button dialog menu".split())
MAIN = frozenset("article main".split())
#: Words in an element's class, id or role that tell what it is for, unless they say what a layout has or lacks.
NAMED = r"(?:^|[^a-z])(?<!\bhas[-_])(?<!\bwith[-_])(?<!\bno[-_])(?:%s)(?:[^a-z]|$)"
CLOSED_NAMES = re.compile(NAMED % r"ads?|advert\w*|sponsors?|promo\w*|comments?|disqus|respond|related|recommended|complementary|contentinfo", re.I)
#: These can also name a wrapper around the whole page, so an article inside counts.
OTHER_NAMES = re.compile(
    NAMED
    % r"sponsored|banner|sidebar|side-bar|menu|nav\w*|breadcrumbs?|footer|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|widget|pagination|pager|search|login|signup",
    re.I,
)
#: Names that say what an element lacks, or what a section of an article is about.
NO_NAMES = re.compile(r"""(?<![^\s"'])(?:[a-z-]+[-_]free|related[-_]works?)(?![^\s"'])""", re.I)
#: Blog software writes a post's own topics into its names.
POSTS = re.compile(r"""(?<![^\s"'])(?:hentry|post|page|article|entry)(?![^\s"'])""", re.I)
TOPICS = re.compile(r"""(?<![^\s"'])(?:tag|category|topic|type|format|status|series)[-_][^\s"']+""", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Zones while a page is read: where no article can begin, and in a form that may be around the whole page.
SHUT, FORM = -2, 2


class Block(NamedTuple):
    """Text between block-level tags; ``zone`` is 1 inside an article, -1 inside something else, 0 if nothing tells."""

    text: str
    words: int
    links: float
    zone: int


def zone_of(name: str, rest: str, around: int) -> int:
    """What an element makes of the zone around it: that of a block, ``SHUT`` or ``FORM``."""
    if around == SHUT or name in CLOSED:
        return SHUT
    named = NO_NAMES.sub(" ", " ".join(NAMES.findall(rest))) if "=" in rest and name not in ("body", "html") else ""
    if named and (name in MAIN or POSTS.search(named)):
        named = TOPICS.sub(" ", named)
    if named and CLOSED_NAMES.search(named):
        return SHUT
    if name in MAIN:
        return 1
    if name == "header" and around != 1 or named and OTHER_NAMES.search(named):
        return -1
    return {0: FORM, 1: -1}.get(around, around) if name == "form" else around


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order. A form tells nothing on a page without an article."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, int]] = []
    zone = link = at = 0

    def finish() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            n_links = len(html.unescape(" ".join(linked)).split())
            out.append(Block(" ".join(words), len(words), min(1.0, n_links / len(words)), zone))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if link:
                linked.append(text)

    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                link = 0 if tag["close"] else 1
            elif name == "br":
                parts.append(" ")
            continue
        finish()
        link = 0
        if tag["close"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    zone = open_[i][1]
                    del open_[i:]
                    break
        elif name not in EMPTY and name != "p":
            open_.append((name, zone))
            zone = zone_of(name, tag["rest"], zone)
    add(page[at:])
    finish()
    final = {SHUT: -1, FORM: -1 if any(b.zone == 1 for b in out) else 0}
    return [b._replace(zone=final[b.zone]) if b.zone in final else b for b in out]


def describe(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Zone, words and link share of each block, then words and link share of the blocks before and after it."""
    none = Block("", 0, 0.0, 0)
    around = [none, *blocks, none]
    return [(b.zone, b.words, b.links, a.words, a.links, c.words, c.links) for a, b, c in zip(around, around[1:], around[2:])]


#: Blocks of typical pages, labelled by hand: zone, words, links, words and links before, words and links after; 1 for article text.
LABELLED = [
    (1, 9, 0.0, 6, 0.0, 80, 0.0, 1), (1, 80, 0.0, 9, 0.0, 120, 0.0, 1), (1, 2, 0.0, 90, 0.0, 40, 0.0, 1), (1, 3, 0.0, 2, 0.0, 4, 0.0, 1),
    (1, 1, 0.0, 60, 0.0, 0, 0.0, 1), (1, 45, 0.3, 30, 0.0, 20, 0.1, 1), (1, 12, 1.0, 60, 0.0, 70, 0.0, 1), (1, 200, 0.05, 0, 0.0, 0, 0.0, 1),
    # lists of links inside an article
    (1, 2, 1.0, 70, 0.0, 1, 1.0, 0), (1, 1, 1.0, 2, 1.0, 1, 1.0, 0), (1, 1, 1.0, 1, 1.0, 0, 0.0, 0), (1, 3, 1.0, 0, 0.0, 2, 1.0, 0), (1, 2, 1.0, 3, 1.0, 4, 1.0, 0),
    (1, 4, 1.0, 2, 1.0, 90, 0.0, 0), (1, 3, 1.0, 45, 0.0, 5, 1.0, 0), (1, 5, 1.0, 3, 1.0, 3, 1.0, 0), (1, 3, 1.0, 5, 1.0, 60, 0.0, 0), (1, 2, 1.0, 2, 1.0, 2, 1.0, 0),
    (1, 1, 1.0, 1, 1.0, 12, 0.0, 0), (1, 2, 1.0, 4, 1.0, 33, 0.1, 0), (1, 2, 1.0, 25, 0.0, 3, 1.0, 0), (1, 1, 1.0, 90, 0.0, 2, 1.0, 0), (1, 4, 1.0, 15, 0.0, 2, 1.0, 0),
    # text around such lists, and links on lines of their own
    (1, 60, 0.0, 1, 1.0, 2, 1.0, 1), (1, 9, 0.0, 2, 1.0, 70, 0.0, 1), (1, 80, 0.1, 9, 0.0, 2, 1.0, 1), (1, 12, 0.0, 40, 0.0, 3, 1.0, 1), (1, 50, 0.0, 3, 1.0, 1, 1.0, 1),
    (1, 5, 0.0, 4, 1.0, 65, 0.0, 1), (1, 4, 0.0, 70, 0.0, 5, 1.0, 1), (1, 35, 0.2, 1, 1.0, 4, 1.0, 1), (1, 2, 0.0, 1, 1.0, 1, 1.0, 1), (1, 110, 0.0, 6, 1.0, 8, 0.0, 1),
    (1, 6, 1.0, 80, 0.0, 95, 0.0, 1), (1, 3, 1.0, 30, 0.0, 40, 0.0, 1), (1, 9, 1.0, 50, 0.1, 20, 0.0, 1), (1, 5, 1.0, 25, 0.0, 0, 0.0, 1),
    (1, 3, 1.0, 4, 0.0, 30, 0.0, 1), (1, 4, 1.0, 2, 0.0, 3, 0.0, 1), (1, 2, 1.0, 3, 0.0, 55, 0.0, 1),
    (1, 5, 0.0, 1, 1.0, 30, 0.0, 1), (1, 6, 0.4, 40, 0.1, 8, 0.0, 1), (1, 7, 1.0, 8, 0.0, 7, 0.0, 1), (1, 4, 0.0, 3, 1.0, 2, 1.0, 1),
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 2, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 6, 0.0, 1, 1.0, 9, 0.0, 0), (-1, 40, 0.0, 60, 0.0, 35, 0.0, 0),
    (-1, 120, 0.0, 30, 0.0, 90, 0.0, 0), (-1, 9, 0.0, 70, 0.0, 0, 0.0, 0), (-1, 25, 0.1, 4, 0.0, 3, 0.5, 0), (-1, 3, 0.0, 9, 0.0, 200, 0.0, 0),
    (0, 60, 0.0, 8, 0.0, 75, 0.0, 1), (0, 35, 0.1, 50, 0.0, 3, 0.0, 1), (0, 150, 0.0, 0, 0.0, 0, 0.0, 1), (0, 22, 0.0, 30, 0.0, 28, 0.0, 1),
    (0, 5, 0.0, 60, 0.0, 55, 0.0, 1), (0, 8, 0.0, 2, 1.0, 70, 0.0, 1), (0, 7, 0.0, 45, 0.0, 40, 0.1, 1), (0, 9, 0.0, 3, 0.0, 90, 0.0, 1),
    (0, 3, 1.0, 2, 1.0, 4, 1.0, 0), (0, 12, 0.9, 5, 1.0, 6, 1.0, 0), (0, 30, 0.8, 20, 0.7, 25, 0.9, 0), (0, 4, 0.0, 2, 1.0, 3, 1.0, 0),
    (0, 6, 0.0, 3, 0.0, 2, 0.0, 0), (0, 5, 0.2, 50, 0.0, 0, 0.0, 0), (0, 2, 1.0, 40, 0.0, 45, 0.0, 0), (0, 7, 0.0, 60, 0.0, 3, 1.0, 0),
]
#: Whole pages without an element that tells where the article is, labelled by hand: words, links, and 1 for article text.
PLAIN_PAGES = [
    # menu, title, paragraphs with many links, link list, small print
    [(1, 1.0, 0), (1, 1.0, 0), (2, 1.0, 0), (8, 0.0, 1), (60, 0.0, 1), (85, 0.2, 1), (70, 0.35, 1), (40, 0.0, 1), (3, 1.0, 0), (4, 1.0, 0), (2, 1.0, 0), (7, 0.0, 0)],
    # subheadings between paragraphs, a heading over further links
    [(3, 1.0, 0), (6, 0.0, 1), (55, 0.25, 1), (6, 0.0, 1), (90, 0.1, 1), (4, 0.0, 1), (30, 0.0, 1), (110, 0.3, 1), (2, 0.0, 0), (5, 1.0, 0), (6, 1.0, 0), (7, 1.0, 0)],
    # stories with short lines of speech
    [(2, 1.0, 0), (7, 0.0, 1), (28, 0.0, 1), (6, 0.0, 1), (9, 0.0, 1), (5, 0.0, 1), (18, 0.0, 1), (6, 0.0, 1), (45, 0.0, 1), (24, 0.0, 1), (2, 1.0, 0), (2, 1.0, 0)],
    [(2, 1.0, 0), (4, 0.0, 1), (36, 0.0, 1), (5, 0.0, 1), (3, 0.0, 1), (7, 0.0, 1), (2, 0.0, 1), (11, 0.0, 1), (4, 0.0, 1), (6, 0.0, 1), (52, 0.0, 1), (3, 1.0, 0)],
    # one paragraph between link lists
    [(4, 1.0, 0), (3, 1.0, 0), (130, 0.15, 1), (4, 1.0, 0), (12, 0.9, 0), (3, 1.0, 0)],
    # short last paragraphs over link lists
    [(2, 1.0, 0), (33, 0.0, 1), (12, 0.0, 1), (2, 1.0, 0), (3, 1.0, 0)],
    [(8, 0.0, 1), (50, 0.2, 1), (9, 0.0, 1), (4, 1.0, 0), (5, 1.0, 0)],
    # a short notice, signed with links
    [(1, 1.0, 0), (2, 1.0, 0), (20, 0.0, 1), (26, 0.3, 1), (2, 1.0, 0), (3, 0.0, 0), (1, 1.0, 0)],
    # an encyclopedia entry
    [(1, 1.0, 0), (95, 0.4, 1), (3, 0.0, 1), (48, 0.45, 1), (75, 0.3, 1), (2, 0.0, 1), (33, 0.25, 1), (22, 0.85, 0), (35, 0.95, 0), (14, 1.0, 0)],
    # pages that end with their text, or with a word or two after it
    [(5, 0.0, 1), (16, 0.0, 1), (19, 0.1, 1), (14, 0.0, 1)],
    [(7, 0.0, 1), (64, 0.0, 1), (41, 0.2, 1)],
    [(3, 1.0, 0), (9, 0.0, 1), (27, 0.0, 1)],
    [(88, 0.1, 1)],
    [(2, 1.0, 0), (6, 0.0, 1), (38, 0.0, 1), (21, 0.3, 1), (1, 1.0, 0)],
    [(1, 1.0, 0), (17, 0.0, 1), (13, 0.0, 1), (1, 0.0, 0)],
    # a front page of headlines, with labels over each group
    [(2, 0.0, 0), (9, 1.0, 0), (11, 1.0, 0), (1, 0.0, 0), (8, 1.0, 0), (12, 0.9, 0), (3, 0.0, 0), (10, 1.0, 0), (5, 0.0, 0), (3, 1.0, 0)],
]
#: A split leaves at least so many labelled blocks on either side.
LEAF = 4


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree that splits by Gini impurity while ``LEAF`` allows: the label of most rows, or (feature, limit, up to it, above)."""
    if len(set(labels.tolist())) == 1:
        return int(labels[0])
    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] <= limit
            if min(left.sum(), (~left).sum()) < LEAF:
                continue
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (left, ~left))
            splits.append((impurity, feature, float(limit)))
    if not splits:
        return int(labels.mean() >= 0.5)
    _, feature, limit = min(splits)
    left = rows[:, feature] <= limit
    return feature, limit, grow(rows[left], labels[left]), grow(rows[~left], labels[~left])


def labelled_blocks() -> list[tuple[float, ...]]:
    """``LABELLED`` and the blocks of ``PLAIN_PAGES`` in the same form."""
    plain = []
    for page in PLAIN_PAGES:
        blocks = [Block("", words, links, 0) for words, links, _ in page]
        plain += [(*x, label) for x, (_, _, label) in zip(describe(blocks), page)]
    return LABELLED + plain


def learn(table: np.ndarray):
    """A tree for each zone, under splits by zone; rows of all zones stand in for a zone without any."""
    less, none, article = (grow(part[:, :-1], part[:, -1]) for part in (table[table[:, 0] == zone] if zone in table[:, 0] else table for zone in (-1, 0, 1)))
    return 0, -0.5, less, (0, 0.5, none, article)


def decide(tree, row: tuple[float, ...]) -> int:
    while not isinstance(tree, int):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def extract_main_text(pages: DataFrame, page: str = "html", *, labelled: list[tuple] | None = None) -> DataFrame:
    """The pages' columns, with ``text`` and ``n_chars`` instead of the markup.

    Character references are decoded, white space inside a block becomes one
    space, and the article's blocks are joined by line ends. A null page and one
    without article text give an empty text. A page that breaks off is read as
    far as it goes. Each row is read by itself. ``labelled`` replaces the table
    that the tree is learned from.
    """
    tree = learn(np.array(labelled or labelled_blocks(), float))
    others = [c for c in pages.columns if c not in (page, "text", "n_chars")]
    rows = pages.select(F.struct(*others, F.lit(0).alias("_")).alias("rest"), F.col(page).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = []
            for source in batch["text"].to_pylist():
                blocks = text_blocks(source or "")
                texts.append("\n".join(b.text for b, x in zip(blocks, describe(blocks)) if decide(tree, x)))
            yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(texts, pa.string())], ["rest", "text"])

    found = rows.mapInArrow(run, rows.schema)
    return found.select(*[F.col("rest").getField(c).alias(c) for c in others], "text", F.length("text").cast("long").alias("n_chars"))
