"""Main text of web pages: the article without menus, notices, adverts, forms, comments and markup.

A page is cut into blocks of text at its block elements. What the page itself marks as something else (navigation,
footers, sidebars, forms, elements named after adverts or comments) is left out. Two passes judge the other blocks.
The first looks at each block alone: many links make it boilerplate; length and the density of stop words make it
text; short blocks stay open. The second gives open blocks the label of their nearest decided neighbours. Inside an
``article`` or ``main`` element all text counts unless links or its neighbours on both sides speak against it.

Stop words are not listed by language: they are the words that stand in many of the pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The share of all pages that a stop word stands in.
STOP_SHARE = 0.02
#: Characters of a block that can be judged by itself, and of a text for which a single stop word in ten will do.
SHORT, LONG = 70, 200
#: Shares of characters in links, and of stop words among the words.
LINKED, DENSE, SPARSE = 0.4, 0.3, 0.1

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset(
    "audio button canvas datalist iframe map noscript object option script select style svg template textarea title video".split()
)
BOILERPLATE = frozenset("nav footer aside menu dialog search".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Elements whose content holds no tags.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of class names and ids that tell what an element holds.
NAMES = frozenset(
    "ad ads advert advertisement adverts advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget widgets".split()
)
#: Parts that say something about an element's surroundings instead.
LAYOUT = frozenset("has layout no with without".split())
# A comment, a tag with its attributes, or a declaration. What is never closed goes on to the end of the page.
_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?+""")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
_LEGAL = re.compile(r"©|\(c\)\s*\d|\bcopyright\b|all rights reserved", re.I)


def _named(value: str | None) -> bool:
    for name in (value or "").split():
        parts = {p.lower() for p in _PARTS.findall(name)}
        if parts & NAMES and not parts & LAYOUT:
            return True
    return False


class _Block:
    """Text between two block boundaries, with what surrounds it."""

    __slots__ = ("article", "heading", "linked", "outside", "text")

    def __init__(self, text: str, linked: int, heading: bool, outside: int, article: int):
        self.text, self.linked, self.heading, self.outside, self.article = text, linked, heading, outside, article


class _Page:
    """Cuts a page into blocks. Missing end tags close with the element around them."""

    def __init__(self, html: str):
        self.blocks: list[_Block] = []
        # Elements left out, each as [why, number of the one around it]; number 0 is the page itself.
        self.left_out: list[list] = [["", 0]]
        self._stack: list[tuple] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack each kind of element is
        self._walls: list[int] = [-1]  # where in the stack the block elements are
        self._pieces: list[str] = []
        self._linked = self._hidden = self._links = self._heading = self._outside = self._article = self._articles = 0
        at = 0
        while found := _TAG.search(html, at):
            self._add(html[at : found.start()])
            at = found.end()
            end, tag, attributes = found.groups()
            if tag:
                tag = tag.lower()
                if end:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
                    if tag in RAW:
                        over = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                        at = over.start() if over else len(html)
        self._add(html[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if text and not self._hidden:
            text = unescape(text)
            self._pieces.append(text)
            if self._links:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append(_Block(text, self._linked, bool(self._heading), self._outside, self._article))
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close("p")
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
        if tag in VOID:
            return
        self._places[tag].append(len(self._stack))
        if tag in BLOCKS:
            self._walls.append(len(self._stack))
        self._stack.append((tag, self._hidden, self._links, self._heading, self._outside, self._article))
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if "=" in attributes or "hidden" in attributes else {}
        style = given.get("style", "").replace(" ", "").lower()
        self._hidden += tag in HIDDEN or "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in style
        self._links += tag == "a"
        self._heading += tag in HEADINGS
        role = given.get("role", "").lower()
        named = tag not in ("html", "body") and (_named(given.get("class")) or _named(given.get("id")))
        if tag in ("article", "main") or role in ("article", "main"):
            around = 0 if named else self._outside
            while self.left_out[around][0] == "named":
                # It holds the article, so its name must mean something else.
                self.left_out[around][0] = ""
                around = self.left_out[around][1]
            if not self._article:
                self._articles += 1
                self._article = self._articles
        sure = tag in BOILERPLATE or role in ROLES or (tag == "header" and not self._article)
        if sure or named or tag == "form":
            self.left_out.append(["sure" if sure else "named", self._outside])
            self._outside = len(self.left_out) - 1

    def _close(self, tag: str) -> None:
        """End the innermost element of a kind and all inside it; text elements do not end the blocks they hold."""
        block, places = tag in BLOCKS, self._places[tag]
        if block:
            self._end_block()
        if places and (block or places[-1] > self._walls[-1]):
            to = places[-1]
            for name, *_ in reversed(self._stack[to:]):
                self._places[name].pop()
            _, self._hidden, self._links, self._heading, self._outside, self._article = self._stack[to]
            del self._stack[to:]
            while self._walls[-1] >= to:
                self._walls.pop()


def _judge(block: _Block, stop_words: frozenset[str]) -> bool | None:
    """Whether a block is text, by itself; None where it is too short to tell."""
    size = len(block.text)
    if block.linked > LINKED * size:
        return None if block.heading else False
    if size < SHORT:
        return False if not block.article and _LEGAL.search(block.text) else None
    if block.article:
        return True
    words = _WORD.findall(block.text.lower())
    density = sum(w in stop_words for w in words) / max(len(words), 1)
    if density >= DENSE or (density >= SPARSE and size >= LONG):
        return True
    return None if density >= SPARSE else False


def _inherit(labels: list[bool | None], headings: list[bool], edge: bool) -> list[bool]:
    """Give open blocks the label of the nearest decided one, counting ``edge`` on both sides of the page or article.

    If nothing is decided, all of them are text: a page may consist of one short line.
    Of two equally near neighbours, one that is text wins; within an article (``edge`` is true) it wins at any
    distance. A heading belongs to what follows it.
    """
    n = len(labels)
    if all(label is None for label in labels):
        return [True] * n
    after, at = [(n, edge)] * n, (n, edge)
    for i in reversed(range(n)):
        after[i] = at
        if labels[i] is not None:
            at = (i, labels[i])
    out, before = [], (-1, edge)
    for i, label in enumerate(labels):
        if label is None:
            follows, leads = after[i], before
            if headings[i] or follows[1] == leads[1]:
                label = follows[1]
            else:
                text, other = (follows, leads) if follows[1] else (leads, follows)
                label = edge or abs(text[0] - i) <= abs(other[0] - i)
        else:
            before = (i, label)
        out.append(label)
    return out


def main_text(html: str | None, stop_words: frozenset[str] = frozenset()) -> str:
    """The blocks of a page's main text, with an empty line between them."""
    if not html:
        return ""
    page = _Page(html)
    left_out = [False]
    for believed, around in page.left_out[1:]:
        left_out.append(bool(believed) or left_out[around])
    blocks = [b for b in page.blocks if not left_out[b.outside]]
    marked = sum(len(b.text) for b in blocks if b.article)
    if 2 * marked >= sum(len(b.text) for b in blocks):
        blocks = [b for b in blocks if b.article]
    kept, i = [], 0
    while i < len(blocks):
        j = i
        while j < len(blocks) and blocks[j].article == blocks[i].article:
            j += 1
        part = blocks[i:j]
        labels = _inherit([_judge(b, stop_words) for b in part], [b.heading for b in part], bool(part[0].article))
        kept += [b.text for b, good in zip(part, labels, strict=True) if good]
        i = j
    return "\n\n".join(kept)


def common_words(pages: DataFrame, html: str = "html", share: float = STOP_SHARE) -> frozenset[str]:
    """The words that stand in at least this share of all pages, lower-cased, tags left out.

    With w different words on an average page there are at most w / ``share`` of them, however many pages there are.
    """
    n = pages.count()
    words = F.split(F.regexp_replace(F.lower(F.col(html)), "<[^>]*>", " "), r"[^\p{L}]+")
    counts = pages.select(F.explode(F.array_distinct(words)).alias("w")).groupBy("w").count()
    return frozenset(row["w"] for row in counts.where((F.col("count") >= share * n) & (F.col("w") != "")).toLocalIterator())


def page_text(html: str | Column, stop_words: frozenset[str]) -> Column:
    """The main text of each page; null and empty pages, and pages without any, give an empty text."""

    @F.arrow_udf("string")
    def extract(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in arrays:
            yield pa.array([main_text(page.as_py(), stop_words) for page in pages], pa.string())

    return extract(html)
