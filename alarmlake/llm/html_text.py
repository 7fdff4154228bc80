"""The main text of web pages, found as the highest-scoring contiguous part of a page.

A page is read once as a sequence of words and tags. Words score positive and tags negative, so menus
and link lists sink while paragraphs rise, and one linear scan finds the contiguous part with the
highest total. How much a word or a tag counts is learned from labelled pages, where main text is
marked: elements and class names that hold little main text there (navigation, adverts, comments)
take their words out of the result even inside that part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

from alarmlake.llm.labelled_pages import PAGES
from alarmlake.llm.text import attach, quoted, text_udf

# Elements without visible text, up to their end tag, and elements that have no end tag.
SILENT = frozenset("head script style noscript template svg math iframe object select datalist textarea canvas video audio".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())

# Names that are found in all parts of pages, so that a few labelled ones say nothing about them.
NEUTRAL = frozenset("html body div section p ul ol li h1 h2 h3 h4 h5 h6 table tr td pre blockquote heading .site".split())

# Quotes group text only behind an equals sign.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*(?:>|\Z)|"
                    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
# A slash at the end of a tag belongs to an attribute's value if that has no quotes.
_BARE_VALUE_LAST = re.compile(r"=\s*[^\s\"'>]+\Z")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_RESULT = pa.schema([("main_text", pa.string())])


@dataclass
class Element:
    """An open element: its names, and the element around it."""

    names: tuple[str, ...]
    parent: Element | None = None
    word: float | None = None  # what a word in it counts, once that is known


@dataclass
class Piece:
    """A stretch of text between two tags."""

    text: str
    element: Element
    tags: tuple[str, ...]  # since the piece before
    new_block: bool


def features(tag: str, attributes: str) -> tuple[str, ...]:
    """What an element is called: its tag, and the words of its class, id and role."""
    if not attributes or tag in ("html", "body"):  # their names describe the whole page
        return (tag,)
    found = [tag]
    for name, one, two, three in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), one or two or three
        if name in ("class", "id", "role"):
            found += ["." + w for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())]
        elif name in ("main", "rest"):
            found.append("=" + name)
        elif name == "hidden" or name == "style" and _HIDDEN.search(value):
            found.append("hidden")
    return tuple(found)


def is_empty_element(tag: str, attributes: str) -> bool:
    """Whether a tag stands for a whole element: drawings and formulas may end in their own tag."""
    return tag in VOID or tag in ("svg", "math") and attributes.endswith("/") and not _BARE_VALUE_LAST.search(attributes)


def pieces(html: str) -> Iterable[Piece]:
    """The visible texts of a page in order. Tags may be left open or closed twice."""
    open_tags: list[str] = []
    opened: Counter[str] = Counter()
    around = Element(())
    endless: set[str] = set()  # silent elements of which no end tag follows
    tags: list[str] = []
    new_block, at = True, 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        if token and token.group(2) and html[token.end() - 1] != ">":  # no tag, as the page ends first
            token = None
        text = html[at : token.start() if token else len(html)]
        if text:
            yield Piece(unescape(text), around, tuple(tags), new_block)
            tags, new_block = [], False
        if not token:
            return
        at = token.end()
        closing, tag = token.group(1), (token.group(2) or "").lower()
        if not tag:
            continue
        tags.append(tag)
        new_block = new_block or tag not in INLINE
        if closing:
            while opened[tag]:
                last, around = open_tags.pop(), around.parent
                opened[last] -= 1
                if last == tag:
                    break
        elif is_empty_element(tag, token.group(3)):
            continue
        elif tag in SILENT:
            end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            if not end:
                endless.add(tag)
            at = end.end() if end else at if tag == "head" else len(html)
        else:
            if tag in ("p", "li") and open_tags and open_tags[-1] == tag:  # the next one ends it
                opened[open_tags.pop()] -= 1
                around = around.parent
            # an article's own header holds its headline, unlike that of the page
            name = "heading" if tag == "header" and opened["article"] else tag
            open_tags.append(tag)
            opened[tag] += 1
            around = Element(features(name, token.group(3)), around)


@dataclass
class Weights:
    """Log odds of names for holding main text, and what each tag costs."""

    names: dict[str, float]
    tags: dict[str, float]

    def word(self, element: Element) -> float:
        """What a word inside this element counts: the innermost telling name decides."""
        inner = []
        while element.word is None and element.parent:
            inner.append(element)
            element = element.parent
        worth = 1.0 if element.word is None else element.word
        for element in reversed(inner):
            telling = [odds for name in element.names if abs(odds := self.names.get(name, 0.0)) >= 1]
            if telling:
                worth = max(0.0, 1 + telling[-1])
            element.word = worth
        return worth


def learn(pages: Iterable[str]) -> Weights:
    """Weights from pages whose main text is marked, as in ``labelled_pages``."""
    inside, outside, tags_in, tags_out = Counter(), Counter(), Counter(), Counter()
    words = [0, 0]
    for page in pages:
        for piece in pieces(page):
            names, element = (), piece.element
            while element:
                names, element = element.names + names, element.parent
            marks = [n for n in names if n in ("=main", "=rest")]
            main = bool(marks) and marks[-1] == "=main"
            n = len(piece.text.split())
            words[main] += n
            # inside marked text only names below the mark can tell what does not belong to it
            names = names[len(names) - names[::-1].index("=rest") - 1 :] if "=rest" in marks else names
            (inside if main else outside).update({name: n for name in set(names)})
            (tags_in if main else tags_out).update(piece.tags)
    share = log((words[1] + 1) / (words[0] + 1))
    names = {k: log((inside[k] + 0.5) / (outside[k] + 0.5)) - share for k in {*inside, *outside} if k[0] != "="}
    names = {k: v for k, v in names.items() if k not in NEUTRAL and k not in INLINE} | {"hidden": -5.0}
    names |= {"." + k: v for k, v in names.items() if k in ("nav", "aside", "header", "footer", "article", "main")}
    rate = {k: (tags_out[k] + 0.5) / (words[0] + 1) / ((tags_in[k] + 0.5) / (words[1] + 1)) for k in {*tags_in, *tags_out}}
    return Weights(names, {k: max(0.1, log(v)) for k, v in rate.items()})


@cache
def default_weights() -> Weights:
    return learn(PAGES)


def main_text(html: str | None, weights: Weights) -> str:
    """The main text of a page: blocks in order, joined and inside separated by single spaces."""
    found, values, before = [], [], 1.0
    for piece in pieces(html or ""):
        count = len(piece.text.split())
        word = weights.word(piece.element)
        # between texts that are known to be main text, tags hardly speak against it
        cost = sum(weights.tags.get(t, 0.1) for t in piece.tags) / min(word, before) ** 2 if word else 0.0
        before = word or before
        found.append((piece, word))
        values.append((cost, count * word))
    best, total, begin, span = 0.0, 0.0, 0, (0, 0)
    for i, (cost, gain) in enumerate(values):
        if total - cost <= 0:
            total, begin = 0.0, i
        else:
            total -= cost
        total += gain
        if total > best:
            best, span = total, (begin, i + 1)
    out, gap = [], False
    for piece, word in found[span[0] : span[1]]:
        gap = gap or piece.new_block
        if word:
            out.append(" " * gap + piece.text)
            gap = False
    return " ".join("".join(out).split())


def extract_main_text(df: DataFrame, html: str, weights: Weights | None = None) -> DataFrame:
    """``df`` with ``main_text``, the main text of the pages in column ``html``.

    Null and empty pages, and pages without text, give an empty text. Whole pages are read. A column
    named ``main_text`` is replaced; all rows and other columns stay.
    """
    weights = weights or default_weights()
    extract = text_udf(lambda pages: {"main_text": [main_text(p, weights) for p in pages]}, _RESULT)
    return attach(df, extract(quoted(html)), _RESULT.names)
