"""Main text of web pages as the maximum-scoring subsequence of words and tags.

A page is a sequence of words and tags.  A word scores by what stands around
it: on labelled pages, those whose content lies in one ``article`` element, the
words inside and outside of it are counted for every element name and class
word that encloses them.  Known boilerplate names inside the article get no
such credit, so adverts and comments there do not pass for content.  A tag costs
a little, more if it is mostly used outside of content.  One linear scan finds
the contiguous region with the highest sum.  Elements inside the region that
hold boilerplate are left out.

Classes of the page and of what encloses its main article describe the layout
("no-sidebar", "sidebar-right"), not the text, and are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text on the page.  Those that hold plain characters run to the
# end of the page if they are not closed; the others count as hidden only when closed.
RAW = "script style title textarea"
HIDDEN = "noscript template select svg iframe object button"
# Elements that only mark words within a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr br
""".split())
# Elements that never hold anything.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that say nothing about what they hold.
NEUTRAL = frozenset("html body div main section center table tbody thead tr td th ul ol li dl dd dt".split())
# Element names and class words that hold boilerplate on most sites.
BOILERPLATE = frozenset("""
nav footer header aside form menu dialog ad ads advert adverts advertisement banner sponsor sponsored
promo cookie cookies consent gdpr notice alert popup modal overlay sidebar widget breadcrumb breadcrumbs
pagination pager navbar navigation toolbar masthead comment comments respond discussion reply replies
disqus share sharing social related recommended newsletter subscribe signup login search copyright legal
""".split())
COMMENTS = frozenset("comment comments respond discussion reply replies disqus related".split())
# End tags that may be left out: the elements that an opening tag closes, and those that stop the search.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
PRIOR = 50
# Cost of a stretch of boilerplate that a region encloses; it is left out of the text.
SKIPPED = 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW.replace(' ', '|')})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_CLOSE = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in HIDDEN.split()}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SPLIT = re.compile(r"[^a-z]+")


class Piece(NamedTuple):
    """A stretch of text between two tags, or a tag (``text`` is None)."""

    text: str | None
    name: str
    marks: frozenset[str]
    in_article: bool
    inner: frozenset[str]  # those marks that name boilerplate inside the article


def _class_words(rest: str) -> frozenset[str]:
    found: set[str] = set()
    if "=" in rest:
        for groups in _NAMES.findall(rest):
            found.update(_SPLIT.split("".join(groups).lower()))
    return frozenset(found - {""})


def _tokens(page: str) -> Iterator[tuple[int, int, str, re.Match]]:
    """(start, end, tag name, match) of tags, comments and whole hidden elements; only tags have a name."""
    at, unclosed = 0, set()
    while token := _TOKEN.search(page, at):
        at, name = token.end(), (token["name"] or "").lower()
        if name in _CLOSE and not token["close"]:
            if name == "svg" and token["rest"].endswith("/"):
                name = ""
            elif name not in unclosed:
                if close := _CLOSE[name].search(page, at):
                    at, name = close.end(), ""
                else:
                    unclosed.add(name)
        yield token.start(), at, name, token


class _Page:
    """Elements of a page in the order they open, and which of them are open."""

    def __init__(self):
        self.names, self.parents, self.classes = [""], [0], [frozenset()]
        self.open, self.counts = [0], Counter()

    def start(self, name: str, rest: str) -> None:
        if name == "p" and self.names[self.open[-1]] == "p":
            self._end(len(self.open) - 1)
        elif name in IMPLIED_ENDS:
            self.end(*IMPLIED_ENDS[name])
        self.parents.append(self.open[-1])
        self.open.append(len(self.names))
        self.names.append(name)
        self.classes.append(_class_words(rest))
        self.counts[name] += 1

    def end(self, names: set[str], stops: set[str] | None = None) -> None:
        """Close the innermost open element of these names; an inline one only within its block."""
        if not any(self.counts[name] for name in names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            inside = self.names[self.open[i]]
            if inside in names:
                self._end(i)
                return
            if inside in stops if stops else inside not in INLINE and names <= INLINE:
                return

    def _end(self, i: int) -> None:
        self.counts.subtract(self.names[element] for element in self.open[i:])
        del self.open[i:]

    def marks(self, found: list[tuple[str | None, str, int]]) -> list[tuple[frozenset[str], bool, frozenset[str]]]:
        """For each element: names and class words around it, whether it is in an article, boilerplate in there."""
        layout = self._around_main_article(found)
        out = [(frozenset(), False, frozenset())]
        for i in range(1, len(self.names)):
            name, (marks, in_article, inner) = self.names[i], out[self.parents[i]]
            own = {name} - NEUTRAL
            if i not in layout and name not in ("html", "body"):
                own |= self.classes[i]
            if in_article:
                own -= {"header"}  # an article's own heading, not the site's
                inner |= own & BOILERPLATE
            out.append((marks | own if own - marks else marks, in_article or name == "article", inner))
        return out

    def _around_main_article(self, found: list[tuple[str | None, str, int]]) -> set[int]:
        """The article element with most words that is not a comment, and all elements around it."""
        if "article" not in self.names:
            return set()
        article, aside = [0] * len(self.names), [False] * len(self.names)
        for i in range(1, len(self.names)):
            aside[i] = aside[self.parents[i]] or not COMMENTS.isdisjoint(self.classes[i])
            article[i] = i if self.names[i] == "article" and not aside[i] else article[self.parents[i]]
        sizes: Counter = Counter()
        for text, _, element in found:
            if text and article[element] and not aside[element]:
                sizes[article[element]] += len(text.split())
        around, i = set(), max(sizes, key=sizes.get, default=0)
        while i:
            around.add(i)
            i = self.parents[i]
        return around


def pieces(page: str | None) -> list[Piece]:
    """Text stretches and tags in page order; scripts, styles and comments are dropped."""
    page, tree, at = page or "", _Page(), 0
    found: list[tuple[str | None, str, int]] = []
    for start, end, name, token in _tokens(page):
        if start > at:
            found.append((page[at:start], "", tree.open[-1]))
        at = end
        if not name:
            continue
        found.append((None, name, tree.open[-1]))
        if name in VOID or token["rest"].endswith("/"):
            continue
        if token["close"]:
            tree.end({name})
        else:
            tree.start(name, token["rest"])
    if at < len(page):
        found.append((page[at:], "", tree.open[-1]))
    marks = tree.marks(found)
    return [Piece(text, name, *marks[element]) for text, name, element in found]


class Weights(NamedTuple):
    """Score of a word by its marks, and cost of a tag by its name."""

    words: dict[str, float]
    tags: dict[str, float]

    def word(self, marks: frozenset[str]) -> float:
        """As good as the least promising element around the word."""
        return min((self.words.get(m, 1.0) for m in marks), default=1.0)

    def dropped(self, marks: frozenset[str]) -> bool:
        """True inside boilerplate elements, which a region may enclose."""
        return any(self.words.get(m, 1.0) < 0 for m in marks if m not in INLINE)


def weights(counts: dict[tuple[str, str, bool], int]) -> Weights:
    """From how often marks ("word") and tags ("tag") occur inside (True) and outside of content."""
    totals = Counter(counts)
    for mark in BOILERPLATE:
        totals["word", mark, False] += PRIOR
    words = {m: max(-3.0, min(1.0, log((1 + totals["word", m, True]) / (1 + totals["word", m, False]))))
             for kind, m, _ in list(totals) if kind == "word"}
    tags = {t: 0.02 + 0.2 * totals["tag", t, False] / (totals["tag", t, True] + totals["tag", t, False])
            for kind, t, _ in list(totals) if kind == "tag"}
    return Weights(words, tags)


def all_text(page: str | None) -> str:
    """Blocks of the whole page, boilerplate included, one per line."""
    page = page or ""
    parts, at = [], 0
    for start, end, name, _ in _tokens(page):
        if start > at:
            parts.append((page[at:start], ""))
        at = end
        if name:
            parts.append((None, name))
    return "\n".join(blocks([*parts, (page[at:], "")]))


def main_text(page: str | None, by: Weights) -> str:
    """Blocks of the best region, one per line; empty without any."""
    parts = pieces(page)
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, part in enumerate(parts):
        if total <= 0:
            start, total = i, 0.0
        if part.text is None:
            total -= by.tags.get(part.name, 0.1)
        elif part.text.isspace():
            continue
        elif by.dropped(part.marks):
            total -= SKIPPED
        else:
            total += len(part.text.split()) * by.word(part.marks)
        if total > best:
            best, region = total, (start, i + 1)
    return "\n".join(blocks((part.text, part.name) for part in parts[slice(*region)]
                            if part.text is None or not by.dropped(part.marks)))


def blocks(parts: Iterable[tuple[str | None, str]]) -> list[str]:
    """Decoded text of each block with single spaces; blocks without text are left out.

    ``parts`` are stretches of text and, with None as text, the names of tags.
    """
    out, now = [], []
    for text, name in parts:
        if text is not None:
            now.append(text)
        elif name == "br":
            now.append(" ")
        elif name not in INLINE:
            out.append(now)
            now = []
    lines = (" ".join(html.unescape("".join(block)).split()) for block in [*out, now] if block)
    return [line for line in lines if line]


def _count_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for page in batch["html"]:
            for part in pieces(page):
                if part.text is None:
                    counts["tag", part.name, part.in_article] += 1
                elif n := len(part.text.split()):
                    counts.update({("word", m, part.in_article): n for m in part.marks - part.inner})
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["kind", "name", "content", "n"])


def learn_weights(pages: DataFrame, max_pages: int = 2000) -> Weights:
    """Weights from pages with exactly one ``article`` element, about ``max_pages`` at most.

    Pages are chosen by a hash of their id.  Without such pages the weights
    come from the list of usual boilerplate names alone.
    """
    labelled = pages.where(F.size(F.split(F.lower("html"), "<article")) == 2)
    share = max_pages / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = sample.select("html").mapInPandas(
        _count_marks, "kind string, name string, content boolean, n long").groupBy(
        "kind", "name", "content").agg(F.sum("n").alias("n")).collect()
    return weights({(r.kind, r.name, r.content): r.n for r in rows})


def _extract(batches: Iterator[pd.DataFrame], by) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = batch["html"].map(partial(main_text, by=by.value)).astype(object)
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text,
                            "n_chars": text.map(len).astype("int64")})


def extract_main_text(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Main text of every page, from its whole markup.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns ``page_id``, ``url``, ``text`` (blocks in page order, one
    per line) and ``n_chars``, one row per input row.  A null or empty page, and
    one without any content, gives an empty text.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    by = pages.sparkSession.sparkContext.broadcast(learn_weights(pages, max_pages))
    return pages.mapInPandas(partial(_extract, by=by),
                             "page_id long, url string, text string, n_chars long")
