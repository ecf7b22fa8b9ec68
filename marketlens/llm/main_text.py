"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of text is one line. A menu, header, notice or the like,
known by its element or class, is one empty line, unless it holds the article. Text lengths are summed over a window of
lines that slides down the page, and the stretch with most text is found. Lines of links, notices and
scraps of text outside paragraphs have no weight, whatever their class: the main text begins where
the weight surges and ends where it dives to nothing for good. All between is kept.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read

#: Lines under one window. Left-out elements may stand between two blocks of an article.
WINDOW_LINES = 3

#: Elements whose content is no text to read.
NO_TEXT = frozenset((
    "head title script style noscript template button select option textarea label iframe object svg canvas").split())
#: Elements that are left out, unless they hold the article.
LEFT_OUT = frozenset("nav header footer aside form dialog menu".split())
#: A class, id or role marks such an element if its name is made up of these words,
LEFT_OUT_MARKS = frozenset((
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer "
    "footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary search").split())
#: with or without these: "related-links" is one, "has-sidebar" is not.
MARK_FILLERS = frozenset((
    "area articles bar block bottom box button buttons container form group inner item items left link links list main "
    "posts primary right secondary section signup site slot top unit wrap wrapper").split())
#: Elements that hold an article, whatever their class.
ARTICLES = ("main", "article")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is prose even if it is short.
PROSE = frozenset("p li dd dt blockquote pre figcaption td th".split())
#: Text of so many characters is prose in any element.
PROSE_LENGTH = 80
#: The article's own element is the innermost that has this share of the page's weight.
OWN_SHARE = 0.7
#: Elements that do not end a line.
INLINE = frozenset((
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr").split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TOKENS = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|"""
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL | re.IGNORECASE)
_NOTICE = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved\b).{0,200}", re.IGNORECASE)
_SENTENCE = re.compile(r""".*[.!?…。！？]["'”’»)\]]*""")
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _marks(name: str, attributes: str) -> set[str]:
    """The words that mark an element as one to leave out."""
    if name in LEFT_OUT:
        return {name}
    if name in ARTICLES or name in ("html", "body") or not attributes:
        return set()
    found: set[str] = set()
    for mark in " ".join("".join(m) for m in _MARKS.findall(attributes)).lower().split():
        words = {w for w in re.split(r"[_-]+|\d+", mark) if w}
        if words <= LEFT_OUT_MARKS | MARK_FILLERS:
            found |= words & LEFT_OUT_MARKS
    return found


class _Page:
    """The elements of a page, each after its parent, and its text in pieces."""

    def __init__(self, page: str):
        self.names, self.parents, self.marks = [""], [0], [set()]
        self.pieces: list[tuple[int, str | None]] = []  # element and text; None ends a line
        at, opened = 0, [0]
        for tag in _TOKENS.finditer(page):
            self.pieces.append((opened[-1], page[at:tag.start()]))
            at = tag.end()
            name = (tag[3] or "").lower()
            if not name:
                continue
            if tag[2]:
                if name not in INLINE:
                    self.pieces.append((opened[-1], None))
                for depth in range(len(opened) - 1, 0, -1):
                    if self.names[opened[depth]] == name:
                        del opened[depth:]
                        break
                continue
            if name not in INLINE and name not in VOID:  # a new block ends an open paragraph
                depth = len(opened)
                while self.names[opened[depth - 1]] in INLINE:
                    depth -= 1
                if self.names[opened[depth - 1]] == "p":
                    del opened[depth - 1:]
            if name not in VOID:
                self.names.append(name)
                self.parents.append(opened[-1])
                self.marks.append(_marks(name, tag[4]))
                opened.append(len(self.names) - 1)
            if name not in INLINE:
                self.pieces.append((opened[-1], None))
        self.pieces.append((opened[-1], page[at:]))

    def _inside(self, these: set[int]) -> list[bool]:
        """Whether each element is one of ``these`` or within one."""
        inside = [0 in these]
        for element in range(1, len(self.names)):
            inside.append(inside[self.parents[element]] or element in these)
        return inside

    def _around(self, element: int) -> set[int]:
        around = {element}
        while element:
            element = self.parents[element]
            around.add(element)
        return around

    def left_out(self) -> tuple[set[int], list[bool]]:
        """The elements to leave out, and whether each element is one of them or within one.

        A form or an element marked by its class stays if it has most of the page's text, unless an
        article stands beside it. Any element stays that holds the longest article, if that is longer
        than all text outside such elements. Link texts don't count.
        """
        silent = {e for e, name in enumerate(self.names) if name in NO_TEXT}
        marked = {e for e, marks in enumerate(self.marks) if marks}
        unread = self._inside(silent | {e for e, name in enumerate(self.names) if name == "a"})
        own = [0] * len(self.names)
        for element, text in self.pieces:
            if text and not unread[element]:
                own[element] += len(text.strip())
        sizes = own.copy()
        for element in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[element]] += sizes[element]
        articles = [e for e, name in enumerate(self.names) if name in ARTICLES and sizes[e]]

        inside = self._inside(marked)
        for element in [e for e in marked if 2 * sizes[e] > sizes[0] and self.names[e] not in LEFT_OUT - {"form"}]:
            around = self._around(element)
            if all(inside[a] or a in around for a in articles):
                marked.remove(element)
        inside = self._inside(marked)
        longest = max(articles, key=lambda a: sizes[a], default=0)
        if inside[longest] and sizes[longest] > sum(n for n, out in zip(own, inside) if not out):
            marked -= self._around(longest)
        return marked, self._inside(marked | silent)


@dataclass
class Line:
    """A block of text, the element it stands in, and how many of its characters are links; or an empty line."""

    text: str = ""
    element: int = 0
    linked: int = 0


def lines_of(parsed: _Page) -> list[Line]:
    """The page's blocks of text in order, with one empty line for each left-out element."""
    marked, hidden = parsed.left_out()
    links = parsed._inside({e for e, name in enumerate(parsed.names) if name == "a"})
    lines, parts = [], []

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(t for _, t in parts)).split()):
            element = next(e for e, t in parts if t.strip())
            while parsed.names[element] in INLINE:
                element = parsed.parents[element]
            lines.append(Line(text, element, sum(len(html.unescape(t).strip()) for e, t in parts if links[e])))
        parts.clear()

    for element, text in parsed.pieces:
        if text is None:
            end_line()
            if element in marked and not hidden[parsed.parents[element]]:
                marked.remove(element)
                lines.append(Line())
        elif not hidden[element]:
            parts.append((element, text))
    end_line()
    return lines


def weights(parsed: _Page, lines: list[Line]) -> list[int]:
    """The length of each line that is part of an article by its own looks, and 0 for the others.

    Lines within an article element always are. Others are not if they are mostly links or a
    copyright notice, or if they are short, in no element for prose, and no sentence of the article's own
    element. A heading is if the lines after it are.
    """
    articles = parsed._inside({e for e, name in enumerate(parsed.names) if name == "article"})
    found = [0 if 2 * x.linked > len(x.text) or _NOTICE.fullmatch(x.text) and not articles[x.element] else len(x.text) for x in lines]
    held = [0] * len(parsed.names)
    for line, weight in zip(lines, found):
        held[line.element] += weight
    for element in range(len(held) - 1, 0, -1):
        held[parsed.parents[element]] += held[element]
    own = parsed._inside({max((e for e, n in enumerate(held) if n >= OWN_SHARE * held[0]), default=0)})
    for at in range(len(lines) - 1, -1, -1):
        line, name = lines[at], parsed.names[lines[at].element]
        if articles[line.element]:
            found[at] = len(line.text)
        elif name in HEADINGS:
            found[at] *= any(found[at + 1:at + 1 + WINDOW_LINES])
        elif name not in PROSE and len(line.text) < PROSE_LENGTH and not (own[line.element] and _SENTENCE.fullmatch(line.text)):
            found[at] = 0
    return found


def main_text(page: str | None) -> str:
    """The text between the surge and the dive of the stretch of lines with most text.

    A page without any line that looks like an article's gives all text of that stretch.
    """
    parsed = _Page(page or "")
    lines = lines_of(parsed)
    if not any(x.text for x in lines):
        return ""
    sizes, heavy = np.array([len(x.text) for x in lines]), np.array(weights(parsed, lines))
    # Each line's window reaches as far up as down, so a stretch ends only at a run of empty lines.
    sums = np.convolve(sizes, np.ones(2 * WINDOW_LINES + 1, np.int64))[WINDOW_LINES:len(sizes) + WINDOW_LINES]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (sums > 0).astype(np.int8), [0]))))
    stretches = list(zip(edges[::2], edges[1::2]))
    surge, dive = max(stretches, key=lambda s: (heavy[s[0]:s[1]].sum(), sizes[s[0]:s[1]].sum()))
    if (kept := np.flatnonzero(heavy[surge:dive])).size:
        surge, dive = surge + kept[0], surge + kept[-1] + 1
    return " ".join(x.text for x in lines[surge:dive] if x.text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html).

    ``text`` is the article with its blocks joined by single spaces and is empty for a null or
    empty page; ``n_chars`` counts its characters.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the stored pages."""
    return extract_main_text(read(spark, folder, "pages"))
