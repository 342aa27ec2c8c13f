"""Main text of web pages, from parser events and text-to-tag ratios.

The page is read as a stream of events into lines: the text between two block
tags. Elements that never hold an article (menus, footers) are left out as they come. For the other lines the ratio of text to tags is smoothed with a
Gaussian; lines above the threshold form the content clusters. All of them are
kept, and so are the short lines in the elements that hold most of them. A class or
id such as "sidebar" or "ad" rules an element out only if the page's content lies
elsewhere, as layout classes ("has-sidebar", "overflow-hidden") use the same words.
So does a form, as some sites wrap the whole page in one.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.words import text_chunks

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside button canvas dialog footer head header iframe menu nav noscript object option script select style"
    " svg template textarea title".split()
)
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer header hidden login masthead menu modal nav navbar navigation"
    " newsletter notice notification pager pagination popup promo promoted promotion related replies reply respond"
    " search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Of these, parts that are often longer than the article they follow.
FOLLOWING = frozenset("comment comments disqus related replies reply respond".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD = frozenset("base head link meta noscript script style template title".split())
HOLDERS = frozenset("article main section div td body".split())
#: An opening tag of the left set closes an open paragraph or item of the same kind.
CLOSED_BY_SAME = frozenset("li dt dd tr td th option p".split())


class Line(NamedTuple):
    """Text between two block tags: its number, the tags before it, and the marked classes, ids and forms around it.

    For a line of the page's title, ``title`` is the article or main element around it, or -1.
    """

    number: int
    text: str
    tags: int
    marks: frozenset[str]
    title: int | None


def words_of(name: str) -> set[str]:
    """The lower-case words of a class, id or role."""
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))


def is_layout(mark: str) -> bool:
    """Whether a marked element may be mere layout around the article. Forms have marks with a blank."""
    return " " not in mark and FOLLOWING.isdisjoint(words_of(mark))


class PageLines(HTMLParser):
    """Collects the lines of a page outside of the elements that never hold article text.

    Elements that may hold the article are numbered as they open: ``names`` has their
    tags, and ``spans`` the numbers of the first line inside and the first one after.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, frozenset[str]]] = []
        self.opened: Counter[str] = Counter()
        self.holders: list[int] = []
        self.frames: list[int] = [-1]
        self.names: list[str] = []
        self.spans: list[list[int]] = []
        self.text: list[str] = []
        self.tags = self.dropped = self.titles = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            marks = self.open[-1][2] if self.open else frozenset()
            title = self.frames[-1] if self.titles else None
            self.lines.append(Line(len(self.lines), text, self.tags, marks, title))
            self.tags = 0
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.opened["head"] and tag not in HEAD:
            self._close_to("head")
        if tag in VOID:
            return
        if tag in CLOSED_BY_SAME and self.open and self.open[-1][0] == tag:
            self._close()
        marks = self.open[-1][2] if self.open else frozenset()
        drop = tag in DROPPED
        if tag not in ("html", "body", "main"):
            known = FOLLOWING if tag == "article" else MARKS
            for name, value in attrs:
                if name in ("class", "id"):
                    marks |= {x for x in (value or "").split() if not known.isdisjoint(words_of(x))}
                elif tag != "article":
                    drop |= name in ("hidden", "aria-hidden") and value != "false"
                    drop |= name == "role" and not MARKS.isdisjoint(words_of(value or ""))
        if tag == "form" and not self.opened[tag]:
            marks |= {f"form {self.tags} {len(self.lines)}"}
        self.open.append((tag, drop, marks))
        self.opened[tag] += 1
        self.dropped += drop
        self.titles += tag == "h1"
        if tag in HOLDERS:
            self.holders.append(len(self.names))
            if tag in ("article", "main"):
                self.frames.append(len(self.names))
            self.names.append(tag)
            self.spans.append([len(self.lines), -1])

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.opened[tag]:
            self._close_to(tag)

    def _close_to(self, tag: str) -> None:
        """Close the innermost open element of this tag with all inside it."""
        if tag in INLINE:
            # An inline end tag does not reach out of the block it stands in.
            inside = next(t for t, _, _ in reversed(self.open) if t == tag or t not in INLINE)
            if inside != tag:
                return
        while self._close() != tag:
            pass

    def _close(self) -> str:
        tag, drop, _ = self.open.pop()
        self.opened[tag] -= 1
        self.dropped -= drop
        self.titles -= tag == "h1"
        if tag in HOLDERS:
            self.spans[self.holders.pop()][1] = len(self.lines)
            if tag in ("article", "main"):
                self.frames.pop()
        return tag

    def end_page(self) -> None:
        """Take the last line, and close all that is still open."""
        self.close()
        self.end_line()
        while self.open:
            self._close()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self._close()
        if not self.dropped:
            self.text.append(data)


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing that renormalises at the edges."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    full = np.convolve(values, kernel), np.convolve(np.ones(len(values)), kernel)
    return (full[0] / full[1])[reach : reach + len(values)]


def content_sizes(lines: list[Line]) -> list[int]:
    """The length of every line in a content cluster, and 0 for the others."""
    sizes = np.array([len(x.text) for x in lines], float)
    ratios = smooth(sizes / np.maximum(1, [x.tags for x in lines]))
    return np.where(ratios >= min(ratios.std(), ratios.mean()), sizes, 0).astype(int).tolist()


def without_marked(lines: list[Line], spans: list[list[int]]) -> list[Line]:
    """Leave out marked elements, except where those of one class or id hold half of the content or more.

    They never hold it if the page's title stands in an article beside them.
    Comments and the like can be longer than the article: they, and forms, must also
    hold the title or, on a page without one, nine tenths of the content.
    """
    marks = {m: is_layout(m) for m in {m for x in lines for m in x.marks}}
    if not marks:
        return lines
    titles = [x for x in lines if x.title is not None]
    titled = {m for x in titles for m in x.marks}
    frames = {x.title for x in titles}
    # Layout may also stand inside the article or main element that has the title.
    for x in lines if -1 not in frames else ():
        if any(spans[h][0] <= x.number < spans[h][1] for h in frames):
            titled |= {m for m in x.marks if marks[m]}
    beside = {m for m, layout in marks.items() if titles and m not in titled and not (layout and -1 in frames)}
    # A page made of marked parts only has its content in them.
    lines = [x for x in lines if x.marks.isdisjoint(beside)] or lines
    for layout in (False, True):
        if not any(marks[m] == layout for x in lines for m in x.marks):
            continue
        sizes = content_sizes(lines)
        weight: Counter[str] = Counter()
        for line, size in zip(lines, sizes, strict=True):
            weight.update(dict.fromkeys(line.marks, size))
        least = (0.5 if layout or titles else 0.9) * sum(sizes)
        small = {m for m in marks if marks[m] == layout and weight[m] < least}
        lines = [x for x in lines if x.marks.isdisjoint(small)] or lines
    return lines


def main_text(html: str | None) -> str:
    """The article text of a page: its lines in page order, joined by one space."""
    parser = PageLines()
    parser.feed(html or "")
    parser.end_page()
    if not parser.lines:
        return ""
    lines = without_marked(parser.lines, parser.spans)
    numbers, sizes = np.array([x.number for x in lines]), np.zeros(len(parser.lines), np.int64)
    sizes[numbers] = content_sizes(lines)
    total = sizes.sum()
    upto = np.concatenate([[0], np.cumsum(sizes)])
    first, last = np.array(parser.spans or [[0, 0]]).T
    weight = upto[last] - upto[first]

    def inside(holders: np.ndarray) -> np.ndarray:
        """Whether each line lies in one of the elements."""
        steps = np.zeros(len(sizes) + 1, np.int64)
        np.add.at(steps, first[holders], 1)
        np.add.at(steps, last[holders], -1)
        return np.cumsum(steps[:-1]) > 0

    names = np.array(parser.names or [""])
    article = np.zeros(len(sizes), bool)
    for name in ("article", "main"):
        named = inside(np.flatnonzero((names == name) & (weight > 0)))
        if not article.any() and 2 * sizes[named].sum() > total:
            article = named
    if not article.any():
        # Holders are numbered in page order, so the last one is the innermost.
        article = inside(np.flatnonzero((weight > 0) & (weight >= 0.9 * total))[-1:])
    # Short lines count within the article only, content wherever it stands.
    return " ".join(x.text for x in lines if sizes[x.number] or article[x.number])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) with the main text of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, character references decoded, and white
    space turned into single spaces; nothing is dropped by length. An element that
    only its class or id marks as such a part stays if it holds the page's content, and
    so does a form around the whole page. A null, empty or textless page has an empty
    text. Repeated rows are each extracted, an empty table gives an empty result, and
    other columns are ignored.
    """

    def extract(batches):
        for chunk in text_chunks(batches, "html"):
            texts = [main_text(x) for x in chunk.column("html").to_pylist()]
            # A reference to half of a surrogate pair has no UTF-8 form.
            texts = [x.encode("utf-8", "replace").decode() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    )
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
