"""Main text of web pages by text-to-tag ratios.

A streaming parser turns a page into lines, one for each block element, and
leaves out what markup declares to be no article text: menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles, reader comments.
Each remaining line has a ratio of text to tags, in which links count against
the text. Smoothed with a Gaussian, the ratios rise above a threshold where the
content is. The content region is the article element that holds nearly all of
it, or else the innermost element around several lines that holds all of it.
The lines of the region are the text. Outside of article elements, lists of
links, whose ratios stay below the threshold, are left out of it.

Names that sites give their elements can mislead, and some sites put the whole
page into a form. So an element left out for its name, or a form, stays if the
article turns out to be in it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from statistics import fmean as mean
from statistics import pstdev
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.session import ship_package

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; any other begins a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
# Elements that hold no article text.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog embed footer head iframe input map menu nav noscript object script select style svg"
    " template textarea title video".split()
)
# Words of which one at least makes up a class, id or role that marks an element as one of those.
MARKED = frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts advertising banner breadcrumb breadcrumbs comment commentlist comments"
    " complementary consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice"
    " notices popup promo related replies respond responses search share sharing sidebar social sponsor sponsored subscribe toolbar"
    " widget".split()
)
# Words that such a name may have besides: cookie-bar and site-footer are marks, has-sidebar and entry-header are not.
BESIDES = frozenset(
    "area bar block bottom box buttons container form global icons inner left links list main media posts primary right secondary"
    " section site slot stories thread top unit widgets wrap wrapper".split()
)
# Paragraphs, and parts of lists and tables: they stay with those around them, even if they are links.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr td th".split())
# Elements that are never left out for such a word: the page, and the article itself.
KEPT = frozenset("html body main article".split())
# Start tags that end an open element of the same kind, whose end tag may be missing.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_WORDS = re.compile(r"[a-z]+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Share of the text above the threshold that an article element holds at least if it is the content region.
REGION_SHARE = 0.9


class Line(NamedTuple):
    """A line of text, its characters within links, the tags before its end, and the innermost block element around it."""

    text: str
    linked: int
    tags: int
    block: int


class PageLines(HTMLParser):
    """Lines of a page, and the tree of its block elements.

    Elements are numbered as they open, so each has a larger number than its
    parent; 0 is the page. Only parents are kept, so deep nesting costs no more
    than other markup.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents = [0]
        self.articles: set[int] = set()
        self.headlines: set[int] = set()
        self.mains: set[int] = set()
        self.doubtful: set[int] = set()  # left out unless the article is in them
        self.parts: set[int] = set()
        self._open: list[tuple[str, int]] = []  # inline elements have the number of the block around them
        self._count: Counter[str] = Counter()  # open elements by name
        self._hidden = 0  # open elements from the outermost one that is left out
        self._text: list[str] = []
        self._linked = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes = _CLOSES.get(tag)
        if closes:
            for at in range(len(self._open) - 1, -1, -1):
                name = self._open[at][0]
                if name in closes:
                    self._close(at)
                    break
                if name not in INLINE:
                    break
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        block = self._open[-1][1] if self._open else 0
        if tag not in INLINE:
            self.parents.append(block)
            block = len(self.parents) - 1
        values = dict(attrs)
        marked = tag == "form" or tag not in KEPT and self._marked(values)
        hidden = self._hidden or self._left_out(tag, values) or marked and tag in INLINE
        self._open.append((tag, block))
        self._count[tag] += 1
        if tag in ("article", "main"):
            self.articles.add(block)
        if hidden:
            self._hidden += 1
            return
        if marked:
            self.doubtful.add(block)
        if tag == "main":
            self.mains.add(block)
        if tag == "h1":
            self.headlines.add(block)
        if tag in PARTS:
            self.parts.add(block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._count[tag]:
            self._close(next(at for at in range(len(self._open) - 1, -1, -1) if self._open[at][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._count["a"]:
                self._linked += len("".join(data.split()))

    def close(self) -> None:
        if _UNFINISHED.match(self.rawdata):  # a tag or comment that the page's end cuts off is no text
            self.rawdata = ""
        super().close()
        self._end_line()

    def _left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in KEPT:
            return False
        if tag in LEFT_OUT or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        return tag == "header" and not self._count["article"]

    def _marked(self, attrs: dict[str, str | None]) -> bool:
        for name in " ".join(attrs.get(key) or "" for key in ("class", "id", "role")).split():
            words = set(_WORDS.findall(_HUMP.sub(" ", name).lower()))
            marks = words & MARKED
            if marks and words <= MARKED | BESIDES and not (marks == {"header"} and self._count["article"]):
                return True
        return False

    def _close(self, at: int) -> None:
        closed = [name for name, _ in self._open[at:]]
        if not INLINE.issuperset(closed):
            self._end_line()
        self._hidden = max(0, self._hidden - len(closed))
        self._count.subtract(closed)
        del self._open[at:]

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._linked, self._tags, self._open[-1][1] if self._open else 0))
            self._tags = 0
        self._text, self._linked = [], 0

    def within(self, elements: set[int]) -> list[bool]:
        """For each element, whether it is one of ``elements`` or inside one."""
        inside = [0 in elements]
        for element in range(1, len(self.parents)):
            inside.append(element in elements or inside[self.parents[element]])
        return inside

    def totals(self, amounts: Iterable[tuple[int, float]]) -> list[float]:
        """For each element, the sum of the amounts given for it and for all elements inside it."""
        sums = [0.0] * len(self.parents)
        for element, amount in amounts:
            sums[element] += amount
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def kept_lines(self) -> list[Line]:
        """The lines outside doubtful elements, and those in doubtful elements that hold the article.

        The article is the main element or an article element with a headline.
        On pages without one, a doubtful element holds it if it has a headline
        and more text than there is outside of doubtful elements. If none has,
        it is the largest, unless a headline and enough text are outside.
        """
        if not self.doubtful:
            return self.lines
        innermost = [0]  # article around each element
        for element in range(1, len(self.parents)):
            innermost.append(element if element in self.articles else innermost[self.parents[element]])
        declared = {innermost[element] for element in self.mains | self.headlines} - {0}
        if declared:
            inside = self.totals((element, 1) for element in declared)
            holds = {element for element in self.doubtful if inside[element] > (element in declared)}
        else:
            doubted = self.within(self.doubtful)
            size = self.totals((line.block, len(line.text)) for line in self.lines)
            outside = sum(len(line.text) for line in self.lines if not doubted[line.block])
            most = max(size[element] for element in self.doubtful)
            titles = self.totals((element, 1) for element in self.headlines)
            holds = {element for element in self.doubtful if titles[element] and size[element] > max(outside, most / 10)}
            if not holds:
                title_outside = any(not doubted[element] for element in self.headlines)
                holds = {element for element in self.doubtful if size[element] > max(outside * (10 if title_outside else 1), most / 2)}
        return self.without(self.lines, self.doubtful - holds)

    def without(self, lines: list[Line], dropped: set[int]) -> list[Line]:
        """The lines outside the elements ``dropped``, whose tags count for the next line."""
        inside = self.within(dropped)
        kept, tags = [], 0
        for line in lines:
            tags += line.tags
            if not inside[line.block]:
                kept.append(line._replace(tags=tags))
                tags = 0
        return kept


def smooth(values: list[float], sigma: float) -> list[float]:
    """Gaussian smoothing; beyond the ends the weights are those of the values there are."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(reach + 1)]
    out = []
    for i in range(len(values)):
        near = range(max(0, i - reach), min(len(values), i + reach + 1))
        out.append(sum(values[j] * weights[abs(i - j)] for j in near) / sum(weights[abs(i - j)] for j in near))
    return out


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page, a line for each block; empty for a page without text."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = page.kept_lines()
    if not lines:
        return ""
    ratios = [max(0, len(line.text) - 2 * line.linked) / max(1, line.tags) for line in lines]
    smoothed = smooth(ratios, sigma)
    threshold = min(mean(smoothed), pstdev(smoothed))
    content = [(line.block, len(line.text)) for line, ratio in zip(lines, smoothed, strict=True) if ratio >= threshold]
    size = sum(length for _, length in content)
    held = page.totals(content)
    articles = [element for element in page.articles if held[element] >= REGION_SHARE * size]
    if articles:
        inside = page.within({min(articles)})
        return "\n".join(line.text for line in lines if inside[line.block])
    filled = page.totals((line.block, 1) for line in lines)
    outer = {parent for parent, count in zip(page.parents, filled, strict=True) if count}
    region = max(element for element in outer | {0} if held[element] == size)
    inside = page.within({region})
    menus = link_blocks(page, lines, ratios, threshold) - {region}
    return "\n".join(line.text for line in page.without([line for line in lines if inside[line.block]], menus))


def link_blocks(page: PageLines, lines: list[Line], ratios: list[float], threshold: float) -> set[int]:
    """Elements that hold mostly link text, and no line whose own ratio reaches the threshold."""
    high = page.totals((line.block, ratio >= threshold) for line, ratio in zip(lines, ratios, strict=True))
    length = page.totals((line.block, len(line.text)) for line in lines)
    linked = page.totals((line.block, line.linked) for line in lines)
    return {n for n in range(1, len(high)) if not high[n] and 2 * linked[n] > length[n] and n not in page.parts}


def extract_text(pages: DataFrame, html_column: str = "html", column: str = "text", sigma: float = 1.0) -> DataFrame:
    """``pages`` with the main text of each whole page in ``column``.

    Null and empty pages, and pages without article text, give an empty text.
    Character references are decoded and white space within a line becomes one
    space. Rows stay as they are; an existing column of the name ``column`` is
    replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, sigma) for html in batch], dtype=object)

    return pages.withColumn(column, texts(F.col(html_column)))
