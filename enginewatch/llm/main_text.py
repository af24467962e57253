"""Main text of web pages by text-to-tag ratio.

A page is read as a stream of parser events and laid out in lines, one per
block element.  Lines rich in text and poor in tags are content: their ratios
are smoothed by a Gaussian along the page and clustered by a threshold.  Page
regions in which such lines prevail are then taken whole, with the regions
inside and between them, so that short lines of an article stay.  Parts that name themselves as page furniture never count.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are never part of the main text.
FURNITURE = frozenset("""
    aside button canvas datalist dialog footer head iframe input menu nav
    noscript object option script select style svg template textarea title
""".split())

#: Words in class, id and role that mark an element as furniture.
FURNITURE_NAMES = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer
    masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promoted related replies share sharing sidebar social
    sponsor sponsored subscribe subscription toolbar widget
""".split())

#: Elements that hold a region of the page.
REGIONS = frozenset("article body div main section td th".split())

#: Cells of a table.
CELLS = ("td", "th")

#: Elements that begin a new line.
BLOCKS = REGIONS | frozenset("""
    address blockquote caption center dd details dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 header hgroup hr li ol p pre summary table tbody tfoot thead tr ul
""".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that hold the article by their meaning.
ARTICLE = frozenset(("article", "main"))

#: Elements that can stand in ``head``.
HEAD_ELEMENTS = frozenset("base basefont bgsound link meta noscript script style template title".split())

#: Marks an element that is furniture unless it holds most of the page: one with a
#: furniture word inside a longer name, such as ``no-sidebar``, and a form, which
#: some servers put around the whole page.
UNLESS_LARGE = "unless large"

#: Standard deviation of the smoothing, in lines.
SPREAD = 1.0


class Element:
    """An element of a page, or the page itself."""

    __slots__ = ("tag", "parent", "in_article", "in_link", "furniture", "named", "chars", "region")

    def __init__(self, tag: str, parent: Element | None, names: list[str]):
        self.tag, self.parent, self.chars, self.region = tag, parent, 0, 0
        above = parent is not None
        self.in_article = tag in ARTICLE or above and parent.in_article
        self.in_link = tag == "a" or above and parent.in_link
        self.furniture = above and parent.furniture or tag in FURNITURE or tag == "header" and not self.in_article
        nameable = tag not in ("html", "body") and tag not in ARTICLE
        self.named = nameable and any(w in FURNITURE_NAMES for n in names for w in re.split(r"[^a-z]+", n))
        if (self.named or tag == "form") and not any(n in FURNITURE_NAMES for n in names):
            self.named = UNLESS_LARGE


class Line:
    __slots__ = ("text", "tags", "region", "in_article", "linked")

    def __init__(self, region: int, in_article: bool):
        self.text: list[str] = []
        self.tags, self.region, self.in_article, self.linked = 1, region, in_article, 0


class PageLines(HTMLParser):
    """Lays a page out in lines; furniture is left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", None, [])]
        self.open = self.elements[:]
        self.open_tags = Counter()  # most end tags without an element are told at once
        self.events: list[tuple[Element, str | None, Element | None]] = []  # element, text, where a tag leads
        self.regions = [(0, "")]  # enclosing region, tag
        self.lines = [Line(0, False)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD_ELEMENTS and self.open[-1].tag == "head":
            self._end_head()
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
        element = Element(tag, self.open[-1], names)
        self.elements.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.open_tags[tag] += 1
        self.events.append((element, None, self.open[-1]))

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            element = None
            while element is None or element.tag != tag:  # elements within it end as well
                element = self.open.pop()
                self.open_tags[element.tag] -= 1
            self.events.append((element, None, self.open[-1]))

    def handle_data(self, data: str) -> None:
        size = len(data.strip())
        if size and self.open[-1].tag == "head":
            self._end_head()
        if not self.open[-1].furniture:
            self.open[-1].chars += size
            self.events.append((self.open[-1], data, None))

    def _end_head(self) -> None:
        """The end tag of ``head`` may be left out: whatever belongs to the body ends it."""
        self.handle_endtag("head")

    def close(self) -> None:
        super().close()
        self._judge_names()
        for element in self.elements[1:]:
            element.furniture = element.furniture or element.parent.furniture or bool(element.named)
            element.region = element.parent.region
            if element.tag in REGIONS:
                element.region = len(self.regions)
                self.regions.append((element.parent.region, element.tag))
        for element, text, context in self.events:
            if element.furniture:
                continue
            if text is None:
                self._mark(element.tag, context)
            else:
                self.lines[-1].text.append(text)
                self.lines[-1].linked += len(text.strip()) * element.in_link

    def _judge_names(self) -> None:
        """Clear the names of elements that hold the page's content: most of its
        text in a form or under a name like ``has-sidebar``, or its article.  Of several
        articles those under the fewest names count, as comments and teasers can
        be articles too."""
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
        under, articles = {self.elements[0]: 0}, []
        for element in self.elements[1:]:
            if element.named == UNLESS_LARGE and 2 * element.chars > self.elements[0].chars:
                element.named = False
            under[element] = under[element.parent] + bool(element.named)
            if element.tag in ARTICLE and element.chars:
                articles.append(element)
        least = min((under[a] for a in articles), default=0)
        for element in [a for a in articles if under[a] == least > 0]:
            while element.parent and under[element]:
                element.named, under[element], element = False, 0, element.parent

    def _mark(self, tag: str, context: Element) -> None:
        if tag in BLOCKS:
            self.lines.append(Line(context.region, context.in_article))
        else:
            self.lines[-1].tags += 1
            if tag == "br":
                self.lines[-1].text.append(" ")


def smooth(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    edge = np.convolve(np.ones(len(ratios)), kernel, "full")[reach:-reach]
    return np.convolve(ratios, kernel, "full")[reach:-reach] / edge


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by an empty line.

    White space within a block becomes one space.  Null, empty and unreadable
    pages, and pages of furniture alone, have an empty text.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = [(line, text) for line in page.lines if (text := " ".join("".join(line.text).split()))]
    if any(line.in_article for line, _ in lines):
        lines = [(line, text) for line, text in lines if line.in_article]
    if not lines:
        return ""
    ratios = smooth(np.array([len(text) / line.tags for line, text in lines]))
    content = ratios >= min(ratios.std(), ratios.max())
    chars: dict[int, list[int]] = {}
    for (line, text), is_content in zip(lines, content):
        region = chars.setdefault(0 if line.in_article else line.region, [0, 0])
        region[int(is_content)] += len(text)
    best = max(chars, key=lambda r: chars[r][1])
    kept = {r for r, (other, main) in chars.items() if main > other} | {best}
    if lines[0][0].in_article:
        return "\n\n".join(text for _, text in lines)
    parts = article_parts(page.regions, [line for line, _ in lines], kept)
    return "\n\n".join(text for (_, text), part in zip(lines, parts) if part)


def article_parts(regions: list[tuple[int, str]], lines: list[Line], kept: set[int]) -> list[bool]:
    """Which lines belong to the article, given the regions ``kept`` for their own text.

    Whatever stands inside such a region or between two of them belongs to it,
    and so do the neighbours of a kept ``section``; lists of links do not,
    except for cells of a table within the text.
    """
    hosts = kept | {regions[r][0] for r in kept if regions[r][1] == "section"}
    inside = [False]
    for parent, _ in regions[1:]:
        inside.append(inside[parent] or parent in hosts)
    size: dict[int, list[int]] = {}
    for line in lines:
        total = size.setdefault(line.region, [0, 0])
        total[0] += sum(len(t.strip()) for t in line.text)
        total[1] += line.linked
    places = [i for i, line in enumerate(lines) if line.region in kept]

    def belongs(at: int, region: int) -> bool:
        links = 2 * size[region][1] > size[region][0]
        return (region in kept or inside[region] and (not links or regions[region][1] in CELLS)
                or places[0] < at < places[-1] and not links)

    return [belongs(i, line.region) for i, line in enumerate(lines)]


def extract_main_text(html: Column) -> Column:
    """``main_text`` of a column of pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
