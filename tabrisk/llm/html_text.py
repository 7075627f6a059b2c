"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of text becomes a line. Menus, forms, adverts and the
like, known by their element, role or class, leave an empty line, and so do empty elements; tags
around other tags leave none. The text lengths are then summed over a sliding window of lines:
the text begins where the sum surges and ends where it dives to nothing. Inside an article
element, any text is a surge; beside one, only as much text as the elements' fullest window has.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines in a window
SURGE = 80  # characters in a window where text begins, outside article elements

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
NOISE = frozenset(
    "script style noscript template title nav footer aside form button select option textarea iframe object svg "
    "canvas audio video dialog menu".split()
)
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
# Words that classes and ids of parts beside the article are made of, and words that may join them.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer comment comments disqus reply replies cookie cookies consent notice "
    "notices popup modal overlay newsletter subscribe signup login share sharing social related recommended widget "
    "toolbar pagination pager copyright masthead topbar".split()
)
NEUTRAL_NAMES = frozenset(
    "left right top bottom upper lower first last site page main global primary secondary mobile desktop fixed sticky list "
    "item items link links button buttons box bar container wrapper wrap inner outer block area section panel row column "
    "col group header title form icon icons text image posts articles stories js is has the id".split()
)
ARTICLE = frozenset(("article", "main"))
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME = re.compile(r"[a-z]+")
_END_TAG = re.compile(r"</([a-z][a-z0-9]*)")
_MARKUP = re.compile(r"<[A-Za-z/!?]")


def _is_noise_name(name: str) -> bool:
    """Whether a class or id says that its part is beside the article: `cookie-notice`, not `no-sidebar`."""
    words = set(_NAME.findall(name))
    return not words.isdisjoint(NOISE_NAMES) and words <= NOISE_NAMES | NEUTRAL_NAMES


def closed_markup(html: str) -> str:
    """The page without a comment mark or a tag that never ends, so that no search runs to the end in vain."""
    commented = html.rfind("-->") + 1
    html = html[:commented] + html[commented:].replace("<!--", " ")
    ended = html.rfind(">") + 1
    broken = _MARKUP.search(html, ended)
    return html[: broken.start()] if broken else html


class _Lines(HTMLParser):
    """Collects (text, whether inside an article, whether prose) for each block of a page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.end_tags = Counter(_END_TAG.findall(html.lower()))  # those still to come
        self.lines: list[tuple[str, bool, bool]] = []
        self.block = ""  # the element that the next line belongs to
        self.parts: list[str] = []
        self.articles = 0
        self.noise = ""  # the element that is being left out
        self.depth = 0
        self.opened = ""  # the element that has just begun and is empty so far

    def _break(self, keep_empty: bool = False) -> None:
        text = " ".join("".join(self.parts).split())
        if text or keep_empty:
            self.lines.append((text, self.articles > 0, self.block in PROSE))
        self.parts.clear()

    def _is_noise(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in NOISE or (tag == "header" and not self.articles) or "hidden" in attributes:
            return True
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
        if tag in ARTICLE or tag in ("body", "html"):
            return "comment" in names
        if not self.articles and not {"header", "site-header", "page-header"}.isdisjoint(names):
            return True
        return (attributes.get("role") or "").lower() in NOISE_ROLES or any(map(_is_noise_name, names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.noise:
            if tag == self.noise:
                self.depth += 1
            # A paragraph or list item ends with the next block, an unclosed part with the article.
            ended = self.noise in ("p", "li", "option") and tag in BLOCKS
            # One whose end tag never comes ends with the next heading, paragraph or division.
            ended |= not self.end_tags[self.noise] and (tag in PROSE or tag in ("div", "section"))
            if not ended and not (tag in ARTICLE and self.noise not in ("aside", "section", "div", "article")):
                return
            self.noise = ""
        if tag in BLOCKS:
            self._break()
            self.block = tag
        elif tag == "br":
            self.parts.append(" ")
        self.opened = tag
        if tag not in VOID and self._is_noise(tag, dict(attrs)):
            self._break()
            self._break(keep_empty=True)
            self.noise, self.depth = tag, 1
        elif tag in ARTICLE:
            self.articles += 1

    def handle_endtag(self, tag: str) -> None:
        self.end_tags[tag] -= 1
        if self.noise:
            if tag == self.noise:
                self.depth -= 1
                if not self.depth:
                    self.noise = ""
            return
        if tag in BLOCKS:
            self._break(keep_empty=self.opened == tag)
            self.block = ""
        self.opened = ""
        if tag in ARTICLE:
            self.articles = max(0, self.articles - 1)

    def handle_data(self, data: str) -> None:
        if not self.noise:
            self.parts.append(data)


def text_range(lengths: list[int], surge: int) -> list[tuple[int, int]]:
    """Ranges of lines from where a window's text reaches `surge` to where windows are empty."""
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    ranges, start = [], None
    for i, total in enumerate(sums):
        if start is None and total >= surge:
            start = i
        elif start is not None and total == 0:
            ranges.append((start, i))
            start = None
    if start is not None:
        ranges.append((start, len(lengths)))
    return ranges


def fullest_window(lengths: list[int]) -> int:
    return max((sum(lengths[i : i + WINDOW]) for i in range(len(lengths))), default=0)


def main_text(html: str | None) -> str:
    """The page's article: its blocks in order, joined by one space.

    Null, empty and textless pages give an empty text. Lines inside and outside article elements
    are searched apart, so that short lines beside an article do not join it. On a page without
    such an element, and without a surge, the text begins at its fullest window. Headings and
    paragraphs right before a surge belong to it, however short. A tag that the page's end cuts
    off is left out.
    """
    html = closed_markup(html or "")
    page = _Lines(html)
    page.feed(html)
    page.close()
    page._break()
    parts = [(inside, list(group)) for inside, group in groupby(page.lines, key=lambda line: line[1])]
    marked = max((fullest_window([len(line[0]) for line in lines]) for inside, lines in parts if inside), default=0)
    found = []
    for inside, lines in parts:
        lengths = [len(line[0]) for line in lines]
        surge = 1 if inside else max(SURGE, marked) if marked else max(1, min(SURGE, fullest_window(lengths)))
        ended = 0
        for start, end in text_range(lengths, surge):
            while start > ended and lines[start - 1][0] and lines[start - 1][2]:
                start -= 1
            found += [line[0] for line in lines[start:end] if line[0]]
            ended = end
    return " ".join(found)


def main_text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in batch], dtype=object)

    return run(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length. Repeated rows stay; null keys stay null."""
    found = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
