"""The main text of web pages by the density of text between tags.

A streaming parse cuts a page into lines, one per block of text.  Each line has
a ratio of characters to tags, where linked text and the elements that never
hold an article (menus, footers, forms, notices, adverts, comments) count as
none.  A Gaussian over neighbouring lines smooths the ratios, so short
paragraphs between long ones rise and single long lines among menus sink.
Splitting the smoothed ratios into two clusters gives the dense lines, and the
sections that hold them make up the text, their short lines included.  Where a
page marks its article, only lines in it compete, and the article element that
holds dense lines is kept whole, with all sections in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SIGMA = 1.0

#: Elements whose text is no line of the page.
UNSEEN = {"script", "style", "template", "noscript", "title", "head", "iframe", "object", "svg", "canvas", "audio", "video"}
#: Elements that never hold the article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
#: Words in class, id and role names that mark such parts.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "login",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
#: Those that also count on elements within a paragraph, and on article elements that stand alone.
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "promo", "sponsor", "sponsored"}
COMMENT_NAMES = {"comment", "comments", "reply", "replies"}
#: Elements that end where the next one of their kind begins, if they aren't closed.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "option"}
#: Elements that hold an article whatever their names.
ARTICLE = {"html", "body", "main", "article"}
SECTIONS = {"article", "aside", "body", "dialog", "div", "fieldset", "footer", "form", "header", "html", "main", "menu",
            "nav", "section", "table", "ul", "ol", "dl", "td", "th", "button", "select", "textarea", *UNSEEN}
BLOCKS = SECTIONS | {"address", "blockquote", "caption", "dd", "details", "dt", "figcaption", "figure", "h1", "h2", "h3",
                     "h4", "h5", "h6", "hr", "legend", "li", "option", "p", "pre", "summary", "tr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


@dataclass
class Line:
    """A block's text, the numbers of its section and article element, and what counts for the ratio."""

    section: int
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    tags: int = 1
    article: int = 0


class PageLines(HTMLParser):
    """Collects the lines of a page outside elements that are no article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, bool]] = []  # sections: name, number, whether it is left out
        self.hidden: list[list] = []  # other elements that are left out: name, sections around it, how often it is open
        self.sections = self.links = self.article = 0
        self.line = Line(0)

    def end_line(self) -> None:
        if self.line.parts:
            self.lines.append(self.line)
        self.line = Line(self._section())

    def _section(self) -> int:
        """Lists and tables belong to the section that they stand in."""
        return next((n for name, n, _ in reversed(self.open) if name not in ("ul", "ol", "dl", "table", "td", "th", "header")), 0)

    def _article(self) -> int:
        """The outermost article element, or else the main element; zero outside both."""
        return next((n for wanted in ("article", "main") for name, n, _ in self.open if name == wanted), 0)

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if self.open and self.open[-1][2]:
            return True
        values = dict(attrs)
        text = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()
        names = set(re.split(r"[^a-z]+", text))
        if tag in ARTICLE and not (tag == "article" and self.article):
            return tag == "article" and not COMMENT_NAMES.isdisjoint(text.split())
        if tag in UNSEEN or tag in ASIDE:
            return True
        if tag == "header":
            return not self.article
        if "hidden" in values or values.get("aria-hidden") == "true":
            return True
        return not names.isdisjoint(ASIDE_NAMES if tag in BLOCKS else ADVERT_NAMES)

    def _hide(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Leave out what follows until an advert or the like that is no section ends."""
        here = len(self.open)
        while self.hidden and self.hidden[-1][1] == here and (
                self.hidden[-1][0] == "p" and tag in BLOCKS or self.hidden[-1][0] == tag and tag in OPEN_ENDED):
            self.hidden.pop()
        if self.hidden:
            self.hidden[-1][2] += tag == self.hidden[-1][0]
        elif tag not in SECTIONS and tag not in VOID and self._left_out(tag, attrs):
            self.hidden.append([tag, here, 1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.handle_data(" ")
        self.line.tags += 1
        self._hide(tag, attrs)
        if tag in SECTIONS:
            left_out = self._left_out(tag, attrs)
            self.sections += 1
            self.open.append((tag, self.sections, left_out))
            self.article = self._article()
            self.line.section = self._section()
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.line.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.hidden and self.hidden[-1][0] == tag:
            self.hidden[-1][2] -= 1
            if not self.hidden[-1][2]:
                self.hidden.pop()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            del self.open[at:]
            self.hidden = [h for h in self.hidden if h[1] <= at]
            self.article = self._article()
            self.line.section = self._section()
            self.links = 0 if tag in SECTIONS else self.links

    def handle_data(self, data: str) -> None:
        if self.hidden or self.open and self.open[-1][2]:
            return
        self.line.parts.append(data)
        self.line.article = self.article
        if not self.links:
            self.line.chars += len(data.strip())


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Ratios under a Gaussian of ``sigma`` lines; the ends repeat their last line."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), "valid")


def split_point(ratios: np.ndarray) -> float:
    """The middle between two clusters of the ratios; zero if they hardly differ."""
    low, high = ratios.min(), ratios.max()
    if high <= 2 * low:
        return 0.0
    while True:
        middle = (low + high) / 2
        means = ratios[ratios <= middle].mean(), ratios[ratios > middle].mean()
        if means == (low, high):
            return middle
        low, high = means


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = [(line, text) for line in page.lines if (text := " ".join("".join(line.parts).split()))]
    if any(line.article for line, _ in lines):
        lines = [(line, text) for line, text in lines if line.article]
    if not lines:
        return ""
    ratios = np.array([line.chars / line.tags for line, _ in lines])
    near = smoothed(ratios)
    split = split_point(near)
    parts = [line.article or line.section for line, _ in lines]
    chosen = {part for part, own, around in zip(parts, ratios, near) if min(own, around) >= split}
    if not chosen:
        chosen = {parts[int(near.argmax())]}
    return "\n".join(text for part, (_, text) in zip(parts, lines) if part in chosen)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row; a null or empty page has an empty text.

    Broken markup is read as far as it goes.  Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long)", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
