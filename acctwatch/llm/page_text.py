"""Main text of web pages: page structure, and lines shared with the page of the nearest URL."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
SKIPPED = {"script", "style", "noscript", "template", "title", "nav", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "object", "svg", "dialog", "menu"}
# Words in a class, id or role that mark an element as page furniture.
FURNITURE = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "nav", "navbar", "navigation",
             "menu", "sidebar", "footer", "contentinfo", "banner", "cookie", "cookies", "consent", "notice",
             "popup", "modal", "newsletter", "subscribe", "share", "social", "related", "breadcrumb",
             "breadcrumbs", "comment", "comments", "reply", "replies", "complementary", "search"}
BLOCKS = {"address", "article", "blockquote", "body", "br", "caption", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li",
          "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
          "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements, besides paragraphs, whose text in an article is the author's own, even where other pages say the same.
PROSE = {"h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "dd", "dt", "figcaption",
         "caption"}
_NAME_WORD = re.compile(r"[a-z]+")


class _PageParser(HTMLParser):
    """Splits a page into lines (text, whether an article holds it, whether it is prose there)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.skipped, self.depth, self.articles = "", 0, 0
        self.article_seen, self.prose, self.paragraph = False, 0, False

    def _end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.articles > 0, self.articles > 0 and (self.prose > 0 or self.paragraph)))
        self.text = []

    def _is_furniture(self, tag: str, attrs: list) -> bool:
        if tag in SKIPPED or (tag == "header" and not self.articles):
            return True
        if tag in ("html", "body", "main"):
            return False
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        # An article may name its features ("has-comments"); only a whole name counts there.
        words = names.split() if tag == "article" else _NAME_WORD.findall(names)
        return not FURNITURE.isdisjoint(words)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            self.depth += tag == self.skipped
            # The article is read even after furniture that was never closed.
            if tag not in ("article", "main") or self.article_seen or self._is_furniture(tag, attrs):
                return
            self.skipped = ""
        if tag in BLOCKS or tag in SKIPPED:
            self._end_line()
            if tag != "br":
                self.paragraph = tag == "p"
        if tag not in VOID and self._is_furniture(tag, attrs):
            self._end_line()
            self.skipped, self.depth = tag, 1
        elif tag in ("article", "main"):
            self.articles += 1
            self.article_seen = True
            self.prose = 0
        elif tag in PROSE:
            self.prose += 1

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
            return
        if tag in BLOCKS:
            self._end_line()
            self.paragraph = False
        if tag in ("article", "main") and self.articles:
            self.articles -= 1
        elif tag in PROSE and self.prose:
            self.prose -= 1

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


@dataclass
class Page:
    """A page's lines in order, each with whether markup vouches for it as the article's own text."""

    page_id: object
    url: str | None
    host: str
    path: str
    lines: list[str] = field(default_factory=list)
    own: list[bool] = field(default_factory=list)


def page_lines(html: str | None) -> tuple[list[str], list[bool]]:
    """Text lines of a page without its furniture, and which of them are prose of an article element.

    Where a page has an article, lines outside it do not count.
    """
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    lines = [x for x in parser.lines if x[1]] or parser.lines
    return [line for line, *_ in lines], [own for *_, own in lines]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    common = set(range(start)) | set(range(len(a) - end, len(a)))
    # Only lines that both middles have can match; the rest needs no table.
    left = [(i, a[i]) for i in range(start, len(a) - end)]
    right = b[start:len(b) - end]
    both = {line for _, line in left} & set(right)
    left = [(i, line) for i, line in left if line in both]
    right = [line for line in right if line in both]
    places: dict[str, int] = {}
    for j, line in enumerate(right):
        places[line] = places.get(line, 0) | 1 << j
    # One number per line of ``left``: bit j is clear where right[j] makes the
    # longest subsequence up to that line grow. Long pages so need bits, not cells.
    every = (1 << len(right)) - 1
    rows = [every]
    for _, line in left:
        met = rows[-1] & places[line]
        rows.append((rows[-1] + met | rows[-1] - met) & every)
    i, j = len(left), len(right)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if rows[i] >> (j - 1) & 1:
            common.add(left[i][0])
            j -= 1
    return common


def _closeness(a: Page, b: Page | None) -> int:
    """How many leading characters of the path two pages of one host share; -1 for other pairs."""
    if b is None or not a.host or a.host != b.host:
        return -1
    same = 0
    for x, y in zip(a.path, b.path):
        if x != y:
            break
        same += 1
    return same


def main_text(page: Page, before: Page | None, after: Page | None) -> str:
    """The page's lines without those it shares with the nearer of its neighbours by URL.

    Prose of an article stays though another page repeats it. Pages that share
    all their lines tell nothing about a common frame.
    """
    lines = page.lines
    near = max((before, after), key=lambda other: _closeness(page, other))
    if _closeness(page, near) >= 0:
        frame = shared_lines(lines, near.lines)
        if len(frame) < len(lines):
            lines = [line for i, line in enumerate(lines) if page.own[i] or i not in frame]
    return " ".join(lines)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares each page with the last one before it that has other lines, and with the next one."""
    before = page = None
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            after = Page(r.page_id, r.url, r.host, r.path, *page_lines(r.html))
            copy = page is not None and page.lines == after.lines and page.host == after.host
            if page is not None:
                rows.append((page.page_id, page.url, main_text(page, before, None if copy else after)))
            before, page = before if copy else page, after
        yield pd.DataFrame(rows, columns=["page_id", "url", "text"])
    if page is not None:
        yield pd.DataFrame([(page.page_id, page.url, main_text(page, before, None))],
                           columns=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Pages are sorted by host and path over all tasks, so a host with very many
    pages is shared among them, and each page is compared with its neighbours in
    that order; at the border between two tasks the one on the other side is not
    seen. Menus, headers, footers, adverts, forms, scripts and comments go by
    their markup; then each page loses the lines that it shares with the
    neighbour, but for the prose of its article. Null and empty pages have an empty text;
    pages without a URL are compared with none. Other columns are ignored.
    """
    address = F.coalesce(F.col("url"), F.lit(""))
    placed = pages.select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html",
        F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1).alias("path"))
    order = ["host", "path", "page_id"]
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_extract, "page_id string, url string, text string")
            .withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)))
