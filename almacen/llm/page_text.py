"""The main text of web pages, found by comparing pages of one site.

Pages are ordered by host and URL path, and each is held against the nearest
page beside it that is no copy of it.  Their text lines are aligned by longest common subsequence:
what both pages show in the same order is the site's furniture, and is deleted.
Markup then corrects the result.  An article with a line of its own stays
whole, since articles quote and copy each other, while one that another page
repeats in full is a teaser and goes.  Menus, adverts and the like go even if
they are unique, and so does what stands outside a page's <main>.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain, islice
from math import isqrt
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.order import BLOCK, OWN, PLACE, with_neighbours

#: Elements whose text runs on in the line around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("audio button canvas datalist head iframe math noscript object option script select style svg "
                   "template textarea title video".split())
FURNITURE = frozenset("aside dialog footer form header menu nav".split())
ARTICLE = frozenset(("article", "main"))
#: Words that mark furniture where a whole class, id or role consists of them.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies disqus footer form gdpr masthead menu modal nav navbar navigation "
                  "newsletter notice notices popup promo related search share sharing sidebar social sponsor sponsored "
                  "subscribe toolbar widget".split())
#: Words that may stand beside them and only say where the furniture is.
SPOTS = frozenset("bottom left main page right site top".split())
WORD = re.compile(r"[a-z]+")
#: Copies share at least this part of their lines.
COPY = 0.8
#: Lines of so many words are prose, not menus.
PROSE = 10
#: Lines whose places are held ready while two pages are aligned.
MASKS = 1024

#: Lines that are WRAPPED are furniture too, but an article inside the wrapper is not.
PLAIN, MAIN, ASIDE, WRAPPED = 0, 1, 2, 3
#: Lines of the articles of a page have this kind and those above it, one for each article.
FIRST_ARTICLE = 4
#: Pages handed on at a time.
TOGETHER = 256

#: A text line and its kind.
Line = tuple[str, int]


def marks_furniture(name: str) -> bool:
    """Whether a class, id or role names furniture: ``site-footer`` does, ``has-sidebar`` does not."""
    words = set(WORD.findall(name))
    return bool(words & MARKS) and words <= MARKS | SPOTS


class _Lines(HTMLParser):
    """The text lines of a page, each with what its markup says it is."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, bool]] = []
        self.said: list[str] = []
        self.kind, self.hidden = PLAIN, False
        self.next_article = FIRST_ARTICLE

    def end_line(self) -> None:
        line = " ".join("".join(self.said).split())
        if line:
            self.lines.append((line, self.kind))
        self.said = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marked = tag not in ("html", "body") and any(
            marks_furniture(word) for name, value in attrs if name in ("class", "id", "role")
            for word in (value or "").lower().split())
        inside = self.kind == MAIN or self.kind >= FIRST_ARTICLE
        aside = marked or tag in FURNITURE and not (tag == "header" and inside)
        if tag not in INLINE or marked:
            self.end_line()
        if tag in VOID:
            return
        self.open.append((tag, self.kind, self.hidden))
        self.hidden = self.hidden or tag in HIDDEN
        if aside and self.kind != ASIDE:
            # A layout block or a form can hold the whole page; what is furniture inside an article stays so.
            wrapper = not inside and tag not in ARTICLE and (tag == "form" or tag not in FURNITURE)
            self.kind = WRAPPED if wrapper else ASIDE
        elif tag == "article" and self.kind < FIRST_ARTICLE and self.kind != ASIDE:
            self.kind = self.next_article
            self.next_article += 1
        elif tag == "main" and self.kind in (PLAIN, WRAPPED):
            self.kind = MAIN

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                break
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return
        else:
            return
        _, kind, hidden = self.open[depth]
        if tag not in INLINE or kind != self.kind or depth < len(self.open) - 1:
            self.end_line()
        self.kind, self.hidden = kind, hidden
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.said.append(data)


def text_lines(html: str | None) -> list[Line]:
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def common(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    One row of the table is one whole number, a bit for each line of ``b``
    that is clear where the subsequence grows.  Only some rows are kept; those
    between them are worked out again on the way back.
    """
    wanted, places = set(a), {}
    width = 0
    for line in b:
        if line in wanted:
            places.setdefault(line, []).append(width)
            width += 1
    met = [i for i, line in enumerate(a) if line in places]
    full = (1 << width) - 1

    @lru_cache(MASKS)
    def mask(line: str) -> int:
        return sum(1 << j for j in places[line])

    def rows(row: int, lines: list[int]) -> Iterator[int]:
        yield row
        for i in lines:
            grown = row & mask(a[i])
            row = (row + grown | row - grown) & full
            yield row

    step = isqrt(len(met)) + 1
    marks = list(islice(rows(full, met), 0, None, step))
    found, j = set(), width
    for start in reversed(range(0, len(met), step)):
        part = met[start:start + step]
        length = [~row & full for row in rows(marks[start // step], part)]
        for n in range(len(part), 0, -1):
            below = (1 << j) - 1
            here = length[n] & below
            if here.bit_count() != (length[n - 1] & below).bit_count():
                found.add(part[n - 1])
                j = here.bit_length() - 1
    return found


def nearness(a: tuple[str, str], b: tuple[str, str]) -> int:
    """How far two (host, path) agree; -1 on different hosts."""
    if a[0] != b[0]:
        return -1
    same = 0
    for x, y in zip(a[1].split("/"), b[1].split("/")):
        if x != y:
            break
        same += 1
    return same


def shared_lines(rows: list[Line], other: list[Line]) -> set[int] | None:
    """Positions of the lines that ``other`` shows too; None if it says nothing about furniture.

    That is so for an empty page and for a copy: a page that leaves no line of
    its own, or that shares most lines and, in long lines of prose, more words
    than are left.  A long menu over a short text does not make a copy.
    """
    shared = common([line for line, _ in rows], [line for line, _ in other])
    own = sum(len(line.split()) for i, (line, _) in enumerate(rows) if i not in shared)
    if not own or not other:
        return None
    if len(shared) >= COPY * len(rows):
        words = (len(rows[i][0].split()) for i in shared)
        if sum(n for n in words if n >= PROSE) > own:
            return None
    return shared


def candidates(lines: list[Line]) -> list[Line]:
    """The lines that markup does not rule out."""
    return [row for row in lines if row[1] not in (ASIDE, WRAPPED)]


def without(rows: list[Line], shared: set[int] | None) -> str:
    """The text of ``rows`` once the ``shared`` lines are deleted.

    A page with nothing to compare (None) keeps only what it declares as its
    main part or as articles, if that is most of its text.
    """
    declared = any(kind == MAIN for _, kind in rows)
    if shared is None:
        declared = declared or 2 * sum(len(line) for line, kind in rows if kind != PLAIN) > sum(
            len(line) for line, _ in rows)
    else:
        whole = {kind for i, (_, kind) in enumerate(rows) if i not in shared and kind >= FIRST_ARTICLE}
        rows = [row for i, row in enumerate(rows) if i not in shared or row[1] in whole]
    return " ".join(line for line, kind in rows if kind != PLAIN or not declared)


def main_text(lines: list[Line], others: list[list[Line]]) -> str:
    """The text left of ``lines`` after comparing them with the first of ``others`` that is no copy."""
    rows = candidates(lines)
    found = (shared_lines(rows, candidates(other)) for other in others)
    return without(rows, next((shared for shared in found if shared is not None), None))


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    place: int
    block: int
    address: tuple[str, str]
    rows: list[Line]


def compared(pages: Iterable[Page]) -> Iterator[tuple[Page, str]]:
    """The main text of each page of ``pages``, which come in order of block, site and path.

    A page is compared with the nearer of the pages beside it.  If both are
    copies, the last page before the copies takes their place or else the first one behind
    them, for which the page waits.  Waiting pages share the lines they have
    in common, so a long run of copies takes little memory.  A block or site
    of nothing but copies has nothing to compare.
    """
    earlier = before = page = None
    waiting: list[Page] = []
    lines: dict[Line, Line] = {}
    for after in chain(pages, [None]):
        if page:
            follows = after is not None and after.block == page.block and nearness(after.address, page.address) >= 0
            ahead = shared_lines(page.rows, after.rows) if follows else None
            if ahead is not None:
                left = []
                for copy in waiting:
                    shared = shared_lines(copy.rows, after.rows)
                    if shared is None:
                        left.append(copy)
                    else:
                        yield copy, without(copy.rows, shared)
                waiting = left
            behind = shared_lines(page.rows, before.rows) if before and (ahead is None or nearness(
                before.address, page.address) > nearness(after.address, page.address)) else None
            shared = behind if behind is not None else ahead
            if shared is None and earlier:
                shared = shared_lines(page.rows, earlier.rows)
            if page.place == OWN:
                if shared is None and follows and page.rows:
                    waiting.append(page._replace(rows=[lines.setdefault(row, row) for row in page.rows]))
                else:
                    yield page, without(page.rows, shared)
            if not follows:
                yield from ((copy, without(copy.rows, None)) for copy in waiting)
                waiting = []
            if not waiting:
                lines = {}
            earlier, before = (page if ahead is not None else earlier, page) if follows else (None, None)
        page = after


def site_and_path(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return parts.netloc.lower(), parts.path
    except ValueError:
        return "", url or ""


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Pages whose url is null or not
    valid are one site.  A page alone on its site keeps what its markup does
    not rule out.
    """
    rows = pages.select("page_id", "url", "html", F.concat_ws(
        "/", F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""),
        F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("key"))
    near = with_neighbours(rows, "key").sortWithinPartitions(BLOCK, PLACE, "key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, block, place = (column[i].as_py() for column in batch.columns)
                yield Page(page_id, url, place, block, site_and_path(url), candidates(text_lines(html)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = compared(read(batches))
        while some := [(page.page_id, page.url, text) for page, text in islice(found, TOGETHER)]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*some), (pa.int64(), pa.string(), pa.string()))],
                names=["page_id", "url", "text"])

    return near.select(F.col("page_id").cast("long"), "url", "html", BLOCK, PLACE).mapInArrow(
        run, "page_id long, url string, text string")
