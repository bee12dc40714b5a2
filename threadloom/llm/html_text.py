"""Main text of web pages by differencing each page with its nearest neighbour.

Pages are sorted by host and URL path, so the page next to another in that order is the
one whose URL is nearest; templates put the same menus and notices on both. The text
lines of the two are aligned by their longest common subsequence and shared lines go.

Two things differencing cannot see are read from the markup. Lines inside an article
element stay even where a neighbour repeats them, as republished articles do. Lines in
elements marked as menus, adverts, forms, comments and the like go even where every
page has its own.
"""

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.tables import read

# Comments, elements whose content is not text, other tags (quotes may hold ">"), declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg|math|head|title|iframe|textarea|select|object)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/][^>]*+>
    |<(?P<broken>[a-z][a-z0-9]*+)[^<>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead "
    "tr ul".split()
)
SPACES = frozenset("br td th option".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])
FURNITURE = frozenset("nav footer aside form menu dialog button".split())
FURNITURE_LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COPY_SHARE = 0.8


class Line(NamedTuple):
    """One block's text, and whether it lies in an article element."""

    text: str
    in_article: bool


def visible_lines(page: str) -> list[Line]:
    """The text blocks of a page in order, without those marked as furniture."""
    lines: list[Line] = []
    parts: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []  # name, in furniture, in an article

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, bool(open_elements) and open_elements[-1][2]))

    def add(text: str) -> None:
        if text and not (open_elements and open_elements[-1][1]):
            parts.append(text)

    at = 0
    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or tag["broken"] or "").lower()
        if name in SPACES:
            add(" ")
        if not name or name in VOID and name != "hr":
            continue
        if name in BLOCKS:
            end_block()
        if tag["end"]:
            if any(name == e[0] for e in open_elements):
                while open_elements.pop()[0] != name:
                    pass
            continue
        if name in BLOCKS and open_elements and (open_elements[-1][0] == "p" or open_elements[-1][0] == name == "li"):
            open_elements.pop()  # a new block ends a paragraph, a new item the one before
        _, furniture, article = open_elements[-1] if open_elements else ("", False, False)
        marked = name in FURNITURE or name == "header" and not article
        if not marked and name not in ARTICLE and name not in ("html", "body") and tag["attributes"]:
            labels = " ".join("".join(x) for x in LABELS.findall(tag["attributes"])).lower()
            marked = not FURNITURE_LABELS.isdisjoint(re.split("[^a-z]+", labels))
        if name in BLOCKS and name != "hr" or marked:
            if marked and name not in BLOCKS:
                add(" ")
            open_elements.append((name, furniture or marked, article or name in ARTICLE))
    add(page[at:])
    end_block()
    return lines


def shared_lines(a: Sequence[Line], b: Sequence[Line]) -> tuple[set[int], set[int]]:
    """Places in ``a`` and ``b`` of a longest common subsequence of their texts."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line.text].append(j)
    ends: list[int] = []
    tails: list[tuple] = []
    for i, line in enumerate(a):
        # Last places first, so that one line of ``a`` is matched only once.
        for j in reversed(places.get(line.text, ())):
            k = bisect_left(ends, j)
            tail = (i, j, tails[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                tails.append(tail)
            else:
                ends[k], tails[k] = j, tail
    in_a, in_b, tail = set(), set(), tails[-1] if tails else None
    while tail:
        in_a.add(tail[0])
        in_b.add(tail[1])
        tail = tail[2]
    return in_a, in_b


class Page(NamedTuple):
    page_id: int
    url: str | None
    host: str
    path: str
    lines: list[Line]


def without_shared(page: Page, before: tuple[Page, set[int]] | None, after: tuple[Page, set[int]] | None) -> str:
    """The page's text without what it shares with the neighbour of the nearest URL.

    Each neighbour comes with the places of the lines shared with it. A neighbour that
    has nearly all of the page's lines is a copy of it and tells nothing about menus.
    """
    size = sum(len(x.text) for x in page.lines)
    usable = [
        (len(commonprefix([page.path, other.path])), shared)
        for other, shared in filter(None, (before, after))
        if sum(len(page.lines[i].text) for i in shared) < COPY_SHARE * size
    ]
    shared = max(usable, key=lambda x: x[0])[1] if usable else set()
    return "\n".join(x.text for i, x in enumerate(page.lines) if x.in_article or i not in shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    A null page has an empty text, and pages without a host are neighbours of each
    other. Each task holds the lines of three pages at a time. The first and the last
    page of a task are compared with their one neighbour in it.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, urls, texts, size = [], [], [], 0
        last: Page | None = None
        before: tuple[Page, set[int]] | None = None

        def finish(after: tuple[Page, set[int]] | None) -> int:
            ids.append(last.page_id)
            urls.append(last.url)
            texts.append(without_shared(last, before, after))
            return len(texts[-1])

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )
            for x in (ids, urls, texts):
                x.clear()
            return out

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "host", "path", "html"))):
                page = Page(*row[:4], visible_lines(row[4] or ""))
                if last:
                    near = last.host == page.host
                    mine, theirs = shared_lines(last.lines, page.lines) if near else (set(), set())
                    size += finish((page, mine) if near else None)
                    before = (last, theirs) if near else None
                last = page
                if size > 1 << 22:
                    yield flush()
                    size = 0
        if last:
            finish(None)
        yield flush()

    url = F.coalesce("url", F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.lower(F.regexp_extract(url, parts, 1)).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"), "html",
    )
    near = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return near.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, sf_dir, "pages"))
