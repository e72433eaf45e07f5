"""Stored search-result pages -> one structured row per listing card.

Spark has no HTML parser that tolerates real pages (``xpath`` fails on
unclosed tags), so each page is tokenised by the standard library's
``html.parser`` inside ``mapInArrow``: one Arrow batch of pages in, one batch
of card rows out, with no per-row Python UDF calls. The Python step only
recovers structure (the card's id attribute, image alt text, price, caption,
styled spans, attribute rows, star rating and span texts); every field rule
then runs as Spark expressions in ``operators.cards``.

Tree building follows a lenient HTML parser: void elements never open, an end
tag closes up to its matching open element (an unmatched end tag is
ignored), and a new ``li`` closes an open ``li``. Text is HTML-decoded; an
element's text joins its trimmed text pieces with single spaces, then
collapses white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}

CARD_SCHEMA = ("page_key bigint, position int, has_id boolean, listing_id string, title string, "
               "price string, caption string, styled array<string>, attr_rows array<array<string>>, "
               "star string, spans array<string>")

_ARROW_SCHEMA = pa.schema([
    ("page_key", pa.int64()), ("position", pa.int32()), ("has_id", pa.bool_()), ("listing_id", pa.string()),
    ("title", pa.string()), ("price", pa.string()), ("caption", pa.string()),
    ("styled", pa.list_(pa.string())), ("attr_rows", pa.list_(pa.list_(pa.string()))),
    ("star", pa.string()), ("spans", pa.list_(pa.string())),
])

_WS = re.compile(r"\s+")


class _Node:
    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = set((attrs.get("class") or "").split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == "li":
                    del self.stack[i:]
                    break
                if self.stack[i].tag in ("ul", "ol"):
                    break
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _inside(node: _Node) -> Iterator[_Node | str]:
    """Elements and text pieces below ``node`` in document order, however deep the page nests them."""
    waiting = node.children[::-1]
    while waiting:
        item = waiting.pop()
        yield item
        if isinstance(item, _Node):
            waiting += item.children[::-1]


def _iter(node: _Node) -> Iterator[_Node]:
    """Descendant elements in document order."""
    return (item for item in _inside(node) if isinstance(item, _Node))


def text_of(node: _Node) -> str:
    joined = " ".join(item for item in _inside(node) if isinstance(item, str))
    return _WS.sub(" ", joined).strip()


def _clean(s: str) -> str:
    return _WS.sub(" ", s).strip()


def parse_cards(page_key: int, html: str) -> list[dict]:
    """One dict per ``li.s-card`` of the page, promo tiles included."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    rows = []
    position = 0
    for li in _iter(builder.root):
        if li.tag != "li" or "s-card" not in li.classes:
            continue
        position += 1
        lid = li.attrs.get("data-listingid")
        img = price = caption = star = None
        styled, attr_rows, spans = [], [], []
        for el in _iter(li):
            if img is None and el.tag == "img" and "s-card__image" in el.classes:
                img = el
            if price is None and "s-card__price" in el.classes:
                price = el
            if caption is None and "s-card__caption" in el.classes:
                caption = el
            if star is None and el.tag == "div" and "x-star-rating" in el.classes:
                star = el
            if el.tag == "span":
                t = text_of(el)
                spans.append(t)
                if "su-styled-text" in el.classes:
                    styled.append(t)
            if el.tag == "div" and "s-card__attribute-row" in el.classes:
                attr_rows.append([text_of(c) for c in el.children if isinstance(c, _Node) and c.tag == "span"])
        rows.append({
            "page_key": page_key, "position": position, "has_id": bool(lid), "listing_id": lid or None,
            "title": _clean(img.attrs.get("alt", "")) if img is not None else None,
            "price": text_of(price) if price is not None else None,
            "caption": text_of(caption) if caption is not None else None,
            "styled": styled, "attr_rows": attr_rows,
            "star": text_of(star) if star is not None else None, "spans": spans,
        })
    return rows


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, html in zip(batch.column("page_key"), batch.column("html")):
            yield pa.RecordBatch.from_pylist(parse_cards(key.as_py(), html.as_py()), schema=_ARROW_SCHEMA)


#: Most pages that a task parses, on average. Its pages reach Python in one batch, some 200 KB each.
PAGES_PER_TASK = 50


def card_structure(pages: DataFrame, n_pages: int | None = None) -> DataFrame:
    """(page_key, html) pages -> one structural row per li.s-card (see CARD_SCHEMA).

    Pages are hash-spread first: tokenising costs far more than moving the
    HTML, and a page table stored in few files would otherwise be parsed by few
    tasks. The number of tasks grows with that of pages (``n_pages``, counted
    if not given), so that the memory of each doesn't.
    """
    spark = pages.sparkSession
    ship_package(spark)
    n_pages = pages.count() if n_pages is None else n_pages
    tasks = max(spark.sparkContext.defaultParallelism * 2,
                int(spark.conf.get("spark.sql.shuffle.partitions", "8")), -(-n_pages // PAGES_PER_TASK))
    return (pages.select("page_key", "html").repartition(tasks, "page_key", "html")
            .mapInArrow(_batches, CARD_SCHEMA))
