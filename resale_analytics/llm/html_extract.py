"""Main text of web pages, by the container path that the pages of a host agree on.

Every page scores its containers and votes for the path of its best one, such
as ``article`` or ``div.content``. Spark counts the votes of each host. Then
all pages are read again and give the text under their host's winning path; a
page that lacks it uses its own best container.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resale_analytics.llm.shared import written
from resale_analytics.llm.url_filter import url_host

#: Elements whose content is not markup, and never text of the page.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select")
#: Elements that never hold main text.
SIDE = frozenset(("nav", "footer", "aside", "form", "button", "menu", "dialog", "head", *RAW))
#: Words in a class, id or role that mark an element as something beside the main text.
SIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navigation navbar menu menubar breadcrumb breadcrumbs sidebar aside footer masthead header topbar
    comment comments reply replies disqus respond cookie cookies consent gdpr notice notices alert popup modal overlay
    newsletter subscribe subscription signup login search share sharing social related recommended pagination
    pager toolbar widget contentinfo complementary form""".split())
#: Elements that start and end a block of text.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary address".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold blocks.
CONTAINERS = frozenset("""html body div section article main header ul ol dl table tbody thead tfoot tr figure details
    fieldset center hgroup""".split()) | (SIDE - frozenset(RAW) - {"head"})
VOID = frozenset("br hr img input meta link source wbr col embed area base track param".split())

TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>")
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("name", "up", "path", "side", "size", "head")

    def __init__(self, name: str, up: Element | None, path: str, side: bool):
        self.name, self.up, self.path, self.side = name, up, path, side
        self.size = self.head = 0  # characters in plain blocks and in headings, with all elements below


def _described(attributes: str) -> tuple[str, bool]:
    """The first class without digits, and whether a name marks the element as no main text."""
    label, side = "", False
    for kind, *values in NAMES.findall(attributes):
        value = next(filter(None, values), "")
        kind = kind.lower()
        side = side or not SIDE_WORDS.isdisjoint(WORD.findall(value.lower()))
        if kind == "class" and value:
            label = "." + re.sub(r"\d+", "", value.split()[0].lower()) if value.split() else ""
    return label, side


def blocks_of(page: str) -> list[tuple[Element, str]]:
    """The page's blocks of text in order, each with the container it stands in."""
    top = Element("", None, "", False)
    stack, blocks, held = [top], [], []
    leaf, at, end = "", 0, len(page)

    def close() -> None:
        if held:
            text = " ".join(entities.unescape("".join(held)).split())
            if text:
                blocks.append((stack[-1], text))
                heading = leaf in HEADINGS
                node = stack[-1]
                while node is not None:
                    if heading:
                        node.head += len(text)
                    else:
                        node.size += len(text)
                    node = node.up
            held.clear()

    while at < end:
        start = page.find("<", at)
        if start < 0:
            held.append(page[at:])
            break
        if start > at:
            held.append(page[at:start])
        if page.startswith("<!--", start):
            stop = page.find("-->", start + 4)
            at = end if stop < 0 else stop + 3
            continue
        if page.startswith(("<!", "<?"), start):
            stop = page.find(">", start)
            at = end if stop < 0 else stop + 1
            continue
        tag = TAG.match(page, start)
        if tag is None:
            held.append("<")
            at = start + 1
            continue
        at = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name in RAW:
            if not closing and not tag[3].endswith("/"):
                stop = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
                at = stop.end() if stop else end
            held.append(" ")
        elif name in LEAVES:
            close()
            leaf = "" if closing else name
        elif name in CONTAINERS:
            close()
            leaf = ""
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name == name:
                        del stack[depth:]
                        break
            else:
                label, side = _described(tag[3])
                up = stack[-1]
                inner = name == "header" and any(x.name in ("article", "main") for x in stack)
                side = up.side or name in SIDE or (name == "header" and not inner) or (
                    side and name not in ("html", "body", "article", "main") and not inner)
                stack.append(Element(name, up, f"{up.path}>{name}{label}", side))
        elif name in ("br", "hr"):
            held.append(" ")
    close()
    return blocks


def best_container(blocks: list[tuple[Element, str]]) -> Element | None:
    """The largest article or main element, or else the deepest container with all text that isn't side matter."""
    main = [(e, len(t)) for e, t in blocks if not e.side]
    if not main:
        return None
    sizes: dict[Element, int] = {}
    for element, size in main:
        node = element
        while node is not None:
            sizes[node] = sizes.get(node, 0) + size
            node = node.up
    named = [e for e in sizes if e.name in ("article", "main")]
    if named:
        return max(named, key=lambda e: (sizes[e], e.name == "article"))
    total = sum(size for _, size in main)
    return max((e for e in sizes if sizes[e] == total), key=lambda e: e.path.count(">"))


def text_under(blocks: list[tuple[Element, str]], path: str | None) -> str:
    """Blocks under containers with this path, or under the page's best one if that is missing or holds it."""
    def inside(element: Element, wanted) -> bool:
        while element is not None:
            if wanted(element):
                return True
            element = element.up
        return False

    best, found = best_container(blocks), []
    if path is not None and not (best and path.startswith(f"{best.path}>")):
        found = [t for e, t in blocks if not e.side and inside(e, lambda x: x.path == path)]
    if not found and best is not None:
        found = [t for e, t in blocks if not e.side and inside(e, lambda x: x is best)]
    return "\n\n".join(found)


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The winning path of each host: columns host and path. Ties go to the path that sorts first."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [best_container(blocks_of(page)) for page in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": [b.path if b else None for b in best]}).dropna()

    votes = (pages.select(url_host(F.coalesce(url, F.lit(""))).alias("host"), F.coalesce(html, F.lit("")).alias("html"))
             .mapInPandas(vote, "host string, path string").groupBy("host", "path").agg(F.count("*").alias("n")))
    return votes.groupBy("host").agg(F.min(F.struct((-F.col("n")).alias("n"), "path"))["path"].alias("path"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: columns page_id, url, text and n_chars.

    White space inside a block becomes one space and blocks are joined by an
    empty line, in page order. Null or empty markup gives an empty text.
    Pages without a host agree on a path among themselves. Repeated rows are
    extracted each; other columns are ignored.
    """
    paths = written(pages.sparkSession, host_paths(pages, url, html), "host_paths")
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"),
                        url_host(F.coalesce(url, F.lit(""))).alias("at"))

    @F.pandas_udf("string")
    def text(markup: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([text_under(blocks_of(m), p) for m, p in zip(markup, path)], dtype=object)

    return (rows.join(paths, rows["at"] == paths["host"], "left").select("page_id", "url", text("html", "path").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
