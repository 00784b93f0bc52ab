"""Main text of web pages, cleaned with what the pages of a site have in common.

Elements that are never article text by their meaning (menus, forms, adverts,
comments) are left out while a page is parsed.  The containers that remain are merged
over all pages of a host into a style tree: a node is a path of block elements with
their classes.  A node matters as far as its pages differ, in their layout below it
(presentation) and in their text (content), both measured by entropy.  Nodes that
hardly matter, such as boxes with the same notice on every page, are removed where a
page has in them what most others have.

Headings, paragraphs, lists and tables are no nodes of their own but share the lot of
their container: a subheading that every article has stays with its article.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.tables import materialize
from clickspark.llm.words import text_blocks

#: Elements without article text.
SKIPPED = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title", "iframe",
           "object", "svg", "canvas", "button", "select", "textarea", "dialog", "menu", "audio", "video"}
#: Words in the classes, ids and roles of such elements: ``user-comments``, ``left-sidebar``, ``ad_wrapper``.
SKIPPED_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "promo", "banner",
                 "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup",
                 "login", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "footer",
                 "sidebar", "complementary", "contentinfo", "widget", "comment", "comments", "discussion", "disqus",
                 "respond"}
#: Whole names of such elements whose words have other uses too.
SKIPPED_NAMES = {"search", "share", "sharing", "social", "search-form", "related-articles", "related-posts",
                 "share-buttons", "social-links", "social-share"}
#: Words that make a name tell about the page instead: ``has-sidebar``, ``page-with-menu``.
ABOUT_THE_PAGE = {"has", "no", "with", "without", "hide", "show"}
#: Elements that can be nodes of the style tree.
CONTAINERS = {"div", "section", "header", "center", "details", "fieldset", "figure"}
#: Elements that hold the text a page is about.
ARTICLES = ("article", "main")
#: Elements that start a new block of text.
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | SKIPPED
#: Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A start tag ends open elements of these kinds, up to the nearest enclosing list or table.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "html", "body"}


class _Part:
    """One container of a page: its node in the style tree, and what stands in it."""

    def __init__(self, branch: str):
        self.branch = branch
        self.texts, self.layout = hashlib.blake2b(digest_size=8), hashlib.blake2b(digest_size=8)

    def add(self, branch: str, text: str) -> None:
        self.texts.update(text.encode("utf-8", "surrogatepass") + b"\n")
        self.layout.update(branch[len(self.branch):].encode("utf-8", "surrogatepass") + b"\n")

    def keys(self) -> dict[str, int]:
        node = hashlib.blake2b(self.branch.encode("utf-8", "surrogatepass"), digest_size=8).digest()
        content = hashlib.blake2b(node + self.texts.digest(), digest_size=8).digest()
        return {name: int.from_bytes(digest, "little", signed=True) for name, digest in
                (("node", node), ("content", content), ("layout", self.layout.digest()))}


class _Open(NamedTuple):
    tag: str
    branch: str
    skipped: bool  # by its tag or that of an element around it
    named: bool  # named as a side part
    aside: bool  # in such an element, counted from the nearest article
    part: _Part | None


def _is_side_part(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element is named as a part that is no article text.

    The id of a heading or paragraph is only an anchor.  An article is a comment if it is called just that.
    """
    kinds = ("class", "id", "role") if tag in CONTAINERS or tag not in BLOCKS else ("class", "role")
    names = " ".join(attributes.get(k, "") for k in kinds).lower().replace("_", "-").split()
    if tag in ARTICLES:
        return "comment" in names
    for name in names:
        words = name.rstrip("-0123456789").split("-")
        if name in SKIPPED_NAMES or not SKIPPED_WORDS.isdisjoint(words) and ABOUT_THE_PAGE.isdisjoint(words):
            return True
    return False


class _Page(HTMLParser):
    """Collects blocks of text as (parts, article, text).

    ``parts`` are the containers around the text.  ``article`` is the tag of the nearest
    article and the number of side parts around it, or None outside of articles.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.blocks: list[tuple[list[_Part], tuple[str, int] | None, str]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            branch = next((x.branch for x in reversed(self.open) if x.tag in BLOCKS), "")
            parts = [x.part for x in self.open if x.part]
            for part in parts:
                part.add(branch, text)
            at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k].tag in ARTICLES), None)
            article = None if at is None else (self.open[at].tag, sum(x.named for x in self.open[:at]))
            self.blocks.append((parts, article, text))
        self.text = []

    def close(self) -> None:
        super().close()
        self.end_block()

    def _pop_to(self, position: int) -> None:
        self.end_block()
        del self.open[position:]

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr", "img"):
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k].tag == "p" or self.open[k].tag in ENDED_BY.get(tag, ()):
                    self._pop_to(k)
                elif self.open[k].tag in SCOPES:
                    break
        if tag in VOID:
            return
        attributes = {k: v or "" for k, v in attrs}
        around = self.open[-1] if self.open else _Open("", "", False, False, False, None)
        in_article = any(x.tag in ARTICLES for x in self.open)
        skipped = around.skipped or tag in SKIPPED or tag == "header" and not in_article or "hidden" in attributes
        named = tag not in ("html", "body") and _is_side_part(tag, attributes)
        branch = around.branch
        if tag in BLOCKS:
            branch += "/" + ".".join([tag, *sorted(attributes.get("class", "").split())])
        aside = named or around.aside and tag not in ARTICLES
        self.open.append(_Open(tag, branch, skipped, named, aside, _Part(branch) if tag in CONTAINERS else None))

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                if tag in BLOCKS:
                    self._pop_to(k)
                else:
                    del self.open[k]
                return
            if self.open[k].tag in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data):
        if not (self.open and (self.open[-1].skipped or self.open[-1].aside)):
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[list[_Part], str, bool]]:
    """Blocks of text as (containers, text, main): main are those of the article where the page marks one, or else all.

    Articles in an element named as a side part, such as comments or teasers, do not
    count, unless all articles of the page are in one: then it is a part of the layout.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    least: dict[str, int] = {}
    for _, article, _ in page.blocks:
        if article:
            least[article[0]] = min(article[1], least.get(*article))
    return [(p, t, not least or article is not None and article[1] == least[article[0]])
            for p, article, t in page.blocks]


def host_of(url: Column) -> Column:
    """Host of a URL in lower case without ``www.``; empty where there is none."""
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#:]*)", 1)


def _parse(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``blocks`` (text, main, contents of the containers around it) and ``parts`` (the containers)."""
    block = pa.struct([("text", pa.string()), ("main", pa.bool_()), ("contents", pa.list_(pa.int64()))])
    part = pa.struct([("node", pa.int64()), ("content", pa.int64()), ("layout", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "html"):
            blocks, parts = [], []
            for html in batch.column("html"):
                found = page_blocks(html.as_py())
                keys = {id(p): p.keys() for around, _, _ in found for p in around}
                blocks.append([{"text": t, "main": m, "contents": [keys[id(p)]["content"] for p in around]}
                               for around, t, m in found])
                parts.append(list(keys.values()))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("page_id", "url", "host")], pa.array(blocks, pa.list_(block)),
                 pa.array(parts, pa.list_(part))], ["page_id", "url", "host", "blocks", "parts"])

    kept = ", ".join(f"{c} {t}" for c, t in pages.dtypes if c != "html")
    return pages.mapInArrow(parse, f"{kept}, blocks array<struct<text:string,main:boolean,contents:array<long>>>, "
                                   "parts array<struct<node:long,content:long,layout:long>>")


def repeated_parts(parsed: DataFrame, least_importance: float = 0.3, least_pages: int = 4) -> DataFrame:
    """Contents of containers (``host``, ``repeated``: array of their keys) that a site repeats.

    The entropy is that of order 2, minus the logarithm of the chance that two pages
    agree: unlike Shannon's, it does not change as a site grows.  A node's importance is
    the mean of ``1 - exp(-entropy)`` over layout and text, from 0 for a node that is
    always the same towards 1.  In nodes below ``least_importance``, contents are
    repeated that more than ``1 - least_importance`` of the node's pages have.  Pages
    with the same main text count as one.  Nodes of fewer than ``least_pages`` pages stay.
    """
    main = F.transform(F.filter("blocks", lambda b: b["main"]), lambda b: b["text"])
    seen = (parsed.select("host", F.xxhash64(main).alias("page"), F.inline("parts"))
            .groupBy("host", "node", "content", "page").agg(F.min("layout").alias("layout")))
    contents = seen.groupBy("host", "node", "content", "layout").agg(F.count("*").cast("double").alias("c"))
    pages = seen.select("host", "node", "page").distinct().groupBy("host", "node").agg(F.count("*").alias("pages"))
    layouts = contents.groupBy("host", "node", "layout").agg(
        F.sum("c").alias("c"), F.sum(F.col("c") * F.col("c")).alias("alike"))
    agree = [F.sum(x) / F.sum("c") / F.sum("c") for x in (F.col("alike"), F.col("c") * F.col("c"))]
    nodes = (layouts.groupBy("host", "node").agg(*[x.alias(n) for x, n in zip(agree, ("same_text", "same_layout"))])
             .where((2 - F.col("same_text") - F.col("same_layout")) / 2 < least_importance)
             .join(pages.where(F.col("pages") >= least_pages), ["host", "node"]))
    # Contents of too few pages for any node go first, so that a large site sends few rows to the join.
    return (contents.where(F.col("c") > (1 - least_importance) * least_pages).join(nodes, ["host", "node"])
            .where(F.col("c") > (1 - least_importance) * F.col("pages"))
            .groupBy("host").agg(F.collect_set("content").alias("repeated")))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 least_importance: float = 0.3, least_pages: int = 4) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are in page order with two line feeds between them; white space inside
    a block is one space.  Null, empty and textless pages give an empty text.
    Pages without a host form a site of their own.  Repeated rows stay.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    parsed = _parse(pages)
    # Written first, so that Spark knows its size and ships it to the pages if it is small.
    repeated = materialize(repeated_parts(parsed, least_importance, least_pages), "repeated-parts")
    kept = F.filter("blocks", lambda b: b["main"] & ~F.coalesce(F.arrays_overlap("repeated", b["contents"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    return (parsed.join(repeated, "host", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
