"""Main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.texts import slices
from carepath.sources.tables import scan_parquet, table_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
#: Never part of the main text.
DROPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe object "
                    "svg canvas dialog menu".split())
#: Words in a class, id or role that mark menus, adverts, notices and reader comments.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar complementary footer contentinfo cookie cookies consent notice alert popup modal dialog newsletter "
    "subscribe subscription login signup share sharing social comment comments disqus replies related recommended "
    "search pagination pager toolbar masthead".split())
#: Last words of a name that say nothing of what it holds: "share-box" holds what "share" does, "share-price" doesn't.
HOLDERS = frozenset("area bar block box btn button buttons container content inner item items label link links list outer panel region "
                    "row section slot text unit widget wrap wrapper".split())
#: Elements that hold the article by their meaning; names in their attributes don't drop them.
ARTICLE = frozenset(["article", "main"])
KEPT_NAMES = ARTICLE | {"html", "body"}
#: Elements that end an open element of the same set when they begin.
_CLOSES = [frozenset(["p"]), frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["tr"]), frozenset(["td", "th"]), frozenset(["option"])]
MOST_LINKS = 0.5
#: Parts that are links or not together with the list, table or section that they belong to.
ITEMS = frozenset("li dt dd tr td th h1 h2 h3 h4 h5 h6".split())
LEVELS = 5


class Node:
    __slots__ = ("tag", "parent", "dropped", "inside", "score", "chars", "link_chars")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.inside = tag in ARTICLE or parent is not None and parent.inside  # an article element
        self.score = self.chars = self.link_chars = 0

    def value(self) -> float:
        """Points, less the share of the text that is links."""
        return self.score * (1 - self.link_chars / self.chars) if self.chars else 0


def _marks_furniture(names: str, inside_article: bool) -> bool:
    """Whether a class, id or role names something beside the article.  Within an article, a name goes by its last telling word."""
    for name in names.split() if inside_article else [names]:
        words = [w for w in re.split("[^a-z]+", name) if w]
        while inside_article and len(words) > 1 and words[-1] in HOLDERS:
            words.pop()
        if not DROPPED_NAMES.isdisjoint(words[-1:] if inside_article else words):
            return True
    return False


def _is_dropped(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not inside_article:
        return True
    for key, value in attrs if tag not in KEPT_NAMES else ():
        value = (value or "").lower()
        if key in ("class", "id", "role") and _marks_furniture(value, inside_article):
            return True
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


class PageTree(HTMLParser):
    """Blocks of text in page order, each with the innermost element around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = Node("", None, False)
        self.nodes, self.blocks, self.open = [self.here], [], Counter()
        self.pieces: list[str] = []
        self.linked, self.link_chars, self.hidden = False, 0, []

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text and not self.here.dropped:
                self.blocks.append((self.here, text, min(self.link_chars, len(text))))
            self.pieces, self.link_chars = [], 0

    def leave(self, node: Node) -> None:
        """Close ``node`` and all that is open within it."""
        while self.here is not node.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.linked = tag == "a" or self.linked
            if tag == "br":
                self.pieces.append(" ")
            elif tag not in VOID and (self.hidden or attrs and _is_dropped(tag, attrs, self.here.inside)):
                self.hidden.append(tag)
            return
        self.end_block()
        if tag in VOID:
            return
        self.hidden = []
        if self.here.tag == "p":
            self.leave(self.here)
        for group in _CLOSES[1:]:
            if tag in group and self.here.tag in group:
                self.leave(self.here)
        self.here = Node(tag, self.here, self.here.dropped or _is_dropped(tag, attrs, self.here.inside or tag == "header" and self.here.tag == "section"))
        self.nodes.append(self.here)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.linked = self.linked and tag != "a"
            if self.hidden and tag == self.hidden[-1]:
                self.hidden.pop()
            return
        if self.open[tag]:
            self.end_block()
            node = self.here
            while node.tag != tag:
                node = node.parent
            self.leave(node)
            self.hidden, self.linked = [], False

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.linked:
                self.link_chars += len(data.strip())


def main_text(html: str) -> str:
    """The blocks of the article, one per line.

    Each block gives a point, one per comma and one per 100 characters to the element
    that holds it, half to the next one out, and less further out.  Points are discounted by
    link density.  A best container inside an article element stands for the whole article, and for the
    article elements beside it that aren't mostly links.
    Else the article is all that the outermost element around the best container holds, or the
    whole body if nothing lies between the two, but for other elements that are mostly links."""
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    for node, text, link_chars in page.blocks:
        node.chars += len(text)
        node.link_chars += link_chars
        holder = node if node.tag in ("div", "section", "td", "body", "") or node.tag in ARTICLE else node.parent
        points = 1 + text.count(",") + len(text) / 100
        for level in range(LEVELS):
            if not holder:
                break
            holder.score += points / (1, 2, 6, 9, 12)[level]
            holder = holder.parent
    for node in reversed(page.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
    best = max(page.nodes, key=Node.value)
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    article = next((n for n in reversed(around) if n.tag in ARTICLE), None)
    within = [n for n in around[1:] if n.tag not in ("", "html", "body")]
    outer = article or (within[-1] if within else around[min(1, len(around) - 1)])
    beside = (n for n in page.nodes if article and n.tag == article.tag and n.parent is article.parent and n.link_chars <= MOST_LINKS * n.chars)
    whole, inside = {article or best, *beside}, {}
    for node in page.nodes:
        if node.parent in whole:
            whole.add(node)
        inside[node] = node is outer or node in whole or inside.get(node.parent, False) and (
            node in around or node.tag in ITEMS or node.link_chars <= MOST_LINKS * node.chars)
    return "\n".join(text for node, text, _ in page.blocks if inside[node])


def extracted(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text``: the main text, empty for a null or textless page.

    Other columns stay as they are; one that is called ``text`` already gives way."""
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = [main_text(html or "") for html in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, "text"])

    rows = pages.select(*others, html_col)
    schema = rows.select(*others).schema.add("text", "string")
    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length."""
    pages = scan_parquet(spark, table_path(folder, "pages")).select("page_id", "url", "html")
    return extracted(pages).withColumn("n_chars", F.length("text").cast("long"))
