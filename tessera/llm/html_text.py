"""Main-text extraction from HTML by minimum-cut labelling.

A page becomes a list of text blocks.  A small linear classifier says how much
it costs to call a block content or boilerplate; these costs are the block's
capacities to the two terminals of a flow network.  Blocks next to each other
and blocks under the same element are joined by smoothness edges.  The minimum
cut then separates content from boilerplate with the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|select|button|object|canvas)\b"
    r".*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/<>]*)"
    # A quote opens a value after "=" if the page has one that closes it.  A match always ends, if need be
    # before a "<" or with the page, so no part of a page is searched twice; without a ">" it is text.
    r"((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)(>?)", re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that run on within a line; every other element starts a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a page's head may hold; any other ends it, as does text.
HEAD = {"head", "title", "meta", "link", "base", "basefont", "bgsound"}
#: Elements and name parts that mark page furniture.
FURNITURE = {"nav", "footer", "aside", "menu", "dialog"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "pager", "pagination", "popup", "promo",
    "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary"}
#: Elements that furnish a page but may also wrap or open the article.
FRAMES = {"header", "form"}
ARTICLE = {"article", "main"}
ARTICLE_NAMES = {"article", "content", "entry", "post", "story", "main"}


#: First parts of names that say what a page has or deals with, not what the element is.
ABOUT = {"has", "with", "without", "no", "category", "tag"}
#: The mark of what is not displayed; nothing inside it counts.
HIDDEN = -9


class Block:
    __slots__ = ("text", "linked", "mark", "parent", "tag")

    def __init__(self, text: str, linked: int, mark: int, parent: int, tag: str):
        self.text, self.linked, self.mark, self.parent, self.tag = text, linked, mark, parent, tag


def _mark(tag: str, attributes: str, outer: int) -> int:
    """How an element marks its text: 2 or 1 the article, 0 nothing, -1 a frame, -2 or -3 furniture, or HIDDEN."""
    if outer == HIDDEN or tag == "head":
        return HIDDEN
    article = furniture = header = False
    if attributes and tag not in ("html", "body"):
        own = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
        if "hidden" in own or own.get("aria-hidden", "").lower() == "true" or INVISIBLE.search(own.get("style", "")):
            return HIDDEN
        for name in " ".join(own.get(key, "") for key in ("class", "id", "role")).split():
            words = [w.lower() for w in WORD.findall(name)]
            if words and words[0] not in ABOUT:
                if FURNITURE_NAMES.isdisjoint(words):
                    article |= not ARTICLE_NAMES.isdisjoint(words)
                    header |= "header" in words
                else:
                    furniture = True
    if tag == "main":
        return 2
    if tag == "article":  # teasers and comments are articles too, so what is around one counts
        own_mark = 2 if not furniture else 1 if article else -1
        return min(outer, own_mark) if own_mark < 0 else own_mark + min(outer, 0)
    if tag in FURNITURE:
        return -3
    if furniture:
        return min(outer, -2)
    if tag == "form" or outer < 1 and (tag in FRAMES or header):
        return min(outer, -1)
    return 1 if article and outer in (-1, 0) else outer


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order, character references decoded and white space runs made one space."""
    blocks: list[Block] = []
    stack, number = [("", 0, 0)], 0  # element, mark, number
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, mark, parent = next(e for e in reversed(stack) if e[0] not in INLINE)
            group = next((e[2] for e in reversed(stack) if e[0] not in INLINE and e[0] not in ("p", "li")), parent)
            blocks.append(Block(text, min(linked, len(text)), mark, group, tag))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token[3] and not token[5]:
            continue
        if token.start() > at:
            if stack[-1][0] == "head" and not page[at:token.start()].isspace():
                stack.pop()
            parts.append(page[at:token.start()])
            linked += links and token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and (tag not in INLINE or all(e[0] in INLINE for e in stack[depth:])):
                links -= sum(e[0] == "a" for e in stack[depth:])
                del stack[depth:]
            continue
        if stack[-1][0] == "head" and tag not in HEAD:
            stack.pop()
        if tag not in EMPTY:
            if tag not in INLINE:  # a new block ends an open paragraph
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                if depth and stack[depth][0] == "p":
                    links -= sum(e[0] == "a" for e in stack[depth:])
                    del stack[depth:]
            number += 1
            links += tag == "a"
            stack.append((tag, _mark(tag, token[4], stack[-1][1]), number))
    parts.append(page[at:])
    close()
    return blocks


def content_odds(block: Block, covered: float) -> float:
    """The classifier: positive if calling the block boilerplate costs more than calling it content.

    ``covered`` is the share of the page's running text in blocks marked as
    article; the higher it is, the less likely text outside them belongs to it.
    """
    links = block.linked / len(block.text)
    prose = block.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote")
    text = min(len(block.text) / 40, 4.0) + prose - 1.0 - 6.0 * links
    return text + 2.5 * block.mark - 6.0 * covered * (block.mark < 1)


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the source side of a minimum cut.

    Flow goes from nodes with positive odds to those with negative odds.  Once
    a search from a node meets no open sink, all it reached stays on the source
    side and no later search enters it.
    """
    excess, room = list(odds), [{} for _ in odds]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    settled = [False] * len(odds)
    for start in range(len(odds)):
        while excess[start] > 1e-9 and not settled[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                u = queue.popleft()
                for v, free in room[u].items():
                    if free > 1e-9 and v not in came and not settled[v]:
                        came[v] = u
                        if excess[v] < -1e-9:
                            end = v
                            break
                        queue.append(v)
            if end is None:
                for v in came:
                    settled[v] = True
                break
            path, v = [], end
            while v != start:
                path.append((came[v], v))
                v = came[v]
            flow = min(excess[start], -excess[end], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            excess[start] -= flow
            excess[end] += flow
    return settled


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line."""
    blocks = [b for b in blocks_of(page or "") if b.mark != HIDDEN]
    running = sum(len(b.text) - b.linked for b in blocks)
    covered = sum(len(b.text) - b.linked for b in blocks if b.mark > 0) / max(1, running)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 0.5 if blocks[i - 1].mark == block.mark else 0.1))
        if block.parent in last:
            edges.append((last[block.parent], i, 1.0))
        last[block.parent] = i
    content = minimum_cut([content_odds(b, covered) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, content) if kept)


def extract_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and each page's main ``text``; empty for a null, empty or article-less page."""
    columns = pages.select(*keep, pages[html_column].alias("_html"))
    out = pages.select(*keep).schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())],
                                             names=[*keep, "text"])

    return columns.mapInArrow(extract, out)
