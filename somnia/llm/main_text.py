"""The main text of web pages, by minimum cut.

A page is cut into text blocks.  A classifier's costs are the capacities
between each block and the two terminals, content and boilerplate; neighbours
in the page and in the document tree are joined by smoothness edges.  The
minimum cut then labels all blocks at once.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.llm.quality import TwoLayerNetwork, fit_network
from somnia.llm.tables import spread_sample

MAX_PAGES = 2_000
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPLIT = re.compile(r"[^a-z]+")

# Elements whose content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "textarea", "select", "button"}
# Raw text: without an end tag, the rest of the page belongs to them.
RAW = {"script", "style"}
_SAME_KIND = {
    tag: re.compile(
        rf"""<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?){tag}(?=[\s/>])((?:"[^"]*"|'[^']*'|[^'">])*)>""",
        re.DOTALL | re.IGNORECASE,
    )
    for tag in SKIPPED - RAW
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "br", "wbr", "img",
}
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
# Words in a class, id or role that mark boilerplate.
OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Strength of the page's own markup, and of the smoothness edges.  Markup adds
# to the classifier's cost of at most 9.2, so a block that clearly looks
# otherwise, or whose neighbours do, is not bound by it.
MARKUP = 3.0
NEXT_EDGE, SAME_PARENT_EDGE = 0.5, 0.5


@dataclass
class Block:
    """A run of text between block-level tags, and where it stands in the page."""

    text: str
    parent: int
    zone: int  # 1 inside content markup, -1 inside boilerplate markup, 0 neither
    tag: str
    linked: int


def _zone(tag: str, attributes: str, zone: int) -> int:
    names: set[str] = set()
    if attributes:
        for found in _NAMES.findall(attributes):
            names.update(_SPLIT.split("".join(found).lower()))
    if tag in OTHER_TAGS or (names & OTHER_NAMES and tag not in ("html", "body")):
        return -1
    return 1 if tag in CONTENT_TAGS else zone


def _closed(tag: str, attributes: str) -> bool:
    return tag == "svg" and attributes.endswith("/")


def _element_ends(html: str, tag: str, start: int) -> dict[int, int]:
    """Where the elements of one kind end, by the end of their start tag; those without an end tag are left out."""
    ends: dict[int, int] = {}
    inside = [start]
    for match in _SAME_KIND[tag].finditer(html, start):
        if match[2] is None:
            continue
        if not match[2]:
            if not _closed(tag, match[3]):
                inside.append(match.end())
        elif inside:
            ends[inside.pop()] = match.end()
    return ends


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space evened out."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, int]] = []  # tag, element number, zone
    pieces: list[str] = []
    elements = linked = at = 0
    links = 0
    ends: dict[str, dict[int, int]] = {}

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            holders = [s for s in stack if s[0] not in INLINE]
            tag, parent, _ = holders[-1] if holders else ("", 0, 0)
            if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and len(holders) > 1:
                parent = holders[-2][1]
            blocks.append(Block(text, parent, stack[-1][2] if stack else 0, tag, min(linked, len(text))))
        pieces.clear()
        linked = 0

    while match := _TAG.search(html, at):
        piece = html[at : match.start()]
        at = match.end()
        if piece:
            pieces.append(piece)
            linked += len(piece) if links else 0
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                links = 0 if match[1] else 1
            continue
        close()
        links = 0
        if match[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag in SKIPPED:
            if not _closed(tag, match[3]):
                if tag not in ends:
                    ends[tag] = _element_ends(html, tag, at)
                at = ends[tag].get(at, at)
        elif tag not in VOID and tag != "head":  # the end tag of head may be left out, and all its elements are skipped
            if stack and stack[-1][0] == "p" or tag == "li" and stack and stack[-1][0] == "li":
                stack.pop()
            elements += 1
            stack.append((tag, elements, _zone(tag, match[3], stack[-1][2] if stack else 0)))
    pieces.append(html[at:])
    close()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """What a block looks like, without its markup zone: length, links, marks, tag and neighbours."""
    rows = []
    for block in blocks:
        text, n = block.text, len(block.text)
        rows.append(
            [np.log1p(n), block.linked / n, sum(map(text.count, ".,;:!?")) / n, float(text[-1] in ".!?:\"'"), float(block.tag == "p"), float(block.tag == "li"), float(block.tag in ("h1", "h2", "h3"))]
        )
    own = np.array(rows).reshape(len(blocks), 7)
    near = np.pad(own[:, :2], ((1, 1), (0, 0)))
    return np.concatenate([own, near[:-2], near[2:]], 1)


def content_blocks(blocks: list[Block], likely: np.ndarray) -> np.ndarray:
    """Label each block content or not by the minimum cut of its page.

    ``likely`` is the classifier's probability of content.  A block whose
    terminal capacity exceeds all its edges is on that side of every minimum
    cut, so its label is fixed first and only the doubtful rest needs a flow.
    """
    zone = np.array([b.zone for b in blocks])
    p = np.clip(likely, 1e-4, 1 - 1e-4)
    pull = np.log(p / (1 - p)) + MARKUP * zone
    last: dict[int, int] = {}
    edges = []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_EDGE))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT_EDGE))
        last[block.parent] = i
    weight = np.zeros(len(blocks))
    for i, j, w in edges:
        weight[i] += w
        weight[j] += w
    fixed = np.abs(pull) > weight
    content = pull > 0
    free = {int(i): k for k, i in enumerate(np.flatnonzero(~fixed))}
    if not free:
        return content
    terminal = {i: float(pull[i]) for i in free}
    inner = []
    for i, j, w in edges:
        if i in free and j in free:
            inner.append((free[i], free[j], w))
        elif i in free or j in free:
            own, other = (i, j) if i in free else (j, i)
            terminal[own] += w if content[other] else -w
    side = minimum_cut(np.array([terminal[i] for i in free]), inner)
    for i, k in free.items():
        content[i] = side[k]
    return content


def minimum_cut(pull: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """True for nodes on the source side: max-flow by shortest augmenting paths.

    A positive pull is a capacity from the source, a negative one a capacity
    to the sink; edges carry their weight both ways.
    """
    n = len(pull)
    source, sink = n, n + 1
    capacity: list[dict[int, float]] = [{} for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        capacity[a][b] = capacity[a].get(b, 0.0) + there
        capacity[b][a] = capacity[b].get(a, 0.0) + back

    for i, value in enumerate(pull):
        join(source, i, max(float(value), 0.0), 0.0)
        join(i, sink, max(-float(value), 0.0), 0.0)
    for i, j, w in edges:
        join(i, j, w, w)
    while True:
        before = {source: source}
        todo = deque([source])
        while todo and sink not in before:
            a = todo.popleft()
            for b, left in capacity[a].items():
                if left > 1e-12 and b not in before:
                    before[b] = a
                    todo.append(b)
        if sink not in before:
            return np.array([i in before for i in range(n)], bool)
        path, b = [], sink
        while b != source:
            path.append((before[b], b))
            b = before[b]
        flow = min(capacity[a][b] for a, b in path)
        for a, b in path:
            capacity[a][b] -= flow
            capacity[b][a] += flow


def fit_block_classifier(pages: DataFrame, max_pages: int = MAX_PAGES) -> TwoLayerNetwork:
    """Learn what content looks like from blocks whose markup says so.

    Reads the blocks of about ``max_pages`` pages, spread evenly by their
    ``page_id``.  Blocks outside any telling markup are not used for learning.
    """
    schema = "array<struct<x: array<double>, y: double>>"

    @F.arrow_udf(schema)
    def label(pages: pa.Array) -> pa.Array:
        rows = []
        for html in pages.to_pylist():
            blocks = page_blocks(html or "")
            rows.append([{"x": list(x), "y": float(b.zone > 0)} for b, x in zip(blocks, block_features(blocks), strict=True) if b.zone])
        return pa.array(rows, pa.list_(pa.struct([("x", pa.list_(pa.float64())), ("y", pa.float64())])))

    drawn = spread_sample(pages.select("page_id", "html"), "page_id", max_pages)
    rows = drawn.select(F.explode(label("html")).alias("b")).select("b.x", "b.y").toPandas()
    return fit_network(np.array(rows["x"].tolist(), float).reshape(len(rows), 11), rows["y"].to_numpy(float), hidden=8, epochs=10)


def main_text(html: Column, classifier: TwoLayerNetwork) -> Column:
    """The content blocks of a page, one per line; empty for a null page or one without content."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(x or "", classifier) for x in pages.to_pylist()], pa.string())

    return extract(html)


def extract_text(html: str, classifier: TwoLayerNetwork) -> str:
    blocks = page_blocks(html)
    if not blocks:
        return ""
    content = content_blocks(blocks, classifier.probabilities(block_features(blocks)))
    return "\n".join(block.text for block, yes in zip(blocks, content, strict=True) if yes)
