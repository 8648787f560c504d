"""The main text of web pages, by minimum-cut labelling of text blocks.

A page is cut into blocks of text at its block-level tags. A small linear
classifier says from the surrounding tags, their class names, the share of links
and the length how much each block looks like content or boilerplate; these costs
are the capacities towards source and sink. Blocks next to each other, and
successive blocks of one parent element, are joined by smoothness edges that are
stronger the closer they are in the page tree. The minimum cut gives the
labelling with the least total cost, so a short line within an article stays with
it and a long sentence within a menu goes with the menu.

Null and empty pages have an empty text. Each row is read by itself, so pages may be
repeated; an empty table stays empty.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table
from dockflow.operators.workers import ship_package

#: Elements whose whole content is never text of the page.
_SKIPPED = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?|[^>=])*+)>|<[!?/][^>]*>""", re.S | re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
_EMPTY = frozenset(("br", "hr"))
#: Elements that end when another one of them starts in the same parent.
_SELF_ENDING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
                "td": ("td", "th"), "th": ("td", "th")}
#: How much an element speaks for (+) or against (-) content inside it.
_TAGS = {"article": 4.0, "main": 3.0, "nav": -9.0, "aside": -9.0, "footer": -9.0, "form": -9.0,
         "menu": -9.0, "dialog": -9.0, "head": -9.0, "header": -5.0}
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_BAD_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|alerts?|alertdialog|announcements?|banner|breadcrumbs?|comments?|comment-?list"
    r"|respond|responses?|repl(?:y|ies)|consent|cookies?|copyright|disclaimer|discussions?|disqus|feedback|footer|gdpr"
    r"|guestbook|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notifications?|pagination|paywall"
    r"|popup|privacy|promo\w*|recommend\w*|related|search|share|sharing|sidebar|signup|snackbar|social|sponsor\w*"
    r"|subscri\w+|tags|talkback|toast|toolbar|widget|complementary|contentinfo)(?=$|[\s_-])", re.I)
_GOOD_NAMES = re.compile(
    r"(?:^|[\s_-])(?:article\w*|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)
#: From here on a class name tells what a page has or is about, not what the element is.
_ABOUT = re.compile(r"(?:(?<=[\s_-])|^)(?:has|with|without|no|category|tag)[_-]\S*", re.I)
#: Styles that hide what overflows, not the element.
_CLIPPED = re.compile(r"\b(?:overflow(?:-[xy])?|backface(?:-visibility)?)\s*[:-]\s*hidden\b", re.I)
_SENTENCE = re.compile(r"[.!?…](?:\s|$)")


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None
    depth: int
    leaning: float  # of the element and all around it
    by_tags: float  # the same without class names
    inner: float  # the same without class names around the nearest article or main element


@dataclass(slots=True)
class Block:
    text: str
    linked: int  # characters inside links
    element: Element


def _open(tag: str, attributes: str, parent: Element) -> Element:
    by_tag, by_name = _TAGS.get(tag, 0.0), 0.0
    if attributes:
        names = " ".join(a or b or c for a, b, c in _NAME.findall(attributes))
        if names and tag not in ("html", "body"):
            names = _ABOUT.sub("", names)
            if _BAD_NAMES.search(names):
                by_name = -9.0
            elif _GOOD_NAMES.search(names):
                by_name = 2.0
        if _HIDDEN.search(attributes) and _HIDDEN.search(_CLIPPED.sub("", attributes)):
            by_tag -= 9.0

    def within(around: float, own: float) -> float:
        if tag == "header" and around >= 3:
            own += -1.0 - _TAGS[tag]  # the headline of an article
        return max(-12.0, min(6.0, around + own))

    return Element(tag, parent, parent.depth + 1, within(parent.leaning, by_tag + by_name),
                   within(parent.by_tags, by_tag),
                   within(parent.by_tags if tag in ("article", "main") else parent.inner, by_tag + by_name))


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, white space made single."""
    at, found, texts, linked, in_link = 0, [], [], 0, False
    here = root = Element("", None, 0, 0.0, 0.0, 0.0)

    def end_block() -> None:
        nonlocal texts, linked
        if texts and (text := " ".join("".join(texts).split())):
            found.append(Block(text, linked, here))
        texts, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            texts.append(text)
            linked += len(text) * in_link

    for m in _TOKEN.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "a":
            in_link = not m[2]
        if tag not in _BLOCKS:
            continue
        end_block()
        in_link = False
        if tag in _EMPTY:
            continue
        if not m[2]:
            if tag in _SELF_ENDING and here.tag in _SELF_ENDING[tag]:
                here = here.parent
            here = _open(tag, m[4], here)
            continue
        closed = here
        while closed is not root and closed.tag != tag:
            closed = closed.parent
        here = closed.parent if closed is not root else here
    add(page[at:])
    end_block()
    return found


def evidence(block: Block) -> float:
    """Above 0 if the block by itself looks like content."""
    size = len(block.text)
    score = -1.0 + min(size, 400) / 100 + 0.5 * min(3, len(_SENTENCE.findall(block.text)))
    if block.element.tag in ("h1", "h2", "h3"):
        score += 0.5
    return score - 5.0 * min(1.0, block.linked / size) + block.element.leaning


def closeness(a: Element, b: Element) -> float:
    """Strength of a smoothness edge: 1 within one element, less with each step between them."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return 1.0 / (1 + steps)


class Flow:
    """Maximum flow by shortest augmenting levels."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def join(self, a: int, b: int, forth: float, back: float) -> None:
        self.edges[a].append(len(self.to))
        self.edges[b].append(len(self.to) + 1)
        self.to += (b, a)
        self.room += (forth, back)

    def levels(self, source: int) -> list[int]:
        level = [-1] * len(self.edges)
        level[source] = 0
        ahead = deque([source])
        while ahead:
            node = ahead.popleft()
            for e in self.edges[node]:
                if self.room[e] > 1e-9 and level[self.to[e]] < 0:
                    level[self.to[e]] = level[node] + 1
                    ahead.append(self.to[e])
        return level

    def source_side(self, source: int, sink: int) -> list[bool]:
        """Which nodes stay with the source in a minimum cut."""
        while (level := self.levels(source))[sink] >= 0:
            following, path = [0] * len(self.edges), []
            while True:
                node = self.to[path[-1]] if path else source
                if node == sink:
                    least = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= least
                        self.room[e ^ 1] += least
                    path = path[:next(i for i, e in enumerate(path) if self.room[e] <= 1e-9)]
                elif following[node] < len(self.edges[node]):
                    e = self.edges[node][following[node]]
                    if self.room[e] > 1e-9 and level[self.to[e]] == level[node] + 1:
                        path.append(e)
                    else:
                        following[node] += 1
                elif path:
                    following[self.to[path.pop() ^ 1]] += 1
                else:
                    break
        return [x >= 0 for x in level]


def block_costs(blocks: list[Block]) -> list[float]:
    """The evidence of each block.

    A wrapper with an unwanted class name may be a sidebar with teasers, or hold the
    article of the page. It's the latter if the articles in such wrappers have more
    text than all other content; then the wrappers' names don't count.
    """
    costs = [evidence(b) for b in blocks]
    inner = [c - b.element.leaning + b.element.inner for b, c in zip(blocks, costs)]
    gained = sum(len(b.text) for b, c, i in zip(blocks, costs, inner) if c <= 0 < i)
    return inner if gained > sum(len(b.text) for b, c in zip(blocks, costs) if c > 0) else costs


def content_blocks(blocks: list[Block], smoothness: float = 2.0) -> list[bool]:
    """Which blocks are content, by minimum cut."""
    costs = block_costs(blocks)
    if not costs or max(costs) <= 0 or min(costs) > 0:
        return [c > 0 for c in costs]
    n = len(blocks)
    graph = Flow(n + 2)
    before: dict[int, int] = {}
    for i, (block, cost) in enumerate(zip(blocks, costs)):
        graph.join(n, i, max(cost, 0.0), 0.0)
        graph.join(i, n + 1, max(-cost, 0.0), 0.0)
        near = {i - 1} if i else set()
        if (last := before.get(id(block.element.parent))) is not None:
            near.add(last)
        for j in near:
            weight = smoothness * closeness(blocks[j].element, block.element)
            graph.join(j, i, weight, weight)
        before[id(block.element.parent)] = i
    return graph.source_side(n, n + 1)[:n]


def main_text(page: str | None) -> str:
    blocks = blocks_of(page or "")
    return " ".join(b.text for b, keep in zip(blocks, content_blocks(blocks)) if keep)


def main_text_column(page: Column) -> Column:
    ship_package()

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([main_text(p) for p in part], dtype="object")
    return extract(page)


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return (read_table(spark, data_dir, "pages")
            .select("page_id", "url", main_text_column(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
