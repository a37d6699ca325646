"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A linear classifier gives each block the cost of calling it
content or boilerplate; these costs are the capacities to the two terminals. Blocks that stand next
to each other, or under the same parent element, are tied by edges that cost something to cut, so a
short paragraph follows its surroundings. The cheapest cut labels all blocks of a page at once.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary
table tbody td tfoot th thead tr ul""".split())
TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = frozenset("""audio button canvas datalist head iframe math noscript object option script select style svg
template textarea title video""".split())
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies
copyright disclaimer footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
promo promoted promotion related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
COMMENT_NAMES = frozenset("comment comments discussion disqus replies respond".split())
NAME = re.compile(r"[a-z]+")

MARKED = 6.0  # cost of going against what the markup says
COMMENT = 20.0
NEXT, SIBLING = 0.4, 1.2  # cost of parting neighbours, and neighbours under one parent


@dataclass
class Element:
    tag: str
    number: int
    cue: float  # above 0 for content, below for boilerplate; that of the nearest marked ancestor counts


@dataclass
class Block:
    text: str
    parent: int
    cue: float
    linked: int

    def cost(self) -> float:
        """How much more likely the block is content, in the units of the edges."""
        words = self.text.count(" ") + 1
        return (self.cue - 1.5 + 0.6 * min(log2(words), 6.0) - 3.0 * self.linked / len(self.text)
                + 0.5 * self.text.endswith((".", "!", "?", ":", "…", "。")))


class PageBlocks(HTMLParser):
    """Collects the visible text of a page, cut where block elements begin and end."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", 0, 0.0)]
        self.elements = self.hidden = self.links = self.linked = 0
        self.text: list[str] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            inside = [e for e in self.open if e.tag in BLOCK_TAGS] or self.open[:1]
            parent = inside[-2:][0] if inside[-1].tag in TEXT_TAGS else inside[-1]
            self.blocks.append(Block(text, parent.number, inside[-1].cue, min(self.linked, len(text))))
        self.text, self.linked, self.links = [], 0, 0

    def cue(self, tag: str, attrs: list[tuple[str, str | None]]) -> float:
        above = self.open[-1].cue
        if tag in ("html", "body") or above <= -COMMENT:
            return above
        given = dict(attrs)
        names = {n for key in ("id", "class", "role") for n in NAME.findall((given.get(key) or "").lower())}
        if names & COMMENT_NAMES:
            return -COMMENT
        in_content = above > 0
        if names & BOILERPLATE_NAMES - ({"header"} if in_content else set()):
            return -MARKED
        if tag in CONTENT_TAGS:
            return MARKED
        return -MARKED if tag in BOILERPLATE_TAGS and not (tag == "header" and in_content) else above

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.links += 1
        if tag == "body":
            self.leave("head")
        if tag in BLOCK_TAGS:
            self.flush()
            if self.open[-1].tag == "p" or tag == "li" and self.open[-1].tag == "li":
                self.leave(self.open[-1].tag)
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS:
            return
        self.elements += 1
        self.open.append(Element(tag, self.elements, self.cue(tag, attrs)))
        self.hidden += tag in HIDDEN_TAGS

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK_TAGS:
            self.flush()
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            self.leave(tag)

    def leave(self, tag: str) -> None:
        """End the innermost open ``tag`` and all within it; an end without a start is ignored."""
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        if at is not None:
            self.hidden -= sum(e.tag in HIDDEN_TAGS for e in self.open[at:])
            del self.open[at:]

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def smoothness(parents: list[int]) -> list[dict[int, float]]:
    """Edges of each block: to its neighbours, and to the nearest blocks under the same parent."""
    edges: list[dict[int, float]] = [{} for _ in parents]
    last: dict[int, int] = {}
    for i, parent in enumerate(parents):
        for j, cost in ((i - 1, NEXT), (last.get(parent, -1), SIBLING)):
            if j >= 0:
                edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + cost
        last[parent] = i
    return edges


def minimum_cut(costs: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay with the source, after a maximum flow along ever new paths.

    ``costs`` above 0 are capacities from the source, those below 0 to the sink. Nodes from which a
    search finds no way to the sink never get one later, so no search visits them again.
    """
    left = list(costs)
    source_side = [False] * len(costs)
    for start in range(len(costs)):
        while left[start] > 1e-9:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in edges[node].items():
                    if capacity > 1e-9 and other not in came and not source_side[other]:
                        came[other] = node
                        if left[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in came:
                    source_side[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(edges[b][a] for a, b in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for a, b in zip(path, path[1:]):
                edges[b][a] -= flow
                edges[a][b] += flow
    return source_side


def main_text(html: str | None) -> str:
    """The page's content blocks, one a line; empty for null, empty and content-free pages."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.flush()
    kept = minimum_cut([b.cost() for b in page.blocks], smoothness([b.parent for b in page.blocks]))
    return "\n".join(b.text for b, keep in zip(page.blocks, kept) if keep)


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text in ``out`` instead of ``html``.

    Every row and all other columns stay; a column already named ``out`` is replaced.
    """
    kept = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in (html, out)], F.col(html))

    def run(batches):
        for batch in batches:
            found = pa.array([main_text(h) for h in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], out])

    return kept.mapInArrow(run, kept.drop(html).withColumn(out, F.lit("")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
