"""Main text of web pages, by minimum-cut labelling of their text blocks.

A page becomes a row of text blocks. What is known about a block (the elements
around it, their class names, its links and length) gives a cost for calling it
content and one for calling it boilerplate; these are its capacities towards the
two ends of a flow network. Neighbouring blocks, and blocks under one parent, are
joined by edges that cost something to cut. The cheapest cut parts content from
boilerplate.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text never belongs to a page's text.
SILENT = frozenset("script style noscript template head title svg math iframe object canvas audio video select "
                   "option button textarea datalist".split())
#: Elements that start and end a block.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre "
                   "search section summary table tbody td tfoot th thead tr ul".split())
#: Elements that may stand in a page's head; any other starts the body, as the head's end tag may be left out.
HEAD = frozenset("base bgsound link meta noscript script style template title".split())
#: Elements of other languages, which a slash in the start tag ends at once.
FOREIGN = frozenset(("svg", "math"))
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that another element of the same kind ends.
ENDED_BY_SIBLING = frozenset("p li dt dd tr td th option".split())

#: Evidence for content (above zero) or boilerplate of the elements around a block, in hundredths of log-odds.
CONTAINERS = {"article": 400, "main": 300, "nav": -900, "footer": -900, "aside": -900, "form": -900, "menu": -900,
              "header": -500, "dialog": -900, "search": -900}
#: Words in class names, ids and roles that speak for boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer form gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice notices outbrain pager pagination popup promo promoted promotion recommended "
    "related replies respond search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar "
    "widget".split())
#: Words that turn a name into a setting of the whole page, as in comments-enabled or header-fixed.
SETTINGS = frozenset("disabled enabled fixed has no off on open sticky visible with without".split())
NAMED = -900
#: Evidence of a block itself: a start value, per word up to a limit, and for text that is all links.
PLAIN, PER_WORD, MOST_WORDS, ALL_LINKS = -60, 8, 30, -400
#: Cost of parting neighbouring blocks, and of parting the blocks of one parent.
NEIGHBOURS, SIBLINGS = 40, 60

_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    parent: int
    evidence: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class _Page(HTMLParser):
    """Collects a page's text blocks with the evidence of the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # element, its number, evidence of it and all around it, and the part of that which an article inside outweighs
        self._open: list[tuple[str, int, int, int]] = []
        self._count = self._silent = self._links = 0
        self._fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent and tag not in HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._fresh = True
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in ENDED_BY_SIBLING:
            for k in range(len(self._open) - 1, -1, -1):
                if self._open[k][0] == tag:
                    self._close(k)
                if k >= len(self._open) or self._open[k][0] in BLOCKS:
                    break
        evidence, weak = self._open[-1][2:] if self._open else (0, 0)
        evidence += CONTAINERS.get(tag, 0)
        if tag in ("article", "main"):
            evidence, weak = evidence - weak, 0
        elif tag not in ("html", "body"):
            names = [v for k, v in attrs if v and k in ("class", "id", "role")]
            named, loosely = _named(names) if names else (False, False)
            evidence += NAMED * named
            weak += NAMED * (named and loosely)
        self._count += 1
        self._open.append((tag, self._count, evidence, weak))
        self._silent += tag in SILENT
        self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self.handle_endtag(tag)

    def _end_head(self) -> None:
        """The head is over as soon as it directly holds anything that belongs to the body."""
        if self._open and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._fresh = True
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                self._close(k)
                break

    def _close(self, k: int) -> None:
        for tag, *_ in self._open[k:]:
            self._silent -= tag in SILENT
            self._links -= tag == "a"
        del self._open[k:]

    def handle_data(self, data: str) -> None:
        if self._silent and not data.isspace():
            self._end_head()
        if self._silent:
            return
        if self._fresh:
            if data.isspace():
                return
            around = next((x for x in reversed(self._open) if x[0] in BLOCKS), ("", 0, 0, 0))
            outside = next((x for x in reversed(self._open[:-1]) if x[0] in BLOCKS and x != around), ("", 0, 0, 0))
            self.blocks.append(Block(outside[1], self._open[-1][2] if self._open else around[2]))
            self._fresh = False
        self.blocks[-1].pieces.append(data)
        if self._links:
            self.blocks[-1].linked += len(data)


def _named(values: Iterable[str]) -> tuple[bool, bool]:
    """Whether names speak for boilerplate, and whether they only do so beside other words, as site-header does."""
    found = [words for name in " ".join(values).lower().split() if SETTINGS.isdisjoint(words := _NAME.findall(name))
             and not BOILERPLATE_NAMES.isdisjoint(words)]
    return bool(found), all(not BOILERPLATE_NAMES.issuperset(words) for words in found)


def main_text(html: str) -> str:
    """The text of a page's content blocks, each with single spaces, joined by spaces."""
    page = _Page()
    page.feed(html)
    page.close()
    texts = [b.text() for b in page.blocks]
    found = [(b, t) for b, t in zip(page.blocks, texts) if t]
    return " ".join(t for (_, t), content in zip(found, _labels(found)) if content)


def _labels(found: list[tuple[Block, str]]) -> list[bool]:
    """Which blocks lie on the content side of the cheapest cut."""
    evidence = [b.evidence + PLAIN + PER_WORD * min(t.count(" ") + 1, MOST_WORDS) + ALL_LINKS * b.linked // max(
        len("".join(b.pieces)), 1) for b, t in found]
    edges: list[dict[int, int]] = [{} for _ in found]
    last_of: dict[int, int] = {}

    def join(i: int, j: int, cost: int) -> None:
        edges[i][j] = edges[i].get(j, 0) + cost
        edges[j][i] = edges[j].get(i, 0) + cost

    for i, (block, _) in enumerate(found):
        if i:
            join(i - 1, i, NEIGHBOURS)
        if block.parent in last_of:
            join(last_of[block.parent], i, SIBLINGS)
        last_of[block.parent] = i
    return _source_side(evidence, edges)


def _source_side(excess: list[int], edges: list[dict[int, int]]) -> list[bool]:
    """Push flow from nodes with capacity above zero to those below until none gets through.

    Each round finds how far every node is from the source and then fills all
    shortest ways at once, so long pages need few rounds. Changes ``excess`` and
    ``edges`` to what is left of them. Nodes that the source can still reach are on its side.
    """
    near = [[*rooms] for rooms in edges]
    while True:
        level = {i: 0 for i, e in enumerate(excess) if e > 0}
        sources, queue, reached = [*level], deque(level), False
        while queue:
            i = queue.popleft()
            if excess[i] < 0:
                reached = True
                continue
            for j, room in edges[i].items():
                if room > 0 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [i in level for i in range(len(excess))]
        tried = dict.fromkeys(level, 0)
        for source in sources:
            path = [source]
            while path and excess[source] > 0:
                i = path[-1]
                if excess[i] < 0:
                    flow = min(excess[source], -excess[i], *(edges[a][b] for a, b in pairwise(path)))
                    excess[source] -= flow
                    excess[i] += flow
                    for a, b in pairwise(path):
                        edges[a][b] -= flow
                        edges[b][a] += flow
                    path = [source]
                elif tried[i] == len(near[i]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                elif edges[i][j := near[i][tried[i]]] > 0 and level.get(j) == level[i] + 1:
                    path.append(j)
                else:
                    tried[i] += 1


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with column text, the main text of column html.

    Character references are decoded. A page is read to its end however long it
    is, and may leave out end tags as HTML allows. A null or empty page, or one without an
    article, gives an empty text. All other rows and columns stay; a column text
    that was there is replaced.
    """
    pages = pages.drop("text")
    at = pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "") for html in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return pages.mapInArrow(run, pages.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, main text and its length for every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
