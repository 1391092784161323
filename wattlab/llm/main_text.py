"""Main text of web pages by minimum-cut labelling.

A page becomes segments, runs of text blocks in the same container. A classifier
says how much each segment looks like content or boilerplate; these costs are
the capacities to a source and a sink. Neighbouring segments are tied together,
the more the nearer they are in the document tree. The minimum cut, found by
maximum flow, separates content from boilerplate at the least total cost. The
classifier learns from segments whose container tells what they are; the nearest
telling container also counts in a segment's own costs.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose text is never shown.
HIDDEN = "script|style|noscript|template|title|svg|select|textarea|iframe|object"
#: The attributes of a tag. Only a value right after `=` can be quoted, so other quotes and apostrophes are plain characters.
WITHIN = r"(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+"
#: Comments, drawings closed in their own tag, hidden elements, declarations and tags. What the page leaves open ends with it.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){WITHIN}(?<=/)>|<({HIDDEN})(?=[\s/>]){WITHIN}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    rf"|<(/?)([a-z][^\s/>]*)({WITHIN})(?:>|\Z)", re.S | re.I)
#: Elements that hold blocks, and elements that only begin or end one.
CONTAINERS = {"article", "aside", "blockquote", "body", "details", "dialog", "div", "figure", "footer", "form", "header", "main", "menu", "nav", "ol", "section", "table", "ul"}
BREAKS = {"address", "button", "caption", "dd", "dl", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "legend", "li", "p", "pre", "summary", "td", "th", "tr"}
CONTENT = {"article", "main"}
BOILERPLATE = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
#: Boilerplate whatever articles it holds, such as teasers; a form or a named container may also wrap the whole page.
ALWAYS = BOILERPLATE - {"form", "header"}
#: Words in class, id and role attributes that name boilerplate.
NAMES = re.compile(r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|footer|header|login|masthead|menu|nav\w*|newsletter|"
                   r"notices?|popup|promo\w*|related|replies|reply|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)(?![a-z])")
ATTRIBUTES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: What the nearest telling container adds to a segment's score, and the cost of parting neighbours in one container.
TOLD, TIE = 20.0, 4.0
#: Most that one trait counts, so that traits together never outweigh a telling container.
MOST = 2.5
#: Observations to begin with, as (content, boilerplate), for pages without telling containers; they fade as pages are learned from.
EXPECTED = {"linked 0": (4, 1), "linked 4": (1, 9), "closed 0": (1, 4), "closed 2": (9, 1),
            "length 4": (1, 3), "length 5": (1, 2), "length 7": (4, 1), "length 8": (4, 1), "length 9": (4, 1), "length 10": (4, 1)}


def tells(tag: str, attributes: str, around: tuple[tuple[int, str, bool | None], ...]) -> bool | None:
    """Whether a container says that it holds content or boilerplate; None if it says neither."""
    inside = any(t in CONTENT for _, t, _ in around)
    if tag in CONTENT:
        if any(t in ALWAYS for _, t, _ in around):
            return False
        # An article in a container named as boilerplate may be the page's text or a teaser.
        return None if tag == "article" and any(told is False and t not in BOILERPLATE for _, t, told in around) else True
    if tag == "body":
        return None
    names = {name for value in ATTRIBUTES.findall(attributes) for name in NAMES.findall(value.lower())}
    if inside:  # the header of an article holds its title
        names -= {"header", "masthead"}
    return False if names or (tag in BOILERPLATE and not (tag == "header" and inside)) else None


@dataclass
class Segment:
    #: Containers around the segment, outermost first: (number in the page, tag, what it tells).
    path: tuple[tuple[int, str, bool | None], ...]
    blocks: list[str] = field(default_factory=list)
    linked: int = 0

    def told(self) -> bool | None:
        """Whether the nearest telling container holds content; None if none tells or an article leaves it open."""
        for _, tag, told in reversed(self.path):
            if told is not None or tag in CONTENT:
                return told
        return None

    def traits(self) -> list[str]:
        text = sum(map(len, self.blocks))
        closed = sum(b[-1] in ".!?\"”»" for b in self.blocks)
        return [f"linked {min(4, 5 * self.linked // max(text, 1))}", f"length {min(10, (text // len(self.blocks)).bit_length())}",
                f"closed {2 * closed // len(self.blocks)}", f"blocks {min(5, len(self.blocks).bit_length())}"]


def segments(page: str) -> list[Segment]:
    """The text of a page in order; references decoded, white space inside a block as one space."""
    found: list[Segment] = []
    path: tuple[tuple[int, str, bool | None], ...] = ()
    parts: list[str] = []
    linked, link, at, number = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            if block := " ".join(html.unescape("".join(parts)).split()):
                if not found or found[-1].path != path:
                    found.append(Segment(path))
                found[-1].blocks.append(block)
                found[-1].linked += linked
            parts.clear()
        linked = 0

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at:mark.start()])
            linked += link * (mark.start() - at)
        at = mark.end()
        if mark[3] is None:
            continue
        tag = mark[3].lower()
        if tag == "a":
            link = int(not mark[2])
        elif tag == "br":
            parts.append(" ")
        elif tag in BREAKS:
            close_block()
        elif tag in CONTAINERS:
            close_block()
            if not mark[2]:
                number += 1
                path = (*path, (number, tag, tells(tag, mark[4], path)))
            elif any(t == tag for _, t, _ in path):
                while path[-1][1] != tag:
                    path = path[:-1]
                path = path[:-1]
    parts.append(page[at:])
    close_block()
    return found


def minimum_cut(content: list[float], boilerplate: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side: node i costs content[i] if cut from it, else boilerplate[i]; a parted tie costs its weight."""
    n = len(content)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for a, b, there, back in [*((source, i, c, 0.0) for i, c in enumerate(content)), *((i, sink, c, 0.0) for i, c in enumerate(boilerplate)), *((a, b, w, w) for a, b, w in ties)]:
        room[a][b] = room[a].get(b, 0) + there
        room[b][a] = room[b].get(a, 0) + back
    while True:
        came = {source: source}
        line = deque([source])
        while line and sink not in came:
            a = line.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    line.append(b)
        if sink not in came:
            return [i in came for i in range(n)]
        way = [sink]
        while way[-1] != source:
            way.append(came[way[-1]])
        steps = list(zip(way[1:], way))
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def score(part: Segment, weights: dict[str, float]) -> float:
    """How much a segment by itself looks like content; negative for boilerplate."""
    told = part.told()
    return sum(weights.get(t, 0.0) for t in part.traits()) + (0.0 if told is None else TOLD if told else -TOLD)


def main_text(page: str, weights: dict[str, float]) -> str:
    """The content blocks of a page in page order, parted by an empty line."""
    parts = segments(page)
    scores = [score(part, weights) for part in parts]
    ties = []
    for i, (a, b) in enumerate(zip(parts, parts[1:])):
        shared = sum(x == y for x, y in zip(a.path, b.path))
        ties.append((i, i + 1, TIE / (1 + len(a.path) + len(b.path) - 2 * shared)))
    last: dict[tuple, int] = {}
    for i, part in enumerate(parts):  # parts of one container that something else interrupts
        if part.path in last and last[part.path] < i - 1:
            ties.append((last[part.path], i, TIE))
        last[part.path] = i
    kept = minimum_cut([max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores], ties)
    return "\n\n".join(block for part, good in zip(parts, kept) if good for block in part.blocks)


def weights_of(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds of content for each trait, from how often it was seen in content and in boilerplate."""
    total = dict(counts)
    for trait, seen in EXPECTED.items():
        for content, n in zip((True, False), seen):
            total[trait, content] = total.get((trait, content), 0) + n
    share = {c: sum(n for (_, told), n in total.items() if told == c) + 1 for c in (True, False)}
    odds = {t: math.log((total.get((t, True), 0) + 0.5) / share[True]) - math.log((total.get((t, False), 0) + 0.5) / share[False]) for t, _ in total}
    return {t: max(-MOST, min(MOST, o)) for t, o in odds.items()}


def fit(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """Log odds of content for each trait, from the segments of all pages whose container tells what they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0):
                for part in segments(page.as_py() or ""):
                    if (told := part.told()) is not None:
                        counts.update((trait, told) for trait in part.traits())
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in counts], pa.string()), pa.array([c for _, c in counts], pa.bool_()), pa.array(list(counts.values()), pa.int64())], ["trait", "content", "n"])

    found = pages.select(F.col(f"`{column}`")).mapInArrow(run, "trait string, content boolean, n long").groupBy("trait", "content").agg(F.sum("n").alias("n"))
    return weights_of({(r.trait, r.content): r.n for r in found.collect()})  # at most some dozens of traits


def extract_main_text(pages: DataFrame, weights: dict[str, float], column: str = "html", carry: list[str] | None = None) -> DataFrame:
    """Add the main text of every whole page.

    Returns one row per input row: `doc` (the columns in `carry`, by default all)
    and `text`. Null, empty and all-boilerplate pages have an empty text.
    """
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in carry or pages.columns)).alias("doc"), F.col(f"`{column}`").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])

    return rows.mapInArrow(run, T.StructType([rows.schema["doc"], T.StructField("text", T.StringType())]))
