"""Remove long byte strings that occur more than once, by suffix sorting.

A corpus is too large for one suffix array, so strings that may be equal are
brought together first. Each window of the asked length names the smallest hash
of a short run inside it as its anchor; equal windows have equal anchors.
Neighbouring windows with the same anchor form a piece. Equal pieces are
counted once. Pieces that share an anchor but differ go, by more of the bytes
around the anchor, into small texts whose suffixes are sorted in two stages:
those smaller than their successor directly, the others induced by one scan.
Neighbours in that order with a common prefix of the asked length are repeats.
Where very many different pieces share an anchor, as at the end of a passage
that many texts hold, their windows are counted instead, so no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlab.llm import hashed_text as ht
from wattlab.llm.storage import Scratch, saved
from wattlab.llm.text_spans import numbered, without_spans

#: Bytes looked at together; the position of an anchor must fit into POSITION bits.
SEGMENT, POSITION = 1 << 22, 24
#: Bytes whose suffixes are sorted together, if the strings that share a key allow it.
SORTED = 1 << 19
#: Different pieces with one anchor whose suffixes may be sorted together.
TOGETHER = 2048


def suffix_order(text: bytes, depth: int) -> list[int]:
    """Starts of all suffixes of `text` in the order of at least their first `depth` bytes."""
    n = len(text)
    data = np.frombuffer(text, np.uint8).astype(np.int16)
    step = np.sign(np.diff(data, append=-1))  # the end is smaller than any byte
    settled = np.where(step != 0, np.arange(n), n)
    settled = np.minimum.accumulate(settled[::-1])[::-1]
    rising = step[settled] > 0
    order = [-1] * n
    sizes = np.bincount(data, minlength=256)
    tails = np.cumsum(sizes)
    heads = (tails - sizes).tolist()
    direct = sorted(np.flatnonzero(rising).tolist(), key=lambda i: text[i:i + depth])
    tails = (tails - np.bincount(data[rising], minlength=256)).tolist()
    for i in direct:  # at the end of each byte's bucket, in their own order
        order[tails[text[i]]] = i
        tails[text[i]] += 1
    falling = (~rising).tolist()
    if n:
        order[heads[text[-1]]] = n - 1
        heads[text[-1]] += 1
    for k in range(n):
        i = order[k] - 1
        if i >= 0 and falling[i]:
            byte = text[i]
            order[heads[byte]] = i
            heads[byte] += 1
    return order


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1:width - 1 + count])


def _pieces(docs: DataFrame, length: int, short: int) -> DataFrame:
    """Runs of `n` windows from `start` on with one anchor, `at` bytes after the start."""
    low = np.uint64((1 << POSITION) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row").to_numpy()
            for rows, whole, bounds in ht.chunks(batch.column("text")):
                for first in range(0, max(len(whole) - length + 1, 0), SEGMENT):
                    data = whole[first:first + SEGMENT + length - 1]
                    sums = ht.prefix_hashes(data)
                    starts = np.arange(len(data) - short + 1)
                    hashes = ht.span_hashes(sums, starts, starts + short)
                    chosen = (_smallest((hashes & ~low) | starts.astype(np.uint64), length - short + 1) & low).astype(np.int64)
                    starts = starts[:len(chosen)]
                    owner = np.searchsorted(bounds, starts[[0, -1]] + first, "right") - 1
                    ends = np.repeat(bounds[owner[0] + 1:owner[1] + 2], np.diff(np.clip(bounds[owner[0]:owner[1] + 2] - first, 0, len(chosen))))
                    chosen[starts + first + length > ends] = -1
                    cut = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
                    n = np.diff(np.append(cut, len(chosen)))
                    cut, n = cut[chosen[cut] >= 0], n[chosen[cut] >= 0]
                    owner = np.searchsorted(bounds, cut + first, "right") - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row[rows][owner]), pa.array(cut + first - bounds[owner]), pa.array(n.astype(np.int32)),
                        pa.array((chosen[cut] - cut).astype(np.int32)), pa.array(hashes[chosen[cut]].view(np.int64)),
                        pa.array(ht.span_hashes(sums, cut, cut + n + length - 1).view(np.int64))],
                        ["row", "start", "n", "at", "anchor", "content"])

    return docs.select("row", "text").mapInArrow(run, "row long, start long, n int, at int, anchor long, content long")


def _narrowed(pieces: DataFrame, length: int, short: int) -> DataFrame:
    """Cut each piece `row, start, n, at, bytes, single` in two and key both parts by all bytes that their windows share."""
    half = (length - short + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, n, at = (batch.column(c).to_numpy().astype(np.int64) for c in ("start", "n", "at"))
            turn = np.clip(at - half + 1, 0, n)  # windows before it hold many bytes left of the anchor
            for rows, data, bounds in ht.chunks(batch.column("bytes")):
                sums, base = ht.prefix_hashes(data), bounds[:-1]
                part = batch.slice(rows.start, rows.stop - rows.start)
                text = data.tobytes()
                for side, first, last, low, high in (
                        (0, 0 * turn[rows], turn[rows], at[rows] - half, at[rows] + short),
                        (1, turn[rows], n[rows], at[rows], at[rows] + length - half + 1)):
                    real = np.flatnonzero(last > first)
                    keys = ht.span_hashes(sums, (base + low)[real], (base + high)[real]) + np.uint64(side)
                    a, b = (base + first)[real].tolist(), (base + last + length - 1)[real].tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys.view(np.int64)), part.column("row").take(pa.array(real)), pa.array((start[rows] + first)[real]),
                        part.column("single").take(pa.array(real)), pa.array([text[i:j] for i, j in zip(a, b)], pa.binary())],
                        ["key", "row", "start", "single", "bytes"])

    return pieces.mapInArrow(run, "key long, row long, start long, single boolean, bytes binary")


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Windows of the single pieces `anchor, row, start, n, single, bytes` that another piece holds too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in ht.chunks(batch.column("bytes")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                n = part.column("n").to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(n)), n)
                each = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                at = bounds[:-1][owner] + each
                yield pa.RecordBatch.from_arrays([
                    part.column("anchor").take(pa.array(owner)), pa.array(ht.span_hashes(ht.prefix_hashes(data), at, at + length).view(np.int64)),
                    part.column("row").take(pa.array(owner)), pa.array(part.column("start").to_numpy()[owner] + each),
                    part.column("single").take(pa.array(owner))], ["anchor", "window", "row", "start", "single"])

    windows = pieces.mapInArrow(run, "anchor long, window long, row long, start long, single boolean")
    repeated = windows.groupBy("anchor", "window").agg(F.count("*").alias("times")).filter("times > 1").select("anchor", "window")
    return (windows.filter("single").join(repeated, ["anchor", "window"], "left_semi")
            .select("row", "start", (F.col("start") + length).alias("end")))


def _sorted_repeats(parts: DataFrame, length: int) -> DataFrame:
    """Ranges of the single parts that a string of `length` bytes of another part covers."""
    def repeats(rows: list[tuple[int, int, bool, bytes]]) -> pa.RecordBatch:
        text = b"".join(r[3] for r in rows)
        sizes = np.array([len(r[3]) for r in rows])
        owner = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.array(suffix_order(text, length))
        order = order[(place + length <= sizes[owner])[order]].tolist()
        hit = np.zeros(len(text), bool)
        previous, before = -1, b""
        for i in order:  # neighbours in order have the longest common prefixes
            own = text[i:i + length]
            if own == before:
                hit[i] = hit[previous] = True
            previous, before = i, own
        hit &= np.array([r[2] for r in rows])[owner]
        found = np.flatnonzero(hit)
        first = np.flatnonzero(np.append(True, (np.diff(found) > 1) | (np.diff(owner[found]) > 0))) if len(found) else found
        last = np.append(first[1:] - 1, len(found) - 1) if len(found) else found
        start = np.array([r[1] for r in rows])
        a, b = found[first], found[last]
        return pa.RecordBatch.from_arrays([
            pa.array(np.array([r[0] for r in rows])[owner[a]], pa.int64()), pa.array((start[owner[a]] + place[a]), pa.int64()),
            pa.array(start[owner[b]] + place[b] + length, pa.int64())], ["row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bool, bytes]] = []
        size, group, last = 0, [], None
        for batch in batches:
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "start", "single", "bytes"))):
                if key != last:
                    if len(group) > 1:  # a string alone with its key has no equal
                        held += group
                        size += sum(len(r[3]) for r in group)
                    if size >= SORTED:
                        yield repeats(held)
                        held, size = [], 0
                    group, last = [], key
                group.append(tuple(row))
        if len(group) > 1:
            held += group
        if held:
            yield repeats(held)

    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(run, "row long, start long, end long")


def without_repeated_bytes(docs: DataFrame, length: int = 200, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Remove every byte of a stored table's texts that a string of `length` bytes covers which also starts elsewhere.

    Strings never cross texts, may overlap, and are judged on the texts as given,
    so all copies go. Returns one row per input row: `doc` (the columns in `carry`,
    by default all), `n_bytes`, `removed` (maximal ranges) and `kept`. Null
    and empty texts have no bytes; `length` must be 12 or more.
    """
    if length < 12:
        raise ValueError("length must be at least 12 bytes")
    short = length // 6
    docs = numbered(docs, text, carry)
    cutting = Scratch()
    with cutting.in_use():
        pieces = saved(_pieces(docs, length, short), "byte-pieces")
    anchors = pieces.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1").select("anchor")
    pieces = saved(pieces.join(anchors, "anchor", "left_semi"), "shared-byte-pieces")  # no window of the others has an equal
    cutting.drop(docs.sparkSession)
    kinds = saved(pieces.groupBy("anchor", "content", "n", "at").agg(F.count("*").alias("times"), F.min(F.struct("row", "start")).alias("first")), "byte-piece-kinds")
    equal = pieces.join(kinds.filter("times > 1").select("anchor", "content", "n", "at"), ["anchor", "content", "n", "at"], "left_semi")
    whole = equal.select("row", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).filter("kinds > 1 and least = 1").select("anchor", (F.col("kinds") > TOGETHER).alias("many"))
    unlike = kinds.join(mixed, "anchor").select("first.row", "first.start", "n", "at", (F.col("times") == 1).alias("single"), "anchor", "many")
    # With the same columns as below, the texts are shuffled once for both joins.
    read = unlike.join(docs, "row").select(
        "row", "start", "n", "at", "single", "anchor", "many", F.expr(f"substring(cast(text as binary), cast(start + 1 as int), n + {length - 1})").alias("bytes"), "doc")
    partly = _sorted_repeats(_narrowed(read.filter("not many"), length, short), length)
    return without_spans(docs, whole.union(partly).union(_counted_repeats(read.filter("many"), length)))
