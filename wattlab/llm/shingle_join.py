"""Exact Jaccard join of documents on word n-grams, with signature trees.

1. Every text becomes the set of its distinct n-grams. Equal sets are one node.
2. Two sets as similar as asked share one of the rarest few n-grams of each, so
   nodes meet in the groups of those n-grams. Corpus counts order the n-grams.
3. In each group all nodes are compared with one of them, which links most near
   copies in linear time, and linked nodes are joined into components.
4. Groups that still span several components get a signature tree: its inner
   nodes hold the OR of their documents' token bitmaps and the range of set
   sizes. Two trees are walked at once, and a pair of tree nodes is dropped when
   its largest possible overlap is too small or all of it is linked already.
5. Surviving pairs of large sets meet wider bitmaps, as large sets fill a small
   one. What is left is checked on the whole sets, then components are final.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlab.llm import hashed_text as ht
from wattlab.llm.components import connected_components
from wattlab.llm.slots import in_slots
from wattlab.llm.storage import Scratch, saved

#: Bits in a document's token bitmap.
BITS = 2048
#: Children of a tree node, documents of one group compared in one piece, pairs looked at together.
FANOUT, BLOCK, AT_ONCE = 8, 4096, 50_000
#: N-grams whose corpus counts are known to every task; all others count as rare. Only the order rests on it.
COUNTED = 200_000
#: N-grams that a task counts before it passes the repeated ones on.
BUFFERED = 4_000_000
#: Bits of the map that tells which texts a comparison needs.
SLOTS = 1 << 23
#: N-grams of a node that tell whether two nodes have met in another group before.
MET_IN = 16
TOKEN = np.uint64(12)


def token_sets(texts: pa.Array, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For runs of rows: the sorted distinct n-grams of all texts, and where each text begins in them."""
    for rows, data, bounds in ht.chunks(texts):
        hashes, _, _, firsts = ht.words(data, bounds)
        grams, owner = ht.shingles(hashes, firsts, width)
        keys = np.unique((owner.astype(np.uint64) << np.uint64(52)) | (grams >> TOKEN))
        owner = keys >> np.uint64(52)
        yield rows, keys & np.uint64((1 << 52) - 1), np.searchsorted(owner, np.arange(len(bounds), dtype=np.uint64))


def common_tokens(docs: DataFrame, width: int) -> pa.Table:
    """The most repeated n-grams of the corpus with their counts, at most COUNTED."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(tokens[counts > 1].astype(np.int64)), pa.array(counts[counts > 1])], ["token", "n"])

        for batch in batches:
            for _, tokens, _ in token_sets(batch.column(0), width):
                held.append(tokens)
                if sum(map(len, held)) >= BUFFERED:
                    yield counted()
        yield counted()

    counting = Scratch()
    with counting.in_use():
        found = saved(docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "shingle-counts")
    # The least count that few enough n-grams reach, from the number of n-grams with each count.
    with_count = found.groupBy("n").count()
    reach = with_count.withColumn("reach", F.sum("count").over(Window.orderBy(F.desc("n")))).filter(F.col("reach") <= COUNTED)
    least = reach.agg(F.min("n")).first()[0]
    common = found.select("token", "n").filter(F.col("n") >= (least if least is not None else 1 << 62)).toArrow()
    counting.drop(docs.sparkSession)
    return common


def wide_bitmap(tokens: np.ndarray) -> bytes | None:
    """A bitmap with two to four bits for each n-gram of a large set; none for a small one, for which BITS are enough."""
    if len(tokens) <= BITS // 2:
        return None
    width = 1 << (2 * len(tokens) - 1).bit_length()
    bits = np.zeros(width, bool)
    bits[(tokens % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_overlap(n1: int, wide1: bytes, n2: int, wide2: bytes, percent: int) -> bool:
    """Whether sets of `n1` and `n2` n-grams may be similar enough, by their wide bitmaps."""
    one, other = (np.frombuffer(w, np.uint8) for w in (wide1, wide2))
    while len(one) != len(other):  # both halves of the wider one laid on each other
        if len(one) < len(other):
            one, other, n1, n2 = other, one, n2, n1
        one = one[:len(one) // 2] | one[len(one) // 2:]
    both, own1, own2 = (int(np.bitwise_count(x).sum(dtype=np.int64)) for x in (one & other, one, other))
    return (100 + percent) * (both + min(n1 - own1, n2 - own2)) >= percent * (n1 + n2)


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, fingerprint, bitmaps and rarest n-grams of each row's set."""
    common = common_tokens(docs, width).sort_by("token")
    shared = docs.sparkSession.sparkContext.broadcast((common["token"].to_numpy().astype(np.uint64), common["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = shared.value
        for batch in batches:
            for rows, tokens, firsts in token_sets(batch.column("text"), width):
                sizes = np.diff(firsts)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                weight = np.zeros(len(tokens), np.uint64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    weight = np.where(known[at] == tokens, np.minimum(np.log2(known_counts[at] + 1) * 4, 255).astype(np.uint64), weight)
                order = np.argsort((owner.astype(np.uint64) << np.uint64(52)) | (weight << np.uint64(44)) | (tokens >> np.uint64(8)))
                place = np.arange(len(tokens)) - firsts[:-1][owner]
                kept = place <= (sizes - (percent * sizes + 99) // 100)[owner]
                prefix = tokens[order][kept]
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(sizes)))])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(ht.mixed(tokens * np.uint64(m)))]) for m in (3, 5)]
                bits = np.zeros((len(sizes), BITS), bool)
                bits[owner, (tokens % np.uint64(BITS)).astype(np.int64)] = True
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("id"), pa.array(sizes.astype(np.int64)),
                    *(pa.array((s[firsts[1:]] - s[firsts[:-1]]).view(np.int64)) for s in sums),
                    pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary()),
                    pa.array([wide_bitmap(tokens[a:b]) for a, b in zip(firsts[:-1], firsts[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(prefix.astype(np.int64)))],
                    ["row", "id", "n", "f1", "f2", "bits", "wide", "prefix"])

    schema = f"row long, id {docs.schema['id'].dataType.simpleString()}, n long, f1 long, f2 long, bits binary, wide binary, prefix array<long>"
    return docs.mapInArrow(run, schema)


def _fitting(pairs: DataFrame, traits: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs `a, b` whose sizes and bitmaps allow them to be similar enough."""
    # Bitmaps move to the pairs at every size of the table, as they must in a large one.
    both = (pairs.hint("merge").join(traits.select(F.col("node").alias("a"), F.col("n").alias("n1"), F.col("bits").alias("bits1")), "a")
            .hint("merge").join(traits.select(F.col("node").alias("b"), F.col("n").alias("n2"), F.col("bits").alias("bits2")), "b")
            .filter((100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for n, bits in (("n1", "bits1"), ("n2", "bits2")):
                n, bits = batch.column(n).to_numpy(), _bitmaps(batch.column(bits))
                sides.append((bits, n, n, *([np.arange(len(n)) + len(n) * len(sides)] * 2), n - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)))
            fit = _possible(*sides, np.arange(batch.num_rows), np.arange(batch.num_rows), percent)
            yield batch.select(["a", "b"]).filter(pa.array(fit))

    return both.select("a", "b", "n1", "n2", "bits1", "bits2").mapInArrow(run, "a long, b long")


def _fitting_widely(pairs: DataFrame, traits: DataFrame, percent: int) -> DataFrame:
    """Those of the stored pairs `a, b` that wide bitmaps allow to be similar enough, so that few large texts move."""
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    wide = traits.filter("wide is not null").filter(in_slots(needed, "node")).select("node", "n", "wide")
    both = (pairs.join(wide.toDF("a", "n1", "wide1").hint("merge"), "a", "left")
            .join(wide.toDF("b", "n2", "wide2").hint("merge"), "b", "left"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*(batch.column(c).to_pylist() for c in ("n1", "wide1", "n2", "wide2")))
            fit = [w1 is None or w2 is None or may_overlap(n1, w1, n2, w2, percent) for n1, w1, n2, w2 in sides]
            yield batch.select(["a", "b"]).filter(pa.array(fit, pa.bool_()))

    return both.select("a", "b", "n1", "wide1", "n2", "wide2").mapInArrow(run, "a long, b long")


def _bitmaps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def _texts_for(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts that the pairs need, and few others, picked before they move by a bitmap of fixed size."""
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SLOTS))

    needed = pairs.select(slot("a").alias("slot")).union(pairs.select(slot("b"))).distinct()
    maps = needed.groupBy((F.col("slot") / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect()
    wanted = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for r in maps:
        wanted[r.part] = np.frombuffer(r.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            yield batch.select(["row", "text"]).filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return docs.select("row", "text", slot("row").alias("slot")).mapInArrow(run, "row long, text string")


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs `a, b` whose whole sets are similar enough. Each `a` meets its partners in pieces of bounded size."""
    salted = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(16)))
    roles = (salted.select(F.col("b").alias("row"), "a", "part", F.lit(1).alias("role"))
             .union(salted.select(F.col("a").alias("row"), "a", "part", F.lit(0).alias("role")).distinct()))
    # Texts move at every size of the table, as they must in a large one.
    met = _texts_for(pairs, docs).join(roles.hint("merge"), "row").repartition("a", "part").sortWithinPartitions("a", "part", "role")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for batch in batches:
            a, b, role = (batch.column(c).to_numpy() for c in ("a", "row", "role"))
            good = np.zeros(len(a), bool)
            for rows, tokens, firsts in token_sets(batch.column("text"), width):
                for k, i in enumerate(range(rows.start, rows.stop)):
                    own = tokens[firsts[k]:firsts[k + 1]]
                    if role[i] == 0:
                        centre = own
                        continue
                    at = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                    both = int(np.count_nonzero(centre[at] == own))
                    good[i] = 100 * both >= percent * (len(own) + len(centre) - both)
            yield pa.RecordBatch.from_arrays([pa.array(a[good]), pa.array(b[good])], ["a", "b"])

    return met.select("a", "row", "role", "text").mapInArrow(run, "a long, b long")


class SignatureTree:
    """Levels of tree nodes over documents, leaves first; each holds bitmaps, set sizes and components."""

    def __init__(self, sizes: np.ndarray, components: np.ndarray, bits: np.ndarray):
        self.order = np.lexsort((sizes, components))
        n, c, b = sizes[self.order], components[self.order], bits[self.order]
        spare = n - np.bitwise_count(b).sum(axis=1, dtype=np.int64)
        self.levels = [(b, n, n, c, c, spare)]
        while len(self.levels[-1][0]) > FANOUT:
            b, low, high, first, last, spare = self.levels[-1]
            at = np.arange(0, len(b), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(b, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.minimum.reduceat(first, at), np.maximum.reduceat(last, at), np.maximum.reduceat(spare, at)))


def _possible(left: tuple, right: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether documents under tree nodes a and b may be similar without being linked yet."""
    (b1, low1, high1, first1, last1, spare1), (b2, low2, high2, first2, last2, spare2) = left, right
    fit = (100 * high1[a] >= percent * low2[b]) & (100 * high2[b] >= percent * low1[a])
    fit &= ~((first1[a] == last1[a]) & (first2[b] == last2[b]) & (first1[a] == first2[b]))
    a, b, out = a[fit], b[fit], fit
    overlap = np.bitwise_count(b1[a] & b2[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare1[a], spare2[b])
    overlap = np.minimum(overlap, np.minimum(high1[a], high2[b]))
    out[fit] = (100 + percent) * overlap >= percent * (low1[a] + low2[b])
    return out


def possible_pairs(left: SignatureTree, right: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk two trees of equal height, or one with itself, down to pairs of documents that may be similar."""
    height = min(len(left.levels), len(right.levels)) - 1
    a, b = (x.ravel() for x in np.meshgrid(*(np.arange(len(t.levels[height][0])) for t in (left, right)), indexing="ij"))
    open_pairs = [(height, a, b)]
    while open_pairs:
        level, a, b = open_pairs.pop()
        if left is right:
            a, b = a[a <= b], b[a <= b]
        if len(a) > AT_ONCE:
            open_pairs += [(level, a[i:i + AT_ONCE], b[i:i + AT_ONCE]) for i in range(0, len(a), AT_ONCE)]
            continue
        fit = _possible(left.levels[level], right.levels[level], a, b, percent)
        a, b = a[fit], b[fit]
        if level == 0:
            distinct = (a != b) if left is right else np.ones(len(a), bool)
            yield left.order[a[distinct]], right.order[b[distinct]]
        elif len(a):
            child = np.arange(FANOUT)
            x = np.repeat(a[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
            y = np.tile(b[:, None] * FANOUT + child, FANOUT).ravel()
            real = (x < len(left.levels[level - 1][0])) & (y < len(right.levels[level - 1][0]))
            open_pairs.append((level - 1, x[real], y[real]))


def _unlinked_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar among `token, node, n, component, bits, size, first_tokens`.

    Large groups are compared block by block. Of the groups that two nodes share,
    as far as `first_tokens` tell, only the one with the smallest n-gram names the pair.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    units = (members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("token", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "n", "component", "bits", "first_tokens")
             .repartition("token", "i", "j").sortWithinPartitions("token", "i", "j"))

    def compared(rows: pa.Table) -> pa.RecordBatch:
        node, n, component, block = (rows[c].to_numpy() for c in ("node", "n", "component", "block"))
        bits = _bitmaps(rows["bits"])
        i, j, token = (rows[c][0].as_py() for c in ("i", "j", "token"))
        lists = rows["first_tokens"].combine_chunks()
        counts = lists.value_lengths().to_numpy()
        earlier = np.full((len(node), MET_IN), token)
        earlier[np.arange(MET_IN) < counts[:, None]] = lists.flatten().to_numpy()
        sides = [np.flatnonzero(block == x) for x in ({i, j} if i != j else {i})]
        trees = [SignatureTree(n[s], component[s], bits[s]) for s in sides if len(s)]
        found = [np.zeros((2, 0), np.int64)]
        if len(trees) == len(sides):
            for a, b in possible_pairs(trees[0], trees[-1], percent):
                a, b = sides[0][a], sides[-1][b]
                met = np.zeros(len(a), bool)
                for k in range(MET_IN):
                    one = earlier[a, k]
                    met |= (one < token) & (earlier[b] == one[:, None]).any(axis=1)
                found.append(np.stack([node[a[~met]], node[b[~met]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("token", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for first, end in zip(cuts, cuts[1:]):
                if first == end:
                    continue
                if held and tuple(keys[:, first]) != last:
                    yield compared(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(first, end - first))
                last = tuple(keys[:, first])
        if held:
            yield compared(pa.Table.from_batches(held))

    return units.mapInArrow(run, "a long, b long").distinct()


def _placed(docs: DataFrame, width: int, percent: int, numbered: bool) -> DataFrame:
    """The component of every row of `row, id, text`, named by one of its rows, with the size of the row's set."""
    if not numbered:
        docs = saved(docs, "numbered-texts")
    reading = Scratch()
    with reading.in_use():
        whole = saved(_sets(docs, width, percent), "shingle-sets")
    sets = saved(whole.drop("prefix"), "shingle-traits")
    nodes = saved(sets.filter("n > 0").groupBy("n", "f1", "f2").agg(F.min("row").alias("node")), "shingle-nodes")
    # N-grams move once, for the count and for the join.
    tokens = (whole.join(nodes.select(F.col("node").alias("row")).hint("merge"), "row", "left_semi")
              .select(F.explode("prefix").alias("token"), F.col("row").alias("node")).repartition("token"))
    groups = tokens.groupBy("token").agg(F.count("*").alias("size"), F.min("node").alias("centre")).filter("size > 1")
    members = saved(tokens.join(groups, "token"), "shingle-members")
    reading.drop(docs.sparkSession)

    first = members.filter("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    traits = sets.select(F.col("row").alias("node"), "n", "bits")
    wide = sets.select(F.col("row").alias("node"), "n", "wide")

    def similar(pairs: DataFrame) -> DataFrame:
        close = saved(_fitting_widely(saved(pairs, "shingle-pairs"), wide, percent), "shingle-pairs")
        return saved(_similar(close, docs, width, percent), "shingle-links")

    links = similar(_fitting(first, traits, percent))
    linked = saved(connected_components(links), "shingle-components")

    named = members.join(linked, "node", "left").select("token", "size", "node", F.coalesce("component", "node").alias("component"))
    # A group of two has been compared whole; of groups with the same nodes one is enough.
    mixed = (named.filter("size > 2").groupBy("token", "size")
             .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.bit_xor(F.xxhash64("node")).alias("nodes"), F.min("node").alias("first"))
             .filter("x <> y").groupBy("size", "nodes", "first").agg(F.min("token").alias("token")).select("token"))
    open_groups = saved(named.join(mixed, "token", "left_semi"), "shingle-groups")
    met = open_groups.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("token")), 1, MET_IN).alias("first_tokens"))
    rest = _unlinked_pairs(open_groups.join(met.join(traits, "node"), "node"), percent)
    more = similar(rest.join(first, ["a", "b"], "left_anti"))

    linked = connected_components(links.union(more))
    return (sets.select("row", "id", "n", "f1", "f2").join(nodes, ["n", "f1", "f2"], "left")
            .join(linked, "node", "left")
            .select("id", "n", F.coalesce("component", "node", F.col("row")).alias("component")))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                      row_column: str | None = None) -> DataFrame:
    """Link documents whose sets of `width`-word n-grams have a Jaccard similarity of `percent` % or more.

    Words end at ASCII white space; A-Z are lower-cased. A text of fewer words is
    one n-gram; a text without words, empty or null, is linked with nothing.
    Returns one row per input row: the id column, `n_shingles` and
    `component_id`, the smallest id that can be reached by links, its own
    included. Rows that repeat an id are judged one by one; a null id is never
    the name of a group that has another. An empty table gives no rows.

    `row_column` numbers the rows of a stored table, each with its own number.
    Without it they are numbered here and stored, as numbers would otherwise
    depend on how the table is split at each read.
    """
    docs = docs.select((F.monotonically_increasing_id() if row_column is None else F.col(f"`{row_column}`")).alias("row"), F.col(f"`{id_column}`").alias("id"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    comparing = Scratch()
    with comparing.in_use():
        placed = _placed(docs, width, percent, row_column is not None)
    placed = saved(placed, "shingle-placed")
    comparing.drop(docs.sparkSession)
    names = placed.groupBy("component").agg(F.min("id").alias("name"))
    return placed.join(names, "component").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("name").alias("component_id"))
