"""Benchmark leaks found by latent semantic retrieval.

Documents are cut into overlapping passages of TF-IDF weighted words. Words are
weighted by how few benchmark items have them, so an item that many documents
hold doesn't make its own words worthless. A randomised singular value
decomposition over the passages of the whole corpus and the benchmark gives a
small latent space. Passages whose cosine with a benchmark item is high there are
candidates. The longest common subsequence of words then decides, and a
paraphrase must also hold the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from wattlab.llm import hashed_text as ht

#: Words in a passage; passages start every half passage.
PASSAGE = 40
#: Latent dimensions.
RANK = 64
#: Least latent cosine of a candidate; least shares of an item's words that a copy and a paraphrase hold in order.
COSINE, COPY, PARAPHRASE = 0.45, 0.8, 0.6
#: Least share of the answer's words that a paraphrase holds in order.
ANSWER = 0.6
#: Share of each item's words, the rarest ones, that span the latent space and are counted before a comparison.
RARER = 0.5


def _words(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for rows, data, bounds in ht.chunks(texts):
        hashes, _, _, firsts = ht.words(data, bounds, ht.PUNCTUATION)
        yield rows, hashes, firsts


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, all rows of the table in one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(left)) - 1
    row = every
    for word in right.tolist():
        if hit := places.get(word):
            both = row & hit
            row = ((row + both) | (row - both)) & every
    return len(left) - row.bit_count()


def _found(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's number in the sorted vocabulary, or -1."""
    if not len(vocabulary):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, -1)


def _worth_comparing(i: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray,
                     holds: np.ndarray, size: int, needed: np.ndarray) -> np.ndarray:
    """Whether words low..high of a text can hold enough of item i in order.

    `holds` has item * size + word for each item's rarer words, sorted. A common
    subsequence has at most the item's other words and as many of its rarer ones
    as the stretch holds, so no leak is lost here.
    """
    place = np.flatnonzero(at >= 0)
    first, end = np.searchsorted(place, low), np.searchsorted(place, high)
    counts = end - first
    owner = np.repeat(np.arange(len(i)), counts)
    each = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
    return np.bincount(owner, _found(holds, i[owner] * size + at[place[each]]) >= 0, len(i)) >= needed[i]


def _document_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, words, firsts in _words(batch.column(0)):
                owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                at = _found(known, words)
                once = np.unique((owner * len(known) + at)[at >= 0])
                counts += np.bincount(once % max(len(known), 1), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["word", "n"])

    found = texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary))
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    return counts


def _passage_sums(at: np.ndarray, firsts: np.ndarray, vectors: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of word vectors over passages of `PASSAGE` words that start every `step` words.

    Also returns each passage's text and its first word. Only words of the vocabulary count.
    """
    counts = np.diff(firsts)
    passages = np.maximum(1, -(-np.maximum(counts - PASSAGE, 0) // step) + 1) * (counts > 0)
    owner = np.repeat(np.arange(len(counts)), passages)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
    start = firsts[:-1][owner] + number * step
    end = np.minimum(start + PASSAGE, firsts[1:][owner])
    known = np.flatnonzero(at >= 0)
    sums = np.zeros((len(known) + 1, vectors.shape[1]))
    np.cumsum(vectors[at[known]], axis=0, out=sums[1:])
    low, high = np.searchsorted(known, start), np.searchsorted(known, end)
    telling = high > low
    return (sums[high[telling]] - sums[low[telling]]).astype(np.float32), owner[telling], start[telling]


def _sketch(texts: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, probe: np.ndarray) -> tuple[np.ndarray, float]:
    """A'AP for the passage matrix A and the probe P, and the number of passages with a telling word."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, weights, probe))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, idf, directions = shared.value
        total, seen = np.zeros(directions.shape), 0
        for batch in batches:
            for _, words, firsts in _words(batch.column(0)):
                at = _found(known, words)
                sums, _, start = _passage_sums(at, firsts, directions * idf[:, None], PASSAGE)
                seen += len(start)
                place = np.flatnonzero(at >= 0)
                passage = np.searchsorted(start, place, "right") - 1
                order = np.argsort(at[place], kind="stable")
                if len(order):
                    word = at[place][order]
                    cut = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                    total[word[cut]] += np.add.reduceat(sums[passage[order]], cut, axis=0) * idf[word[cut], None]
        # The last row holds the number of passages.
        total = np.vstack([total, np.full(total.shape[1], seen)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T)], ["word", *columns])

    columns = [f"v{k}" for k in range(probe.shape[1])]
    added = (texts.mapInArrow(run, "word int, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toArrow().sort_by("word"))
    total = np.stack([added[c].to_numpy() for c in columns], axis=1) if len(added) else np.zeros((len(vocabulary) + 1, len(columns)))
    return total[:-1], float(total[-1, 0])


def _summed(values: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Rows of `values` added up by the number in `to`."""
    out = np.zeros((size, values.shape[1]))
    np.add.at(out, to, values)
    return out


def latent_space(texts: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, item: np.ndarray, word: np.ndarray, items: int) -> np.ndarray:
    """Leading right singular vectors (words x RANK) of the passages of corpus and benchmark, both with the same total weight.

    `item` and `word` name the item and the vocabulary word at each place of the benchmark.
    """
    probe = np.random.default_rng(11).standard_normal((len(vocabulary), min(RANK + 16, len(vocabulary))))
    corpus, passages = _sketch(texts, vocabulary, weights, probe)
    seen = _summed((probe * weights[:, None])[word], item, items)
    sketch = corpus / max(passages, 1) + _summed(seen[item], word, len(vocabulary)) * weights[:, None] / max(items, 1)
    core = probe.T @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > values.max(initial=0) * 1e-9
    left, _, _ = np.linalg.svd(sketch @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return left[:, :RANK]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               answer: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """Find the benchmark items that each document holds.

    `benchmark` is a bounded table that fits every task. Without an `answer`
    column the last sentence of an item is its answer. Returns one row per input
    row: `doc` (the columns in `carry`, by default all) and `leaks`, an array of
    item id, `shared` (share of the item's words found in order) and `cosine`; it
    is empty for clean, null and empty texts. Items without words match nothing.
    """
    asked = benchmark.select(
        F.col(f"`{item_id}`").alias("item_id"), F.lower(F.coalesce(F.col(f"`{item_text}`"), F.lit(""))).alias("text"),
        F.lower(F.coalesce(F.col(f"`{answer}`"), F.lit("")) if answer else
                F.regexp_extract(F.coalesce(F.col(f"`{item_text}`"), F.lit("")), r"([^.!?\n]*[.!?\s]*)$", 1)).alias("answer")).toArrow()
    texts = docs.select(F.lower(F.col(f"`{text}`")).alias("text"))
    items = [w[a:b] for _, w, f in _words(asked["text"].combine_chunks()) for a, b in zip(f, f[1:])]
    answers = [w[a:b] for _, w, f in _words(asked["answer"].combine_chunks()) for a, b in zip(f, f[1:])]
    vocabulary = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
    counts = _document_counts(texts, vocabulary)
    sizes = np.array([len(item) for item in items], np.int64)
    # A leak lacks at most so many of an item's words.
    lacking = sizes - np.ceil(min(COPY, PARAPHRASE) * sizes - 1e-9).astype(np.int64)
    rarer = np.maximum(lacking + 1, np.ceil(RARER * sizes).astype(np.int64))
    places = [_found(vocabulary, item) for item in items]
    telling = [np.unique(at[np.argsort(counts[at], kind="stable")[:n]]) for at, n in zip(places, rarer)]
    having = np.bincount(np.concatenate([*map(np.unique, places), np.zeros(0, np.int64)]), minlength=len(vocabulary))
    kept = np.unique(np.concatenate([*telling, np.zeros(0, np.int64)]))
    weights = (np.log((1 + np.count_nonzero(sizes)) / (1 + having)) + 0.1)[kept]
    item, word = np.repeat(np.arange(len(items)), sizes), _found(kept, np.concatenate([*places, np.zeros(0, np.int64)]))
    item, word = item[word >= 0], word[word >= 0]
    holds = np.concatenate([np.zeros(0, np.int64), *(i * len(kept) + _found(kept, at) for i, at in enumerate(telling))])
    vocabulary = vocabulary[kept]
    space = latent_space(texts, vocabulary, weights, item, word, len(items)) if len(vocabulary) else np.zeros((0, 1))
    directions = space * weights[:, None]
    latent = _summed(directions[word], item, len(items))
    latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(  # grows with the benchmark only
        (vocabulary, directions, latent, items, answers, asked["item_id"].to_pylist(), sizes, holds, rarer - lacking))
    leak = T.StructType([T.StructField("item_id", benchmark.schema[item_id].dataType), T.StructField("shared", T.DoubleType()), T.StructField("cosine", T.DoubleType())])
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("doc"), F.lower(F.col(f"`{text}`")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, directions, latent, items, answers, ids, sizes, holds, needed = shared.value
        for batch in batches:
            leaks: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for rows, words, firsts in _words(batch.column("text")):
                at = _found(known, words)
                sums, owner, start = _passage_sums(at, firsts, directions, PASSAGE // 2)
                cosines = (sums @ latent.T) / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
                best: dict[tuple[int, int], dict] = {}
                p, i = np.nonzero(cosines >= COSINE)
                low = np.maximum(firsts[:-1][owner[p]], start[p] - sizes[i])
                high = np.minimum(firsts[1:][owner[p]], start[p] + PASSAGE + sizes[i])
                worth = (sizes[i] > 0) & _worth_comparing(i, low, high, at, holds, len(known), needed)
                for p, i, low, high in zip(*(x[worth].tolist() for x in (p, i, low, high))):
                    item, doc = items[i], int(owner[p])
                    if best.get((doc, i), {"shared": 0})["shared"] == 1:
                        continue
                    near = words[low:high]
                    share = common_subsequence(item, near) / len(item)
                    paraphrase = share >= PARAPHRASE and common_subsequence(answers[i], near) >= ANSWER * len(answers[i])
                    if (share >= COPY or paraphrase) and share > best.get((doc, i), {"shared": 0})["shared"]:
                        best[doc, i] = {"item_id": ids[i], "shared": share, "cosine": float(cosines[p, i])}
                for (doc, _), found in best.items():
                    leaks[rows.start + doc].append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(leaks, kind)], ["doc", "leaks"])

    kind = to_arrow_type(T.ArrayType(leak))
    return rows.mapInArrow(run, T.StructType([rows.schema["doc"], T.StructField("leaks", T.ArrayType(leak))]))
