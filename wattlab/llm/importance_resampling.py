"""Draw the documents that read most like a target, with random noise.

Runs of one to three words are hashed into buckets. A bucket's gain says how
much more often the target uses it than the corpus does; a document's weight is
the sum of its gains. Adding Gumbel noise to the weights and taking the highest
scores draws without replacement in proportion to the weights' exponentials.

The CRC-32 of a run goes on from that of its first words. Those of frequent
words and pairs are worked out once and shared; the others are hashed directly.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.llm.hashed_text import chunks
from wattlab.llm.storage import saved
from wattlab.operators.ordered import numbered_rows
from wattlab.session import checkpoint_dir

BUCKETS = 10_000
#: A word or pair is frequent when it makes up one in so many. There can't be more frequent ones than that.
FREQUENT = 10_000
#: ASCII letters and digits and every byte of other characters make words; A-Z count as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORDS = np.zeros(256, bool)
IN_WORDS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class Head(NamedTuple):
    """Frequent words with their numbers and CRCs, and frequent pairs (number * words + number, in order) with theirs."""
    numbers: dict[bytes, int]
    words: np.ndarray
    pairs: np.ndarray
    pair_crcs: np.ndarray


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of joined texts, which of them stands at each place, and the text of each place."""
    folded = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORDS[folded]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(folded[inside[1:-1]])]).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), np.searchsorted(bounds, starts, "right") - 1


def _crcs(words: list[bytes], places: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRCs of runs that end in a space and a word and go on from `before`."""
    spaced = [b" " + w for w in words]
    return np.fromiter(map(crc32, map(spaced.__getitem__, places.tolist()), before.tolist()), np.uint32, len(places))


def features(data: np.ndarray, bounds: np.ndarray, head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of one to three words in joined texts, and the words of each text."""
    words, at, text = _words(data, bounds)
    numbers = np.array([head.numbers.get(w, -1) for w in words], np.int64)
    own = np.array([head.words[k] if k >= 0 else crc32(w) for k, w in zip(numbers.tolist(), words)], np.uint32)
    ones = own[at]
    pair = np.flatnonzero(text[1:] == text[:-1])
    left, right = numbers[at[pair]], numbers[at[pair + 1]]
    wanted = np.where((left >= 0) & (right >= 0), left * len(head.words) + right, -1)
    found = np.minimum(np.searchsorted(head.pairs, wanted), max(len(head.pairs) - 1, 0))
    known = head.pairs[found] == wanted if len(head.pairs) else np.zeros(len(pair), bool)
    twos = np.empty(len(pair), np.uint32)
    twos[known] = head.pair_crcs[found[known]]
    twos[~known] = _crcs(words, at[pair[~known] + 1], ones[pair[~known]])
    more = np.flatnonzero(pair[1:] == pair[:-1] + 1)
    threes = _crcs(words, at[pair[more] + 2], twos[more])
    return (np.concatenate([ones, twos, threes]) % BUCKETS, np.concatenate([text, text[pair], text[pair[more]]]),
            np.bincount(text, minlength=len(bounds) - 1))


def frequent(docs: DataFrame) -> Head:
    """Frequent words and pairs of all texts in `text`: those that are frequent somewhere and then by their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in chunks(batch.column("text")):
                words, at, text = _words(data, bounds)
                least = len(at) / FREQUENT
                counts = np.bincount(at, minlength=len(words))
                often = np.flatnonzero(counts >= least)
                pair = np.flatnonzero(text[1:] == text[:-1])
                pairs, twos = np.unique(at[pair] * len(words) + at[pair + 1], return_counts=True)
                pairs, twos = pairs[twos >= least], twos[twos >= least]
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([words[k] for k in often] + [words[k // len(words)] for k in pairs.tolist()] + [None], pa.binary()),
                    "next": pa.array([None] * len(often) + [words[k % len(words)] for k in pairs.tolist()] + [None], pa.binary()),
                    "uses": pa.array([*counts[often].tolist(), *twos.tolist(), len(at)], pa.int64())})

    uses = saved(docs.mapInArrow(run, "word binary, next binary, uses long").groupBy("word", "next").agg(F.sum("uses").alias("uses")), "frequent-words")
    total = uses.filter("word is null").agg(F.max("uses")).first()[0] or 0
    rows = uses.filter((F.col("uses") >= total / FREQUENT) & F.col("word").isNotNull()).collect()
    numbers = {bytes(r.word): k for k, r in enumerate(r for r in rows if r.next is None)}
    pairs = sorted((numbers[bytes(r.word)] * len(numbers) + numbers[bytes(r.next)], crc32(bytes(r.word) + b" " + bytes(r.next)))
                   for r in rows if r.next is not None and bytes(r.word) in numbers and bytes(r.next) in numbers)
    return Head(numbers, np.array([crc32(w) for w in numbers], np.uint32), np.array([p for p, _ in pairs], np.int64), np.array([c for _, c in pairs], np.uint32))


def bucket_totals(docs: DataFrame, head) -> np.ndarray:
    """Features of all texts in `text` for each bucket; `head` is a broadcast `Head`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, bounds in chunks(batch.column("text")):
                total += np.bincount(features(data, bounds, head.value)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "uses": pa.array(total[used], pa.int64())})

    out = np.zeros(BUCKETS, np.int64)
    for r in docs.mapInArrow(run, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():
        out[r.bucket] = r.uses
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more often the target uses each bucket, one use added to each."""
    all_corpus, all_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, those like the texts of `target` more often.

    Returns for every document `doc` (its `id_column`), `n_words`, `n_features`
    (runs of one to three words), `weight`, `score` (the weight with its noise)
    and `rank` (1 for the highest score; null for documents not drawn). The noise
    depends on the seed and the id alone, so a draw can be repeated; a null id
    counts as an empty one, and equal scores go by the smaller id. A text that is
    null or has no word has no features and weight 0. Repeated rows are drawn
    each for itself. An empty table gives no rows, an empty target one without uses.
    """
    spark = docs.sparkSession
    source = docs.select(F.struct(F.col(f"`{id_column}`").alias("id")).alias("doc"), F.col(f"`{text}`").alias("text"))
    head = spark.sparkContext.broadcast(frequent(source.select("text")))
    gains = bucket_gains(bucket_totals(source.select("text"), head), bucket_totals(target.select(F.col(f"`{target_text}`").alias("text")), head))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in chunks(batch.column("text")):
                buckets, owner, words = features(data, bounds, head.value)
                counts = np.bincount(owner, minlength=len(words))
                # Sums of whole numbers below 2**53 are exact as doubles.
                weights = np.bincount(owner, gains[buckets], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc")[rows], *(pa.array(v, pa.int64()) for v in (words, counts, weights))], ["doc", "n_words", "n_features", "weight"])

    weighed = source.mapInArrow(run, T.StructType([source.schema["doc"], *(T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight"))]))
    drawn_at = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc.id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn_at)))), "document-weights")
    able = F.col("n_words") >= least_words
    ranked = numbered_rows(scored.filter(able), [F.desc("score"), F.col("doc.id").asc()], os.path.join(checkpoint_dir(spark), f"score-order-{uuid.uuid4().hex}"), "rank")
    drawn = scored.filter(able).count() * percent // 100
    both = (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long"))))
    return both.withColumn("doc", F.struct(F.col("doc.id").alias(id_column)))
