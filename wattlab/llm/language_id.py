"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One linear classifier over byte
n-grams predicts each bit, and the language whose codeword has the smallest
loss over all bits is chosen, each bit weighted by how well it separates.
The classifiers are log odds of n-gram counts, so they learn from all labelled
documents in one aggregation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.llm import hashed_text as ht

#: Lengths of the byte n-grams, and the hash buckets of each length.
LENGTHS, BUCKETS = (2, 3), 1 << 14
#: N-grams from which a text gives full evidence, and the weight of full evidence.
FULL, EVIDENCE = 40, 60.0
#: A best score below this marks a text as ambiguous.
SURE = 0.6
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    #: One row of +1 and -1 for each language.
    codes: np.ndarray
    #: One row for each n-gram bucket and a last one of zeros, one column for each bit.
    weights: np.ndarray
    #: How well each bit separates, 1 on average.
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """Codewords for n languages: every split of up to 5 languages, else the best of many random codes."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        rest = [c for c in itertools.product((1, -1), repeat=n - 1) if -1 in c]
        return np.array([(1, *c) for c in rest], float).T
    draw = np.random.default_rng(n)
    codes = (np.sign(draw.random((n, 10 * int(np.ceil(np.log2(n))))) - 0.5) for _ in range(200))
    telling = (c for c in codes if (np.abs(c.sum(axis=0)) < n).all())  # a bit that all languages share has nothing to learn
    return max(telling, key=lambda c: (c.shape[1] - c @ c.T + 2 * c.shape[1] * np.eye(n)).min())


def _buckets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The n-gram bucket at each byte, for each length in turn; len(LENGTHS) * BUCKETS where no n-gram of the text starts."""
    sums = ht.prefix_hashes(data, ht.FOLDED_VALUES)
    starts = np.arange(len(data))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    for k, n in enumerate(LENGTHS):
        hashes = ht.span_hashes(sums, starts, np.minimum(starts + n, len(data))) >> np.uint64(50)
        yield np.where(starts + n <= ends, hashes.astype(np.int64) + k * BUCKETS, len(LENGTHS) * BUCKETS)


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from all rows whose text and language are not null."""
    known = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").cast("string").alias("lang")).dropna()
    languages = [r.lang for r in known.select("lang").distinct().orderBy("lang").collect()]  # a set of codes, not of rows
    size = len(LENGTHS) * BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), size + 1), np.int64)
        for batch in batches:
            of = np.searchsorted(languages, batch.column("lang").to_pylist())
            for rows, data, bounds in ht.chunks(batch.column("text")):
                owner = np.repeat(of[rows], np.diff(bounds)) * (size + 1)
                for buckets in _buckets(data, bounds):
                    counts += np.bincount(owner + buckets, minlength=counts.size).reshape(counts.shape)
        counts = counts[:, :size].ravel()
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    counts = np.zeros(len(languages) * size)
    if languages:
        found = known.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(len(languages), size)
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return Model(languages, codes, np.zeros((size + 1, 1), np.float32), np.ones(1))
    sides = [((codes == s).T @ share) / (codes == s).sum(axis=0)[:, None] for s in (1, -1)]
    odds = np.log(sides[0] / sides[1]).T
    trust = np.abs(share @ odds).mean(axis=0)
    return Model(languages, codes, np.vstack([odds, np.zeros(odds.shape[1])]).astype(np.float32), trust / trust.mean())


def identify(docs: DataFrame, model: Model, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Name the language of each whole text.

    Returns one row per input row: `doc` (the columns in `carry`, by default
    all), `lang_pred`, `score` from 0 to 1 and `ambiguous`. A text that is null or
    has no letter is `und` with score 0, as is every text when nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the number of languages only
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("doc"),
                       F.when(F.col(f"`{text}`").rlike(r"\p{L}"), F.col(f"`{text}`")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            best, score, ambiguous = (np.zeros(batch.num_rows, t) for t in (np.int64, float, bool))
            has_text = batch.column("text").is_valid().to_numpy(zero_copy_only=False)
            for rows, data, bounds in ht.chunks(batch.column("text")):
                odds, grams = np.zeros((len(bounds), m.weights.shape[1])), np.zeros(len(bounds))
                at = np.append(bounds[:-1][np.diff(bounds) > 0], len(data))
                full = np.flatnonzero(np.diff(bounds) > 0)
                for buckets in _buckets(data, bounds):
                    if len(full):
                        odds[full] += np.add.reduceat(m.weights[buckets], at[:-1], axis=0)
                        grams[full] += np.add.reduceat(buckets < len(m.weights) - 1, at[:-1], dtype=np.int64)
                margin = EVIDENCE * odds / np.maximum(grams, FULL)[:, None]
                loss = (m.trust * np.logaddexp(0, -margin[:-1, None, :] * m.codes)).sum(axis=2)
                if m.languages:
                    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
                    chance /= chance.sum(axis=1, keepdims=True)
                    best[rows], score[rows] = chance.argmax(axis=1), chance.max(axis=1)
            unknown = ~has_text | (len(m.languages) == 0)
            best[unknown], score[unknown] = len(m.languages), 0
            ambiguous = ~unknown & (score < SURE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(names[best], pa.string()), pa.array(score), pa.array(ambiguous)],
                ["doc", "lang_pred", "score", "ambiguous"])

    schema = T.StructType([rows.schema["doc"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])
    return rows.mapInArrow(run, schema)
