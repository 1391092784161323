"""Remove passages that repeat across a corpus, by runs of consecutive sentences.

Every run of a few consecutive sentences is hashed. Runs with equal hashes are
joined over the whole corpus; the first one stays, and every sentence that any
other one covers is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlab.llm import hashed_text as ht
from wattlab.llm.storage import saved
from wattlab.llm.text_spans import numbered, without_spans

#: Consecutive sentences in a run, and the words that it must have to tell more than chance. A run of short sentences takes in more of them.
SENTENCES, WORDS = 3, 12
#: Long sentences count as several. They are cut after words whose hash is the least among so many words on either
#: side, so a passage is cut alike wherever it stands. Sentence ends come before any other word.
REACH = 3
CLOSING = np.zeros(256, bool)
CLOSING[[ord(c) for c in ".!?"]] = True


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return ht.words(data, np.array([0, len(data)]), cuts=ht.unspaced(data))[0]


#: Sentence marks of scripts without spaces; each is a word of its own.
MARKS = _word_hashes("。！？｡")


def sentence_ends(words: np.ndarray, closing: np.ndarray) -> np.ndarray:
    """Numbers of the words that end a sentence or a part of a long one; the last word of a text must be closing."""
    ranks = np.concatenate([np.zeros(REACH, np.uint64), np.where(closing, np.uint64(0), words), np.zeros(REACH, np.uint64)])
    near = np.lib.stride_tricks.sliding_window_view(ranks, 2 * REACH + 1)
    return np.flatnonzero(near.min(axis=1) == near[:, REACH])


def _runs(docs: DataFrame, sentences: int, least_words: int) -> DataFrame:
    """Hash and byte range of the shortest run from each sentence on that has enough sentences and words.

    A sentence ends at `.`, `!` or `?` before white space, at their like in
    scripts without spaces, or at a line's end. Each character of such scripts
    counts as a word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row").to_numpy()
            for rows, data, bounds in ht.chunks(batch.column("text")):
                words, starts, ends, firsts = ht.words(data, bounds, cuts=ht.unspaced(data))
                if not len(words):
                    continue
                lines = np.cumsum(data == 10)
                closing = CLOSING[data[ends - 1]] & ht.SPACE[np.append(data, 32)[ends]] | np.isin(words, MARKS)
                closing |= np.append(lines[starts[1:]] > lines[ends[:-1] - 1], True)
                closing[firsts[1:][firsts[1:] > 0] - 1] = True
                b = sentence_ends(words, closing) + 1
                a = np.append(0, b[:-1])
                owner = np.searchsorted(bounds, starts[a], "right") - 1
                last = np.maximum(np.arange(len(a)) + sentences - 1, np.searchsorted(b, a + least_words))
                real = last < len(b)
                real[real] = owner[real] == owner[last[real]]
                a, b, owner = a[real], b[last[real]], owner[real]
                sums = np.zeros(len(words) + 1, np.uint64)
                np.cumsum(words * ht.powers(ht.BASE, len(words)), out=sums[1:])
                # A removed sentence takes the white space after it along.
                after = np.where(b < firsts[owner + 1], np.append(starts, 0)[b], bounds[owner + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(ht.span_hashes(sums, a, b).view(np.int64)), pa.array(row[rows][owner]),
                    pa.array(starts[a] - bounds[owner]), pa.array(after - bounds[owner])], ["hash", "row", "start", "end"])

    return docs.select("row", "text").mapInArrow(run, "hash long, row long, start long, end long")


def without_repeated_sentences(docs: DataFrame, sentences: int = SENTENCES, least_words: int = WORDS, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Remove the sentences of a stored table's texts that a repeated run covers, but for its first occurrence.

    The first is the one in the earliest row, then the earliest in its text. Case
    of A-Z and the kind of white space don't count. Texts with fewer sentences or
    words than a run, null and empty ones are left as they are. Returns one row per
    input row: `doc` (the columns in `carry`, by default all), `n_bytes`,
    `removed` (byte ranges) and `kept`.
    """
    docs = numbered(docs, text, carry)
    runs = _runs(docs, sentences, least_words)  # made twice from the stored texts, which costs less than storing them
    repeated = saved(
        runs.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct("row", "start")).alias("first")).filter("times > 1").select("hash", "first"),
        "repeated-runs")
    later = runs.join(repeated, "hash").filter(F.struct("row", "start") != F.col("first")).select("row", "start", "end")
    return without_spans(docs, later)
