"""Pack documents into token sequences of one length with little padding.

Each text becomes token ids and an end token, cut into pieces of at most a
sequence's length. First-fit decreasing then puts every piece, longest first,
into the first sequence with room for it. Random groups of documents are packed
independently, each by one task, so the work spreads however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.llm.byte_pair import PIECES

#: Documents of a group on average. Padding is lost in the last sequences of each.
GROUP = 4096
#: Token ids that leave a task in one batch; a longer document is a batch of its own.
BATCH_TOKENS = 1 << 20


class OpenSequences:
    """Room left in a row of sequences, as a tournament tree: each node holds the most room below it."""

    def __init__(self, length: int):
        self.length, self.leaves, self.room = length, 1, [length, length]

    def place(self, size: int) -> tuple[int, int]:
        """Take `size` places in the first sequence that has them; returns its number and the offset."""
        if self.room[1] < size:
            self._double()
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        number, offset = node - self.leaves, self.length - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return number, offset

    def _double(self) -> None:
        level = self.room[self.leaves:] + [self.length] * self.leaves
        self.leaves *= 2
        self.room = level
        while len(level) > 1:
            level = [max(pair) for pair in zip(level[::2], level[1::2])]
            self.room = level + self.room
        self.room = [0] + self.room


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], length: int, end_token: int) -> DataFrame:
    """Cut each text of `doc, text` into pieces: `doc`, `doc_tokens`, `start`, `length` and `ids`."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def batch_of(source: pa.RecordBatch, rows: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // length)
        owner = np.repeat(np.arange(len(texts)), counts)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
        taken = np.minimum(sizes[owner] - start, length)
        offsets = np.concatenate([[0], np.cumsum(taken)]).astype(np.int64) * 4
        ids = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(texts))])
        return pa.RecordBatch.from_arrays(
            [source.column("doc").take(pa.array(np.array(rows)[owner])), pa.array(sizes[owner]), pa.array(start), pa.array(taken), ids.cast(pa.binary())],
            ["doc", "doc_tokens", "start", "length", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=shared.value, special_tokens={})
        end = np.array([end_token], "<u4")
        for batch in batches:
            rows, texts, held = [], [], 0
            for row, text in enumerate(batch.column("text")):
                rows.append(row)
                texts.append(np.append(np.asarray(encoding.encode_ordinary(text.as_py() or ""), "<u4"), end))
                held += len(texts[-1])
                if held >= BATCH_TOKENS:
                    yield batch_of(batch, rows, texts)
                    rows, texts, held = [], [], 0
            if rows:
                yield batch_of(batch, rows, texts)

    return docs.mapInArrow(run, T.StructType([docs.schema["doc"], *(T.StructField(n, T.LongType()) for n in ("doc_tokens", "start", "length")),
                                              T.StructField("ids", T.BinaryType())]))


def pack(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", length: int = 2048, end_token: int = 1,
         carry: list[str] | None = None) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most `length` tokens.

    Returns `doc` (the columns in `carry`, by default all but the text),
    `doc_tokens` (tokens of the whole document, end token included), `start`
    (its tokens before the piece), `length`, `ids` (little-endian unsigned 32-bit
    integers), `sequence_id` and `offset`. Pieces fill a sequence from 0 without
    gaps. A null or empty text is its end token alone. Texts of any length are
    read whole, repeated rows are packed each for itself, and an empty table
    gives no rows. `ranks` are those of a byte-level BPE vocabulary.

    The rows are counted first, so `docs` should be a stored table.
    """
    groups = -(-docs.count() // GROUP) or 1
    names = carry if carry is not None else [c for c in docs.columns if c != text]
    source = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"), F.col(f"`{text}`").alias("text"))
    pieces = token_pieces(source, ranks, length, end_token)
    # Rows of one document are dealt apart, so a very long one doesn't fill a group.
    dealt = (pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
             .repartition("group").sortWithinPartitions("group", F.desc("length")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, full, open_ = None, 0, OpenSequences(length)
        for batch in batches:
            sequences, offsets = [], []
            for number, size in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if number != group:
                    group, full, open_ = number, 0, OpenSequences(length)
                if size == length:
                    # Full pieces come first and need no search.
                    at, offset, full = full, 0, full + 1
                else:
                    at, offset = open_.place(size)
                    at += full
                sequences.append((group << 32) + at)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    return dealt.mapInArrow(place, T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
