"""Byte-level BPE encoding and decoding of whole documents.

Each piece of the split pattern is encoded on its own. A piece's tokens are
found left to right: take the longest vocabulary entry that starts here, accept
it if it may follow the token before, else try its next shorter prefix, else
step back. Two tokens may stand side by side exactly if merging their joined
bytes by rank gives the same two tokens; that answer is remembered per pair.
Positions that led nowhere are remembered too, so a piece takes linear time.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The public split pattern of the rank files.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces in each of the two generations that a task remembers.
REMEMBERED = 150_000
#: Longer pieces are encoded anew each time.
REMEMBERED_LENGTH = 64
#: Rows in one output batch.
BATCH = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of `base64 id` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCodec(dict):
    """Piece of text -> its ids as packed little-endian 32-bit integers.

    A dictionary that computes what it lacks, so that a document is encoded by
    plain look-ups of its pieces.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, bytes] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PIECES).findall
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matcher.add_word(token.decode("latin-1"), (len(token), rank))
        self.matcher.make_automaton()
        self.may_follow = lru_cache(maxsize=200_000)(self._may_follow)
        self.shorter = lru_cache(maxsize=None)(self._shorter)

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.piece_ids(piece.encode("utf-8"))
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:  # pieces in use come back from the older generation
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def piece_ids(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest: dict[int, int] = {}
        for end, (length, rank) in self.matcher.iter(piece.decode("latin-1")):
            longest[end - length + 1] = rank  # later ends are longer matches of the same start
        ids: list[int] = []
        dead: set[int] = set()
        tokens, may_follow, size = self.tokens, self.may_follow, len(piece)
        at, token = 0, longest[0]
        while at < size:
            end = at + len(tokens[token])
            if end not in dead and (not ids or may_follow(ids[-1], token)):
                ids.append(token)
                at = end
                token = longest.get(at)
            elif (shorter := self.shorter(token)) is not None:
                token = shorter
            else:
                dead.add(at)
                token = ids.pop()
                at -= len(tokens[token])
        return ids

    def _shorter(self, token: int) -> int | None:
        """The next longest token that starts `token`."""
        whole = self.tokens[token]
        return next((self.ranks[whole[:n]] for n in range(len(whole) - 1, 0, -1) if whole[:n] in self.ranks), None)

    def _may_follow(self, left: int, right: int) -> bool:
        parts = [bytes([b]) for b in self.tokens[left] + self.tokens[right]]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best > len(self.ranks):
                break
            k = joined.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts == [self.tokens[left], self.tokens[right]]


def _mapped(df: DataFrame, source: str, ranks: dict[bytes, int], steps: dict[str, str]) -> DataFrame:
    """Apply the codec's steps one after the other, starting from `source`; `steps` maps new columns to them."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: its size does not follow the data
    schema = T.StructType([*(f for f in df.schema if f.name not in steps), *(T.StructField(name, T.BinaryType()) for name in steps)])
    names = [f.name for f in schema if f.name not in steps]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)  # one for each task, so that no memory stays behind
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                batch = whole.slice(first, BATCH)
                values, added = (v.as_py() for v in batch.column(source)), []
                for step in steps.values():
                    convert = getattr(codec, step)
                    values = [convert(v) if v else b"" for v in values]
                    added.append(pa.array(values, pa.binary()))
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *added], [*names, *steps])

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as packed little-endian 32-bit integers.

    Null and empty texts have no tokens (an empty value). All other columns and
    all rows stay, repeated ones too; a column already named as `ids` is replaced.
    Strings of special tokens are ordinary text. With `decoded`, a column of that
    name holds the bytes that the ids stand for, to check the round trip.
    """
    return _mapped(docs, text, ranks, {ids: "encode"} | ({decoded: "decode"} if decoded else {}))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give empty bytes."""
    return _mapped(encoded, ids, ranks, {decoded: "decode"})
