"""Packing, whitening and resampling against plain versions, on small rows made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlab.llm import byte_pair, importance_resampling, packing, queries, whitening

# Texts with nothing, long runs of one kind, other scripts, repeats and a special token's string.
ODD = [None, "", " ", "a", "a" * 30_000, " " * 30_000, "x y " * 9000, "don't  stop\t\tnow!!", "日本語 テキスト " * 500, "<|endoftext|> end",
       "same words here", "same words here", "İstanbul GROẞ Éa"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(3)
    plain = [" ".join(draw.choice("Alpha beta GAMMA delta eps zeta eta theta".split(), k)) for k in draw.integers(1, 900, 60)]
    rows = [(i, t, "taken") for i, t in enumerate(ODD + plain)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def ranks():
    return byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def check_packed(rows, texts, length):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        pieces, at = sorted(by_doc[doc_id]), 0
        for start, ids, _ in pieces:
            assert start == at
            at += len(ids)
        assert [i for _, ids, _ in pieces for i in ids] == known.encode(text or "", add_special_tokens=False).ids + [1]
        assert {total for _, _, total in pieces} == {at}
    for pieces in by_sequence.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    return len(by_sequence)


def test_pieces_join_to_the_documents_and_fill_sequences(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = packing.pack(docs, ranks(), length=256).collect()
    used = check_packed(rows, texts, 256)
    assert used <= math.ceil(sum(r.length for r in rows) / 256) + 1
    assert packing.pack(docs.limit(0), ranks()).count() == 0


def test_groups_are_packed_apart(spark, docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 9)
    texts = {r.doc_id: r.text for r in docs.collect()}
    check_packed(packing.pack(docs, ranks(), length=100).collect(), texts, 100)


def test_first_fit_takes_the_first_sequence_with_room():
    draw, tree, rooms = np.random.default_rng(4), packing.OpenSequences(50), []
    for size in draw.integers(1, 51, 3000).tolist():
        number = next((k for k, room in enumerate(rooms) if room >= size), len(rooms))
        if number == len(rooms):
            rooms.append(50)
        assert tree.place(size) == (number, 50 - rooms[number])
        rooms[number] -= size


def test_whitened_values_against_a_plain_covariance(spark):
    draw = np.random.default_rng(5)
    base = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype("float32").tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5 + [float("inf")]]
    rows = [(i, v, "taken") for i, v in enumerate(base + base[:100] + [base[0]] * 50 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").withColumn("x", whitening.on_grid(F.col("embedding"), 64, 1_000_000))
    got = {r.doc.vec_id: r for r in whitening.whiten(table, "x", components=4, carry=["vec_id", "n"]).collect()}
    x = np.floor(64 * np.array(base, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert set(got) == set(range(450))
    centred = fit - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    for i in range(300):
        assert got[i].n == n and got[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        expected = (x[i] - sums / n) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(got[i].whitened), np.abs(expected), atol=1e-8)
        assert np.allclose(got[i].explained, values[::-1][:4] / values.sum(), rtol=1e-9) and got[i].identity_error < 1e-9
    assert got[0].whitened == got[400].whitened


def test_whitening_of_large_entries_single_vectors_and_empty_tables(spark):
    big = spark.createDataFrame([(1, [1 << 40, 5]), (2, [-(1 << 40), 7]), (3, [3, 9])], "id long, x array<long>")
    rows = whitening.whiten(big, "x").collect()
    assert len(rows) == 3 and all(r.identity_error < 1e-4 and len(r.whitened) == 2 and r.deviation is None for r in rows[:2])
    one = whitening.whiten(big.filter("id = 1").union(big.filter("id = 1")), "x").collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in one] == [(1, 0, [None, None], None)] * 2
    assert whitening.whiten(big.limit(0), "x").count() == 0


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_draw(texts, target, percent=5):
    def buckets(found):
        return Counter(zlib.crc32(f.encode()) % 10_000 for f in found)

    s, t = buckets(f for x in texts.values() for f in plain_features(x)[1]), buckets(f for x in target for f in plain_features(x)[1])
    ss, tt = s.total(), t.total()
    out, able = {}, []
    for doc_id, text in texts.items():
        n, found = plain_features(text)
        weight = sum(k * math.floor(1000 * math.log((t[b] + 1) * (ss + 10_000) / ((s[b] + 1) * (tt + 10_000)))) for b, k in buckets(found).items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if n >= 20:
            able.append(doc_id)
    for rank, doc_id in enumerate(sorted(able, key=lambda d: (-out[d][2], d))[:percent * len(able) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("frequent", [10_000, 5])
def test_draw_equals_a_plain_one(spark, docs, monkeypatch, frequent):
    monkeypatch.setattr(importance_resampling, "FREQUENT", frequent)
    target = ["gamma delta eps", "same words", None, "eps zeta"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_resampling.resample(docs, table, percent=20).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == plain_draw(texts, target, 20)
    assert len(got) == len(texts)


def test_draw_from_empty_tables(spark, docs):
    nothing = docs.limit(0)
    assert importance_resampling.resample(nothing, docs).count() == 0
    assert importance_resampling.resample(docs, nothing).filter("rank is null").count() == docs.count() - 3


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_queries_over_stored_tables(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    drawn = queries.benchmark_like_documents(spark, tables).collect()
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in drawn} == plain_draw(texts, target)
    packed = queries.packed_pieces(spark, tables).collect()
    totals = {r.doc_id: r.doc_tokens for r in packed}
    assert set(totals) == set(texts) and sum(totals.values()) == sum(r.length for r in packed)
    fill = Counter()
    for r in packed:
        fill[r.sequence_id] += r.length
    assert sum(2048 - used for used in fill.values()) <= 0.02 * sum(fill.values()) + 2048
    white = queries.whitened_embeddings(spark, tables)
    usable = spark.read.parquet(f"{tables}/embeddings.parquet").filter("embedding is not null").count()
    assert white.count() == 16 * usable and white.agg(F.max("identity_error")).first()[0] < 1e-4
