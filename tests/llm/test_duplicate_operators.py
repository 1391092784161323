"""Operators that compare texts with each other, against brute force on rows made up for the tests."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from wattlab.llm import exact_copies, repeated_bytes, repeated_sentences, shingle_join
from wattlab.llm.components import connected_components
from wattlab.session import checkpoint_dir


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Store rows as a table of several files, as the operators expect."""
    def make(texts, ids=None):
        rows = [(i, t, "x") for i, t in zip(ids or range(len(texts)), texts)]
        path = str(tmp_path_factory.mktemp("docs") / "table")
        spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return make


def corpus(seed, n=60):
    """Prose, copies with a few changed words, shared passages and odd texts."""
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("abcdefgh"), 4)) for _ in range(400)]
    texts = [" ".join(draw.choice(words, draw.integers(30, 90))) for _ in range(n)]
    for i in range(0, n, 3):
        copy = texts[i].split()
        for at in draw.integers(0, len(copy), draw.integers(0, 4)):
            copy[at] = "new"
        texts.append(" ".join(copy))
    passage = " ".join(draw.choice(words, 45))
    texts += [texts[k] + " " + passage + " " + texts[k + 1] for k in range(0, 12, 2)]
    return [*texts, texts[0].upper(), texts[0], None, None, "", " ", "one", "ONE", "ab " * 300, "ab " * 301]


def test_exact_copies_with_repeated_and_missing_ids(stored):
    texts = corpus(1)
    rows = exact_copies.exact_copies(stored(texts)).collect()
    groups = Counter((t or "").lower() for t in texts)
    last = {(t or "").lower(): i for i, t in enumerate(texts)}
    assert len(rows) == len(texts)
    for r in rows:
        text = (texts[r.doc.doc_id] or "").lower()
        assert (r.keep_id, r.group_size, r.kept, r.doc.kept) == (last[text], groups[text], last[text] == r.doc.doc_id, "x")
    rows = exact_copies.exact_copies(stored(["a", "A", "a", "b", "É", "é"], [1, 1, None, None, 2, 3])).collect()
    assert sorted((r.group_size, r.kept) for r in rows) == [(1, True)] * 3 + [(3, False), (3, False), (3, True)]


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_similar_documents_equal_brute_force(stored, width, percent):
    texts = corpus(2)
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if x == old else x for x in name]
    rows = shingle_join.similar_documents(stored(texts), width=width, percent=percent).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), name[i]) for i, s in enumerate(sets)]


def test_signature_trees_keep_every_similar_pair():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 40, 120)
    sets = [set(base[draw.random(120) < 0.9].tolist()) | set(draw.integers(0, 1 << 40, 5).tolist()) for _ in range(90)]
    bits = np.zeros((len(sets), shingle_join.BITS), bool)
    for i, s in enumerate(sets):
        bits[i, [x % shingle_join.BITS for x in s]] = True
    tree = shingle_join.SignatureTree(np.array([len(s) for s in sets]), np.arange(len(sets)), np.packbits(bits, axis=1).view(np.uint64))
    found = {frozenset(p) for a, b in shingle_join.possible_pairs(tree, tree, 80) for p in zip(a.tolist(), b.tolist())}
    similar = {frozenset((i, j)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)}
    assert similar and similar <= found


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(1, 41)] + [(100 + i, 100) for i in range(30)]


def test_suffix_order_equals_plain_sorting():
    draw = np.random.default_rng(6)
    for _ in range(200):
        text = bytes(draw.choice([97, 98, 255], draw.integers(0, 50)).tolist())
        assert repeated_bytes.suffix_order(text, 60) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("length", [12, 50])
def test_repeated_bytes_equal_brute_force(stored, length):
    texts = corpus(4)
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = repeated_bytes.without_repeated_bytes(stored(texts), length=length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = data[r.doc.doc_id]
        gone = {k for i in range(len(own) - length + 1) if counts[own[i:i + length]] > 1 for k in range(i, i + length)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(own) if k not in gone)
        assert {k for s in r.removed for k in range(s.start, s.end)} == gone and r.n_bytes == len(own)


def test_no_task_sorts_all_texts_that_share_a_passage(stored, monkeypatch):
    draw = np.random.default_rng(10)
    text = lambda n: "".join(draw.choice(list("abcdefgh "), n))
    passage = text(400)
    texts = [text(300) + passage + text(300) for _ in range(60)]
    sort, sizes = repeated_bytes._sorted_repeats, []

    def watched(parts, length):
        sizes.extend(r["count"] for r in parts.groupBy("key").count().collect())
        return sort(parts, length)

    monkeypatch.setattr(repeated_bytes, "_sorted_repeats", watched)
    monkeypatch.setattr(repeated_bytes, "TOGETHER", 8, raising=False)
    rows = repeated_bytes.without_repeated_bytes(stored(texts)).collect()
    assert max(sizes, default=0) <= 8
    counts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for r in rows:
        own = texts[r.doc.doc_id]
        gone = {k for i in range(len(own) - 199) if counts[own[i:i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(r.kept).decode() == "".join(c for k, c in enumerate(own) if k not in gone)


def test_repeated_sentences_stay_once(stored):
    passage = "The first of them is here now. It has a second sentence too! And does a third one follow?"
    texts = ["Alpha begins. " + passage + " Alpha ends.", "Beta begins.\n" + passage.upper() + "\nBeta ends.", passage + " " + passage, "Short. Short. Short. Short.", None, ""]
    rows = {r.doc.doc_id: bytes(r.kept).decode() for r in repeated_sentences.without_repeated_sentences(stored(texts)).collect()}
    assert sum(t.lower().count("the first of them") for t in rows.values()) == 1
    assert rows[0].startswith("Alpha begins. ") and rows[0].endswith("Alpha ends.") and rows[3] == texts[3]
    assert rows[4] == rows[5] == ""


def invented(draw, n, letters="abcdefghijklmnop", length=6):
    return ["".join(draw.choice(list(letters), length)) for _ in range(n)]


@pytest.mark.parametrize("kind", ["from mid-sentence", "names", "unspaced"])
def test_passages_without_whole_sentences_stay_once(stored, kind):
    draw = np.random.default_rng(14)
    texts = []
    if kind == "unspaced":
        han = [chr(c) for c in range(0x4E00, 0x5A00)]
        passage = "".join(draw.choice(han, 300))
        texts = ["".join(draw.choice(han, 70)) + passage + "".join(draw.choice(han, 50)) + "。" for _ in range(3)]
        least = 250
    else:
        gap = "\n" if kind == "names" else " "
        passage = gap.join(invented(draw, 60))
        texts = [" ".join(invented(draw, 33)) + gap + passage + gap + " ".join(invented(draw, 21)) + "." for _ in range(3)]
        least = 200
    rows = sorted(repeated_sentences.without_repeated_sentences(stored(texts)).collect(), key=lambda r: r.doc.doc_id)
    lost = [len(t) - len(bytes(r.kept).decode()) for t, r in zip(texts, rows)]
    assert sorted(x > 0 for x in lost) == [False, True, True]
    assert all(x == 0 or least <= x <= len(passage) + 1 for x in lost)


def test_removed_sentences_equal_those_of_plain_counting(stored):
    draw = np.random.default_rng(15)
    sentences = [" ".join(invented(draw, int(n), "abcdef", 4)).capitalize() + "." for n in draw.integers(1, 7, 40)]
    texts = [[sentences[i] for i in (int(draw.integers(40)) + np.arange(draw.integers(1, 14))) % 40] for _ in range(30)]
    docs = stored([" ".join(t) for t in texts])
    order = [r.doc_id for r in docs.orderBy(F.monotonically_increasing_id()).collect()]

    seen, removed = set(), {i: set() for i in order}
    parts = {}
    for i in order:
        words = " ".join(texts[i]).lower().split()
        hashes = repeated_sentences._word_hashes(" ".join(words))
        ends = [int(e) + 1 for e in repeated_sentences.sentence_ends(hashes, np.array([w[-1] == "." for w in words]))]
        parts[i] = list(zip([0, *ends], ends))
        for first in range(len(ends)):
            last = first + 2
            while last < len(ends) and ends[last] - parts[i][first][0] < 12:
                last += 1
            if last < len(ends):
                run = tuple(words[parts[i][first][0]:ends[last]])
                if run in seen:
                    removed[i].update(range(first, last + 1))
                seen.add(run)
    for r in repeated_sentences.without_repeated_sentences(docs).collect():
        i = r.doc.doc_id
        words = " ".join(texts[i]).split()
        left = [w for k, (a, b) in enumerate(parts[i]) if k not in removed[i] for w in words[a:b]]
        assert bytes(r.kept).decode().split() == left
    assert any(removed.values())


@pytest.mark.parametrize("operator", [
    exact_copies.exact_copies, shingle_join.similar_documents, repeated_bytes.without_repeated_bytes, repeated_sentences.without_repeated_sentences])
def test_empty_tables_give_no_rows(stored, operator):
    assert operator(stored(["a"]).filter(F.lit(False))).count() == 0


@pytest.mark.parametrize("operator", [exact_copies.exact_copies, lambda d: shingle_join.similar_documents(d, width=3)])
def test_other_splits_between_jobs_change_nothing(spark, tmp_path, monkeypatch, operator):
    rows = [(i, f"some words of text {i % 7} that are long enough to be compared beyond the first bytes of it", i) for i in range(60)]
    for part in range(6):
        spark.createDataFrame(rows[part::6], "doc_id long, text string, n long").coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").select("doc_id", "text")
    expected = sorted(map(str, operator(docs).collect()))
    before, splits = spark.conf.get("spark.sql.files.minPartitionNum", None), iter(range(1, 1000))
    write = DataFrameWriter.parquet

    def write_and_resplit(self, *args, **options):
        write(self, *args, **options)
        spark.conf.set("spark.sql.files.minPartitionNum", 1 + next(splits) % 9)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_resplit)
    try:
        assert sorted(map(str, operator(docs).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if before is None else spark.conf.set("spark.sql.files.minPartitionNum", before)


@pytest.mark.parametrize("module, operator, table, later", [
    (repeated_bytes, "without_repeated_bytes", "byte-pieces", "byte-piece-kinds"), (shingle_join, "similar_documents", "shingle-sets", "shingle-pairs")])
def test_largest_table_is_deleted_once_it_is_read(stored, monkeypatch, module, operator, table, later):
    folder = checkpoint_dir(stored(["a"]).sparkSession).removeprefix("file:")
    before, save, left = set(os.listdir(folder)), module.saved, {}

    def watched(df, name):
        left[name] = [f for f in set(os.listdir(folder)) - before if f.startswith(table)]
        return save(df, name)

    monkeypatch.setattr(module, "saved", watched)
    assert getattr(module, operator)(stored(corpus(7))).count() == len(corpus(7))
    assert table in left and left[later] == []


def test_repeated_bytes_shuffle_the_texts_once(spark, stored):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeated_bytes.without_repeated_bytes(stored(corpus(8)), length=40)
        assert any(r.removed for r in cut.collect())
        plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"FileScan parquet \[[^\]]*\btext#", plan)) == 1


def test_large_texts_that_share_little_do_not_move_to_be_compared(stored, monkeypatch):
    draw = np.random.default_rng(9)
    n = 10
    shared = {(i, j): [f"w{x}" for x in draw.integers(0, 1 << 40, 500)] for i in range(n) for j in range(i + 1, n)}
    texts = [[w for pair, words in shared.items() if i in pair for w in words] for i in range(n)]
    copy = texts[0].copy()
    copy[100] = "new"
    compared, similar = set(), shingle_join._similar
    monkeypatch.setattr(shingle_join, "_similar", lambda pairs, *rest: compared.update(map(tuple, pairs.collect())) or similar(pairs, *rest))
    rows = shingle_join.similar_documents(stored([" ".join(t) for t in [*texts, copy]]), width=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % n for i in range(n + 1)}
    assert len(compared) == 1


@pytest.mark.parametrize("size, other", [(1100, 1290), (4000, 4100), (4000, 4700)])
def test_wide_bitmaps_keep_similar_sets(size, other):
    tokens = np.random.default_rng(size).integers(0, 1 << 52, 2 * other, dtype=np.uint64)
    def judged(a, b):
        return shingle_join.may_overlap(len(a), shingle_join.wide_bitmap(a), len(b), shingle_join.wide_bitmap(b), 85)
    assert judged(tokens[:size], tokens[:other]) and judged(tokens[:other], tokens[:size])
    assert not judged(tokens[:size], tokens[other:]) and not judged(tokens[other:], tokens[:size])
