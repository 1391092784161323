"""Operators that judge each text by itself, on small rows made up for the tests."""

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wattlab.llm import byte_pair, decontamination, language_id, license_scan, main_text, url_reputation

ODD = [None, "", " ", "\n\n", "a", "é" * 3000, "x y " * 5000, "don't  stop\t\tnow!!  ", "\u00a0 123456 \u2028end", "日本語テキスト"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = ", ".join(f"{k} string" for k in more)
    return spark.createDataFrame(rows, "doc_id long, text string" + (", " + kinds if kinds else ""))


def test_token_ids_match_the_public_library_and_decode(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=byte_pair.PIECES, mergeable_ranks=ranks, special_tokens={})
    docs = table(spark, ODD).withColumn("token_ids", F.lit("taken"))
    rows = byte_pair.decode(byte_pair.encode(docs, ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, ODD, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_pieces_of_random_bytes_match_the_public_library(ranks):
    known = tiktoken.Encoding("own", pat_str=byte_pair.PIECES, mergeable_ranks=ranks, special_tokens={})
    codec, draw = byte_pair.BytePairCodec(ranks), np.random.default_rng(5)
    for _ in range(300):
        text = "".join(draw.choice(list("aabeinort THé'1 \n"), draw.integers(1, 60)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == known.encode_ordinary(text)


# Made-up sentences of two invented languages.
NORTH, SOUTH = "skov vind bjerg strand fjord hvid", "sole mare vento monte fiore bianco"


def spoken(words, n, seed):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(words.split(), 30)) for _ in range(n)]


def test_language_of_unseen_texts_and_of_texts_without_letters(spark):
    known = table(spark, [*spoken(NORTH, 20, 1), *spoken(SOUTH, 20, 2), None, "x"], lang=["no"] * 20 + ["so"] * 20 + ["no", None])
    model = language_id.fit(known)
    asked = table(spark, [*spoken(NORTH, 9, 3), *spoken(SOUTH, 9, 4), None, "", "12 !!"], lang_pred=["taken"] * 21)
    rows = language_id.identify(asked, model).orderBy("doc.doc_id").collect()
    assert [r.lang_pred for r in rows] == ["no"] * 9 + ["so"] * 9 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].doc.lang_pred == "taken"


def test_nothing_learned_and_many_languages(spark):
    model = language_id.fit(table(spark, [None], lang=["no"]))
    assert [r.lang_pred for r in language_id.identify(table(spark, ["abc"]), model).collect()] == ["und"]
    codes = language_id.codewords(12)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 10


def test_every_codeword_bit_tells_some_languages_apart():
    for n in range(2, 61):
        codes = language_id.codewords(n)
        assert (np.abs(codes.sum(axis=0)) < n).all() and len({tuple(c) for c in codes}) == n


def test_ten_languages_are_told_apart(spark):
    draw = np.random.default_rng(6)
    tongues = [" ".join("".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(8)) for _ in range(10)]
    known = [(t, str(k)) for k, words in enumerate(tongues) for t in spoken(words, 8, k)]
    model = language_id.fit(table(spark, [t for t, _ in known], lang=[k for _, k in known]))
    rows = language_id.identify(table(spark, [spoken(words, 1, 99)[0] for words in tongues]), model).orderBy("doc.doc_id").collect()
    assert [r.lang_pred for r in rows] == [str(k) for k in range(10)] and all(0 <= r.score <= 1 for r in rows)


def test_leaks_are_found_whole_and_paraphrased_and_clean_texts_are_not(spark):
    draw = np.random.default_rng(8)
    words = np.array(["".join(draw.choice(list("abcdefghijklmnop"), 6)) for _ in range(3000)])
    items = [" ".join(draw.choice(words, 30)) + ". " + " ".join(draw.choice(words, 6)) + "." for _ in range(12)]
    prose = [" ".join(draw.choice(words, 200)) for _ in range(40)]
    changed = items[3].split()
    changed[4:20:4] = ["other"] * 4
    texts = [*prose, prose[0] + " " + items[1].upper() + " " + prose[1], prose[2] + " " + " ".join(changed), None, "", items[5] + " " + items[5]]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    rows = decontamination.find_leaks(table(spark, texts), benchmark).orderBy("doc.doc_id").collect()
    assert [[x.item_id for x in r.leaks] for r in rows] == [[]] * 40 + [[1], [3], [], [], [5]]
    assert decontamination.find_leaks(table(spark, texts).limit(0), benchmark).count() == 0


@pytest.mark.parametrize("n, every", [(90, 3), (90, 1), (5, 5)])
def test_leaks_that_many_documents_hold_are_found(spark, n, every):
    draw = np.random.default_rng(12)
    words = np.array(["".join(draw.choice(list("abcdefghijklmnop"), 6)) for _ in range(3000)])
    items = [" ".join(draw.choice(words, 35)) for _ in range(80)]
    # Made-up prose that is full of other items' words, which are rarer than those of the leaked item.
    prose = [" ".join(draw.choice(words, 200)) for _ in range(n)]
    texts = [t[:700] + " " + items[7] + " " + t[700:] if i % every == 0 else t for i, t in enumerate(prose)]
    rows = decontamination.find_leaks(table(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).orderBy("doc.doc_id").collect()
    assert [[x.item_id for x in r.leaks] for r in rows] == [[7] if i % every == 0 else [] for i in range(n)]


def test_leaks_are_candidates_of_the_latent_search_only(spark, monkeypatch):
    docs = table(spark, ["one two three four five six seven eight nine ten"])
    benchmark = spark.createDataFrame([(1, docs.first().text)], "item_id long, text string")
    assert len(decontamination.find_leaks(docs, benchmark).first().leaks) == 1
    monkeypatch.setattr(decontamination, "COSINE", 2.0)
    assert decontamination.find_leaks(docs, benchmark).first().leaks == []


def test_common_subsequence_equals_the_plain_table():
    draw = np.random.default_rng(2)
    for _ in range(100):
        a, b = draw.integers(0, 4, draw.integers(0, 12)), draw.integers(0, 4, draw.integers(0, 12))
        table_ = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table_[i + 1, j + 1] = table_[i, j] + 1 if x == y else max(table_[i, j + 1], table_[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table_[-1, -1]


def test_licence_notices_and_the_fullest_of_overlapping_ones(spark):
    prose = "some words of the work that say nothing about rights " * 40
    gpl = "This work is licensed under the GNU General Public License, version 3."
    bsd = next(text for name, text in license_scan.NOTICES if name == "BSD").replace("source", "any")
    texts = [prose + gpl, gpl.lower() + prose + gpl, "All  rights\nreserved", prose, None, "", "rights", prose + bsd]
    rows = license_scan.scan_licenses(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [[(x.license, x.places) for x in r.licenses] for r in rows[:7]] == [[("GPL-3.0", 1)], [("GPL-3.0", 2)], [("proprietary", 1)], [], [], [], []]
    assert [x.license for x in rows[7].licenses] == ["BSD"]


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by
# the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("notice, name", [
    ("Licensed under the MIT License.", "MIT"), ("// SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
    (GNU_HEADER.format("General Public License", 3), "GPL-3.0"), (GNU_HEADER.format("General Public License", 2), "GPL-2.0"),
    (GNU_HEADER.format("Lesser General Public License", 3), "LGPL-3.0"), (GNU_HEADER.format("Affero General Public License", 3), "AGPL-3.0"),
    ("under the GNU Lesser General Public License, version 3", "LGPL-3.0"), ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", "LGPL-2.1"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the"
     " above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"), ("CC BY 4.0", "CC-BY-4.0"),
    ("Use of the GNU General Public License is explained elsewhere", None), ("all rights of way are reserved", None)])
def test_notices_are_named_by_the_words_that_tell_licences_apart(spark, notice, name):
    rows = license_scan.scan_licenses(table(spark, ["Some work. " + notice + " More of it."])).collect()
    assert [x.license for x in rows[0].licenses] == ([name] if name else [])


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>\n text.<br><p>Second &eacute;.</p><div class="comments"><p>A reader says so.</p></div></article>
<aside>Also read</aside><form><p>Sign up</p></form><footer>&copy; Us</footer></body></html>"""


def test_main_text_without_boilerplate(spark):
    pages = spark.createDataFrame([(0, PAGE), (1, None), (2, ""), (3, "<p>"), (4, PAGE)], "page_id long, html string")
    rows = main_text.extract_main_text(pages, main_text.fit(pages)).orderBy("doc.page_id").collect()
    article = "A & B\n\nFirst bold text.\n\nSecond é."
    assert [r.text for r in rows] == [article, "", "", "", article]


PROSE = "<p>A long and plain sentence of the article that says what happened on that day, and to whom.</p>"


@pytest.mark.parametrize("page, kept", [
    (f"<article><div class='article-header'><h1>Title</h1></div>{PROSE}</article>", "Title"),
    (f"<body class='has-sidebar'><article>{PROSE}</article><div class=sidebar>Also</div>", ""),
    (f"<body><form action=/x><article>{PROSE}</article>Send</form>", ""),
    (f"<article class='post share'>{PROSE}</article>", ""),
    (f"<div class='with-sidebar'><article>{PROSE}</article></div>", ""),
    (f"<article><p>Before <svg class='i'/> it</p>{PROSE}</article>", "Before it"),
    (f"<article><p title=don't>Apostrophe</p>{PROSE}</article>", "Apostrophe"),
    (f"<article><p title='a > b' data-x=\"'\">Quoted</p>{PROSE}</article>", "Quoted"),
    (f"<div><a href=/>Home</a></div><div>{PROSE}</div><div><a href=/b>More of it</a></div>", ""),
])
def test_main_text_of_unusual_pages(page, kept):
    text = main_text.main_text(page, main_text.weights_of({}))
    assert text == "\n\n".join(filter(None, [kept, PROSE[3:-4]]))


def test_teasers_are_no_main_text():
    teaser = "<article><a href=/t>Also read this</a></article>"
    page = f"<aside>{teaser}</aside><article>{PROSE}</article><div class=related>{teaser}{teaser}</div>"
    assert main_text.main_text(page, main_text.weights_of({})) == PROSE[3:-4]


def test_neighbours_decide_where_a_segment_alone_looks_like_boilerplate():
    page = f"<div><a href=/>Home</a> <a href=/b>More</a></div><div><div>{PROSE * 3}</div><div>Ten years</div><div>{PROSE * 3}</div></div>"
    weights = main_text.weights_of({})
    alone = [main_text.score(part, weights) > 0 for part in main_text.segments(page)]
    assert alone == [False, True, False, True]
    assert main_text.main_text(page, weights).split("\n\n") == [PROSE[3:-4]] * 3 + ["Ten years"] + [PROSE[3:-4]] * 3


def test_minimum_cut_equals_the_best_of_all_labellings():
    draw = np.random.default_rng(4)
    for _ in range(50):
        n = int(draw.integers(1, 7))
        content, boilerplate = draw.random(n).tolist(), draw.random(n).tolist()
        ties = [(i, j, float(draw.random())) for i in range(n) for j in range(i) if draw.random() < 0.5]

        def cost(kept):
            return (sum(b if k else c for k, c, b in zip(kept, content, boilerplate)) + sum(w for i, j, w in ties if kept[i] != kept[j]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(content, boilerplate, ties)) == pytest.approx(best)


def test_url_rules_reputation_and_odd_urls(spark):
    rules = [url_reputation.Rule("block", "bad.org", "/x/"), url_reputation.Rule("allow", "org", "/"), url_reputation.Rule("block", "net", "/x/")]
    urls = (["http://WWW.bad.org/x/1?a=/", "http://notbad.org/x/1", "https://bad.org", None, "bad.net/x/", "ftp://h://i#/x"]
            + ["http://spam.net/x/1"] * 60 + ["http://spam.net/y"] + ["http://fine.net/y"] * 60)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.doc.page_id: r for r in url_reputation.judge_urls(pages, rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(6)] == [
        ("www.bad.org", "/x/1", "bad.org/x/", "block"), ("notbad.org", "/x/1", "org/", "allow"), ("bad.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("h:", "//i", None, "allow")]
    assert rows[66].verdict == "block" and rows[66].rule is None and rows[67].verdict == "allow"
    assert len(rows) == len(urls)
