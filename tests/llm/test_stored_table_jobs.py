"""The jobs over stored tables, on small tables made up for the tests."""

import hashlib
import zlib

import pytest

from wattlab.llm import queries

PASSAGE = "The old mill stands by the river. Its wheel has not turned for years. Nobody knows who owns it now."
TEXTS = ["It began here. " + PASSAGE, PASSAGE.upper() + " So it ends.", None, "", "Released under the MIT License", "12 34"]
PAGES = [("http://example.com/en/a?x", "<article><p>Caf&eacute;  au\nlait is what they serve here.</p></article>"), ("https://WWW.example.com/en/", None),
         ("http://a.net/es/b#c", ""), ("http://example.com/x", "<nav>Home</nav>"), (None, "<p>")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en" if i % 2 else "de") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").coalesce(1).write.parquet(f"{folder}/documents.parquet")
    pages = [(i, *p) for i, p in enumerate(PAGES)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_repeated_passages_lists_every_document(spark, tables):
    rows = {r.doc_id: r for r in queries.repeated_passages(spark, tables).collect()}
    assert [rows[i].n_removed > 0 for i in range(6)] == [False, True, False, False, False, False]
    assert [rows[i].text for i in (0, 2, 3)] == [TEXTS[0], "", ""] and rows[1].text == "So it ends."


def test_languages_hold_out_by_document_number(spark, tables):
    rows = {r.doc_id: r for r in queries.languages(spark, tables).collect()}
    assert [rows[i].held_out for i in range(6)] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(6)]
    assert [rows[i].lang_pred for i in (2, 3, 5)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in rows.values())


def test_url_rules(spark, tables):
    rows = {r.page_id: r for r in queries.url_verdicts(spark, tables).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(4)] == [
        ("example.com", "/en/a", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.net", "/es/b", "net/es/", "block"), ("example.com", "/x", "com/", "allow")]
    assert (rows[4].host, rows[4].path, rows[4].rule) == ("", "", None)


def test_page_texts_count_characters(spark, tables):
    rows = {r.page_id: (r.text, r.n_chars) for r in queries.page_texts(spark, tables).collect()}
    text = "Café au lait is what they serve here."
    assert rows == {0: (text, len(text)), **{i: ("", 0) for i in range(1, 5)}}


def test_copies_and_licences(spark, tables):
    copies = {r.doc_id: r for r in queries.exact_copy_groups(spark, tables).collect()}
    assert [copies[i].keep_id for i in range(6)] == [0, 1, 3, 3, 4, 5]
    assert copies[1].text_sha256 == hashlib.sha256(TEXTS[1].lower().encode()).hexdigest()
    assert [(r.doc_id, r.license) for r in queries.licenses(spark, tables).collect()] == [(4, "MIT")]
