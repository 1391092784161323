"""The operators applied to the stored tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlab.llm import (byte_pair, decontamination, exact_copies, importance_resampling, language_id, license_scan, main_text,
                         packing, repeated_bytes, repeated_sentences, shingle_join, url_reputation, whitening)
from wattlab.llm.url_reputation import Rule

#: Verdicts on hosts and paths that come before any reputation.
URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    ranks = byte_pair.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pair.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    groups = exact_copies.exact_copies(_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    docs = _table(spark, tables_dir, "documents")
    return shingle_join.similar_documents(docs, width=4, percent=85)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)))
    model = language_id.fit(docs.filter("not held_out"))
    named = language_id.identify(docs, model, carry=["doc_id", "held_out"])
    return named.select("doc.doc_id", "doc.held_out", "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    found = decontamination.find_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), carry=["doc_id"])
    return found.select("doc.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without sentences of passages that occur before."""
    cut = repeated_sentences.without_repeated_sentences(_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return cut.select(
        "doc.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.col("kept").cast("string").alias("text"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = repeated_bytes.without_repeated_bytes(_table(spark, tables_dir, "documents"), length=200, carry=["doc_id"])
    return cut.select("doc.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return found.select("doc.doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and why."""
    return url_reputation.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES, carry=["page_id"]).select("doc.page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit(pages), carry=["page_id", "url"])
    return texts.select("doc.page_id", "doc.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def packed_pieces(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    ranks = byte_pair.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.pack(_table(spark, tables_dir, "documents"), ranks, length=2048, end_token=1, carry=["doc_id"])
    return pieces.select("doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every usable embedding, counted in steps of 1/64."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding"), 64, 1_000_000).alias("x"))
    white = whitening.whiten(vectors, "x", components=16, carry=["vec_id"])
    return white.select("doc.vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document in twenty, drawn by how much it reads like the benchmark."""
    drawn = importance_resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")
