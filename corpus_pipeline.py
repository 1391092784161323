"""Prepare a text corpus for training: name languages, drop copies and leaks, encode.

Every stage takes (spark, docs, tables_dir) and returns the documents that go on;
each result is written as Parquet and read again before the next stage, which
begins by deleting the intermediate tables of the one before.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlab.llm import byte_pair, decontamination, exact_copies, language_id, shingle_join
from wattlab.llm.slots import in_slots
from wattlab.llm.storage import Scratch, saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Intermediate tables of the stage that ran last.
LAST = Scratch()


def stage(work: Stage) -> Stage:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        LAST.drop(spark)
        with LAST.in_use():
            return work(spark, docs, tables_dir)

    return run_stage


@stage
def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without a letter and undecided ones go."""
    named = language_id.identify(docs, language_id.fit(docs))
    return named.filter((F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")).select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Rows as `row, doc`, stored once, so that the operators can pass on numbers instead of documents."""
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")), "numbered-documents")


def without_rows(rows: DataFrame, gone: DataFrame, working: Scratch) -> DataFrame:
    """The documents of `rows`, without those whose numbers are the `row`s of `gone`.

    These numbers are stored, and the tables in `working` that they came from deleted.
    Only documents that a bitmap finds among them may move, not the whole corpus."""
    gone = saved(gone, "dropped-rows")
    working.drop(rows.sparkSession)
    marked = rows.withColumn("meets", in_slots(gone, "row"))
    return marked.filter("not meets").unionByName(marked.filter("meets").join(gone, "row", "left_anti")).select("doc.*")


@stage
def one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the newest of the documents whose texts are equal but for the case of A-Z."""
    rows = numbered(docs)
    working = Scratch()
    with working.in_use():
        groups = exact_copies.exact_copies(rows.select("row", "doc.doc_id", "doc.text"), carry=["row"], row_column="row")
    return without_rows(rows, groups.filter("not kept").select("doc.row"), working)


@stage
def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a Jaccard similarity of 0.8 on five-word n-grams."""
    rows = numbered(docs)
    working = Scratch()
    with working.in_use():
        groups = shingle_join.similar_documents(rows.select("row", "doc.text"), id_column="row", row_column="row")
    return without_rows(rows, groups.filter("row <> component_id").select("row"), working)


@stage
def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.find_leaks(docs, benchmark).filter(F.size("leaks") == 0).select("doc.*")


@stage
def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and fail if they don't decode to it."""
    ranks = byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_pair.encode(docs, ranks, decoded="decoded token_ids")
    same = F.col("decoded token_ids") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.withColumn("token_ids", F.when(same, F.col("token_ids")).otherwise(
        F.raise_error(F.lit("token ids do not decode to their text")).cast("binary"))).drop("decoded token_ids")


STAGES = [
    ("language ID", known_language),
    ("exact dedup", one_of_equal_texts),
    ("n-gram Jaccard join", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, work in STAGES:
        docs = saved(work(spark, docs, tables_dir), name.replace(" ", "-"))
    LAST.drop(spark)
    return docs
