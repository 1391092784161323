"""Exact duplicates by distributed radix partitioning on the leading bytes.

All documents start in one group. Each round splits every group by the next
bytes of its texts. A group is settled when it has one document or when its
texts have ended; texts still together then are equal, byte by byte, without
a digest. Later rounds read eight times as many bytes as the one before, so
the number of rounds grows with the logarithm of the longest text, and each
round keeps only documents that still share everything read so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlab.llm.slots import in_slots
from wattlab.llm.storage import saved

#: Bytes that the first round compares.
FIRST_BYTES = 64
GROWTH = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", carry: list[str] | None = None,
                 row_column: str | None = None) -> DataFrame:
    """Group rows by equal text, A-Z lower-cased.

    `row_column` numbers the rows of a stored table, each with its own number.
    Without it they are numbered here and stored, as numbers would otherwise
    depend on how the table is split at each read.

    Returns one row per input row: `doc` (the columns in `carry`, by default all),
    `keep_id`, `group_size`, `kept` and `text_sha256` of the normalised text.
    Of equal texts the row with the largest id stays; null ids come last, and of
    rows that also share the id one stays. Null and empty texts are equal. An
    empty table gives no rows.
    """
    carried = [F.col(f"`{c}`") for c in carry or docs.columns]
    rows = docs.select(
        F.struct(*carried).alias("doc"), F.col(f"`{id_column}`").alias("id"), (F.monotonically_increasing_id() if row_column is None else F.col(f"`{row_column}`")).alias("row"), F.lit(-1).cast("long").alias("part"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.lit(None).cast("string").alias("text_sha256"))
    if row_column is None:
        rows = saved(rows, "numbered-texts")
    settled, start, width = [], 0, FIRST_BYTES
    while True:
        # The first bytes lie in as many first characters, so only these are lower-cased in the first round.
        digit = (F.substring(ascii_lower(F.substring("text", 1, width)).cast("binary"), 1, width) if start == 0
                 else F.expr(f"substring(cast(text as binary), {start + 1}, {width})"))
        rows = rows.withColumn("digit", digit)
        shared = saved(
            rows.groupBy("part", "digit")
            .agg(F.max(F.struct("id", "row")).alias("keeper"), F.count("*").alias("size"))
            .filter("size > 1"), "radix-parts")
        # Texts that are alone with their bytes are settled where they are; few others move.
        meets = in_slots(shared, "part", "digit")
        marked = rows.withColumn("meets", meets)
        joined = (marked.filter("meets").join(shared.hint("merge"), ["part", "digit"], "left").select(*rows.columns, "keeper", "size")
                  .unionByName(marked.filter("not meets").select(*rows.columns), allowMissingColumns=True))
        normal = ascii_lower(F.col("text")) if start == 0 else F.col("text")
        split = saved(
            joined.withColumn("text", normal)
            .withColumn("open", F.coalesce((F.col("size") > 1) & (F.octet_length("digit") == width), F.lit(False)))
            .select("doc", "id", "row", F.coalesce("keeper.row", "row").alias("part"), F.when(F.col("open"), F.col("text")).alias("text"),
                    F.coalesce("text_sha256", F.sha2(F.col("text").cast("binary"), 256)).alias("text_sha256"),
                    F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keeper.id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), "open"), "radix-rows")
        settled.append(split.filter("not open"))
        rows = split.filter("open").select("doc", "id", "row", "part", "text", "text_sha256")
        if rows.isEmpty():
            break
        start, width = start + width, width * GROWTH
    return reduce(DataFrame.unionByName, settled).select(
        "doc", "keep_id", "group_size", (F.col("part") == F.col("row")).alias("kept"), "text_sha256")
