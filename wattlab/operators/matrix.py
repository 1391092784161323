"""Matrix jobs over sparse matrices stored as entries `(matrix_id, i, j, v)`.

A(i, j) is the sum of the non-NULL `v` given for (i, j) and 0 elsewhere; a
matrix has max(i)+1 rows and max(j)+1 columns. Vectors are tables
`(matrix_id, j, x)` holding their non-zero positions. A product is a join on
the shared index followed by a grouped sum: the planner broadcasts the vector
when its measured size allows and otherwise shuffles, and adaptive skew
handling splits rows that hold a large share of all entries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlab.functions.expressions import round_half_even
from wattlab.session import saved


def matrix_entries(entries: DataFrame) -> DataFrame:
    """Repeated (i, j) entries added up; NULL values ignored."""
    return (entries.filter(F.col("v").isNotNull())
                   .groupBy("matrix_id", "i", "j").agg(F.sum("v").alias("v")))


def matrix_shapes(entries: DataFrame) -> DataFrame:
    """Rows and columns of each matrix (NULL-valued entries count for shape)."""
    return entries.groupBy("matrix_id").agg((F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"))


def ones_vector(a: DataFrame) -> DataFrame:
    """The all-ones vector over the columns that hold entries (the others
    cannot contribute to any product)."""
    return a.select("matrix_id", "j").distinct().withColumn("x", F.lit(1.0))


def multiply(a: DataFrame, x: DataFrame) -> DataFrame:
    """A x as (matrix_id, i, y)."""
    return (a.join(x, ["matrix_id", "j"], "inner")
             .groupBy("matrix_id", "i").agg(F.sum(F.col("v") * F.col("x")).alias("y")))


def multiply_transposed(a: DataFrame, y: DataFrame) -> DataFrame:
    """Aᵀ y as (matrix_id, j, x)."""
    return (a.join(y, ["matrix_id", "i"], "inner")
             .groupBy("matrix_id", "j").agg(F.sum(F.col("v") * F.col("y")).alias("x")))


def gram_multiply(a: DataFrame, x: DataFrame) -> DataFrame:
    """Aᵀ(A x): two products, never forming AᵀA."""
    return multiply_transposed(a, multiply(a, x))


def dense_columns(shapes: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Every column index of every matrix, generated in blocks so a wide
    matrix spreads over many rows before the indexes are expanded."""
    blocks = shapes.select("matrix_id", "n_cols", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("n_cols") - 1) / F.lit(block)).cast("bigint"))).alias("_b"))
    lo = F.col("_b") * F.lit(block)
    hi = F.least(lo + F.lit(block), F.col("n_cols")) - F.lit(1)
    return blocks.select("matrix_id", F.explode(F.sequence(lo, hi)).alias("j"))


def gram_ones(entries: DataFrame) -> DataFrame:
    """(AᵀA·1)(j) for every column j of every matrix, zeros included."""
    a = matrix_entries(entries)
    z = gram_multiply(a, ones_vector(a))
    cols = dense_columns(matrix_shapes(entries))
    return cols.join(z, ["matrix_id", "j"], "left").select(
        "matrix_id", "j", F.coalesce(F.col("x"), F.lit(0.0)).alias("value"))


def _dot(u: DataFrame, v: DataFrame, name: str) -> DataFrame:
    return (u.withColumnRenamed("x", "_u").join(v.withColumnRenamed("x", "_v"), ["matrix_id", "j"], "inner")
             .groupBy("matrix_id").agg(F.sum(F.col("_u") * F.col("_v")).alias(name)))


#: Entries of one row or column that stay together; a larger one is dealt to several slices.
SLICE = 1 << 20


class StoredMatrix:
    """Summed entries stored twice, in buckets by column and in buckets by row.

    A product joins the copy bucketed by the index that it shares with the
    vector, so only the vector and partial sums ever move, never the entries.
    Rows and columns with very many entries are cut into slices, each of which
    gets its own copy of the vector's value. Use as a context; the tables are
    dropped when it ends.
    """

    def __init__(self, spark: SparkSession, entries: DataFrame, slice_size: int = SLICE):
        self.spark, self.name = spark, f"matrix_{uuid.uuid4().hex}"
        self.slices = {}
        summed = saved(matrix_entries(entries), "matrix-entries")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        for index, other in (("j", "i"), ("i", "j")):
            long = summed.groupBy("matrix_id", index).count().filter(F.col("count") > slice_size)
            long = saved(long.select("matrix_id", index, F.ceil(F.col("count") / slice_size).alias("slices")), "long-lines")
            self.slices[index] = None if long.isEmpty() else long
            piece = F.lit(0).cast("bigint")
            if self.slices[index] is not None:
                summed_here, piece = summed.join(long, ["matrix_id", index], "left"), F.coalesce(F.pmod(F.xxhash64(other), "slices"), piece)
            else:
                summed_here = summed
            (summed_here.select("matrix_id", "i", "j", "v", piece.alias("slice")).repartition(buckets, "matrix_id", index, "slice")
             .write.bucketBy(buckets, "matrix_id", index, "slice").saveAsTable(f"{self.name}_{index}"))

    def __enter__(self) -> StoredMatrix:
        return self

    def __exit__(self, *_) -> None:
        for index in self.slices:
            self.spark.sql(f"DROP TABLE {self.name}_{index}")

    def by(self, index: str) -> DataFrame:
        return self.spark.table(f"{self.name}_{index}")

    def product(self, vector: DataFrame, index: str, other: str) -> DataFrame:
        """Sum of v * x over `index`, for each `other`: A x for ("j", "i") and the transposed product for ("i", "j")."""
        last = F.lit(0).cast("bigint")
        if self.slices[index] is not None:
            vector, last = vector.join(self.slices[index], ["matrix_id", index], "left"), F.coalesce(F.col("slices") - 1, last)
        spread = vector.select("matrix_id", index, "x", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("slice"))
        return (self.by(index).join(spread, ["matrix_id", index, "slice"])
                .groupBy("matrix_id", other).agg(F.sum(F.col("v") * F.col("x")).alias("x")))

    def gram_multiply(self, x: DataFrame) -> DataFrame:
        return self.product(self.product(x, "j", "i"), "i", "j")


def spectral_norm(spark: SparkSession, entries: DataFrame, rounds: int = 10, decimals: int = 9, slice_size: int = SLICE) -> DataFrame:
    """Largest singular value by power iteration on AᵀA: u starts as ones;
    each round sets v = AᵀA u, then u = AᵀA v; the estimate is
    √(u·v / v·v), NULL when v·v is 0.

    Before each round u is divided by its largest absolute value, which leaves
    the estimate as it is and keeps large and small matrices within range.
    Vectors are written under the session's checkpoint directory after each
    round, so the lineage stays one round long and a lost executor replays at
    most one round.
    """
    matrices = entries.select("matrix_id").distinct()
    with StoredMatrix(spark, entries, slice_size) as a:
        u = v = ones_vector(a.by("j"))
        for r in range(rounds):
            largest = u.groupBy("matrix_id").agg(F.max(F.abs("x")).alias("_m")).filter("_m > 0")
            v = a.gram_multiply(u.join(largest, "matrix_id").select("matrix_id", "j", (F.col("x") / F.col("_m")).alias("x")))
            if r == rounds - 1:
                v = saved(v, "power-iteration")
            u = saved(a.gram_multiply(v), "power-iteration")
        if not rounds:
            u = v = saved(u, "power-iteration")
    vv = v.groupBy("matrix_id").agg(F.sum(F.col("x") * F.col("x")).alias("vv"))
    est = _dot(u, v, "uv").join(vv, "matrix_id").select(
        "matrix_id", F.when(F.col("vv") != 0, F.sqrt(F.col("uv") / F.col("vv"))).alias("_n"))
    return matrices.join(est, "matrix_id", "left").select(
        "matrix_id", round_half_even(F.col("_n"), decimals).alias("norm"))
