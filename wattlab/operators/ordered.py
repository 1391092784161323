"""Running sums and row numbers over ordered rows without a window over a whole key or table.

A running sum "per file, in line order" written as one window puts a whole
file in one task. Here rows are cut into blocks of `block_size` consecutive
order values: block totals (one row per block) are summed in a small window,
and each block adds its carry-in to a window that never exceeds one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_sums(df: DataFrame, part_cols: Sequence[str], order_col: str, sums: Mapping[str, str],
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add inclusive running sums per `part_cols` in `order_col` order, given as
    new column → summed column. Order values must be unique per partition key
    and integral. All sums share one pass over the blocks and one over the rows."""
    part_cols = list(part_cols)
    with_block = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint"))
    totals = with_block.groupBy(*part_cols, "_blk").agg(*[F.sum(value).alias(f"_total_{out}") for out, value in sums.items()])
    before = Window.partitionBy(*part_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*part_cols, "_blk", *[F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_carry_{out}") for out in sums])
    inside = Window.partitionBy(*part_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_block.join(carries, [*part_cols, "_blk"], "inner")
    return joined.select(*df.columns, *[(F.col(f"_carry_{out}") + F.sum(value).over(inside)).alias(out) for out, value in sums.items()])


def running_sum(df: DataFrame, part_cols: Sequence[str], order_col: str, value_col: str, out_col: str,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add one running sum, see `running_sums`."""
    return running_sums(df, part_cols, order_col, {out_col: value_col}, block_size)


def numbered_rows(df: DataFrame, order: Sequence[Column], path: str, out_col: str = "row_number") -> DataFrame:
    """Add `out_col`, which counts the rows from 1 in `order`.

    The rows are sorted over all tasks and written to `path`, so that a lost
    task can't deal them differently later. Each row then adds its place in its
    partition to the rows of the partitions before; those totals are one row
    per shuffle partition, and only they go through a single task.
    """
    df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "_part").select(*df.columns, (F.col("_start") + place + 1).alias(out_col))
