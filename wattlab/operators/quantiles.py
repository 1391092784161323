"""Exact, linearly interpolated quantiles per group.

The quantile at probability p over n sorted values v[0..n-1] is
v[lo] + (h - lo) * (v[lo + 1] - v[lo]) with h = p * (n - 1), lo = floor(h):
the definition of pandas, Spark's `percentile` and DuckDB's `quantile_cont`.

`percentile` keeps every distinct value of a group in one task, which fails
when one group holds a large share of a huge table. Here each distinct value is
counted once, which combines map-side, and the counts are summed per narrow
range of values. Running sums over the ranges tell which few of them hold the
needed ranks; only the values in these are put in order, each range by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per factor e between values; neighbours in one range differ by less than 0.03 %.
RANGES = 4096


def value_range(v: Column) -> Column:
    """Number of the range that holds v; it never falls as v grows, and NaN comes last."""
    return (F.when(F.isnan(v), F.lit((1 << 63) - 1))
            .otherwise(F.floor(F.signum(v) * F.log1p(F.abs(v)) * F.lit(float(RANGES))).cast("bigint")))


def _ranks(p: float, n: Column) -> tuple[Column, Column, Column]:
    """The two ranks around the quantile at p of n values, and the weight of the second."""
    h = F.lit(float(p)) * (n - F.lit(1))
    low = F.floor(h)
    return low, F.least(low + 1, n - 1), h - low


def group_quantiles(df: DataFrame, keys: Sequence[str], column: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row per group with non-NULL values of `column`: the exact
    interpolated quantile at each probability, as doubles."""
    names = list(names) if names is not None else [f"q{int(p * 100)}" for p in probs]
    return multi_quantiles(df, keys, {column: (probs, names)})


def multi_quantiles(df: DataFrame, keys: Sequence[str],
                    specs: dict[str, tuple[Sequence[float], Sequence[str]]]) -> DataFrame:
    """Exact quantiles of several numeric columns per group, one row per group
    that has a non-NULL value in any of them. NULL keys form a group."""
    keys = list(keys)
    series = [*keys, "_s"]
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("s"), F.col(c).cast("double").alias("v")) for i, c in enumerate(specs)]))
    counts = (df.select(*keys, cells.alias("_x")).filter(F.col("_x.v").isNotNull())
              .groupBy(*keys, F.col("_x.s").alias("_s"), F.col("_x.v").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_range", value_range(F.col("_v"))))

    whole = Window.partitionBy(*series)
    ranges = (counts.groupBy(*series, "_range").agg(F.sum("_c").alias("_c"))
              .withColumn("_n", F.sum("_c").over(whole))
              .withColumn("_before", F.sum("_c").over(whole.orderBy("_range")) - F.col("_c")))
    probs = sorted({p for wanted, _ in specs.values() for p in wanted})
    holds = [(F.col("_before") <= r) & (r < F.col("_before") + F.col("_c")) for p in probs for r in _ranks(p, F.col("_n"))[:2]]
    needed = ranges.filter(reduce(or_, holds)).select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate([*series, "_range"])], "_n", "_before")

    same = [F.col(c).eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate([*series, "_range"])]
    inside = Window.partitionBy(*series, "_range").orderBy("_v")
    placed = (counts.join(needed, same)
              .withColumn("_end", F.col("_before") + F.sum("_c").over(inside))
              .withColumn("_start", F.col("_end") - F.col("_c")))

    picked, quantiles = [], []
    for i, (wanted, names) in enumerate(specs.values()):
        for p, name in zip(wanted, names):
            low, high, weight = _ranks(p, F.col("_n"))
            for side, rank in (("a", low), ("b", high)):
                at = (F.col("_s") == i) & (F.col("_start") <= rank) & (rank < F.col("_end"))
                picked.append(F.max(F.when(at, F.col("_v"))).alias(f"_{side}_{name}"))
            picked.append(F.max(F.when(F.col("_s") == i, weight)).alias(f"_w_{name}"))
            a, b = F.col(f"_a_{name}"), F.col(f"_b_{name}")
            quantiles.append(F.when(a == b, a).otherwise(a + F.col(f"_w_{name}") * (b - a)).alias(name))
    return placed.groupBy(*keys).agg(*picked).select(*keys, *quantiles)
