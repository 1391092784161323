"""Which languages really differ, judged over repeated runs.

Every pair of languages of a benchmark is compared by a rank-sum test: how often
a run of one uses less than a run of the other, against what chance would give.
Pairs of runs are never formed. Each distinct value is counted once, and running
counts per language tell how many runs lie below it. They are summed over narrow
value ranges first, so no task orders a whole benchmark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlab.operators.quantiles import value_range

#: A pair differs when |z| exceeds this; 5 % of equal pairs do by chance.
LIMIT = 1.96


def value_counts(runs: DataFrame, value: str) -> DataFrame:
    """Runs per benchmark, language and distinct whole-number `value`. Rows equal in
    every column count once: a file exported twice is no further evidence."""
    return (runs.filter(F.col(value).isNotNull()).distinct()
            .groupBy("benchmark", "language", F.col(value).cast("bigint").alias("value")).agg(F.count(F.lit(1)).alias("runs")))


def _or_zero(count: Column) -> Column:
    return F.coalesce(count, F.lit(0))


def language_differences(counts: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Compare all pairs of `languages` within each benchmark.

    `counts` comes from `value_counts` and is read three times, so store it. One row
    per benchmark and pair that both have runs, `first` before `second` in byte
    order: their runs, the share of run pairs in which the first is lower (ties count
    half), its z score corrected for ties, and whether they differ. The score is NULL
    if all runs have the same value.
    """
    names = range(len(languages))
    ranged = counts.withColumn("_range", value_range(F.col("value").cast("double")))
    runs_of = [F.when(F.col("language") == F.lit(name), F.col("runs")) for name in languages]

    earlier = Window.partitionBy("benchmark").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("benchmark", "_range").agg(*[F.sum(runs_of[i]).alias(f"_n{i}") for i in names])
               .select("benchmark", "_range", *[_or_zero(F.sum(f"_n{i}").over(earlier)).alias(f"_before{i}") for i in names]))

    inside = Window.partitionBy("benchmark", "_range").orderBy("value")
    lower, same = inside.rangeBetween(Window.unboundedPreceding, -1), inside.rangeBetween(0, 0)
    placed = ranged.join(offsets, ["benchmark", "_range"]).select(
        "benchmark", "language", F.col("runs").cast("double").alias("runs"),
        *[(F.col(f"_before{i}") + _or_zero(F.sum(runs_of[i]).over(lower))).alias(f"_lower{i}") for i in names],
        *[_or_zero(F.sum(runs_of[i]).over(same)).alias(f"_same{i}") for i in names])
    # With a and b runs at one value, (a + b)^3 is a^3 + b^3 + 3ab(a + b).
    sums = placed.groupBy("benchmark", F.col("language").alias("second")).agg(*[F.struct(
        F.lit(name).alias("first"),
        F.sum(F.col("runs") * (F.col(f"_lower{i}") + F.col(f"_same{i}") / 2)).alias("wins"),
        F.sum(3 * F.col("runs") * F.col(f"_same{i}") * (F.col("runs") + F.col(f"_same{i}"))).alias("shared"),
    ).alias(f"_pair{i}") for i, name in enumerate(languages)])
    pairs = (sums.select("benchmark", "second", F.explode(F.array(*[f"_pair{i}" for i in names])).alias("_pair"))
             .select("benchmark", "_pair.first", "second", "_pair.wins", "_pair.shared").filter("first < second"))

    one = F.col("runs").cast("double")
    cells = counts.groupBy("benchmark", "language").agg(
        F.sum("runs").alias("n"), F.sum(one * one * one).alias("cubes"), F.min("value").alias("low"), F.max("value").alias("high"))
    for side in ("first", "second"):
        pairs = pairs.join(cells.select("benchmark", F.col("language").alias(side), *[
            F.col(c).alias(f"{c}_{side}") for c in ("n", "cubes", "low", "high")]), ["benchmark", side])

    a, b = F.col("n_first").cast("double"), F.col("n_second").cast("double")
    n = a + b
    ties = F.col("cubes_first") + F.col("cubes_second") + F.col("shared") - n
    spread = F.sqrt(a * b / 12 * (n + 1 - ties / (n * (n - 1))))
    all_equal = F.least("low_first", "low_second") == F.greatest("high_first", "high_second")
    return (pairs.withColumn("z", F.when(~all_equal, (F.col("wins") - a * b / 2) / spread))
            .select("benchmark", "first", "second", "n_first", "n_second", (F.col("wins") / (a * b)).alias("first_lower"), "z",
                    F.coalesce(F.abs("z") > F.lit(LIMIT), F.lit(False)).alias("differs")))
