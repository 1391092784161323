"""Comparisons over cells: rankings, ratios, tiers and summaries.

All inputs here are *cells*, one row per (language, benchmark) with mean
metrics. Windows are partitioned by benchmark, so every benchmark is ranked
in the same pass; a partition holds one benchmark's languages. The few
language-level tables (one row per language) are bounded by the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlab import catalog
from wattlab.functions import expressions as X
from wattlab.operators.clean import benchmark_columns

CPU = catalog.CPU_ENERGY_J
TIME = catalog.TIME_S
MEM = catalog.MEMORY_ENERGY_J


def _bench_order(metric: str = CPU, by: str = "benchmark"):
    return Window.partitionBy(by).orderBy(F.col(metric).asc_nulls_last(), F.col("language").asc())


def _bench_all(metric: str = CPU, by: str = "benchmark"):
    return _bench_order(metric, by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_position(cells: DataFrame, metric: str = CPU, by: str = "benchmark") -> DataFrame:
    """Add `position`: 1 for the lowest `metric` in its benchmark, NULLs last,
    ties by language name."""
    return cells.withColumn("position", F.row_number().over(_bench_order(metric, by)).cast("int"))


def rank_within_benchmark(cells: DataFrame, metric: str = CPU) -> DataFrame:
    ranked = with_position(cells, metric)
    return ranked.select("benchmark", "language", F.col(metric).alias("cpu_energy_j"), "position")


def top_k(cells: DataFrame, k: int = 10, metric: str = CPU) -> DataFrame:
    """The k lowest languages per benchmark (a per-partition window limit)."""
    return rank_within_benchmark(cells, metric).filter(F.col("position") <= k)


def language_means(cells: DataFrame, metrics: Sequence[str] = (CPU, TIME, MEM),
                   names: Sequence[str] = ("cpu_energy_j", "time_s", "memory_energy_j")) -> DataFrame:
    """Unweighted mean of each language's cell means (a mean of means)."""
    return cells.groupBy("language").agg(*[F.avg(m).alias(n) for m, n in zip(metrics, names)])


def energy_breakdown(cells: DataFrame) -> DataFrame:
    means = language_means(cells, (CPU, MEM), ("cpu_energy_j", "memory_energy_j"))
    return means.withColumn("total_energy_j", F.col("cpu_energy_j") + F.col("memory_energy_j"))


def normalized_ranking(cells: DataFrame) -> DataFrame:
    """`energy_ranking` without the means themselves."""
    return energy_ranking(cells).select("language", "cpu_energy_ratio", "memory_energy_ratio", "time_ratio", "rank")


def energy_ranking(cells: DataFrame) -> DataFrame:
    """Language means of CPU energy, memory energy and time, and each divided by
    its own minimum over languages and rounded to 2 decimals; ranked from 1
    by the rounded CPU ratio, ties by the unrounded ratio, then name.

    The minima are one row, joined to every language on a constant key; the
    ranking window runs over one row per language.
    """
    means = language_means(cells)
    minima = means.agg(F.min("cpu_energy_j").alias("_min_cpu"), F.min("memory_energy_j").alias("_min_mem"),
                       F.min("time_s").alias("_min_time"))
    joined = means.join(F.broadcast(minima), how="left_outer", on=F.lit(True))
    raw_cpu = X.safe_ratio(F.col("cpu_energy_j"), F.col("_min_cpu"))
    out = joined.select(
        "language", "cpu_energy_j", "time_s", "memory_energy_j",
        X.round_half_even(raw_cpu, 2).alias("cpu_energy_ratio"),
        X.round_half_even(X.safe_ratio(F.col("memory_energy_j"), F.col("_min_mem")), 2).alias("memory_energy_ratio"),
        X.round_half_even(X.safe_ratio(F.col("time_s"), F.col("_min_time")), 2).alias("time_ratio"),
        raw_cpu.alias("_raw"),
    )
    order = Window.orderBy(F.col("cpu_energy_ratio").asc_nulls_last(), F.col("_raw").asc_nulls_last(), F.col("language"))
    return out.withColumn("rank", F.row_number().over(order).cast("int")).drop("_raw")


def ratio_to_winner(cells: DataFrame, metrics: Sequence[str] = (CPU, TIME, MEM),
                    names: Sequence[str] = ("cpu_energy_ratio", "time_ratio", "memory_energy_ratio"),
                    by_metric: str = CPU) -> DataFrame:
    """Each metric divided by the value in the row of its benchmark's
    `by_metric` winner, so other ratios can fall under 1."""
    w = _bench_all(by_metric)
    cols = [X.safe_ratio(F.col(m), F.first(F.col(m)).over(w)).alias(n) for m, n in zip(metrics, names)]
    return cells.select("benchmark", "language", *cols)


def ratio_to_baseline(cells: DataFrame, baseline: str = "haskell", metrics: Sequence[str] = (CPU, TIME, MEM),
                      names: Sequence[str] = ("cpu_energy_ratio", "time_ratio", "memory_energy_ratio")) -> DataFrame:
    """Each metric divided by the named language's in the same benchmark."""
    w = Window.partitionBy("benchmark")
    cols = [X.safe_ratio(F.col(m), F.max(F.when(F.col("language") == F.lit(baseline), F.col(m))).over(w)).alias(n)
            for m, n in zip(metrics, names)]
    return cells.select("benchmark", "language", *cols)


def winner_spread(cells: DataFrame, metric: str = CPU) -> DataFrame:
    """Best and worst language per benchmark and worst ÷ best.

    Order is the metric ascending, ties by name, so the best is the smallest
    (value, language) pair and the worst the largest; NULL values are left
    out. One aggregation, no window.
    """
    valued = cells.filter(F.col(metric).isNotNull())
    agg = valued.groupBy("benchmark").agg(
        F.min(F.struct(F.col(metric).alias("v"), F.col("language").alias("l"))).alias("_best"),
        F.max(F.struct(F.col(metric).alias("v"), F.col("language").alias("l"))).alias("_worst"),
    )
    return agg.select(
        "benchmark",
        F.col("_best.l").alias("best_language"), F.col("_best.v").alias("best_energy_j"),
        F.col("_worst.l").alias("worst_language"), F.col("_worst.v").alias("worst_energy_j"),
        X.safe_ratio(F.col("_worst.v"), F.col("_best.v")).alias("spread"),
    )


# Language pairs compared in the deep dives (first, second).
DEFAULT_PAIRS = (("c", "haskell"), ("rust", "go"), ("java", "csharp"))


def pairwise_ratios(cells: DataFrame, pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS, metric: str = CPU) -> DataFrame:
    """Ratio first ÷ second of the metric for each pair whose two cells exist.

    One aggregation per benchmark gathers the values of the languages named
    in the pairs; the pairs are then laid out as rows. No self-join.
    """
    langs = sorted({l for p in pairs for l in p})
    aggs = []
    for l in langs:
        aggs.append(F.max(F.when(F.col("language") == F.lit(l), F.col(metric))).alias(f"_v_{l}"))
        aggs.append(F.max(F.col("language") == F.lit(l)).alias(f"_has_{l}"))
    per_bench = cells.groupBy("benchmark").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"),
                 (F.col(f"_has_{a}") & F.col(f"_has_{b}")).alias("both"),
                 X.safe_ratio(F.col(f"_v_{a}"), F.col(f"_v_{b}")).alias("ratio"))
        for a, b in pairs])
    out = per_bench.select("benchmark", F.inline(rows))
    return out.filter(F.col("both")).select("benchmark", "first", "second", "ratio")


def near_winner_cluster(cells: DataFrame, factor: float = 2.0, metric: str = CPU) -> DataFrame:
    """'winner', 'near' (at most factor × the winner) or 'rest'."""
    ranked = with_position(cells, metric)
    winner = F.first(F.col(metric)).over(_bench_all(metric))
    tier = (F.when(F.col("position") == 1, F.lit("winner"))
             .when(F.col(metric) <= F.lit(factor) * winner, F.lit("near"))
             .otherwise(F.lit("rest")))
    return ranked.select("benchmark", "language", F.col(metric).alias("cpu_energy_j"), tier.alias("tier"))


def threshold_tiers(cells: DataFrame, threshold: float = 200.0, metric: str = CPU) -> DataFrame:
    """'winner', 'under' (strictly below the threshold) or 'rest'."""
    ranked = with_position(cells, metric)
    tier = (F.when(F.col("position") == 1, F.lit("winner"))
             .when(F.col(metric) < F.lit(threshold), F.lit("under"))
             .otherwise(F.lit("rest")))
    return ranked.select("benchmark", "language", F.col(metric).alias("cpu_energy_j"), tier.alias("tier"))


def median_quadrants(cells: DataFrame, x: str = TIME, y: str = CPU, by: str = "benchmark") -> DataFrame:
    """Each point beside the medians of both axes in its group; a value on
    the median counts as low."""
    pts = cells.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    w = Window.partitionBy(by)
    out = pts.select(by, "language", F.col(x).alias("time_s"), F.col(y).alias("cpu_energy_j"),
                     F.median(F.col(x)).over(w).alias("median_time_s"),
                     F.median(F.col(y)).over(w).alias("median_energy_j"))
    return out.withColumn("slow", F.col("time_s") > F.col("median_time_s")) \
              .withColumn("costly", F.col("cpu_energy_j") > F.col("median_energy_j"))


def language_quadrants(means: DataFrame) -> DataFrame:
    """Each language's mean time and CPU energy beside the medians of all languages; a value on the median counts as low."""
    points = median_quadrants(means.withColumn("all", F.lit(1)), "time_s", "cpu_energy_j", "all")
    return points.drop("all")


def disk_time_quadrants(cells: DataFrame, benchmarks: Sequence[str] = catalog.IO_HEAVY_BENCHMARKS) -> DataFrame:
    """Each input-reading cell's time and disk read beside the benchmark's medians: do heavy readers also run longer?"""
    points = median_quadrants(cells.filter(F.col("benchmark").isin(*benchmarks)), TIME, catalog.DISK_READ_MB)
    return points.withColumnsRenamed({"cpu_energy_j": "disk_read_mb", "median_energy_j": "median_read_mb", "costly": "reads_more"})


def benchmark_summary(cells: DataFrame, decimals: int = 4) -> DataFrame:
    """Mean CPU energy, time, memory energy and CPU carbon, rounded half to even."""
    r = lambda c, n: X.round_half_even(F.col(c), decimals).alias(n)
    return cells.select("benchmark", "language", r(CPU, "cpu_energy_j"), r(TIME, "time_s"),
                        r(MEM, "memory_energy_j"), r(catalog.CPU_CARBON_G, "cpu_carbon_g"))


def runs_with_means(clean: DataFrame, cells: DataFrame, metric: str = CPU) -> DataFrame:
    """Each clean run beside its cell's mean and the cell's position: the
    strip-plot table. Cells are one row per cell, so the join broadcasts."""
    ranked = with_position(cells, metric).select(
        "language", "benchmark", F.col(metric).alias("cell_mean_j"), F.col("position").alias("cell_position"))
    joined = clean.join(ranked, ["language", "benchmark"], "left")
    return joined.select("run_id", "measured_at", "language", "benchmark", F.col(metric).alias("cpu_energy_j"),
                         "cell_mean_j", "cell_position")


def metric_matrix(cells: DataFrame, metric: str = CPU) -> DataFrame:
    """Language × benchmark table of one metric, one column for every benchmark; an absent
    cell is NULL, and a cell with more than one row is an error."""
    repeated = F.raise_error(F.lit("a language and benchmark have more than one row")).cast("double")
    only = F.when(F.count(F.lit(1)) > 1, repeated).otherwise(F.max(metric))
    return cells.groupBy("language").pivot("benchmark", benchmark_columns(cells)).agg(only)


def with_display_names(cells: DataFrame) -> DataFrame:
    langs = cells.select("language").distinct()
    return langs.withColumn("display_name", X.display_name(F.col("language")))


def with_execution_model(cells: DataFrame) -> DataFrame:
    langs = cells.select("language").distinct()
    return langs.withColumn("execution_model", X.execution_model(F.col("language")))


# -- disk reports ------------------------------------------------------------

READ = catalog.DISK_READ_MB
WRITE = catalog.DISK_WRITE_MB


def benchmark_means(cells: DataFrame, decimals: int = 4) -> DataFrame:
    """Mean over languages of disk read and write cell means, per benchmark."""
    agg = cells.groupBy("benchmark").agg(F.avg(READ).alias("r"), F.avg(WRITE).alias("w"))
    return agg.select("benchmark", X.round_half_even(F.col("r"), decimals).alias("disk_read_mb"),
                      X.round_half_even(F.col("w"), decimals).alias("disk_write_mb"))


def io_heavy_means(cells: DataFrame, benchmarks: Sequence[str] = catalog.IO_HEAVY_BENCHMARKS, decimals: int = 3) -> DataFrame:
    """Disk read and write of the input-reading workloads per cell.

    A cell mean is the mean of the cell's clean runs, so these are the cell
    table's values for those benchmarks, rounded.
    """
    sliced = cells.filter(F.col("benchmark").isin(*benchmarks))
    return sliced.select("language", "benchmark",
                         X.round_half_even(F.col(READ), decimals).alias("disk_read_mb"),
                         X.round_half_even(F.col(WRITE), decimals).alias("disk_write_mb"))


def startup_overhead(cells: DataFrame, no_input: Sequence[str] = catalog.NO_INPUT_BENCHMARKS) -> DataFrame:
    """Mean disk read over workloads without input: the runtime's load cost."""
    agg = cells.filter(F.col("benchmark").isin(*no_input)).groupBy("language").agg(F.avg(READ).alias("disk_read_mb"))
    return agg.withColumn("execution_model", X.execution_model(F.col("language")))


def disk_summary(cells: DataFrame, focus: Sequence[str] = catalog.IO_HEAVY_BENCHMARKS, decimals: int = 3) -> DataFrame:
    """Per language: mean read and write over all benchmarks and the read of
    each focus benchmark, in one aggregation."""
    aggs = [F.avg(READ).alias("disk_read_mb"), F.avg(WRITE).alias("disk_write_mb")]
    for b in focus:
        aggs.append(F.max(F.when(F.col("benchmark") == F.lit(b), F.col(READ))).alias(f"read_{b.replace('-', '_')}_mb"))
    agg = cells.groupBy("language").agg(*aggs)
    return agg.select("language", *[X.round_half_even(F.col(c), decimals).alias(c) for c in agg.columns if c != "language"])
