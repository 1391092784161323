"""Cleaning of merged runs: outlier flags, unit conversion, cell means.

A *cell* is one (language, benchmark) pair. Outliers are judged per cell on
two signals, CPU energy and run time, with box-plot fences computed once in
raw units; a flagged run is removed whole.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlab import catalog
from wattlab.operators.quantiles import group_quantiles, multi_quantiles

CELL = ("language", "benchmark")
OUTLIER_SIGNALS = (catalog.CPU_ENERGY, catalog.RUN_TIME)


def _fence_test(value, q1, q3, k: float):
    iqr = q3 - q1
    outside = (value < q1 - F.lit(k) * iqr) | (value > q3 + F.lit(k) * iqr)
    # A signal with IQR 0 flags nothing; a NULL value is never flagged.
    return F.coalesce((iqr > F.lit(0)) & outside, F.lit(False))


def _outside_fences(signals: Sequence[str], k: float):
    """True when any signal lies outside the fences that its row carries."""
    flag = F.lit(False)
    for s in signals:
        flag = flag | _fence_test(F.col(s), F.col(f"_{s}_q1"), F.col(f"_{s}_q3"), k)
    return flag


def _quartiles(runs: DataFrame, signals: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return multi_quantiles(runs, keys, {s: ((0.25, 0.75), (f"_{s}_q1", f"_{s}_q3")) for s in signals})


def outlier_fences(runs: DataFrame, signals: Sequence[str] = OUTLIER_SIGNALS, k: float = 1.5,
                   keys: Sequence[str] = CELL) -> DataFrame:
    """Box-plot fences per cell and signal, in raw units: one row per (cell,
    signal) that has a non-NULL value, with q1, q3, iqr and
    [q1 - k·iqr, q3 + k·iqr]. Quartiles interpolate linearly over the cell's
    non-NULL values, repeats counted. A signal whose iqr is 0 flags nothing.

    All signals come from one quantile pass (exact at any group size) and
    are stacked, so the result is cells x signals rows.
    """
    keys = list(keys)
    wide = _quartiles(runs, signals, keys)
    stacked = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(f"_{s}_q1").alias("q1"), F.col(f"_{s}_q3").alias("q3"))
        for s in signals])).alias("_f"))
    iqr = F.col("q3") - F.col("q1")
    return (stacked.select(*keys, "_f.signal", "_f.q1", "_f.q3").filter(F.col("q1").isNotNull())
                   .select(*keys, "signal", "q1", "q3", iqr.alias("iqr"),
                           (F.col("q1") - F.lit(k) * iqr).alias("low_fence"),
                           (F.col("q3") + F.lit(k) * iqr).alias("high_fence")))


def flag_outliers(runs: DataFrame, signals: Sequence[str] = OUTLIER_SIGNALS, k: float = 1.5,
                  keys: Sequence[str] = CELL) -> DataFrame:
    """Add `is_outlier`: true when any signal lies outside its cell's
    [Q1 - k·IQR, Q3 + k·IQR] (see `outlier_fences`); a value on a fence stays.

    Fences are one row per cell and are joined back on the cell key, which
    the planner broadcasts when the cell table is small and shuffles
    otherwise; no window spans a whole cell.
    """
    joined = runs.join(_quartiles(runs, signals, keys), list(keys), "left")
    return joined.withColumn("is_outlier", _outside_fences(signals, k)).select(*runs.columns, "is_outlier")


def cell_quartiles(runs: DataFrame, signals: Sequence[str] = OUTLIER_SIGNALS, keys: Sequence[str] = CELL) -> DataFrame:
    """One row for every cell that has runs, with what `judge_outliers` needs to know of it."""
    return runs.select(*keys).distinct().join(_quartiles(runs, signals, keys), list(keys), "left").withColumn("_known", F.lit(True))


def judge_outliers(measured: DataFrame, quartiles: DataFrame, signals: Sequence[str] = OUTLIER_SIGNALS, k: float = 1.5,
                   keys: Sequence[str] = CELL) -> DataFrame:
    """Add `is_outlier` by the fences of other, earlier runs (`cell_quartiles`), which
    `measured` doesn't move. It is NULL in a cell that has no earlier run."""
    joined = measured.join(quartiles, list(keys), "left")
    return joined.withColumn("is_outlier", F.when(F.col("_known"), _outside_fences(signals, k))).select(*measured.columns, "is_outlier")


def drop_outliers(runs: DataFrame, signals: Sequence[str] = OUTLIER_SIGNALS, k: float = 1.5,
                  keys: Sequence[str] = CELL) -> DataFrame:
    """Remove flagged runs whole, in one pass; columns unchanged."""
    return flag_outliers(runs, signals, k, keys).filter(~F.col("is_outlier")).select(*runs.columns)


def outlier_rate(flagged: DataFrame) -> DataFrame:
    """One row: flagged runs, all runs and the flagged percentage."""
    return flagged.agg(
        F.count_if(F.col("is_outlier")).alias("flagged"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("percent", F.when(F.col("total") > 0, F.lit(100.0) * F.col("flagged") / F.col("total")))


_SUFFIX = re.compile(r"^(.*?)(__|-)([a-z]+)$")


def converted_name(column: str, rules: Mapping[str, tuple[str, float]] = catalog.UNIT_RULES) -> tuple[str, float] | None:
    """New name and divisor of a column whose unit suffix has a rule."""
    m = _SUFFIX.match(column)
    if not m or m.group(3) not in rules:
        return None
    new_unit, divisor = rules[m.group(3)]
    return f"{m.group(1)}{m.group(2)}{new_unit}", divisor


def convert_units(runs: DataFrame, rules: Mapping[str, tuple[str, float]] = catalog.UNIT_RULES) -> DataFrame:
    """Divide micro units and bytes into grams, joules, seconds, megabytes and
    watts by column-name suffix; the original column is replaced. Columns
    without a rule pass through."""
    out = []
    for c in runs.columns:
        conv = converted_name(c, rules)
        if conv is None:
            out.append(F.col(c))
        else:
            name, divisor = conv
            out.append((F.col(c).cast("double") / F.lit(divisor)).alias(name))
    return runs.select(*out)


def metric_columns(df: DataFrame, exclude: Sequence[str] = catalog.ID_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in exclude and c != "is_outlier"]


def cell_means(runs: DataFrame, keys: Sequence[str] = CELL, metrics: Sequence[str] | None = None,
               rules: Mapping[str, tuple[str, float]] = catalog.UNIT_RULES) -> DataFrame:
    """Mean of every metric per cell, skipping NULLs.

    Given raw integer runs, the mean is taken over the integers and then
    converted, so it is exact and does not depend on summation order; given
    converted runs it is a plain mean.
    """
    metrics = list(metrics) if metrics is not None else metric_columns(runs, (*catalog.ID_COLUMNS, *keys))
    means = runs.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in metrics])
    return convert_units(means, rules)


def run_counts(clean: DataFrame, min_runs: int = 5, keys: Sequence[str] = CELL) -> DataFrame:
    """Clean runs per cell; cells under `min_runs` are marked, not removed."""
    return (clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_runs"))
                 .withColumn("below_min", F.col("n_runs") < F.lit(min_runs)))


def run_count_histogram(counts: DataFrame) -> DataFrame:
    """Number of cells for each kept-run count."""
    return counts.groupBy("n_runs").agg(F.count(F.lit(1)).alias("cells"))


def benchmark_columns(df: DataFrame, first: Sequence[str] = catalog.MEASURED_BENCHMARKS) -> list[str]:
    """The usual benchmarks, then any other that `df` holds, by name."""
    others = df.filter(F.col("benchmark").isNotNull() & ~F.col("benchmark").isin(*first)).select("benchmark").distinct()
    return [*first, *sorted(r.benchmark for r in others.collect())]


def run_count_matrix(counts: DataFrame) -> DataFrame:
    """Language × benchmark run counts, one column for every benchmark; an absent cell is 0."""
    benchmarks = benchmark_columns(counts)
    pivot = counts.groupBy("language").pivot("benchmark", benchmarks).agg(F.sum("n_runs"))
    return pivot.fillna(0, subset=benchmarks)


def box_stats(flagged: DataFrame, metric: str = catalog.CPU_ENERGY, divisor: float = 1e6,
              keys: Sequence[str] = CELL, k: float = 1.5) -> DataFrame:
    """Box-plot figures per cell from the unflagged runs, outliers counted apart.

    Quartiles and median interpolate linearly; a whisker is the farthest
    clean value within k·IQR of the box, never inside the box.
    """
    # Quartiles are taken on the raw integers (exact at any group size, see
    # `group_quantiles`) and scaled afterwards.
    raw = flagged.select(*keys, "is_outlier", F.col(metric).alias("_raw"))
    q = group_quantiles(raw.filter(~F.col("is_outlier")), keys, "_raw", (0.25, 0.5, 0.75), names=("q1", "median", "q3"))
    q = q.select(*keys, *[(F.col(c) / F.lit(divisor)).alias(c) for c in ("q1", "median", "q3")])
    rows = raw.select(*keys, "is_outlier", (F.col("_raw").cast("double") / F.lit(divisor)).alias("_v"))
    joined = rows.join(q, list(keys), "left")
    lo = F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    ok = ~F.col("is_outlier")
    stats = joined.groupBy(*keys).agg(
        F.first("q1", ignorenulls=True).alias("q1"),
        F.first("median", ignorenulls=True).alias("median"),
        F.first("q3", ignorenulls=True).alias("q3"),
        F.min(F.when(ok & (F.col("_v") >= lo), F.col("_v"))).alias("_low"),
        F.max(F.when(ok & (F.col("_v") <= hi), F.col("_v"))).alias("_high"),
        F.count_if(ok).alias("n_clean"),
        F.count_if(F.col("is_outlier")).alias("n_outliers"),
    )
    return stats.select(
        *keys, "q1", "median", "q3",
        F.least(F.col("_low"), F.col("q1")).alias("low_whisker"),
        F.greatest(F.col("_high"), F.col("q3")).alias("high_whisker"),
        "n_clean", "n_outliers",
    )


def select_all_metrics(df: DataFrame, keywords: Sequence[str], id_cols: Sequence[str] = catalog.ID_COLUMNS) -> DataFrame:
    """Ids and every other column whose name contains any keyword, once and in input order."""
    names = [c for c in df.columns if c not in id_cols]
    for kw in keywords:
        if not any(kw in c for c in names):
            raise ValueError(f"no column contains {kw!r}")
    return df.select(*id_cols, *[c for c in names if any(kw in c for kw in keywords)])


def select_metrics(df: DataFrame, keywords: Sequence[str], id_cols: Sequence[str] = catalog.ID_COLUMNS) -> DataFrame:
    """Ids and, per keyword, the first column (in input order) containing it."""
    picked = []
    for kw in keywords:
        match = next((c for c in df.columns if c not in id_cols and kw in c), None)
        if match is None:
            raise ValueError(f"no column contains {kw!r}")
        picked.append(match)
    return df.select(*id_cols, *picked)


def slice_cells(cells: DataFrame, benchmarks: Sequence[str] | None = None,
                languages: Sequence[str] | None = None) -> DataFrame:
    """Cells whose benchmark (and language, if a list is given) is listed."""
    out = cells
    if benchmarks is not None:
        out = out.filter(F.col("benchmark").isin(*benchmarks))
    if languages is not None:
        out = out.filter(F.col("language").isin(*languages))
    return out
