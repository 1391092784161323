"""Merge, clean and report jobs over the wide export table `run_exports`.

Each `*_job(spark, tables_dir)` returns one report table; each `*_SQL`
states the same table in DuckDB SQL for the tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlab import catalog
from wattlab.functions import expressions as X
from wattlab.operators import clean as C
from wattlab.operators import compare as K
from wattlab.operators.merge import collapse_containers, latest_measurements, merge_exports
from wattlab.plans.measurements import load_measurements, with_measurements
from wattlab.session import checkpoint_dir
from wattlab.sources.tables import read_table

CPU_J, TIME_S, MEM_J = catalog.CPU_ENERGY_J, catalog.TIME_S, catalog.MEMORY_ENERGY_J
READ_MB, WRITE_MB = catalog.DISK_READ_MB, catalog.DISK_WRITE_MB


def _rne(expr: str, d: int) -> str:
    return f"round_even(({expr}) * {10 ** d}.0, 0) / {10 ** d}.0"


def _exports(spark, tables_dir):
    return read_table(spark, tables_dir, "run_exports")


# -- merge and clean ---------------------------------------------------------

def latest_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_measurements(_exports(spark, tables_dir), n=10)


LATEST_MEASUREMENTS_SQL = """
SELECT trim(run_id) AS run_id, measured_at, trim(language) AS language, trim(benchmark) AS benchmark
FROM run_exports ORDER BY measured_at DESC NULLS LAST, 1, 3, 4 LIMIT 10
"""


def merge_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_exports(_exports(spark, tables_dir))


MERGE_EXPORTS_SQL = with_measurements("SELECT * FROM merged")


def collapse_containers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    collapsed = collapse_containers(_exports(spark, tables_dir))
    return collapsed.select("run_id", "language", "benchmark",
                            *[catalog.collapsed_container_column(f) for f in catalog.CONTAINER_FAMILIES])


COLLAPSE_CONTAINERS_SQL = with_measurements(
    "SELECT run_id, language, benchmark, "
    + ", ".join(catalog.collapsed_container_column(f) for f in catalog.CONTAINER_FAMILIES) + " FROM merged")


def flag_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = load_measurements(spark, tables_dir)
    return m.flagged.select(*catalog.ID_COLUMNS, catalog.CPU_ENERGY, catalog.RUN_TIME, "is_outlier")


FLAG_OUTLIERS_SQL = with_measurements(
    f"SELECT run_id, measured_at, language, benchmark, {catalog.CPU_ENERGY}, {catalog.RUN_TIME}, is_outlier FROM flagged")


def outlier_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell, the quartiles and box-plot fences of CPU energy and run time
    that decide which merged runs are outliers, in raw units."""
    return C.outlier_fences(load_measurements(spark, tables_dir).merged)


def _fences_sql(signal: str) -> str:
    return (f"SELECT language, benchmark, '{signal}' AS signal, q1, q3, q3 - q1 AS iqr, "
            f"q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM ("
            f"SELECT language, benchmark, quantile_cont({signal}, 0.25) AS q1, quantile_cont({signal}, 0.75) AS q3 "
            f"FROM merged WHERE {signal} IS NOT NULL GROUP BY language, benchmark)")


OUTLIER_FENCES_SQL = with_measurements(
    "\nUNION ALL\n".join(_fences_sql(s) for s in (catalog.CPU_ENERGY, catalog.RUN_TIME)))


def drop_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_measurements(spark, tables_dir).kept


DROP_OUTLIERS_SQL = with_measurements("SELECT * FROM kept")


def outlier_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.outlier_rate(load_measurements(spark, tables_dir).flagged)


OUTLIER_RATE_SQL = with_measurements(
    "SELECT count_if(is_outlier) AS flagged, count(*) AS total, "
    "100.0 * count_if(is_outlier) / count(*) AS percent FROM flagged")


def convert_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.convert_units(merge_exports(_exports(spark, tables_dir)))


def _convert_all_sql(source: str) -> str:
    from wattlab.plans.measurements import CLEAN_COLUMNS_SQL
    return f"SELECT {CLEAN_COLUMNS_SQL} FROM {source}"


CONVERT_UNITS_SQL = with_measurements(_convert_all_sql("merged"))


def clean_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_measurements(spark, tables_dir).clean


CLEAN_RUNS_SQL = with_measurements("SELECT * FROM clean")


def cell_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_measurements(spark, tables_dir).cells


CELL_MEANS_SQL = with_measurements("SELECT * FROM cells")


def select_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_measurements(spark, tables_dir).clean
    return C.select_metrics(clean, ("cpu_energy", "phase_time", "memory_energy"))


SELECT_METRICS_SQL = with_measurements(f"SELECT run_id, measured_at, language, benchmark, {CPU_J}, {TIME_S}, {MEM_J} FROM clean")


def select_all_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every energy and run time column of the merged runs."""
    return C.select_all_metrics(load_measurements(spark, tables_dir).merged, ["energy", "phase_time"])


SELECT_ALL_METRICS_SQL = with_measurements(
    "SELECT run_id, measured_at, language, benchmark, "
    + ", ".join(m for m in catalog.MERGED_METRICS if "energy" in m or "phase_time" in m) + " FROM merged")


def run_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.run_counts(load_measurements(spark, tables_dir).clean, min_runs=5)


RUN_COUNTS_SQL = with_measurements(
    "SELECT language, benchmark, count(*) AS n_runs, count(*) < 5 AS below_min FROM clean GROUP BY ALL")


def run_count_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.run_count_histogram(C.run_counts(load_measurements(spark, tables_dir).clean))


RUN_COUNT_HISTOGRAM_SQL = with_measurements(
    "SELECT n_runs, count(*) AS cells FROM (SELECT language, benchmark, count(*) AS n_runs FROM clean GROUP BY ALL) GROUP BY n_runs")


def box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.box_stats(load_measurements(spark, tables_dir).flagged)


BOX_STATS_SQL = with_measurements(f"""
, b AS (SELECT language, benchmark, is_outlier, CAST({catalog.CPU_ENERGY} AS DOUBLE) / 1000000.0 AS v FROM flagged),
q AS (SELECT language, benchmark, quantile_cont({catalog.CPU_ENERGY}, 0.25) / 1000000.0 AS q1,
             quantile_cont({catalog.CPU_ENERGY}, 0.5) / 1000000.0 AS median, quantile_cont({catalog.CPU_ENERGY}, 0.75) / 1000000.0 AS q3
      FROM flagged WHERE NOT is_outlier GROUP BY ALL)
SELECT b.language, b.benchmark, any_value(q.q1) AS q1, any_value(q.median) AS median, any_value(q.q3) AS q3,
       least(min(CASE WHEN NOT is_outlier AND v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v END), any_value(q.q1)) AS low_whisker,
       greatest(max(CASE WHEN NOT is_outlier AND v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v END), any_value(q.q3)) AS high_whisker,
       count_if(NOT is_outlier) AS n_clean, count_if(is_outlier) AS n_outliers
FROM b LEFT JOIN q ON q.language = b.language AND q.benchmark = b.benchmark
GROUP BY b.language, b.benchmark
""")


# -- cell reports ------------------------------------------------------------

def _cells(spark, tables_dir):
    return load_measurements(spark, tables_dir).cells


def language_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.language_means(_cells(spark, tables_dir))


LANGUAGE_MEANS_SQL = with_measurements(
    f"SELECT language, avg({CPU_J}) AS cpu_energy_j, avg({TIME_S}) AS time_s, avg({MEM_J}) AS memory_energy_j FROM cells GROUP BY language")


def benchmark_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.benchmark_means(_cells(spark, tables_dir))


BENCHMARK_MEANS_SQL = with_measurements(
    f"SELECT benchmark, {_rne(f'avg({READ_MB})', 4)} AS disk_read_mb, {_rne(f'avg({WRITE_MB})', 4)} AS disk_write_mb FROM cells GROUP BY benchmark")


def energy_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.energy_breakdown(_cells(spark, tables_dir))


ENERGY_BREAKDOWN_SQL = with_measurements(
    f"SELECT language, avg({CPU_J}) AS cpu_energy_j, avg({MEM_J}) AS memory_energy_j, avg({CPU_J}) + avg({MEM_J}) AS total_energy_j "
    "FROM cells GROUP BY language")


def io_heavy_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.io_heavy_means(_cells(spark, tables_dir))


IO_HEAVY_MEANS_SQL = with_measurements(
    f"SELECT language, benchmark, {_rne(READ_MB, 3)} AS disk_read_mb, {_rne(WRITE_MB, 3)} AS disk_write_mb "
    "FROM cells WHERE benchmark IN ('k-nucleotide', 'regex-redux')")


def startup_overhead_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.startup_overhead(_cells(spark, tables_dir))


def _exec_model_sql(col: str) -> str:
    q = lambda names: ", ".join(f"'{n}'" for n in names)
    return (f"CASE WHEN {col} IN ({q(catalog.INTERPRETED)}) THEN 'interpreted' "
            f"WHEN {col} IN ({q(catalog.JIT_OR_VM)}) THEN 'jit_or_vm' "
            f"WHEN {col} IN ({q(catalog.AHEAD_OF_TIME)}) THEN 'ahead_of_time' END")


STARTUP_OVERHEAD_SQL = with_measurements(
    f"SELECT language, avg({READ_MB}) AS disk_read_mb, {_exec_model_sql('language')} AS execution_model FROM cells "
    "WHERE benchmark IN (" + ", ".join(f"'{b}'" for b in catalog.NO_INPUT_BENCHMARKS) + ") GROUP BY language")


def disk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.disk_summary(_cells(spark, tables_dir))


DISK_SUMMARY_SQL = with_measurements(
    f"SELECT language, {_rne(f'avg({READ_MB})', 3)} AS disk_read_mb, {_rne(f'avg({WRITE_MB})', 3)} AS disk_write_mb, "
    f"{_rne(f'max(CASE WHEN benchmark = ' + chr(39) + 'k-nucleotide' + chr(39) + f' THEN {READ_MB} END)', 3)} AS read_k_nucleotide_mb, "
    f"{_rne(f'max(CASE WHEN benchmark = ' + chr(39) + 'regex-redux' + chr(39) + f' THEN {READ_MB} END)', 3)} AS read_regex_redux_mb "
    "FROM cells GROUP BY language")

_POSITION = f"CAST(row_number() OVER (PARTITION BY benchmark ORDER BY {CPU_J} ASC NULLS LAST, language) AS INTEGER)"


def rank_within_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.rank_within_benchmark(_cells(spark, tables_dir))


RANK_WITHIN_BENCHMARK_SQL = with_measurements(
    f"SELECT benchmark, language, {CPU_J} AS cpu_energy_j, {_POSITION} AS position FROM cells")


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.top_k(_cells(spark, tables_dir), k=10)


TOP_K_SQL = with_measurements(
    f"SELECT * FROM (SELECT benchmark, language, {CPU_J} AS cpu_energy_j, {_POSITION} AS position FROM cells) WHERE position <= 10")


def normalized_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.normalized_ranking(_cells(spark, tables_dir))


NORMALIZED_RANKING_SQL = with_measurements(f"""
, lm AS (SELECT language, avg({CPU_J}) AS c, avg({TIME_S}) AS t, avg({MEM_J}) AS m FROM cells GROUP BY language),
mins AS (SELECT min(c) AS mc, min(t) AS mt, min(m) AS mm FROM lm),
r AS (SELECT language,
             CASE WHEN mc <> 0 THEN c / mc END AS raw_c,
             {_rne('CASE WHEN mc <> 0 THEN c / mc END', 2)} AS cpu_energy_ratio,
             {_rne('CASE WHEN mm <> 0 THEN m / mm END', 2)} AS memory_energy_ratio,
             {_rne('CASE WHEN mt <> 0 THEN t / mt END', 2)} AS time_ratio
      FROM lm, mins)
SELECT language, cpu_energy_ratio, memory_energy_ratio, time_ratio,
       CAST(row_number() OVER (ORDER BY cpu_energy_ratio ASC NULLS LAST, raw_c ASC NULLS LAST, language) AS INTEGER) AS rank
FROM r
""")


def _winner_ratio(col: str) -> str:
    first = f"first({col}) OVER (PARTITION BY benchmark ORDER BY {CPU_J} ASC NULLS LAST, language ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return f"CASE WHEN {first} <> 0 THEN {col} / {first} END"


def ratio_to_winner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.ratio_to_winner(_cells(spark, tables_dir))


RATIO_TO_WINNER_SQL = with_measurements(
    f"SELECT benchmark, language, {_winner_ratio(CPU_J)} AS cpu_energy_ratio, {_winner_ratio(TIME_S)} AS time_ratio, "
    f"{_winner_ratio(MEM_J)} AS memory_energy_ratio FROM cells")


def ratio_to_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.ratio_to_baseline(_cells(spark, tables_dir), baseline="haskell")


def _base_ratio(col: str) -> str:
    base = f"max(CASE WHEN language = 'haskell' THEN {col} END) OVER (PARTITION BY benchmark)"
    return f"CASE WHEN {base} <> 0 THEN {col} / {base} END"


RATIO_TO_BASELINE_SQL = with_measurements(
    f"SELECT benchmark, language, {_base_ratio(CPU_J)} AS cpu_energy_ratio, {_base_ratio(TIME_S)} AS time_ratio, "
    f"{_base_ratio(MEM_J)} AS memory_energy_ratio FROM cells")


def winner_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.winner_spread(_cells(spark, tables_dir))


WINNER_SPREAD_SQL = with_measurements(f"""
, o AS (SELECT benchmark, language, {CPU_J} AS v FROM cells WHERE {CPU_J} IS NOT NULL)
SELECT benchmark, arg_min(language, (v, language)) AS best_language, min(v) AS best_energy_j,
       arg_max(language, (v, language)) AS worst_language, max(v) AS worst_energy_j,
       CASE WHEN min(v) <> 0 THEN max(v) / min(v) END AS spread
FROM o GROUP BY benchmark
""")


def pairwise_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.pairwise_ratios(_cells(spark, tables_dir))


PAIRWISE_RATIOS_SQL = with_measurements(f"""
, pairs AS (SELECT * FROM (VALUES ('c', 'haskell'), ('rust', 'go'), ('java', 'csharp')) p(first, second))
SELECT a.benchmark, p.first, p.second, CASE WHEN b.{CPU_J} <> 0 THEN a.{CPU_J} / b.{CPU_J} END AS ratio
FROM pairs p JOIN cells a ON a.language = p.first JOIN cells b ON b.language = p.second AND b.benchmark = a.benchmark
""")


def near_winner_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.near_winner_cluster(_cells(spark, tables_dir), factor=2.0)


_WINNER_CPU = f"first({CPU_J}) OVER (PARTITION BY benchmark ORDER BY {CPU_J} ASC NULLS LAST, language ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

NEAR_WINNER_CLUSTER_SQL = with_measurements(
    f"SELECT benchmark, language, {CPU_J} AS cpu_energy_j, CASE WHEN {_POSITION} = 1 THEN 'winner' "
    f"WHEN {CPU_J} <= 2.0 * {_WINNER_CPU} THEN 'near' ELSE 'rest' END AS tier FROM cells")


def threshold_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.threshold_tiers(_cells(spark, tables_dir), threshold=200.0)


THRESHOLD_TIERS_SQL = with_measurements(
    f"SELECT benchmark, language, {CPU_J} AS cpu_energy_j, CASE WHEN {_POSITION} = 1 THEN 'winner' "
    f"WHEN {CPU_J} < 200.0 THEN 'under' ELSE 'rest' END AS tier FROM cells")


def median_quadrants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.median_quadrants(_cells(spark, tables_dir))


MEDIAN_QUADRANTS_SQL = with_measurements(f"""
, p AS (SELECT benchmark, language, {TIME_S} AS time_s, {CPU_J} AS cpu_energy_j FROM cells
        WHERE {TIME_S} IS NOT NULL AND {CPU_J} IS NOT NULL),
m AS (SELECT *, median(time_s) OVER (PARTITION BY benchmark) AS median_time_s,
              median(cpu_energy_j) OVER (PARTITION BY benchmark) AS median_energy_j FROM p)
SELECT *, time_s > median_time_s AS slow, cpu_energy_j > median_energy_j AS costly FROM m
""")


def language_quadrants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.language_quadrants(K.language_means(_cells(spark, tables_dir)))


LANGUAGE_QUADRANTS_SQL = with_measurements(f"""
, p AS (SELECT language, avg({TIME_S}) AS time_s, avg({CPU_J}) AS cpu_energy_j FROM cells GROUP BY language
        HAVING avg({TIME_S}) IS NOT NULL AND avg({CPU_J}) IS NOT NULL),
m AS (SELECT *, median(time_s) OVER () AS median_time_s, median(cpu_energy_j) OVER () AS median_energy_j FROM p)
SELECT *, time_s > median_time_s AS slow, cpu_energy_j > median_energy_j AS costly FROM m
""")


def disk_time_quadrants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.disk_time_quadrants(_cells(spark, tables_dir))


DISK_TIME_QUADRANTS_SQL = with_measurements(f"""
, p AS (SELECT benchmark, language, {TIME_S} AS time_s, {catalog.DISK_READ_MB} AS disk_read_mb FROM cells
        WHERE benchmark IN ('k-nucleotide', 'regex-redux') AND {TIME_S} IS NOT NULL AND {catalog.DISK_READ_MB} IS NOT NULL),
m AS (SELECT *, median(time_s) OVER (PARTITION BY benchmark) AS median_time_s,
              median(disk_read_mb) OVER (PARTITION BY benchmark) AS median_read_mb FROM p)
SELECT *, time_s > median_time_s AS slow, disk_read_mb > median_read_mb AS reads_more FROM m
""")


def benchmark_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.benchmark_summary(_cells(spark, tables_dir))


BENCHMARK_SUMMARY_SQL = with_measurements(
    f"SELECT benchmark, language, {_rne(CPU_J, 4)} AS cpu_energy_j, {_rne(TIME_S, 4)} AS time_s, "
    f"{_rne(MEM_J, 4)} AS memory_energy_j, {_rne(catalog.CPU_CARBON_G, 4)} AS cpu_carbon_g FROM cells")


def runs_with_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = load_measurements(spark, tables_dir)
    return K.runs_with_means(m.clean, m.cells)


RUNS_WITH_MEANS_SQL = with_measurements(f"""
, r AS (SELECT language, benchmark, {CPU_J} AS cell_mean_j, {_POSITION} AS cell_position FROM cells)
SELECT c.run_id, c.measured_at, c.language, c.benchmark, c.{CPU_J} AS cpu_energy_j, r.cell_mean_j, r.cell_position
FROM clean c LEFT JOIN r ON r.language = c.language AND r.benchmark = c.benchmark
""")


def with_display_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.with_display_names(_cells(spark, tables_dir))


def _display_sql(col: str) -> str:
    exc = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in catalog.DISPLAY_NAME_EXCEPTIONS.items())
    names = ", ".join(f"'{n}'" for n in catalog.LANGUAGES)
    return (f"CASE WHEN {col} IN ({', '.join(repr(k) for k in catalog.DISPLAY_NAME_EXCEPTIONS)}) THEN (CASE {col} {exc} END) "
            f"WHEN {col} IN ({names}) THEN upper(substr({col}, 1, 1)) || substr({col}, 2) ELSE {col} END")


WITH_DISPLAY_NAMES_SQL = with_measurements(
    f"SELECT language, {_display_sql('language')} AS display_name FROM (SELECT DISTINCT language FROM cells)")


def with_execution_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.with_execution_model(_cells(spark, tables_dir))


WITH_EXECUTION_MODEL_SQL = with_measurements(
    f"SELECT language, {_exec_model_sql('language')} AS execution_model FROM (SELECT DISTINCT language FROM cells)")


def slice_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = C.slice_cells(_cells(spark, tables_dir), benchmarks=catalog.IO_HEAVY_BENCHMARKS)
    return cells.select("language", "benchmark", CPU_J, TIME_S, READ_MB)


SLICE_CELLS_SQL = with_measurements(
    f"SELECT language, benchmark, {CPU_J}, {TIME_S}, {READ_MB} FROM cells WHERE benchmark IN ('k-nucleotide', 'regex-redux')")


# -- saved results -------------------------------------------------------------

def write_results(m, out_dir: str) -> DataFrame:
    """Overwrite merged runs, clean runs and cell means under `out_dir`, one
    folder per benchmark each, and return the rows written per (dataset,
    benchmark), counted from the written files."""
    from wattlab.sources.measurement_files import write_dataset, written_counts
    spark = m.merged.sparkSession
    counts = None
    for name, df in (("merged", m.merged), ("clean", m.clean), ("cells", m.cells)):
        path = os.path.join(out_dir, name)
        write_dataset(df, path)
        part = written_counts(spark, path, name)
        counts = part if counts is None else counts.unionByName(part)
    return counts


def write_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the three result sets to a new folder under the session's
    checkpoint directory (a shared folder) and report what was written."""
    out = os.path.join(checkpoint_dir(spark), f"results-{uuid.uuid4().hex}")
    return write_results(load_measurements(spark, tables_dir), out)


WRITE_RESULTS_SQL = with_measurements("""
SELECT 'merged' AS dataset, benchmark, count(*) AS rows FROM merged GROUP BY benchmark
UNION ALL SELECT 'clean', benchmark, count(*) FROM clean GROUP BY benchmark
UNION ALL SELECT 'cells', benchmark, count(*) FROM cells GROUP BY benchmark
""")


# -- composite reports -----------------------------------------------------------

def benchmark_deep_dive(clean: DataFrame, cells: DataFrame, factor: float = 2.0) -> DataFrame:
    """One row per clean run beside everything a per-benchmark study shows of its
    cell: position, run count, rounded means, ratios to the winner, median
    quadrant and near-winner tier. All but the runs is cell-sized; windows are
    partitioned by benchmark."""
    keys = ["benchmark", "language"]
    counts = C.run_counts(clean).select("language", "benchmark", "n_runs")
    ranked = K.rank_within_benchmark(cells).select(*keys, "position")
    summary = K.benchmark_summary(cells)
    ratios = K.ratio_to_winner(cells)
    quad = K.median_quadrants(cells).select(*keys, "slow", "costly")
    tiers = K.near_winner_cluster(cells, factor).select(*keys, "tier")
    runs = clean.select("benchmark", "language", "run_id", "measured_at", F.col(CPU_J).alias("run_cpu_energy_j"), F.col(TIME_S).alias("run_time_s"))
    out = (ranked.join(summary, keys).join(ratios, keys).join(tiers, keys)
                 .join(quad, keys, "left").join(counts, ["language", "benchmark"], "left").join(runs, keys, "left"))
    return out.select(
        "benchmark", "position", "language", X.display_name(F.col("language")).alias("display_name"), "n_runs",
        "cpu_energy_j", "time_s", "memory_energy_j", "cpu_carbon_g",
        "cpu_energy_ratio", "time_ratio", "memory_energy_ratio", "slow", "costly", "tier",
        "run_id", "measured_at", "run_cpu_energy_j", "run_time_s")


def benchmark_deep_dive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = load_measurements(spark, tables_dir)
    return benchmark_deep_dive(m.clean, m.cells)


def disk_io_report(cells: DataFrame) -> DataFrame:
    """Per language: disk read and write over all benchmarks, the reads of
    the input-reading workloads, the runtime loading cost estimated from the
    workloads without input, and the execution model. Then per benchmark, in
    rows without a language: mean disk read and write over all languages."""
    summary = K.disk_summary(cells)
    startup = K.startup_overhead(cells).select(
        "language", X.round_half_even(F.col("disk_read_mb"), 3).alias("startup_read_mb"), "execution_model")
    out = summary.join(startup, "language", "full_outer")
    benchmarks = K.benchmark_means(cells)
    return out.select(F.lit(None).cast("string").alias("benchmark"), "language", X.display_name(F.col("language")).alias("display_name"),
                      X.execution_model(F.col("language")).alias("execution_model"),
                      "disk_read_mb", "disk_write_mb", "read_k_nucleotide_mb", "read_regex_redux_mb",
                      "startup_read_mb").unionByName(benchmarks, allowMissingColumns=True)


def disk_io_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disk_io_report(load_measurements(spark, tables_dir).cells)


def overview_report(cells: DataFrame) -> DataFrame:
    """Per language: the energy grid (mean CPU energy per benchmark), means
    of cell means, the CPU and memory breakdown, the normalised ranking,
    the number of benchmarks won and the execution model."""
    grid = K.metric_matrix(cells)
    grid = grid.select("language", *[F.col(f"`{b}`").alias(f"cpu_j_{b.replace('-', '_')}") for b in grid.columns if b != "language"])
    ranking = K.energy_ranking(cells)
    wins = (K.rank_within_benchmark(cells).groupBy("language")
            .agg(F.count_if(F.col("position") == 1).alias("benchmarks_won")))
    out = ranking.join(wins, "language", "left").join(grid, "language", "left")
    return out.select(
        "rank", "language", X.display_name(F.col("language")).alias("display_name"),
        X.execution_model(F.col("language")).alias("execution_model"),
        "cpu_energy_j", "memory_energy_j", (F.col("cpu_energy_j") + F.col("memory_energy_j")).alias("total_energy_j"),
        "time_s", "cpu_energy_ratio", "memory_energy_ratio", "time_ratio", "benchmarks_won",
        *[c for c in grid.columns if c != "language"])


def overview_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview_report(load_measurements(spark, tables_dir).cells)


# -- grids ---------------------------------------------------------------------

def run_count_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language × benchmark grid of kept runs; an absent cell is 0."""
    return C.run_count_matrix(C.run_counts(load_measurements(spark, tables_dir).clean))


def _grid_sql(value: str, absent: str, source: str) -> str:
    cols = ", ".join(f"coalesce(max(CASE WHEN benchmark = '{b}' THEN {value} END), {absent}) AS \"{b}\""
                     for b in catalog.MEASURED_BENCHMARKS)
    return f"SELECT language, {cols} FROM {source} GROUP BY language"


RUN_COUNT_MATRIX_SQL = with_measurements(
    ", counts AS (SELECT language, benchmark, count(*) AS n FROM clean GROUP BY ALL)\n" + _grid_sql("n", "0", "counts"))


def energy_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language × benchmark grid of mean CPU energy (J); an absent cell is NULL."""
    return K.metric_matrix(load_measurements(spark, tables_dir).cells)


ENERGY_GRID_SQL = with_measurements(_grid_sql(CPU_J, "NULL", "cells"))
