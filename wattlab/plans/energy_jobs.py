"""Energy reports that start from the raw readings, or compare campaigns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlab import catalog
from wattlab.catalog import CPU_KEY, TIME_KEY
from wattlab.functions import expressions as X
from wattlab.operators import clean as C
from wattlab.operators import compare as K
from wattlab.operators import differences as D
from wattlab.operators import export as E
from wattlab.operators import sessions as SS
from wattlab.plans import sql_fragments as S
from wattlab.plans.measurements import load_measurements, with_measurements
from wattlab.session import new_folder, saved
from wattlab.sources.measurement_files import write_rejects
from wattlab.sources.tables import phase_stats, read_table

MEMORY_KEY = "memory_energy_rapl_msr_component-dram_0-uj"
MEMORY_ENERGY = "memory_energy_rapl_msr_component__dram_0__uj"
SIGNALS = {catalog.CPU_ENERGY: CPU_KEY, catalog.RUN_TIME: TIME_KEY, MEMORY_ENERGY: MEMORY_KEY}


def energy_ranking_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank languages by energy and time straight from the raw readings. Rejected
    phases, clean runs and cell means are written under `out_dir`, by default a new
    folder under the checkpoint folder."""
    out_dir = out_dir or new_folder(spark, "energy-ranking")
    # One small row per phase is saved before outliers are judged, which reads it twice.
    phases = saved(E.with_resolution(E.phase_signals(E.workload_phases(phase_stats(spark, tables_dir)), SIGNALS)), "phase-signals")
    write_rejects(phases.filter("status <> 'ok'").select("run_id", "phase", F.col("status").alias("reason")), os.path.join(out_dir, "rejects"))
    runs = phases.filter("status = 'ok'").select("run_id", "phase", "language", "benchmark", *SIGNALS)
    clean, cells = os.path.join(out_dir, "clean_runs"), os.path.join(out_dir, "cell_means")
    C.drop_outliers(runs).write.mode("overwrite").parquet(clean)
    C.cell_means(spark.read.parquet(clean), metrics=list(SIGNALS)).write.mode("overwrite").parquet(cells)
    return K.energy_ranking(spark.read.parquet(cells)).select(
        "rank", "language", "cpu_energy_j", "time_s", "memory_energy_j", "cpu_energy_ratio", "time_ratio", "memory_energy_ratio")


def _ratio(value: str) -> str:
    return f"CASE WHEN min({value}) OVER () <> 0 THEN {value} / min({value}) OVER () END"


def _rounded(expr: str) -> str:
    return f"round_even(({expr}) * 100.0, 0) / 100.0"


ENERGY_RANKING_SQL = f"""
WITH exported AS ({S.export_sql()}),
runs AS (SELECT language, benchmark, map_extract(metrics, '{CPU_KEY}')[1] AS c, map_extract(metrics, '{TIME_KEY}')[1] AS t,
                map_extract(metrics, '{MEMORY_KEY}')[1] AS m FROM exported),
fences AS (SELECT language, benchmark, quantile_cont(c, 0.25) AS c1, quantile_cont(c, 0.75) AS c3,
                  quantile_cont(t, 0.25) AS t1, quantile_cont(t, 0.75) AS t3 FROM runs GROUP BY ALL),
cells AS (SELECT language, avg(c) / 1e6 AS c, avg(t) / 1e6 AS t, avg(m) / 1e6 AS m
          FROM runs JOIN fences USING (language, benchmark)
          WHERE NOT {S.outside_fences('c', 'c')} AND NOT {S.outside_fences('t', 't')} GROUP BY language, benchmark),
means AS (SELECT language, avg(c) AS c, avg(t) AS t, avg(m) AS m FROM cells GROUP BY language),
ratios AS (SELECT *, {_ratio('c')} AS rc, {_ratio('t')} AS rt, {_ratio('m')} AS rm FROM means)
SELECT CAST(row_number() OVER (ORDER BY {_rounded('rc')} NULLS LAST, rc NULLS LAST, language) AS INTEGER) AS rank, language,
       c AS cpu_energy_j, t AS time_s, m AS memory_energy_j,
       {_rounded('rc')} AS cpu_energy_ratio, {_rounded('rt')} AS time_ratio, {_rounded('rm')} AS memory_energy_ratio
FROM ratios
"""


def net_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU energy of each measured phase less what the machine uses when idle,
    by the power that the run's own idle phases show."""
    facts, signals = phase_stats(spark, tables_dir), {"energy": CPU_KEY, "time": TIME_KEY}
    idle_readings = facts.filter((F.col("type") == "TOTAL") & F.lower("phase").contains("[idle]"))
    idle = (E.phase_signals(idle_readings, signals).filter(F.col("energy").isNotNull() & F.col("time").isNotNull())
            .groupBy("run_id").agg(X.safe_ratio(F.sum("energy"), F.sum("time")).alias("idle_power_w")))
    phases = E.with_resolution(E.phase_signals(E.workload_phases(facts), signals)).filter(F.col("status") == "ok")
    return (phases.join(idle, "run_id", "left")
            .select("run_id", "phase", "language", "benchmark", (F.col("energy") / 1e6).alias("cpu_energy_j"), (F.col("time") / 1e6).alias("time_s"), "idle_power_w")
            .withColumn("net_energy_j", F.col("cpu_energy_j") - F.col("idle_power_w") * F.col("time_s")))


NET_ENERGY_SQL = f"""
WITH exported AS ({S.export_sql()}),
idle_phases AS (SELECT run_id, phase, max(value) FILTER (WHERE {S.METRIC_KEY} = '{CPU_KEY}') AS e,
                       max(value) FILTER (WHERE {S.METRIC_KEY} = '{TIME_KEY}') AS t
                FROM phase_stats WHERE type = 'TOTAL' AND contains(lower(phase), '[idle]') GROUP BY run_id, phase),
idle AS (SELECT run_id, CASE WHEN sum(t) <> 0 THEN (sum(e) / 1e6) / (sum(t) / 1e6) END AS w
         FROM idle_phases WHERE e IS NOT NULL AND t IS NOT NULL GROUP BY run_id),
phases AS (SELECT *, map_extract(metrics, '{CPU_KEY}')[1] / 1e6 AS e, map_extract(metrics, '{TIME_KEY}')[1] / 1e6 AS t FROM exported)
SELECT p.run_id, p.phase, p.language, p.benchmark, e AS cpu_energy_j, t AS time_s, w AS idle_power_w, e - w * t AS net_energy_j
FROM phases p LEFT JOIN idle ON idle.run_id = p.run_id
"""


def campaign_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's mean CPU energy per cell against that of all clean runs."""
    return SS.campaign_drift(load_measurements(spark, tables_dir).kept, read_table(spark, tables_dir, "campaigns"))


CARBON_SOURCES = ("cpu", "memory", "network", "embodied")


def campaign_footprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carbon that each campaign's measured phases caused, by source: the footprint of the measuring itself."""
    campaigns = read_table(spark, tables_dir, "campaigns")
    readings = SS.assign_intervals(E.workload_phases(phase_stats(spark, tables_dir)), campaigns, "campaign_id", "start_at", "end_at")
    keyed = E.with_metric_key(readings)
    largest = [F.max(F.when(F.col("key").startswith(f"{s}_carbon") & F.col("key").endswith("-ug"), F.col("value"))).alias(s) for s in CARBON_SOURCES]
    phases = keyed.groupBy("campaign_id", "run_id", "phase").agg(*largest)
    sums = phases.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("phases"), *[(F.sum(s) / 1e6).alias(f"{s}_g") for s in CARBON_SOURCES])
    parts = [F.col(f"{s}_g") for s in CARBON_SOURCES]
    total = F.when(F.coalesce(*parts).isNotNull(), sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0)))
    return campaigns.select("campaign_id", "host").join(sums, "campaign_id", "left").select(
        "campaign_id", "host", F.coalesce("phases", F.lit(0)).cast("bigint").alias("phases"), *parts, total.alias("total_g"))


CAMPAIGN_FOOTPRINT_SQL = f"""
WITH held AS (SELECT c.campaign_id, p.run_id, p.phase, {S.METRIC_KEY} AS key, p.value FROM phase_stats p
              JOIN campaigns c ON p.created_at BETWEEN c.start_at AND greatest(c.end_at, c.start_at) WHERE {S.WORKLOAD_FILTER}),
phases AS (SELECT campaign_id, run_id, phase, {', '.join(f"max(value) FILTER (WHERE starts_with(key, '{s}_carbon') AND ends_with(key, '-ug')) AS {s}" for s in CARBON_SOURCES)}
           FROM held GROUP BY ALL),
sums AS (SELECT campaign_id, count(*) AS phases, {', '.join(f'sum({s}) / 1e6 AS {s}_g' for s in CARBON_SOURCES)} FROM phases GROUP BY ALL)
SELECT c.campaign_id, c.host, coalesce(s.phases, 0) AS phases, {', '.join(f'{s}_g' for s in CARBON_SOURCES)},
       CASE WHEN coalesce({', '.join(f'{s}_g' for s in CARBON_SOURCES)}) IS NOT NULL
            THEN {' + '.join(f'coalesce({s}_g, 0)' for s in CARBON_SOURCES)} END AS total_g
FROM campaigns c LEFT JOIN sums s ON s.campaign_id = c.campaign_id
"""

CAMPAIGN_DRIFT_SQL = with_measurements(f"""
, means AS (SELECT language, benchmark, avg({catalog.CPU_ENERGY}) / 1e6 AS cell_mean_j FROM kept GROUP BY ALL),
held AS (SELECT c.campaign_id, c.host, r.language, r.benchmark, count(*) AS n_runs, avg(r.{catalog.CPU_ENERGY}) / 1e6 AS cpu_energy_j
         FROM campaigns c JOIN kept r ON r.measured_at BETWEEN c.start_at AND greatest(c.start_at, c.end_at) GROUP BY ALL)
SELECT campaign_id, host, language, benchmark, n_runs, cpu_energy_j, cell_mean_j,
       CASE WHEN cell_mean_j <> 0 THEN cpu_energy_j / cell_mean_j END AS ratio
FROM held JOIN means USING (language, benchmark)
""")


def energy_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which languages really differ in CPU energy within a benchmark, and which
    differences may be chance between repeated runs."""
    counts = saved(D.value_counts(load_measurements(spark, tables_dir).kept, catalog.CPU_ENERGY), "energy-counts")
    languages = [r.language for r in counts.select("language").distinct().collect()]
    return D.language_differences(counts, languages)


ENERGY_DIFFERENCES_SQL = with_measurements(f"""
, runs AS (SELECT benchmark, language, {catalog.CPU_ENERGY} AS e FROM (SELECT DISTINCT * FROM kept) WHERE {catalog.CPU_ENERGY} IS NOT NULL),
pairs AS (SELECT x.benchmark, x.language AS first, y.language AS second, sum(CASE WHEN x.e < y.e THEN 1.0 WHEN x.e = y.e THEN 0.5 ELSE 0.0 END)::DOUBLE AS u
          FROM runs x JOIN runs y ON x.benchmark = y.benchmark AND x.language < y.language GROUP BY ALL),
same AS (SELECT p.benchmark, p.first, p.second, r.e, count(*) FILTER (WHERE r.language = p.first) AS a, count(*) FILTER (WHERE r.language = p.second) AS b
         FROM pairs p JOIN runs r ON r.benchmark = p.benchmark AND r.language IN (p.first, p.second) GROUP BY ALL),
sizes AS (SELECT benchmark, first, second, sum(a)::BIGINT AS a, sum(b)::BIGINT AS b, sum((a + b) ** 3 - (a + b)) AS t, count(*) AS energies FROM same GROUP BY ALL),
scored AS (SELECT *, CASE WHEN energies > 1 THEN (u - a * b / 2) / sqrt(a * b / 12 * (a + b + 1 - t / ((a + b) * (a + b - 1)))) END AS z
           FROM pairs JOIN sizes USING (benchmark, first, second))
SELECT benchmark, first, second, a AS n_first, b AS n_second, u / (a * b) AS first_lower, z, coalesce(abs(z) > {D.LIMIT}, false) AS differs FROM scored
""")
