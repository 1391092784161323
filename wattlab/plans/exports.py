"""Export jobs over the raw readings table `phase_stats`.

Each `*_job(spark, tables_dir)` reads the tables stored under `tables_dir`
and returns the job's result DataFrame. The `*_SQL` constants state the same
results in DuckDB SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlab.operators import export as E
from wattlab.operators.ordered import numbered_rows
from wattlab.plans import sql_fragments as S
from wattlab.session import new_folder, saved
from wattlab.sources.measurement_files import write_export, write_rejects
from wattlab.sources.tables import phase_stats

# Parameters of the range export and the paging query.
RANGE_START = "2026-03-01"
RANGE_END = "2026-03-15"
PAGE_LIMIT = 100
PAGE_OFFSET = 0


def most_frequent_run_id(facts: DataFrame) -> str:
    """The run with the most readings (ties by id): a run worth exporting alone."""
    row = (facts.groupBy("run_id").count()
           .orderBy(F.col("count").desc(), F.col("run_id").asc()).limit(1).collect())
    if not row:
        raise ValueError("no readings")
    return row[0].run_id


def scan_phase_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phase_stats(spark, tables_dir)


SCAN_PHASE_STATS_SQL = "SELECT run_id, phase, metric, detail_name, unit, type, value, created_at FROM phase_stats"


def workload_phases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.workload_phases(phase_stats(spark, tables_dir))


WORKLOAD_PHASES_SQL = f"SELECT * FROM phase_stats WHERE {S.WORKLOAD_FILTER}"


def in_time_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.in_time_range(phase_stats(spark, tables_dir), RANGE_START, RANGE_END)


IN_TIME_RANGE_SQL = (
    "SELECT * FROM phase_stats WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' "
    "AND TIMESTAMPTZ '2026-03-15 00:00:00+00'"
)


def for_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = phase_stats(spark, tables_dir)
    return E.for_run(facts, most_frequent_run_id(facts))


_TOP_RUN = "(SELECT run_id FROM phase_stats GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)"
FOR_RUN_SQL = f"SELECT * FROM phase_stats WHERE run_id = {_TOP_RUN}"


def with_metric_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.with_metric_key(phase_stats(spark, tables_dir))


WITH_METRIC_KEY_SQL = f"SELECT *, {S.METRIC_KEY} AS key FROM phase_stats"


def split_phase_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.split_phase_labels(phase_stats(spark, tables_dir))


SPLIT_PHASE_LABELS_SQL = f"""
WITH {S.label_split_ctes('phase_stats').strip()}
SELECT phase, language_token, benchmark_token, language_token IS NULL AS malformed FROM labels_split
"""


def resolve_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.resolve_dimensions(phase_stats(spark, tables_dir))


RESOLVE_DIMENSIONS_SQL = f"""
WITH {S.CATALOG_CTES.strip()}, {S.label_ctes('phase_stats').strip()}
SELECT phase, language, benchmark, status FROM labels
"""


def dedup_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = E.with_metric_key(E.workload_phases(phase_stats(spark, tables_dir)))
    return E.dedup_metrics(keyed)


DEDUP_METRICS_SQL = f"""
SELECT run_id, phase, {S.METRIC_KEY} AS key, max(value) AS value, max(created_at) AS created_at
FROM phase_stats WHERE {S.WORKLOAD_FILTER} GROUP BY ALL
"""


def phase_metric_maps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = E.with_metric_key(E.workload_phases(phase_stats(spark, tables_dir)))
    return E.phase_metric_maps(E.dedup_metrics(keyed)).select("run_id", "phase", "measured_at", "metrics")


PHASE_METRIC_MAPS_SQL = f"""
WITH dedup AS ({DEDUP_METRICS_SQL})
SELECT run_id, phase, max(created_at) AS measured_at,
       map_from_entries(list(struct_pack(k := key, v := value) ORDER BY key)) AS metrics
FROM dedup GROUP BY ALL
"""


def metric_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.metric_keys(phase_stats(spark, tables_dir))


METRIC_KEYS_SQL = f"""
SELECT key, CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS position
FROM (SELECT DISTINCT {S.METRIC_KEY} AS key FROM phase_stats WHERE {S.WORKLOAD_FILTER})
"""


def export_to_files(facts: DataFrame, out_dir: str, start=None, end=None, run_id: str | None = None,
                    on_malformed: str = "reject") -> tuple[DataFrame, list[str]]:
    """The export end to end: take the global header from all workload readings,
    ignoring the range or run, then write the wide CSV and the reject list under
    `out_dir`. Returns the resolved records and the header's keys.

    The readings are aggregated once; all outputs come from the saved records."""
    if E.parse_time_range(start, end) is not None and run_id is not None:
        raise ValueError("a single-run export takes no time range")
    readings = E.for_run(facts, run_id) if run_id is not None else E.in_time_range(facts, start, end)
    good, rejects = E.route_rejects(saved(E.phase_records(readings), "export-records"), on_malformed)
    keys = E.collect_metric_keys(facts)
    write_export(good, rejects, keys, out_dir)
    return good, keys


def export_batch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export all runs; the files go to `out_dir`, by default a new folder under the checkpoint folder."""
    return export_to_files(phase_stats(spark, tables_dir), out_dir or new_folder(spark, "export"))[0]


EXPORT_BATCH_SQL = S.export_sql()


def export_rejects_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Phases that the export leaves out, appended to the reject list in `out_dir`."""
    rejects = saved(E.rejected_phases(phase_stats(spark, tables_dir)), "rejects")
    write_rejects(rejects, out_dir or new_folder(spark, "reject-list"))
    return rejects


EXPORT_REJECTS_SQL = f"""
WITH {S.CATALOG_CTES.strip()},
ph AS (SELECT DISTINCT run_id, phase FROM phase_stats WHERE {S.WORKLOAD_FILTER}),
{S.label_ctes('ph').strip()}
SELECT p.run_id, p.phase, l.status AS reason FROM ph p JOIN labels l ON l.phase = p.phase WHERE l.status <> 'ok'
"""


def export_run_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the run with the most readings under the global header."""
    facts = phase_stats(spark, tables_dir)
    return export_to_files(facts, out_dir or new_folder(spark, "run-export"), run_id=most_frequent_run_id(facts))[0]


EXPORT_RUN_SQL = S.export_sql(source_filter=f"run_id = {_TOP_RUN}")


def export_time_range_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the readings of two weeks under the global header."""
    return export_to_files(phase_stats(spark, tables_dir), out_dir or new_folder(spark, "range-export"), RANGE_START, RANGE_END)[0]


EXPORT_TIME_RANGE_SQL = S.export_sql(
    source_filter="created_at BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-15 00:00:00+00'")


def latest_phases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = E.readings_of_newest_phases(phase_stats(spark, tables_dir), PAGE_OFFSET + PAGE_LIMIT)
    records = E.phase_records(readings)
    return E.latest_phases(records, PAGE_LIMIT, PAGE_OFFSET)


LATEST_PHASES_SQL = f"""
WITH {S.CATALOG_CTES.strip()},
kept AS (SELECT run_id, phase, {S.METRIC_KEY} AS key, value, created_at FROM phase_stats WHERE {S.WORKLOAD_FILTER}),
dedup AS (SELECT run_id, phase, key, max(value) AS value, max(created_at) AS created_at FROM kept GROUP BY ALL),
maps AS (SELECT run_id, phase, max(created_at) AS measured_at,
                map_from_entries(list(struct_pack(k := key, v := value) ORDER BY key)) AS metrics
         FROM dedup GROUP BY ALL),
{S.label_ctes('maps').strip()},
ranked AS (SELECT m.*, l.language, l.benchmark, l.status,
                  row_number() OVER (ORDER BY m.measured_at DESC NULLS FIRST, m.run_id, m.phase) AS position
           FROM maps m JOIN labels l ON l.phase = m.phase)
SELECT position, run_id, phase, measured_at, language, benchmark, metrics FROM ranked
WHERE position > {PAGE_OFFSET} AND position <= {PAGE_OFFSET + PAGE_LIMIT} AND status = 'ok'
"""


def export_wide_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export all runs to files and return the wide file line by line: the header, then the records in export order."""
    records, keys = export_to_files(phase_stats(spark, tables_dir), out_dir or new_folder(spark, "export"))
    numbered = numbered_rows(records, E.export_order(), new_folder(spark, "ordered-records"))
    header = spark.range(1).select(F.lit(1).cast("bigint").alias("line_no"),
                                   F.lit(",".join(["run_id", "measured_at", "language", "benchmark", *keys])).alias("line"))
    return header.union(numbered.select(F.col("row_number") + 1, E.wide_line(keys)))


EXPORT_WIDE_SQL = f"""
WITH exported AS ({S.export_sql()}),
names AS (SELECT coalesce(list(key ORDER BY position), []) AS keys FROM ({METRIC_KEYS_SQL}))
SELECT CAST(1 AS BIGINT) AS line_no, array_to_string(list_concat(['run_id', 'measured_at', 'language', 'benchmark'], keys), ',') AS line FROM names
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY measured_at DESC NULLS FIRST, run_id, phase),
       array_to_string(list_concat(
         [CASE WHEN regexp_matches(run_id, '^\\s|[,"\\r\\n]') THEN '"' || replace(run_id, '"', '""') || '"' ELSE run_id END,
          coalesce(strftime(measured_at, '%Y-%m-%d %H:%M:%S'), ''), language, benchmark],
         list_transform(keys, lambda k: coalesce(CAST(map_extract(metrics, k)[1] AS VARCHAR), ''))), ',')
FROM exported, names
"""
