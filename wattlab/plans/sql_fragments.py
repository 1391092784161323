"""DuckDB SQL pieces used to state, independently of Spark, what the export
queries return. Tests run the full statements over the same Parquet tables
and compare them with the Spark jobs."""

from __future__ import annotations

from wattlab import catalog


def _values(names) -> str:
    return ", ".join(f"('{n}')" for n in names)


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def key_part(expr: str) -> str:
    return f"nullif(trim(regexp_replace(lower({expr}), '[^a-z0-9]+', '_', 'g'), '_'), '')"


METRIC_KEY = f"concat_ws('-', {key_part('metric')}, {key_part('detail_name')}, {key_part('unit')})"

WORKLOAD_FILTER = (
    "type = 'TOTAL' AND phase IS NOT NULL AND NOT regexp_matches(phase, '\\[("
    + "|".join(catalog.SYSTEM_PHASE_MARKERS) + ")\\]', 'i')"
)


def norm_token(expr: str) -> str:
    return f"replace(replace(replace(lower({trim_ws(expr)}), '-', ''), '_', ''), ' ', '')"


# Catalog tables and the label resolution of each distinct phase.
CATALOG_CTES = f"""
langs AS (SELECT name, {norm_token('name')} AS tok FROM (VALUES {_values(catalog.LANGUAGES)}) t(name)),
benches AS (SELECT name, {norm_token('name')} AS tok FROM (VALUES {_values(catalog.BENCHMARKS)}) t(name))
"""


def label_split_ctes(source: str) -> str:
    """CTE `labels_split`: the two label tokens of each distinct phase of `source`."""
    return f"""
labels_t AS (SELECT DISTINCT phase, {trim_ws('phase')} AS t FROM {source}),
labels_r AS (SELECT phase, CASE WHEN strpos(t, '_') > 0 THEN {trim_ws("substr(t, strpos(t, '_') + 1)")} END AS rest FROM labels_t),
labels_split AS (
  SELECT phase,
         CASE WHEN strpos(rest, '-') > 1 AND strpos(rest, '-') < length(rest) THEN substr(rest, 1, strpos(rest, '-') - 1) END AS language_token,
         CASE WHEN strpos(rest, '-') > 1 AND strpos(rest, '-') < length(rest) THEN substr(rest, strpos(rest, '-') + 1) END AS benchmark_token
  FROM labels_r)
"""


def label_ctes(source: str) -> str:
    """CTEs `labels_split` and `labels` over the distinct phases of `source`."""
    return label_split_ctes(source).rstrip() + f""",
labels AS (
  SELECT s.phase, s.language_token, s.benchmark_token,
         CASE WHEN s.language_token IS NULL THEN 'malformed'
              WHEN l.name IS NULL THEN 'unknown language'
              WHEN b.name IS NULL THEN 'unknown benchmark' ELSE 'ok' END AS status,
         CASE WHEN l.name IS NOT NULL AND b.name IS NOT NULL THEN l.name END AS language,
         CASE WHEN l.name IS NOT NULL AND b.name IS NOT NULL THEN b.name END AS benchmark
  FROM labels_split s
  LEFT JOIN langs l ON l.tok = {norm_token('s.language_token')}
  LEFT JOIN benches b ON b.tok = {norm_token('s.benchmark_token')})
"""


def export_sql(source_filter: str = "TRUE", group_cols: str = "", source: str = "phase_stats",
               extra_ctes: str = "") -> str:
    """Full export over `source` rows matching `source_filter`; `group_cols`
    (with a trailing comma) adds leading keys such as a campaign id."""
    return f"""
WITH {CATALOG_CTES.strip()},
{extra_ctes}
kept AS (SELECT {group_cols} run_id, phase, {METRIC_KEY} AS key, value, created_at
         FROM {source} WHERE {WORKLOAD_FILTER} AND ({source_filter})),
dedup AS (SELECT {group_cols} run_id, phase, key, max(value) AS value, max(created_at) AS created_at
          FROM kept GROUP BY ALL),
maps AS (SELECT {group_cols} run_id, phase, max(created_at) AS measured_at,
                map_from_entries(list(struct_pack(k := key, v := value) ORDER BY key)) AS metrics
         FROM dedup GROUP BY ALL),
{label_ctes('maps').strip()}
SELECT {group_cols} m.run_id, m.phase, m.measured_at, l.language, l.benchmark, m.metrics
FROM maps m JOIN labels l ON l.phase = m.phase
WHERE l.status = 'ok'
"""


def outside_fences(value: str, quartile: str) -> str:
    """Whether `value` lies outside the box-plot fences of columns `<quartile>1` and `<quartile>3`."""
    q1, q3 = f"{quartile}1", f"{quartile}3"
    return f"coalesce({q3} > {q1} AND ({value} < {q1} - 1.5 * ({q3} - {q1}) OR {value} > {q3} + 1.5 * ({q3} - {q1})), false)"
