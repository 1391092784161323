"""From raw metric readings to one record per run and workload phase.

The export turns long readings `(run_id, phase, metric, detail_name, unit,
type, value, created_at)` into one row per (run_id, phase) carrying a map of
normalised metric keys to values, with the phase label resolved to a catalog
language and benchmark. Labels that do not resolve go to a reject list.

Plan shape: a pushed-down scan, one filter, then two aggregations. The first,
per (run, phase, key), combines map-side, so a hot run or key that holds a
large share of all readings is reduced before any shuffle; the second, per
(run, phase), only sees one row per key. Label resolution is a per-row
expression against literal catalog maps: no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlab import catalog
from wattlab.functions import expressions as X

FACT_COLUMNS = ("run_id", "phase", "metric", "detail_name", "unit", "type", "value", "created_at")
RECORD_COLUMNS = ("run_id", "phase", "measured_at", "language", "benchmark", "metrics")


# -- filters ---------------------------------------------------------------

def workload_phases(facts: DataFrame, markers: Sequence[str] = catalog.SYSTEM_PHASE_MARKERS) -> DataFrame:
    """Keep readings of type exactly TOTAL outside bracketed system phases."""
    return facts.filter(X.workload_condition(F.col("type"), F.col("phase"), markers))


def _parse_bound(text: str, name: str) -> dt.datetime:
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text.strip(), fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"{name}: cannot parse time bound {text!r}; use YYYY-MM-DD or YYYY-MM-DD HH:MM:SS")


def parse_time_range(start, end) -> tuple[dt.datetime, dt.datetime] | None:
    """Validate a closed time range given as text or datetimes (UTC).

    Both bounds or neither; blank counts as absent; a bare date means
    midnight; start after end is an error. Returns None for no range.
    """
    def norm(v, name):
        if v is None or (isinstance(v, str) and not v.strip()):
            return None
        if isinstance(v, dt.datetime):
            return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        if isinstance(v, dt.date):
            return dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc)
        return _parse_bound(str(v), name)

    s, e = norm(start, "start"), norm(end, "end")
    if s is None and e is None:
        return None
    if s is None or e is None:
        raise ValueError("time range needs both start and end, or neither")
    if s > e:
        raise ValueError(f"time range start {s} is after end {e}")
    return s, e


def in_time_range(facts: DataFrame, start=None, end=None, column: str = "created_at") -> DataFrame:
    """Keep readings with start <= time <= end; NULL times are out.

    Bounds are validated before anything is read. With no bounds every row is
    kept. The comparison is a plain range predicate, so it is pushed to the
    Parquet or JDBC scan.
    """
    bounds = parse_time_range(start, end)
    if bounds is None:
        return facts
    s, e = bounds
    return facts.filter(F.col(column).between(F.lit(s), F.lit(e)))


def clean_run_id(run_id: str) -> str:
    if run_id is None or not str(run_id).strip():
        raise ValueError("run id must not be blank")
    return str(run_id).strip()


def for_run(facts: DataFrame, run_id: str) -> DataFrame:
    """Readings of one run; the id is trimmed and compared exactly."""
    return facts.filter(F.col("run_id") == F.lit(clean_run_id(run_id)))


# -- keys and labels -------------------------------------------------------

def with_metric_key(facts: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Add `key`, the normalised `metric-detail-unit` name of each reading.

    With `names`, the stored `metric_names` of these readings, keys are looked up
    in that small table instead of being built anew for every reading."""
    if names is None:
        return facts.withColumn("key", X.metric_key(F.col("metric"), F.col("detail_name"), F.col("unit")))
    parts = ("metric", "detail_name", "unit")
    known = names.select("key", *[F.col(c).alias(f"_{c}") for c in parts])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts]
    return facts.join(known, same).select(*facts.columns, "key")


def metric_names(facts: DataFrame) -> DataFrame:
    """The distinct metric, detail and unit names of all workload readings, each with its key."""
    return with_metric_key(workload_phases(facts).select("metric", "detail_name", "unit").distinct())


def numbered_names(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`metric_names` with each key's place in `keys`, the header, instead of its
    text: readings are then moved, grouped and put in order by a small number."""
    return names.withColumn("key", F.array_position(_header(keys), F.col("key")).cast("int"))


def named_metrics(keys: Sequence[str]) -> Column:
    """The `metrics` of a record that was built with `numbered_names`, by the keys' texts again."""
    header = _header(keys)
    return F.map_from_arrays(F.transform(F.map_keys("metrics"), lambda k: F.get(header, k - 1)), F.map_values("metrics"))


def with_label_tokens(df: DataFrame, phase: str = "phase") -> DataFrame:
    lang, bench = X.label_parts(F.col(phase))
    return df.withColumn("language_token", lang).withColumn("benchmark_token", bench)


def split_phase_labels(facts: DataFrame) -> DataFrame:
    """One row per distinct phase: its two label tokens and a malformed flag."""
    phases = facts.select("phase").distinct()
    return with_label_tokens(phases).withColumn("malformed", F.col("language_token").isNull())


def resolution(phase: Column, languages: Sequence[str] = catalog.LANGUAGES,
               benchmarks: Sequence[str] = catalog.BENCHMARKS) -> tuple[Column, Column, Column]:
    """(language, benchmark, status) expressions of a phase label; the names
    are the catalog matches, meaningful when status is 'ok'."""
    lang_tok, bench_tok = X.label_parts(phase)
    language = X.catalog_lookup(lang_tok, languages)
    benchmark = X.catalog_lookup(bench_tok, benchmarks)
    return language, benchmark, X.resolution_status(language, benchmark, lang_tok)


def with_resolution(df: DataFrame, phase: str = "phase",
                    languages: Sequence[str] = catalog.LANGUAGES,
                    benchmarks: Sequence[str] = catalog.BENCHMARKS) -> DataFrame:
    """Add canonical `language`, `benchmark` and a resolution `status`.

    Tokens and names are columns of their own, so that each label is taken apart
    and looked up once, not in every place that needs them."""
    lang_tok, bench_tok = X.label_parts(F.col(phase))
    named = (df.withColumns({"_lang_tok": lang_tok, "_bench_tok": bench_tok})
               .withColumns({"_language": X.catalog_lookup(F.col("_lang_tok"), languages),
                             "_benchmark": X.catalog_lookup(F.col("_bench_tok"), benchmarks)})
               .withColumn("status", X.resolution_status(F.col("_language"), F.col("_benchmark"), F.col("_lang_tok"))))
    ok = F.col("status") == "ok"
    return (named.withColumns({"language": F.when(ok, F.col("_language")), "benchmark": F.when(ok, F.col("_benchmark"))})
                 .drop("_lang_tok", "_bench_tok", "_language", "_benchmark"))


def resolve_dimensions(facts: DataFrame, **catalogs) -> DataFrame:
    """One row per distinct phase label with its canonical names or the
    reason it cannot be resolved."""
    phases = facts.select("phase").distinct()
    return with_resolution(phases, **catalogs).select("phase", "language", "benchmark", "status")


# -- aggregation -----------------------------------------------------------

def dedup_metrics(keyed: DataFrame, group_cols: Sequence[str] = (), also: Sequence[Column] = ()) -> DataFrame:
    """Per (run, phase, key): the largest value and, separately, the latest
    time. The two may come from different readings. `also` adds aggregates."""
    keys = [*group_cols, "run_id", "phase", "key"]
    return keyed.groupBy(*keys).agg(F.max("value").alias("value"), F.max("created_at").alias("created_at"), *also)


def phase_metric_maps(deduped: DataFrame, group_cols: Sequence[str] = (), null_as_zero: bool = False,
                      also: Sequence[Column] = ()) -> DataFrame:
    """Per (run, phase): map of every key seen to its value, and the latest
    time as `measured_at`. A NULL value stays NULL unless `null_as_zero`.
    `also` adds aggregates."""
    value = F.coalesce(F.col("value"), F.lit(0).cast("bigint")) if null_as_zero else F.col("value")
    keys = [*group_cols, "run_id", "phase"]
    return deduped.groupBy(*keys).agg(
        F.max("created_at").alias("measured_at"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col("key"), value.alias("value"))))).alias("metrics"),
        *also,
    )


def phase_records(facts: DataFrame, group_cols: Sequence[str] = (), null_as_zero: bool = False) -> DataFrame:
    """Workload readings → one record per (run, phase) with resolution columns,
    resolved or not. The common body of every export."""
    keyed = with_metric_key(workload_phases(facts))
    maps = phase_metric_maps(dedup_metrics(keyed, group_cols), group_cols, null_as_zero)
    return with_resolution(maps)


def phase_signals(readings: DataFrame, signals: Mapping[str, str]) -> DataFrame:
    """One row per (run, phase) with the largest value of a few metrics, given
    as column name → metric key, and the latest time as `measured_at`. An
    absent metric is NULL. Lighter than `phase_records` when the other metrics
    aren't needed."""
    return with_metric_key(readings).groupBy("run_id", "phase").agg(
        F.max("created_at").alias("measured_at"),
        *[F.max(F.when(F.col("key") == F.lit(key), F.col("value"))).alias(name) for name, key in signals.items()])


def route_rejects(records: DataFrame, on_malformed: str = "reject",
                  group_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split resolved records into (good, rejects).

    Unknown names are always skipped and recorded. A malformed label is
    recorded too with `on_malformed="reject"`; with `"fail"` it aborts the
    job. The failure sits inside the filter condition so column pruning
    cannot remove it.
    """
    if on_malformed not in ("reject", "fail"):
        raise ValueError("on_malformed must be 'reject' or 'fail'")
    status = F.col("status")
    if on_malformed == "fail":
        keep = F.when(status == "malformed",
                      F.raise_error(F.concat(F.lit("malformed phase label: "), F.col("phase")))).otherwise(status == "ok")
        good = records.filter(keep.cast("boolean"))
    else:
        good = records.filter(status == "ok")
    good = good.select(*group_cols, *RECORD_COLUMNS)
    rejects = records.filter(status != "ok").select(*group_cols, "run_id", "phase", status.alias("reason"))
    return good, rejects


def export_records(facts: DataFrame, start=None, end=None, run_id: str | None = None,
                   on_malformed: str = "reject", group_cols: Sequence[str] = (),
                   null_as_zero: bool = False) -> tuple[DataFrame, DataFrame]:
    """The export: optional time range or run, then records and rejects.

    The range and run filters act on raw readings before any grouping, so a
    phase straddling a bound keeps only its inside readings.
    """
    if run_id is not None and (start is not None or end is not None):
        raise ValueError("a single-run export takes no time range")
    if run_id is not None:
        facts = for_run(facts, run_id)
    else:
        facts = in_time_range(facts, start, end)
    records = phase_records(facts, group_cols, null_as_zero)
    return route_rejects(records, on_malformed, group_cols)


def rejected_phases(facts: DataFrame) -> DataFrame:
    """Distinct (run, phase) of workload readings whose label does not
    resolve, with the reason. Values and times are not needed, so only the
    two id columns and the filter columns are read."""
    phases = workload_phases(facts).select("run_id", "phase").distinct()
    resolved = with_resolution(phases)
    return resolved.filter(F.col("status") != "ok").select("run_id", "phase", F.col("status").alias("reason"))


# -- header ----------------------------------------------------------------

def metric_keys(facts: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Sorted distinct keys of all workload readings, numbered from 1 in byte
    order: the export's global header. Labels are not resolved, so keys of
    phases later rejected count too.

    The window has no partition, but it runs after `distinct` on a result as
    small as the metric schema. `names` are their `metric_names`, if stored.
    """
    keys = (metric_names(facts) if names is None else names).select("key").distinct()
    return keys.withColumn("position", F.row_number().over(Window.orderBy("key")).cast("int"))


def collect_metric_keys(facts: DataFrame, names: DataFrame | None = None) -> list[str]:
    """The global header as a Python list, as long as the metric schema."""
    return [r.key for r in metric_keys(facts, names).orderBy("position").select("key").collect()]


def _header(keys: Sequence[str]) -> Column:
    return F.array(*[F.lit(k) for k in keys]).cast("array<string>")


def widen_metrics(records: DataFrame, keys: Sequence[str], id_cols: Sequence[str] = ("run_id", "measured_at", "language", "benchmark")) -> DataFrame:
    """One column per key, in the given order; an absent key is NULL."""
    return records.select(*id_cols, *[F.try_element_at(F.col("metrics"), F.lit(k)).alias(k) for k in keys])


def csv_field(text: Column) -> Column:
    """A text as a CSV field: quoted only where it holds a comma, quote or line
    break or starts with white space; NULL is empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'(?U)^\s|[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def _line_ids() -> Column:
    """The id fields of a record's line, with its UTC time in whole seconds."""
    seconds = F.make_dt_interval(secs=F.unix_seconds("measured_at"))
    utc = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds).cast("string")
    return F.concat_ws(",", csv_field(F.col("run_id")), *[F.coalesce(c, F.lit("")) for c in (utc, F.col("language"), F.col("benchmark"))])


def wide_line(keys: Sequence[str]) -> Column:
    """A record's line in the wide export: ids, UTC time in whole seconds, then the value of every key.

    Only the record's own metrics are visited, each placed by the commas that its
    position in `keys` asks for: a record has few of the header's keys.
    """
    header = _header(keys)
    commas = lambda n: F.repeat(F.lit(","), n.cast("int"))
    placed = F.transform(F.map_entries("metrics"), lambda e: F.struct(
        F.array_position(header, e["key"]).alias("at"), F.coalesce(e["value"].cast("string"), F.lit("")).alias("text")))
    values = F.aggregate(
        F.sort_array(F.filter(placed, lambda p: p["at"] > 0)),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text")),
        lambda line, p: F.struct(p["at"].alias("at"), F.concat(line["text"], commas(p["at"] - line["at"]), p["text"]).alias("text")),
        lambda line: F.concat(line["text"], commas(F.lit(len(keys)) - line["at"])))
    return F.concat(_line_ids(), values)


def numbered_line(keys: Sequence[str]) -> Column:
    """The `wide_line` of a record that was built with `numbered_names`: its metrics
    stand in the header's order, so each needs only the commas since the one before."""
    places = F.map_keys("metrics")
    steps = F.zip_with(F.array_append(places, F.lit(len(keys))), F.array_prepend(places, F.lit(0)), lambda at, before: at - before)
    fields = F.zip_with(steps, F.map_values("metrics").cast("array<string>"),
                        lambda step, value: F.concat(F.repeat(F.lit(","), step), F.coalesce(value, F.lit(""))))
    return F.concat(_line_ids(), F.array_join(fields, ""))


# -- order and paging ------------------------------------------------------

def export_order(measured_at: str = "measured_at") -> list[Column]:
    """Newest first with NULL times first, then run id and raw phase."""
    return [F.col(measured_at).desc_nulls_first(), F.col("run_id").asc(), F.col("phase").asc()]


def readings_of_newest_phases(facts: DataFrame, phases: int) -> DataFrame:
    """Workload readings of the first `phases` (run, phase) in export order, so
    that a page builds metric maps for its own phases only."""
    readings = workload_phases(facts)
    newest = (readings.groupBy("run_id", "phase").agg(F.max("created_at").alias("measured_at"))
              .orderBy(*export_order()).limit(phases).select("run_id", "phase"))
    return readings.join(newest, ["run_id", "phase"], "left_semi")


def latest_phases(records: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of phase records in export order, cut before rejects go.

    `records` are all resolved-or-not phase records (with `status`). Only the
    top `offset + limit` rows are kept, via a bounded top-k, so the numbering
    window sees one page, not the table.
    """
    if not isinstance(limit, int) or limit <= 0:
        raise ValueError("limit must be a positive integer")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError("offset must be a non-negative integer")
    order = export_order()
    top = records.orderBy(*order).limit(offset + limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return (numbered.filter((F.col("position") > offset) & (F.col("status") == "ok"))
                    .select("position", *RECORD_COLUMNS))
