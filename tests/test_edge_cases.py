"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wattlab.functions import expressions as X
from wattlab.operators import clean as C
from wattlab.operators import compare as K
from wattlab.operators import export as E
from wattlab.operators import sequences as Q
from wattlab.operators.merge import collapse_containers, latest_measurements
from wattlab.operators.payloads import decode_metrics
from wattlab.operators.quantiles import group_quantiles
from wattlab.sources.tables import PHASE_STATS_SCHEMA

T0 = dt.datetime(2026, 4, 2, 10, 0, 0)


def facts(spark, rows):
    full = []
    for r in rows:
        base = dict(run_id="run-1", phase="005_Go-Fasta", metric="cpu_energy", detail_name="pkg", unit="uJ",
                    type="TOTAL", value=1, created_at=T0)
        base.update(r)
        full.append(tuple(base[f.name] for f in PHASE_STATS_SCHEMA.fields))
    return spark.createDataFrame(full, PHASE_STATS_SCHEMA)


def test_dedup_keeps_largest_value_and_latest_time(spark):
    df = facts(spark, [dict(value=9, created_at=T0), dict(value=5, created_at=T0 + dt.timedelta(hours=1))])
    good, _ = E.export_records(df)
    row = good.collect()[0]
    assert row.metrics == {"cpu_energy-pkg-uj": 9}
    assert row.measured_at == T0 + dt.timedelta(hours=1)


def test_time_range_is_closed_and_acts_before_grouping(spark):
    end = dt.datetime(2026, 4, 2)
    df = facts(spark, [dict(created_at=end, metric="a"), dict(created_at=end + dt.timedelta(seconds=1), metric="b")])
    good, _ = E.export_records(df, start="2026-04-01", end="2026-04-02")
    assert list(good.collect()[0].metrics) == ["a-pkg-uj"]


@pytest.mark.parametrize("start,end", [("2026-04-01", None), ("2026-04-03", "2026-04-01"), ("2026/04/04", "2026-04-05")])
def test_bad_ranges_fail_before_reading(start, end):
    with pytest.raises(ValueError):
        E.parse_time_range(start, end)


def test_blank_bounds_mean_no_range():
    assert E.parse_time_range(" ", "") is None


def test_metric_keys_collide_and_drop_empty_parts(spark):
    df = facts(spark, [dict(metric="CPU Energy", detail_name="[Package 0]", unit="uJ"),
                       dict(metric="x", detail_name=None, unit="%"),
                       dict(metric="_", detail_name="", unit="--")])
    keys = [r.key for r in E.with_metric_key(df).collect()]
    assert keys == ["cpu_energy-package_0-uj", "x", ""]


def test_label_forms(spark):
    df = spark.createDataFrame([(p,) for p in ["1_C++-Fasta", "x_GO-n_body", "1_Go-", " \t005_Go-Binary-Trees\n",
                                                 "invalid-phase", "005GoFasta", "1_Kotlin-Pidigits", "1_go-Pidigits"]],
                               "phase string")
    got = {r.phase: (r.language, r.benchmark, r.status) for r in E.resolve_dimensions(df).collect()}
    assert got["1_C++-Fasta"] == (None, None, "unknown language")
    assert got["x_GO-n_body"] == ("go", "n-body", "ok")
    assert got["1_Go-"][2] == "malformed"
    assert got[" \t005_Go-Binary-Trees\n"] == ("go", "binary-trees", "ok")
    assert got["invalid-phase"][2] == "malformed"
    assert got["005GoFasta"][2] == "malformed"
    assert got["1_Kotlin-Pidigits"][2] == "unknown language"
    assert got["1_go-Pidigits"][2] == "unknown benchmark"


def _label_tokens_by_rule(label):
    """The label rule step by step, in plain Python."""
    ws = " \t\n\x0b\f\r"
    t = label.strip(ws)
    us = t.find("_")
    if us < 0:
        return None, None
    rest = t[us + 1:].strip(ws)
    dash = rest.find("-")
    if dash < 1 or dash >= len(rest) - 1:
        return None, None
    return rest[:dash], rest[dash + 1:]


def test_label_split_agrees_with_the_rule_on_odd_labels(spark):
    import random
    rnd = random.Random(7)
    labels = ["_  -Go", "005_   ", "a_b_c-d", "\n_x-y\n", "005_ Go -N-Body", "_-", "x_-Go", "x_Go-  ", "x_ G-o ",
              "__-", "_a-", "_ a - b ", "1_\tgo\t-\tfasta\t", "-_a-b", "a-b_c-d", "_a--", "_a-\nb"]
    labels += ["".join(rnd.choice("_- \tab\n") for _ in range(rnd.randint(0, 9))) for _ in range(600)]
    df = spark.createDataFrame([(p,) for p in dict.fromkeys(labels)], "phase string")
    got = {r.phase: (r.language_token, r.benchmark_token) for r in E.split_phase_labels(df).collect()}
    for label, tokens in got.items():
        assert tokens == _label_tokens_by_rule(label), repr(label)


def test_strict_mode_fails_on_malformed_label(spark):
    df = facts(spark, [dict(phase="invalid-phase")])
    good, _ = E.export_records(df, on_malformed="fail")
    with pytest.raises(Exception):
        good.collect()


def test_null_times_sort_first_in_pages(spark):
    df = facts(spark, [dict(run_id="a", created_at=None), dict(run_id="b", created_at=T0)])
    page = E.latest_phases(E.phase_records(df), limit=1)
    assert [r.run_id for r in page.collect()] == ["a"]
    with pytest.raises(ValueError):
        E.latest_phases(E.phase_records(df), limit=0)


def test_null_values_stay_null_unless_asked(spark):
    df = facts(spark, [dict(value=None)])
    assert E.export_records(df)[0].collect()[0].metrics == {"cpu_energy-pkg-uj": None}
    assert E.export_records(df, null_as_zero=True)[0].collect()[0].metrics == {"cpu_energy-pkg-uj": 0}


def test_header_is_global(spark):
    df = facts(spark, [dict(run_id="a", metric="m1"), dict(run_id="b", metric="m2")])
    keys = E.collect_metric_keys(df)
    good, _ = E.export_records(df, run_id=" a ")
    wide = E.widen_metrics(good, keys).collect()[0]
    assert wide["m2-pkg-uj"] is None and wide["m1-pkg-uj"] == 1
    with pytest.raises(ValueError):
        E.export_records(df, run_id="  ")


def _runs(spark, cells):
    rows = []
    for (lang, bench), values in cells.items():
        for i, v in enumerate(values):
            rows.append((f"{lang}-{bench}-{i}", T0, lang, bench, v, 1000))
    return spark.createDataFrame(rows, "run_id string, measured_at timestamp, language string, benchmark string, "
                                       f"{C.OUTLIER_SIGNALS[0]} bigint, {C.OUTLIER_SIGNALS[1]} bigint")


def test_quartiles_interpolate_and_zero_iqr_flags_nothing(spark):
    runs = _runs(spark, {("c", "fasta"): [1, 2, 4, 9], ("go", "fasta"): [5, 5, 5, 5, 99]})
    q = {(r.language): (r.q1, r.q3) for r in group_quantiles(runs, C.CELL, C.OUTLIER_SIGNALS[0], (0.25, 0.75), ("q1", "q3")).collect()}
    assert q["c"] == (1.75, 5.25)
    assert C.flag_outliers(runs).filter("is_outlier").count() == 0


def test_fences_per_signal_skip_nulls(spark):
    energy, time = C.OUTLIER_SIGNALS
    runs = _runs(spark, {("c", "fasta"): [1, 2, 3, 4, 100, None]})
    rows = runs.collect()
    # The last run also lacks a time; a cell with no value of a signal gets no row for it.
    runs = spark.createDataFrame([(*r[:5], None if r[4] is None else r[5]) for r in rows], runs.schema)
    runs = runs.unionByName(spark.createDataFrame([("x-1", T0, "go", "fasta", 7, None)], runs.schema))
    got = {(r.language, r.signal): (r.q1, r.q3, r.iqr, r.low_fence, r.high_fence)
           for r in C.outlier_fences(runs).collect()}
    assert got[("c", energy)] == (2.0, 4.0, 2.0, -1.0, 7.0)
    assert got[("c", time)] == (1000.0, 1000.0, 0.0, 1000.0, 1000.0)
    assert got[("go", energy)] == (7.0, 7.0, 0.0, 7.0, 7.0)
    assert ("go", time) not in got


def test_value_on_fence_stays(spark):
    runs = _runs(spark, {("c", "fasta"): [1, 2, 3, 4, 7], ("go", "fasta"): [1, 2, 3, 4, 8]})
    flagged = {r.language for r in C.flag_outliers(runs).filter("is_outlier").collect()}
    assert flagged == {"go"}


def test_group_quantiles_equal_percentile(spark):
    # Made-up skewed values: one hot cell, negatives, fractions, repeats, a NULL key and a cell without values.
    rows = [("hot", float((i * 7919) % 1000 - 300)) for i in range(3000)] + [("cold", float(v)) for v in (5, 5, 6, -2**40, 2**40)]
    rows += [("near", 1e9 + i / 4) for i in range(50)] + [(None, 0.5), (None, -0.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    exact = {r.g: tuple(r.q) for r in df.filter("v is not null").groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("q")).collect()}
    got = {r.g: tuple(r)[1:] for r in group_quantiles(df, ["g"], "v", probs).collect()}
    assert got.keys() == exact.keys()
    for g in exact:
        assert got[g] == pytest.approx(exact[g], rel=1e-12)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    got = [r.y for r in df.select(X.round_half_even(F.col("x"), 2).alias("y")).collect()]
    assert got == [0.12, 1.01, 0.55]


def test_language_means_are_means_of_cell_means(spark):
    runs = spark.createDataFrame([("x", "a", 1.0), ("x", "a", 1.0), ("x", "a", 1.0), ("x", "b", 5.0)],
                                 f"language string, benchmark string, {K.CPU} double")
    runs = runs.withColumn(K.TIME, F.lit(1.0)).withColumn(K.MEM, F.lit(1.0))
    cells = C.cell_means(runs, metrics=[K.CPU, K.TIME, K.MEM])
    assert K.language_means(cells).collect()[0].cpu_energy_j == 3.0


def _fasta(spark, text, file_id=1):
    return spark.createDataFrame([(file_id, i + 1, l) for i, l in enumerate(text.split("\n"))],
                                 "file_id bigint, line_no bigint, line string")


def test_overlap_rules(spark):
    lines = _fasta(spark, ">THREE x\naaaa")
    motif = {r.fragment: r["count"] for r in Q.motif_counts(lines, ["AA"]).collect()}
    assert motif == {"AA": 3}
    pat = {r.pattern: r["count"] for r in Q.pattern_counts(lines, ["aa"]).collect()}
    assert pat == {"aa": 2}


def test_chunked_counts_equal_unchunked(spark):
    import random
    rnd = random.Random(7)
    body = ["".join(rnd.choice("acgtN") for _ in range(rnd.randint(0, 70))) for _ in range(40)]
    text = ">ONE\nacgt\n>THREE long\n" + "\n".join(body) + "\n\n>FOUR\nggg"
    lines = _fasta(spark, text)
    small = {(r.kmer, r["count"], r.percent) for r in Q.kmer_frequencies(lines, chunk_size=7).collect()}
    big = {(r.kmer, r["count"], r.percent) for r in Q.kmer_frequencies(lines).collect()}
    assert small == big
    seq = "".join(body).upper()
    assert dict((k, c) for k, c, _ in big)["GT"] == sum(seq[i:i + 2] == "GT" for i in range(len(seq) - 1))


def test_sequences_round_trip(spark):
    text = ">ONE first record\r\nACGTACGTAC\nGT\n>TWO\n\n>THREE  padded  \nac gt"
    lines = _fasta(spark, text)
    recs = Q.read_sequences(lines).orderBy("record_no").collect()
    assert [(r.seq_id, r.description, r.sequence) for r in recs] == [
        ("ONE", "first record", "ACGTACGTACGT"), ("TWO", "", ""), ("THREE", "padded", "acgt")]
    out = Q.fasta_lines(Q.read_sequences(lines), width=5).orderBy("line_no").collect()
    assert [r.line for r in out] == [">ONE first record", "ACGTA", "CGTAC", "GT", ">TWO", ">THREE padded", "acgt"]
    assert [r.line_no for r in out] == list(range(1, 8))


def test_rewrap_equals_assembled_records(spark):
    import random
    rnd = random.Random(11)
    parts = ["junk before any header", ">ONE first", "AC", "GTACGTACGTACGTAC", "G\r", "", "T" * 23, ">TWO",
             ">THREE  padded  ", "a c\tg"]
    parts += ["".join(rnd.choice("acgtN") for _ in range(rnd.randint(0, 17))) for _ in range(40)]
    parts += [">FOUR last"] + ["".join(rnd.choice("ACGT") for _ in range(rnd.randint(1, 9))) for _ in range(30)]
    lines = _fasta(spark, "\n".join(parts))
    for width in (1, 7, 60):
        want = sorted((r.line_no, r.line) for r in Q.fasta_lines(Q.read_sequences(lines), width=width).collect())
        got = sorted((r.line_no, r.line) for r in Q.rewrap_fasta(lines, width=width, block_size=4).collect())
        assert got == want, width


def test_payload_decoding(spark):
    # Made-up payload texts, including broken JSON.
    df = spark.createDataFrame([("r", "p", t) for t in ['{"a": 1, "b": null}', "{}", "null", " ", None, '{"a": 1,',
                                                          '{\n  "a": 5\n}']], "run_id string, phase string, metrics string")
    decoded, quarantine = decode_metrics(df)
    got = sorted((sorted(r.metrics.items()) for r in decoded.collect()), key=str)
    assert len(got) == 6 and [("a", 1), ("b", None)] in got and [("a", 5)] in got
    assert [r.text for r in quarantine.collect()] == ['{"a": 1,']
    strict, _ = decode_metrics(df, strict=True)
    with pytest.raises(Exception):
        strict.collect()


def test_containers_follow_each_row(spark):
    df = spark.createDataFrame([("r1", "go", 1, 2), ("r2", "nodejs", 3, 4)],
                               "run_id string, language string, "
                               "disk_total_read_cgroup_container__go_container__bytes bigint, "
                               "disk_total_read_cgroup_container__node_container__bytes bigint")
    got = {r.run_id: r.disk_total_read_cgroup_container__container__bytes for r in collapse_containers(df).collect()}
    assert got == {"r1": 1, "r2": 4}


def test_preview_header_aliases(spark):
    df = spark.createDataFrame([(" r ", T0, "go ", "fasta")], "RUN_ID string, created_at timestamp, lang string, Benchmark string")
    assert latest_measurements(df, 5).collect()[0].asDict() == {"run_id": "r", "measured_at": T0, "language": "go", "benchmark": "fasta"}
    with pytest.raises(ValueError):
        latest_measurements(df.drop("Benchmark"))


def test_export_files_follow_header_and_order(spark, scratch_dir):
    from wattlab.plans.exports import export_time_range_job
    from wattlab.sources.tables import phase_stats, table_path
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = export_time_range_job(spark, tables, scratch_dir)
    keys = E.collect_metric_keys(phase_stats(spark, tables))
    assert keys == sorted(keys)
    folder = os.path.join(scratch_dir, "measurements")
    part = [f for f in os.listdir(folder) if f.endswith(".csv")]
    header = open(os.path.join(folder, sorted(part)[0])).readline().strip().split(",")
    assert header == ["run_id", "measured_at", "language", "benchmark", *keys]
    # Lines of all parts in name order are in export order.
    lines = [line.split(",") for line in _folder_lines(folder) if not line.startswith("run_id,")]
    ordered = records.orderBy(*E.export_order()).collect()
    assert [x[0] for x in lines] == [r.run_id for r in ordered] and len(lines) > 0
    assert [x[1] for x in lines] == [r.measured_at.strftime("%Y-%m-%d %H:%M:%S") if r.measured_at else "" for r in ordered]
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert set(r.reason for r in rejects.collect()) <= {"malformed", "unknown language", "unknown benchmark"}
    assert table_path(tables, "phase_stats").endswith("phase_stats.parquet")


def _folder_lines(folder):
    """Lines of a folder's part files read in name order."""
    out = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name)) as fh:
            out += fh.read().splitlines()
    return out


def test_fasta_files_one_folder_per_file(spark, scratch_dir):
    big = ">ONE a\n" + "\n".join("ACGT"[i % 4] * (1 + i % 5) for i in range(300)) + "\n>TWO\nGG"
    lines = _fasta(spark, big, file_id=7).unionByName(_fasta(spark, ">X\nT", file_id=8))
    path = os.path.join(scratch_dir, "fasta")
    rewritten = Q.fasta_lines(Q.read_sequences(lines), width=2)
    Q.write_fasta(rewritten, path)
    folders = sorted(f for f in os.listdir(path) if f.startswith("file_id="))
    assert folders == ["file_id=7", "file_id=8"]
    for file_id in (7, 8):
        want = [r.line for r in rewritten.filter(F.col("file_id") == file_id).orderBy("line_no").collect()]
        assert _folder_lines(os.path.join(path, f"file_id={file_id}")) == want
    assert _folder_lines(os.path.join(path, "file_id=8")) == [">X", "T"]


def test_scan_fails_on_missing_column(spark):
    from wattlab.sources.tables import enforce_schema
    with pytest.raises(ValueError):
        enforce_schema(spark.createDataFrame([("r",)], "run_id string"), PHASE_STATS_SCHEMA, "phase_stats")


def test_spectral_norm_of_large_and_small_matrices(spark):
    sizes = [1e-5, 1e4, 1e5, 1e8, 0.0]
    entries = spark.createDataFrame([(i, 0, 0, v) for i, v in enumerate(sizes)], "matrix_id long, i long, j long, v double")
    from wattlab.operators.matrix import spectral_norm
    found = {r.matrix_id: r.norm for r in spectral_norm(spark, entries).collect()}
    assert [found[i] for i in range(4)] == pytest.approx(sizes[:4], rel=1e-9) and found[4] is None


def test_text_after_or_around_a_payload_is_quarantined(spark):
    from wattlab.operators.payloads import decode_metrics
    # Deliberately broken payloads, made up for the test.
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', "{'a':1}", '{"a":1}}', '{"a":1},{"b":2}', "[1]", "1"]
    good = ['{"a":1}', ' {"a": 1,\n "b": null} ', "{}", None, ""]
    df = spark.createDataFrame([("r", str(i), t) for i, t in enumerate(bad + good)], "run_id string, phase string, metrics string")
    decoded, quarantine = decode_metrics(df)
    assert sorted(r.text for r in quarantine.collect()) == sorted(bad)
    assert sorted(len(r.metrics) for r in decoded.collect()) == [0, 0, 0, 1, 2]


def test_grids_have_a_column_for_every_benchmark(spark):
    from wattlab.operators.clean import run_count_matrix
    row = run_count_matrix(spark.createDataFrame([("go", "fibonacci", 3)], "language string, benchmark string, n_runs long")).first()
    assert row.fibonacci == 3 and row.fasta == 0
