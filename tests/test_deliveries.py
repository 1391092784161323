"""Refreshing an export and judging measurements as deliveries arrive."""

import os

import pytest
from wattlab.operators import clean as C
from wattlab.operators.refresh import changed_records, refreshed
from wattlab.streaming.outlier_watch import run_outlier_watch

RECORD = "run_id string, phase string, measured_at timestamp, language string, benchmark string, metrics map<string,bigint>"
PHASE = "001_Go-Fasta"


def records(spark, *rows):
    # Made-up records of one phase in several runs.
    return spark.createDataFrame([(run, PHASE, None, "go", "fasta", metrics) for run, metrics in rows], RECORD)


def test_only_real_changes_reach_the_export(spark):
    exported = records(spark, ("same", {"a": 5, "b": None}), ("larger", {"a": 5}), ("key", {"a": 5}), ("filled", {"a": None}), ("untouched", {"a": 1}))
    later = records(spark, ("same", {"a": 4, "b": None}), ("larger", {"a": 6}), ("key", {"b": None}), ("filled", {"a": 0}), ("added", {"a": 1}))
    changes = changed_records(exported, later)
    assert {r.run_id: (r.metrics, r.change) for r in changes.collect()} == {
        "larger": ({"a": 6}, "changed"), "key": ({"a": 5, "b": None}, "changed"), "filled": ({"a": 0}, "changed"), "added": ({"a": 1}, "new")}
    assert {r.run_id: r.metrics for r in refreshed(exported, changes).collect()} == {
        "same": {"a": 5, "b": None}, "larger": {"a": 6}, "key": {"a": 5, "b": None}, "filled": {"a": 0}, "untouched": {"a": 1}, "added": {"a": 1}}


def test_verdicts_follow_deliveries_over_a_restart(spark, scratch_dir):
    # Made-up earlier runs between 10 and 13, and readings of one metric.
    earlier = spark.createDataFrame([("go", "fasta", v) for v in (10, 11, 12, 13)] + [("c", "fasta", None)], "language string, benchmark string, e long")
    quartiles = C.cell_quartiles(earlier, ["e"]).cache()
    inbox, work = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "work")

    def deliver(name, *readings):
        (spark.createDataFrame(readings, "phase string, value long")
         .selectExpr("'r' AS run_id", "phase", "'m' AS metric", "'d' AS detail_name", "'u' AS unit", "'TOTAL' AS type", "value",
                     "CAST(NULL AS timestamp) AS created_at").write.parquet(os.path.join(inbox, name)))
        verdicts = run_outlier_watch(spark, os.path.join(inbox, "*"), quartiles, {"e": "m-d-u"}, work).collect()
        assert len(verdicts) == len({r.phase for r in verdicts})
        return {r.phase: (r.e, r.is_outlier) for r in verdicts}

    first = deliver("1", (PHASE, 12), ("002_C-Fasta", 99), ("003_Rust-Fasta", 99), ("[idle]", 1))
    assert first == {PHASE: (12, False), "002_C-Fasta": (99, False), "003_Rust-Fasta": (99, None)}
    assert deliver("2", (PHASE, 40)) == {**first, PHASE: (40, True)}
    assert deliver("3", (PHASE, 12)) == {**first, PHASE: (40, True)}
