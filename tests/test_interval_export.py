import glob
import os

import pytest

from wattlab.functions.expressions import LABEL_PATTERN
from wattlab.operators.export import (named_metrics, numbered_line, numbered_names, phase_metric_maps, wide_line,
                                      with_resolution)


def _made_up_tables(spark, folder):
    """Forty overlapping campaigns and sessions, and the readings of three phases: a
    short one, one that every other interval cuts and one with an unknown language."""
    spark.sql("""SELECT *, 'd' AS detail_name, 'u' AS unit, 'TOTAL' AS type FROM VALUES
                 ('r', '1_Go-Fasta', 'a', 1L, timestamp'2026-02-01 10:00:00'), ('r', '1_Go-Fasta', 'b', 2L, timestamp'2026-02-01 10:00:01'),
                 ('r', '2_Go-Fasta', 'a', 3L, timestamp'2026-02-01 10:30:00'), ('r', '2_Go-Fasta', 'a', 4L, timestamp'2026-02-02 10:30:00'),
                 ('r', '3_Klingon-Fasta', 'a', 5L, timestamp'2026-02-01 10:10:00') t(run_id, phase, metric, value, created_at)
              """).write.parquet(os.path.join(folder, "phase_stats.parquet"))
    intervals = spark.range(40).selectExpr("id", "timestamp'2026-02-01 09:00:00' AS s", "timestamp'2026-02-01 12:00:00' + make_interval(0, 0, 0, int(id % 2 * 3)) AS e")
    intervals.selectExpr("id AS campaign_id", "'c' AS name", "s AS start_at", "e AS end_at").write.parquet(os.path.join(folder, "campaigns.parquet"))
    intervals.selectExpr("string(id) AS run_id", "0 AS exit_code", "1L AS first_line_no", "s AS started_at", "e AS ended_at").write.parquet(os.path.join(folder, "measure_runs.parquet"))
    spark.sql("SELECT '0' AS run_id, 1L AS line_no, 'done' AS line").write.parquet(os.path.join(folder, "run_logs.parquet"))


def test_numbered_records_give_the_same_metrics_and_lines(spark):
    keys = ["a", "b-u", "c", "d", "e"]
    names = spark.createDataFrame([(k,) for k in keys], "key string")
    assert [r.key for r in numbered_names(names, keys).collect()] == [1, 2, 3, 4, 5]
    # Made-up values: the first and last key, neighbours, one alone, and a missing value.
    values = spark.sql("""SELECT *, timestamp'2026-02-01 10:00:00.5' AS created_at FROM VALUES ('r,1', '1_Go-Fasta', 'e', 5L), ('r,1', '1_Go-Fasta', 'a', -1L),
                          ('r', '2_Go-Fasta', 'b-u', 2L), ('r', '2_Go-Fasta', 'c', NULL), ('r', '3_Go-Fasta', 'd', 4L) t(run_id, phase, key, value)""")
    numbers = numbered_names(values, keys)
    plain = with_resolution(phase_metric_maps(values)).withColumn("line", wide_line(keys))
    numbered = with_resolution(phase_metric_maps(numbers)).withColumns({"line": numbered_line(keys), "metrics": named_metrics(keys)})
    found = {r.phase: (r.line, r.metrics) for r in numbered.collect()}
    assert found == {r.phase: (r.line, r.metrics) for r in plain.collect()}
    assert found["1_Go-Fasta"] == ('"r,1",2026-02-01 10:00:00,go,fasta,-1,,,,5', {"a": -1, "e": 5})
    assert found["2_Go-Fasta"][0] == "r,2026-02-01 10:00:00,go,fasta,,2,,,"


def test_each_label_is_taken_apart_once(spark):
    labels = spark.range(3).selectExpr("concat(id, '_Go-Fasta') AS phase")
    plan = with_resolution(labels)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(LABEL_PATTERN) <= 3
