import os

import pytest
from wattlab.streaming.late_readings import late_readings, replace_runs, run_late_readings


def delivery(spark, delivered, *times):
    # Made-up readings of one run.
    rows = ", ".join(f"(timestamp'{delivered}', 'r', '001_Go-Fasta', 'm', 'd', 'u', 'TOTAL', 1L, timestamp'{t}')" for t in times)
    return spark.sql(f"SELECT * FROM VALUES {rows} t(delivered_at, run_id, phase, metric, detail_name, unit, type, value, created_at)")


def test_restart_keeps_the_watermark_and_repeats_nothing(spark, scratch_dir):
    inbox, work = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "work")
    one = delivery(spark, "2026-02-20 00:00:00", "2026-02-19 00:00:00", "2026-02-01 00:00:00")
    two = delivery(spark, "2026-02-20 06:00:00", "2026-02-13 00:00:00", "2026-02-12 23:59:59")
    one.write.parquet(os.path.join(inbox, "1"))
    assert run_late_readings(spark, os.path.join(inbox, "*"), work).count() == 0
    two.write.parquet(os.path.join(inbox, "2"))
    for _ in range(2):
        late = run_late_readings(spark, os.path.join(inbox, "*"), work).collect()
        assert [(str(r.watermark), str(r.created_at)) for r in late] == [("2026-02-13 00:00:00", "2026-02-12 23:59:59")]
    assert late_readings(one.union(two)).collect() == late


def test_repaired_runs_replace_their_earlier_records(spark):
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "run_id string, n int")
    new = spark.createDataFrame([("a", 9)], old.schema)
    assert sorted(tuple(r) for r in replace_runs(old, new, new).collect()) == [("a", 9), ("b", 3)]
