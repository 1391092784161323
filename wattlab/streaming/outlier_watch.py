"""Verdicts on measurements as hosts deliver them.

A delivered phase is judged at once against the fences of all earlier runs, so
that a bad measurement can be taken again while its host is still set up for it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.operators import clean as C
from wattlab.operators import export as E
from wattlab.sources.tables import PHASE_STATS_SCHEMA, file_stream


def run_outlier_watch(spark: SparkSession, source_path: str, quartiles: DataFrame, signals: Mapping[str, str],
                      work_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Judge all readings that are new at `source_path` and return the latest verdict on every phase.

    `quartiles` comes from `cell_quartiles` over the columns named by `signals` (column
    → metric key). It is joined to every batch, so store it.

    The largest value of each signal is kept per (run, phase) without a time limit,
    because a reading may come at any time and still change a verdict. That state is one
    small row per phase; for very many phases choose Spark's RocksDB state store.

    A batch writes the phases that it touched to its own folder under `work_dir`. A run
    that stopped halfway writes the same folder again, so starting it anew with the same
    `work_dir` neither loses nor repeats a verdict.
    """
    verdicts = os.path.join(work_dir, "verdicts")
    schema = T.StructType([
        *[T.StructField(c, T.StringType()) for c in ("run_id", "phase", "language", "benchmark")],
        *[T.StructField(s, T.LongType()) for s in signals], T.StructField("is_outlier", T.BooleanType())])
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(verdicts, "batch=-1"))

    def judge(touched: DataFrame, number: int) -> None:
        phases = E.with_resolution(touched).filter(F.col("status") == "ok").select("run_id", "phase", "language", "benchmark", *signals)
        C.judge_outliers(phases, quartiles, list(signals)).write.mode("overwrite").parquet(os.path.join(verdicts, f"batch={number}"))

    readings = E.workload_phases(file_stream(spark, source_path, PHASE_STATS_SCHEMA, files_per_batch))
    (E.phase_signals(readings, signals).writeStream.outputMode("update").foreachBatch(judge)
     .option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    latest = F.max_by(F.struct(*schema.names[2:]), "batch").alias("latest")
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(verdicts)
    return stored.groupBy("run_id", "phase").agg(latest).select("run_id", "phase", "latest.*")
