"""Readings that arrive too late for the streaming export, and their repair.

A stream forgets sessions that its watermark has passed, so readings behind it
are lost to the export. They are written to a repair output, and the runs they
belong to are exported again in full.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.operators import export as E
from wattlab.sources.tables import PHASE_STATS_SCHEMA, file_stream

LATENESS_SECONDS = 6 * 86400
DELIVERY_SCHEMA = T.StructType([T.StructField("delivered_at", T.TimestampType()), *PHASE_STATS_SCHEMA.fields])
LATE_SCHEMA = T.StructType([*DELIVERY_SCHEMA.fields[:1], T.StructField("watermark", T.TimestampType()), *PHASE_STATS_SCHEMA.fields])
LATEST_SCHEMA = T.StructType([T.StructField("latest", T.TimestampType())])


def late_readings(deliveries: DataFrame, lateness_seconds: int = LATENESS_SECONDS, latest: datetime | None = None) -> DataFrame:
    """Workload readings older than their delivery's watermark, which is added.

    The watermark is the latest time in all earlier deliveries, `latest` being
    that of deliveries outside this table, less the allowed lateness. All
    readings advance it, whatever their type or phase. Readings without a time
    are never late. The window runs over one row per delivery.
    """
    latest_of = deliveries.groupBy("delivered_at").agg(F.max("created_at").alias("high"))
    earlier = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    high = F.greatest(F.max("high").over(earlier), F.lit(latest).cast("timestamp"))
    watermark = F.timestamp_micros(F.unix_micros(high) - F.lit(lateness_seconds * 1_000_000))
    marks = latest_of.select("delivered_at", watermark.alias("watermark"))
    return (E.workload_phases(deliveries).join(marks, "delivered_at")
            .filter(F.col("created_at") < F.col("watermark")).select(*LATE_SCHEMA.names))


def run_late_readings(spark: SparkSession, source_path: str, work_dir: str, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Append the late readings of all deliveries that are new at `source_path`
    to the repair output under `work_dir`, and return that output.

    A delivery's rows must arrive together, and deliveries in time order. Each
    batch overwrites its own folders, so a run that stopped halfway neither
    loses nor repeats readings when started again with the same `work_dir`.
    """
    late, latest = os.path.join(work_dir, "late"), os.path.join(work_dir, "latest")
    for path, schema in ((late, LATE_SCHEMA), (latest, LATEST_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(path, "batch=-1"))

    def take(batch: DataFrame, number: int) -> None:
        before = batch.sparkSession.read.schema(LATEST_SCHEMA).parquet(latest).filter(F.col("batch") < number)
        late_readings(batch, lateness_seconds, before.agg(F.max("latest")).first()[0]).write.mode("overwrite").parquet(
            os.path.join(late, f"batch={number}"))
        batch.agg(F.max("created_at").alias("latest")).write.mode("overwrite").parquet(os.path.join(latest, f"batch={number}"))

    (file_stream(spark, source_path, DELIVERY_SCHEMA).writeStream.foreachBatch(take)
     .option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(LATE_SCHEMA).parquet(late).select(*LATE_SCHEMA.names)


def repaired_runs(deliveries: DataFrame, late: DataFrame) -> DataFrame:
    """Phase records, resolved or not, of every run with a late reading, from all its readings."""
    readings = deliveries.join(late.select("run_id").distinct(), "run_id", "left_semi")
    return E.phase_records(readings.select(*PHASE_STATS_SCHEMA.names))


def replace_runs(exported: DataFrame, repaired: DataFrame, late: DataFrame) -> DataFrame:
    """The exported records with those of the repaired runs replaced; other runs stay."""
    return exported.join(late.select("run_id").distinct(), "run_id", "left_anti").unionByName(repaired)
