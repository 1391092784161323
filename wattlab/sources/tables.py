"""Scans of the raw input tables.

Each scan selects and casts exactly the columns a job needs, so Parquet column
pruning and predicate pushdown reach the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PHASE_STATS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("detail_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table stored as `<tables_dir>/<name>.parquet`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files at `path` as a stream: a folder, a pattern or one file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        # A file stream watches a folder; a single stored file is picked by name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def enforce_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Project `df` onto `schema` with casts; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_phase_stats(spark: SparkSession, source: str, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """Raw metric readings with the fixed eight-column schema.

    `source` is a Parquet path, or with `fmt="jdbc"` a table name read through
    `options` (url, driver, and for a parallel read partitionColumn, bounds and
    numPartitions on `created_at`). Rows are returned as stored, repeats kept.
    """
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").options(**(options or {})).option("dbtable", source)
        df = reader.load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(source)
    return enforce_schema(df, PHASE_STATS_SCHEMA, "phase_stats")


def phase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_phase_stats(spark, table_path(tables_dir, "phase_stats"))
