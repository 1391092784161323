"""Bringing a finished export up to date with readings that came later.

An exported phase holds the largest value of each metric and the latest time.
Both can be combined with those of later readings, so a refresh aggregates only
these and looks up the phases that they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlab.operators.export import RECORD_COLUMNS

PHASE = ["run_id", "phase"]


def changed_records(exported: DataFrame, later: DataFrame) -> DataFrame:
    """Complete records of the phases that `later` adds or alters, with `change` 'new' or 'changed'.

    Both inputs are export records, `later` those of the later readings alone. Readings
    that came again, or smaller ones with no later time, change nothing.
    """
    stored = exported.select(*PHASE, F.col("measured_at").alias("_time"), F.col("metrics").alias("_metrics"))
    both = later.join(stored, PHASE, "left")
    largest = F.map_zip_with("_metrics", "metrics", lambda _, old, new: F.greatest(old, new))
    sorted_keys = F.map_from_entries(F.array_sort(F.map_entries(largest)))
    merged = (both.withColumn("metrics", F.when(F.col("_metrics").isNull(), F.col("metrics")).otherwise(sorted_keys))
              .withColumn("measured_at", F.greatest("measured_at", "_time")))
    # No key is ever lost, so maps of equal size have the same keys.
    other_value = F.exists(F.map_entries("metrics"), lambda e: ~e["value"].eqNullSafe(F.try_element_at("_metrics", e["key"])))
    differs = ~F.col("measured_at").eqNullSafe(F.col("_time")) | (F.size("metrics") != F.size("_metrics")) | other_value
    change = F.when(F.col("_metrics").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return merged.withColumn("change", change).filter(F.col("change").isNotNull()).select(*RECORD_COLUMNS, "change")


def refreshed(exported: DataFrame, changes: DataFrame) -> DataFrame:
    """The export with changed records replaced and new ones added; all others stay as they are."""
    return exported.join(changes.select(*PHASE), PHASE, "left_anti").unionByName(changes.select(*RECORD_COLUMNS))
