"""Phase records whose metrics arrive as JSON text.

A payload is a JSON object of metric key to integer. NULL, blank, the text
`null` and `{}` carry no metrics. Text that does not decode is set aside in a
quarantine with its run, phase and text, or fails the job in strict mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlab.functions.expressions import trim_ws
from wattlab.operators import export as E

METRICS_TYPE = "map<string,bigint>"


def _classified(df: DataFrame, column: str) -> DataFrame:
    text = F.col(column)
    empty = text.isNull() | trim_ws(text).isin("", "null")
    # The parser takes the first value of a text and ignores the rest. Text that
    # is one JSON object decodes both inside a list and inside another object.
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{METRICS_TYPE}>", strict)
    held = F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), f"struct<m:{METRICS_TYPE}>", strict)["m"]
    parsed = F.when((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), held)
    return (df.withColumn("_empty", empty)
              .withColumn("_parsed", F.when(~F.col("_empty"), parsed))
              .withColumn("_invalid", ~F.col("_empty") & F.col("_parsed").isNull()))


def decode_metrics(df: DataFrame, column: str = "metrics", strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode `column` into a key → integer map: (decoded, quarantine).

    Decoding is Spark's JSON reader applied per row; no Python runs. In
    strict mode the first undecodable payload raises an error (the check
    sits in the filter, so it cannot be pruned away).
    """
    c = _classified(df, column)
    empty_map = F.create_map().cast(METRICS_TYPE)
    metrics = F.when(F.col("_empty"), empty_map).otherwise(F.col("_parsed"))
    others = [x for x in df.columns if x != column]
    if strict:
        keep = F.when(F.col("_invalid"), F.raise_error(F.concat(F.lit("undecodable metrics payload for run "),
                                                                 F.coalesce(F.col("run_id"), F.lit("?"))))).otherwise(F.lit(True))
        decoded = c.filter(keep.cast("boolean"))
    else:
        decoded = c.filter(~F.col("_invalid"))
    decoded = decoded.select(*others, metrics.alias(column))
    quarantine = c.filter(F.col("_invalid")).select("run_id", "phase", F.col(column).alias("text"))
    return decoded, quarantine


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Every (run, phase) that the payload export leaves out, with the reason.

    The label is judged first; a phase whose label resolves is left out only if
    none of its texts decodes.
    """
    phases = _classified(payloads, "metrics").groupBy("run_id", "phase").agg(F.bool_and("_invalid").alias("_undecoded"))
    judged = E.with_resolution(phases)
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("_undecoded"), F.lit("invalid payload"))
    return judged.select("run_id", "phase", reason.alias("reason")).filter(F.col("reason").isNotNull())


def export_payloads(payloads: DataFrame, on_malformed: str = "reject") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decoded payloads → one resolved record per (run, phase):
    (records, rejects, quarantine).

    Per key the largest non-NULL value; `measured_at` the latest time of all
    the phase's decodable rows, including rows without metrics. Entries are
    exploded and aggregated per key first, combining map-side, then folded
    into one map per phase.
    """
    decoded, quarantine = decode_metrics(payloads)
    entries = decoded.select("run_id", "phase", "measured_at",
                             F.explode_outer(F.col("metrics")).alias("key", "value"))
    per_key = entries.groupBy("run_id", "phase", "key").agg(
        F.max("value").alias("value"), F.max("measured_at").alias("measured_at"))
    maps = per_key.groupBy("run_id", "phase").agg(
        F.max("measured_at").alias("measured_at"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("key").isNotNull(), F.struct("key", "value"))))).alias("metrics"))
    good, rejects = E.route_rejects(E.with_resolution(maps), on_malformed)
    return good, rejects, quarantine
