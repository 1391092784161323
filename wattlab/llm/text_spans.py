"""Cut byte ranges out of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.llm.storage import saved


def numbered(docs: DataFrame, text: str, carry: list[str] | None) -> DataFrame:
    """`row` (a number for each row), `doc` (the columns in `carry`, by default all) and `text`, null as empty.

    Numbers depend on how a table is split, so they are given once and stored.
    """
    stored = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("doc"),
                                F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")), "numbered-texts")
    # No number is null. Inner joins would ask for that and outer ones not, and then each would shuffle the texts anew.
    return stored.filter(F.col("row").isNotNull())


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the bytes that any of the ranges `row, start, end` covers from `row, doc, text`.

    Returns `doc`, `n_bytes`, `removed` (maximal removed ranges as an array of
    start and end) and `kept` (the remaining bytes, joined).
    """
    cuts = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    joined = docs.join(cuts, "row", "left").select("doc", "text", "cuts.start", "cuts.end")
    removed = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, start, end in zip(batch.column("text"), batch.column("start"), batch.column("end")):
                data = text.as_buffer().to_pybytes()
                sizes.append(len(data))
                if not start.is_valid:
                    gone.append([])
                    kept.append(data)
                    continue
                start, end = start.values.to_numpy(), end.values.to_numpy()
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                low, high = start[first].tolist(), reach[np.append(first[1:] - 1, len(reach) - 1)].tolist()
                gone.append([{"start": a, "end": b} for a, b in zip(low, high)])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *high], [*low, len(data)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(gone, kind), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "removed", "kept"])

    return joined.mapInArrow(run, T.StructType([
        joined.schema["doc"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", removed), T.StructField("kept", T.BinaryType())]))
