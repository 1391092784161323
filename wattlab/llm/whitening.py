"""Whiten embeddings: uncorrelated components of unit variance.

The covariance comes from variances alone: that of a sum of two dimensions
exceeds the sum of their variances by twice their covariance. All squares are
sums of whole numbers, so nothing is lost to rounding before the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.llm.storage import saved

#: Vectors whose squares are added up at once, and the entries below which their sum fits 64 bits.
ROWS, SMALL = 4096, 1 << 24


def on_grid(vector: Column, steps: int, shift: int = 0) -> Column:
    """Whole numbers floor(steps * entry) + shift; null for a vector that is null, empty or holds an
    entry that is null, not finite or too large to be counted in steps."""
    def counted(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * steps) < 2.0 ** 52)

    return F.when((F.size(vector) > 0) & F.forall(vector, counted),
                  F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(shift).cast("bigint")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(rows: np.ndarray) -> np.ndarray:
    """Rows whose squares can be added up: as they are, or as Python integers where 64 bits may not do."""
    return rows.astype(object) if rows.size and np.abs(rows).max() >= SMALL else rows


def _sums(vectors: DataFrame, of_rows, kind: str) -> dict[tuple, object]:
    """Add up the arrays that `of_rows` makes of blocks of vectors; one entry for each of their cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = _matrix(batch.column(0))
            for first in range(0, len(rows), ROWS):
                total = total + of_rows(rows[first:first + ROWS])
        if isinstance(total, np.ndarray):
            for i, line in enumerate(total):
                yield pa.RecordBatch.from_pydict({"i": [i] * len(line), "j": list(range(len(line))), "total": [str(v) for v in line]})

    parts = vectors.mapInArrow(run, "i long, j long, total string")
    return {(r.i, r.j): r.total for r in parts.groupBy("i", "j").agg(F.sum(F.col("total").cast(kind)).alias("total")).collect()}


def _square_sums(rows: np.ndarray) -> np.ndarray:
    """Cell (i, j): squares of dimension i plus dimension j, summed over the rows; the diagonal has dimension i alone."""
    rows, width = _exact(rows), rows.shape[1]
    out = np.zeros((width, width), object)
    for i in range(width):
        both = rows[:, i:] + rows[:, i:i + 1]
        both[:, 0] = rows[:, i]
        out[i, i:] = (both * both).sum(axis=0)
    return out


def whiten(vectors: DataFrame, vector: str, components: int = 16, carry: list[str] | None = None) -> DataFrame:
    """Project vectors of whole numbers on the leading eigenvectors of their covariance, scaled to unit variance.

    The covariance is that of the different vectors, each counted once. Returns
    `doc` (the columns in `carry`, by default all), `n` (different vectors),
    `deviation` (squares of n times the distance from the mean, summed over the
    dimensions; null if it needs more than 64 bits), `whitened` and `explained`
    (one entry for each component, the largest share of the variance first) and
    `identity_error` (how far the covariance of the whitened values is from the
    identity). Rows with a null vector are left out. A component without
    variance has null values, and with a single different vector that is all of
    them. An empty table gives no rows; vectors of different lengths are an error.
    """
    rows = vectors.select(F.struct(*(F.col(f"`{c}`") for c in carry or vectors.columns)).alias("doc"), F.col(f"`{vector}`").alias("x")).filter("x is not null")
    fit = saved(rows.select("x").distinct(), "different-vectors")
    n = fit.count()
    totals = _sums(fit, lambda x: _exact(x).sum(axis=0, keepdims=True).astype(object), "decimal(38,0)")
    width = len(totals)
    sums = [int(totals[0, i]) for i in range(width)]
    # Centred on the whole number below the mean, values are small; `rest` is what remains of their sum.
    centre = np.array([s // n for s in sums], np.int64)
    rest = [s % n for s in sums]
    squares = _sums(fit.select("x"), lambda x: _square_sums(x - centre), "decimal(38,0)")

    def spread(i: int, j: int) -> int:
        """n * n times the variance of dimension i plus dimension j, or of dimension i alone."""
        return n * int(squares[i, j]) - (rest[i] + rest[j] if i != j else rest[i]) ** 2

    covariance = np.zeros((width, width))
    for i in range(width):
        covariance[i, i] = spread(i, i) / n ** 2
        for j in range(i + 1, width):
            covariance[i, j] = covariance[j, i] = (spread(i, j) - spread(i, i) - spread(j, j)) / (2 * n ** 2)
    values, basis = np.linalg.eigh(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    real = values > width * np.finfo(float).eps * trace
    scaled = basis[:, real] / np.sqrt(values[real])
    mean_rest = np.array([r / n for r in rest])

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - mean_rest) @ scaled

    found = _sums(fit, lambda x: project(x).T @ project(x), "double")
    error = max((abs(total / n - (i == j)) for (i, j), total in found.items()), default=None)
    explained = pa.array([v / trace if trace else None for v in np.maximum(values, 0).tolist()], pa.float64())
    kept = np.flatnonzero(real)

    def deviations(x: np.ndarray) -> list[int | None]:
        near = x - centre
        if width * ((float(np.abs(near).max()) + 1) * n) ** 2 < 2.0 ** 62:
            far = near * n - np.array(rest, np.int64)
        else:
            far = near.astype(object) * n - np.array(rest, object)
        return [v if v < 1 << 63 else None for v in (far * far).sum(axis=1).tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = len(batch)
            if not size:
                continue
            x = _matrix(batch.column("x"))
            out = np.full((size, len(values)), np.nan)
            out[:, kept] = project(x)
            offsets = np.arange(size + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([n] * size, pa.int64()), pa.array(deviations(x), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(out.ravel(), from_pandas=True)),
                 pa.ListArray.from_arrays(offsets, pa.concat_arrays([explained] * size)), pa.array([error] * size, pa.float64())],
                ["doc", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, T.StructType([
        rows.schema["doc"], T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType())),
        T.StructField("explained", T.ArrayType(T.DoubleType())), T.StructField("identity_error", T.DoubleType())]))
