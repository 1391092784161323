"""Pick the rows that a join may need before they move, by a bitmap of fixed size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map. With more keys than bits it lets all rows pass, which is slower but right.
SLOTS = 1 << 23


def in_slots(keys: DataFrame, *columns: str) -> Column:
    """Whether a row may have the same values in `columns` as one of `keys`; never false for one that has."""
    def slot() -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(SLOTS))

    parts = keys.select(slot().alias("slot")).groupBy((F.col("slot") / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    wanted = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for r in parts.collect():
        wanted[r.part] = np.frombuffer(r.bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(wanted.ravel())

    @F.pandas_udf("boolean")
    def found(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return found(slot())
