"""The measurement tables every report starts from, built from `run_exports`.

merged  : one row per export row, own-container columns collapsed (raw units)
flagged : merged plus `is_outlier`
clean   : unflagged rows, units converted
cells   : per (language, benchmark) means of the clean rows

`MEASUREMENT_CTES` states the same tables in DuckDB SQL; report statements
build on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlab import catalog
from wattlab.operators import clean as C
from wattlab.operators.merge import merge_exports
from wattlab.sources.tables import read_table


@dataclass
class Measurements:
    merged: DataFrame
    flagged: DataFrame
    kept: DataFrame
    clean: DataFrame
    cells: DataFrame


def build_measurements(exports: DataFrame, k: float = 1.5) -> Measurements:
    merged = merge_exports(exports)
    flagged = C.flag_outliers(merged, k=k)
    kept = flagged.filter(~F.col("is_outlier")).select(*merged.columns)
    clean = C.convert_units(kept)
    cells = C.cell_means(kept)
    return Measurements(merged, flagged, kept, clean, cells)


def load_measurements(spark: SparkSession, tables_dir: str) -> Measurements:
    return build_measurements(read_table(spark, tables_dir, "run_exports"))


# -- DuckDB statement of the same tables -----------------------------------

def _collapse_sql(family: str) -> str:
    branches = " ".join(
        f"WHEN '{lang}' THEN {catalog.container_column(family, cid)}" for lang, cid in catalog.CONTAINER_IDS.items())
    return f"CAST(CASE language {branches} END AS BIGINT) AS {catalog.collapsed_container_column(family)}"


def _merged_select() -> str:
    cols = []
    for m in catalog.MERGED_METRICS:
        fam = next((f for f in catalog.CONTAINER_FAMILIES if m == catalog.collapsed_container_column(f)), None)
        cols.append(_collapse_sql(fam) if fam else m)
    return ", ".join(["run_id", "measured_at", "language", "benchmark", *cols])


def _fence(col: str, alias: str) -> str:
    iqr = f"({alias}3 - {alias}1)"
    return f"coalesce({iqr} > 0 AND ({col} < {alias}1 - 1.5 * {iqr} OR {col} > {alias}3 + 1.5 * {iqr}), false)"


def _converted(col: str) -> tuple[str, float]:
    return C.converted_name(col)


CLEAN_COLUMNS_SQL = ", ".join(
    ["run_id", "measured_at", "language", "benchmark"]
    + [f"CAST({m} AS DOUBLE) / {_converted(m)[1]:.1f} AS {_converted(m)[0]}" for m in catalog.MERGED_METRICS])

CELL_COLUMNS_SQL = ", ".join(
    ["language", "benchmark"]
    + [f"avg({m}) / {_converted(m)[1]:.1f} AS {_converted(m)[0]}" for m in catalog.MERGED_METRICS])

MEASUREMENT_CTES = f"""
merged AS (SELECT {_merged_select()} FROM run_exports),
fences AS (SELECT language, benchmark,
                  quantile_cont({catalog.CPU_ENERGY}, 0.25) AS e1, quantile_cont({catalog.CPU_ENERGY}, 0.75) AS e3,
                  quantile_cont({catalog.RUN_TIME}, 0.25) AS t1, quantile_cont({catalog.RUN_TIME}, 0.75) AS t3
           FROM merged GROUP BY language, benchmark),
flagged AS (SELECT m.*, ({_fence(catalog.CPU_ENERGY, 'e')} OR {_fence(catalog.RUN_TIME, 't')}) AS is_outlier
            FROM merged m LEFT JOIN fences f ON f.language = m.language AND f.benchmark = m.benchmark),
kept AS (SELECT * EXCLUDE (is_outlier) FROM flagged WHERE NOT is_outlier),
clean AS (SELECT {CLEAN_COLUMNS_SQL} FROM kept),
cells AS (SELECT {CELL_COLUMNS_SQL} FROM kept GROUP BY language, benchmark)
"""


def with_measurements(select: str) -> str:
    """A DuckDB statement over the measurement CTEs."""
    return f"WITH {MEASUREMENT_CTES.strip()}\n{select}"
