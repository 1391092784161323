"""Stacking of wide export files into one table of runs.

Export files carry one disk-read, disk-write and network column per container
(`disk_total_read_cgroup_container__go_container__bytes`, ...), of which a row
fills only its own. Merging keeps, per row, the column of the row's own
language under a neutral name, so 67 columns become 16.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlab import catalog
from wattlab.functions.expressions import trim_ws


def collapse_containers(wide: DataFrame, language_col: str = "language",
                        families: Sequence[str] = catalog.CONTAINER_FAMILIES,
                        container_ids: Mapping[str, str] = catalog.CONTAINER_IDS) -> DataFrame:
    """Replace per-container columns by the row's own container's value.

    The language is read per row, so a file holding rows of several languages
    keeps each row's own values. A family column absent from the input is
    NULL. All other columns pass through unchanged; one `select`, no shuffle.
    """
    present = set(wide.columns)
    per_container = set()
    collapsed = []
    for family in families:
        expr = None
        for lang, cid in container_ids.items():
            name = catalog.container_column(family, cid)
            if name in present:
                per_container.add(name)
                branch = F.col(language_col) == F.lit(lang)
                expr = F.when(branch, F.col(name)) if expr is None else expr.when(branch, F.col(name))
        # Columns of containers outside the catalog are dropped as well.
        prefix = family + "__"
        per_container.update(c for c in present if c.startswith(prefix) and c.endswith("_container__bytes"))
        value = expr if expr is not None else F.lit(None)
        collapsed.append(value.cast("bigint").alias(catalog.collapsed_container_column(family)))
    kept = [F.col(c) for c in wide.columns if c not in per_container]
    return wide.select(*kept, *collapsed)


def merge_exports(frames: DataFrame | Iterable[DataFrame],
                  id_cols: Sequence[str] = catalog.ID_COLUMNS,
                  metrics: Sequence[str] = catalog.MERGED_METRICS) -> DataFrame:
    """Collapse containers in each export and stack them by column name.

    Repeated rows stay; a metric absent from a file is NULL. The result has
    the four id columns then the merged metrics in name order.
    """
    if isinstance(frames, DataFrame):
        frames = [frames]
    merged = None
    for frame in frames:
        part = collapse_containers(frame)
        part = part.select(*id_cols, *[
            (F.col(m) if m in part.columns else F.lit(None)).cast("bigint").alias(m) for m in metrics])
        merged = part if merged is None else merged.unionByName(part, allowMissingColumns=True)
    if merged is None:
        raise ValueError("no export frames to merge")
    return merged


def latest_measurements(exports: DataFrame, n: int = 10) -> DataFrame:
    """The newest `n` export rows by their four trimmed id columns.

    Headers match in any case; `created_at` is taken before `measured_at`
    and `lang` before `language`. A missing id column is an error. The top-n
    is a bounded `TakeOrderedAndProject`, not a full sort.
    """
    lower = {c.lower(): c for c in exports.columns}

    def pick(*names):
        for name in names:
            if name in lower:
                return lower[name]
        raise ValueError(f"export has no {names[-1]} column")

    run_id, time, language, benchmark = (pick("run_id"), pick("created_at", "measured_at"),
                                         pick("lang", "language"), pick("benchmark"))
    rows = exports.select(
        trim_ws(F.col(run_id)).alias("run_id"),
        F.col(time).alias("measured_at"),
        trim_ws(F.col(language)).alias("language"),
        trim_ws(F.col(benchmark)).alias("benchmark"),
    )
    return rows.orderBy(F.col("measured_at").desc_nulls_last(), "run_id", "language", "benchmark").limit(n)
