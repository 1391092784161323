"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, "") for v in row)


def _close(x, y):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif u != v:
            return False
    return True


def duckdb_rows(sql, tables_dir, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    # Spark hands back naive datetimes in the session zone, which tests pin to UTC.
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql, tables_dir, tables):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir, tables)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = s - d
    only_d = d - s
    if only_s and sum(only_s.values()) == sum(only_d.values()):
        # Floating results may differ in the last digits between engines.
        a = sorted(only_s.elements(), key=_sort_key)
        b = sorted(only_d.elements(), key=_sort_key)
        if all(_close(x, y) for x, y in zip(a, b)):
            return len(s_rows)
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in DuckDB, e.g. {list(only_d)[:3]}")
    return len(s_rows)
