"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("case_reports", "report_lines", "population_snapshot", "case_snapshot",
          "world_daily", "name_reviews")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Empty list when equal as multisets; else a few differing rows."""
    cols, drows = duckdb_rows(data_dir, sql)
    srows = spark_rows(spark_df)
    if list(spark_df.columns) != cols:
        return [("columns", list(spark_df.columns), cols)]
    a, b = normalize(srows), normalize(drows)
    if a == b:
        return []
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:limit]
    only_sql = list((cb - ca).elements())[:limit]
    return [("rows", len(a), len(b)), ("spark_only", only_spark), ("sql_only", only_sql)]
