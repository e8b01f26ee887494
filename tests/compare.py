"""Compare a Spark job's rows with a DuckDB statement's rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["listings", "fetch_log", "image_files", "price_submissions"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def same_rows(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    cols, drows = duck_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: spark {spark_df.columns} duckdb {cols}"
    srows = sorted((tuple(norm(v) for v in r) for r in spark_df.collect()), key=key)
    drows = sorted((tuple(norm(v) for v in r) for r in drows), key=key)
    if srows == drows:
        return True, ""
    only_s = [r for r in srows if r not in drows][:5]
    only_d = [r for r in drows if r not in srows][:5]
    return False, f"{len(srows)} vs {len(drows)} rows; spark only {only_s}; duckdb only {only_d}"
