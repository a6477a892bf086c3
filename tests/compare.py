"""Compare a Spark result with rows from DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("fx_prices", "fx_spots", "ccy_rules", "quote_snapshots", "report_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else int(v.value // 1000)
    if isinstance(v, dt.datetime):
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) if v.tzinfo is None else v
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.8g}")))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, int):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same(a, b, rel=1e-9, absolute=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    return a == b


def diff(spark_df, sql: str, folder: str, limit: int = 5, rel: float = 1e-9) -> list[str]:
    """Problems found comparing ``spark_df`` with ``sql`` over ``folder``;
    empty when they hold the same rows."""
    con = duck(folder)
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = rows_of(expected.fetchall())
    got_df = spark_df
    problems = []
    if [c.lower() for c in got_df.columns] != [n.lower() for n in names]:
        problems.append(f"columns {got_df.columns} != {names}")
        return problems
    got_rows = rows_of(tuple(r) for r in got_df.collect())
    if len(got_rows) != len(exp_rows):
        problems.append(f"row count {len(got_rows)} != {len(exp_rows)}")
    bad = 0
    for g, e in zip(got_rows, exp_rows):
        if not all(same(x, y, rel) for x, y in zip(g, e)):
            bad += 1
            if len(problems) < limit:
                problems.append(f"got {g} expected {e}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
