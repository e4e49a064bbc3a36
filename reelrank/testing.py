"""Helpers for checking a job against reference SQL run by DuckDB.

Both results are brought to pandas (test data is small), normalized
(lists to tuples, floats rounded, timestamps to epoch microseconds) and
compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

SERVICE_TABLES = ("watch_log", "movies", "staff", "genres", "countries", "candidates",
                  "target_users")


def duckdb_connection(data_dir: str, tables=SERVICE_TABLES):
    """A DuckDB connection with each table registered as a view under its name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records: list[dict], columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duckdb_rows(con, sql: str, digits: int = 6):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    records = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, rows_of(records, cols, digits)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def _coarse(row: tuple) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-6) -> bool:
    """Multiset equality of rows, with floats equal within a tolerance."""
    if len(a) != len(b):
        return False
    sa, sb = sorted(a, key=_coarse), sorted(b, key=_coarse)
    return all(_close(x, y, tol) for x, y in zip(sa, sb))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Short description of the multiset difference of two row lists."""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only left {only_a}; only right {only_b}"
