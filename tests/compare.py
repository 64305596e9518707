"""Order-insensitive comparison of a Spark result with a DuckDB statement's result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("proposals", "ledger", "entry_forms", "ledger_exports")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row: tuple) -> str:
    # Sort on the exact columns first; doubles only break remaining ties.
    exact = tuple(v for v in row if not isinstance(v, float))
    approx = tuple(round(v, 3) if isinstance(v, float) else None for v in row)
    return repr((exact, approx))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def mismatch(spark_rows, duck_rows, rel: float = 1e-9) -> str | None:
    """None when both results hold the same rows, else a short description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"rows {len(a)} vs {len(b)}; first spark {a[:2]}; first duckdb {b[:2]}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return f"spark {ra} vs duckdb {rb}"
    return None
