"""Helpers to compare a job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["flight_records", "csv_drops", "experiment_runs", "prediction_log"]


def duckdb_rows(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(input_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", str(v))


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive multiset comparison with a tolerance on numbers."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    ka = sorted(tuple(_norm(v) for v in r) for r in a)
    kb = sorted(tuple(_norm(v) for v in r) for r in b)
    for ra, rb in zip(ka, kb):
        for x, y in zip(ra, rb):
            if x[0] == "f" and y[0] == "f":
                if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
