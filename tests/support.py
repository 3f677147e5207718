"""Helpers for comparing Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["metro_hourly", "metro_raw_lines", "station_pages", "total_requests", "search_terms", "line_changes", "station_mentions"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca = Counter(tuple(_norm(x) for x in r) for r in a)
    cb = Counter(tuple(_norm(x) for x in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{sum((ca - cb).values())} rows only in first, e.g. {only_a}; " \
                  f"{sum((cb - ca).values())} only in second, e.g. {only_b}"


def close_floats(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Row lists (same order) equal, floats within a relative tolerance."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif _norm(x) != _norm(y):
                return False
    return True
