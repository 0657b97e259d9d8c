"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = [
    "trip_headers", "trip_parcels", "zone_surcharges", "route_runs", "route_rates", "staff_jobs",
    "branches", "fleet_units", "fleet_documents", "shipments", "checkpoints", "claim_updates",
]


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, int):
        return (2, f"{float(v):.6g}" if abs(v) < 10**6 else str(v))
    if isinstance(v, datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows):
    return sorted(rows, key=lambda r: tuple(_norm(v) for v in r))


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return _norm(a) == _norm(b)


def assert_same(df, sql: str, data_dir: str):
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalise(got), normalise(expected)
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
